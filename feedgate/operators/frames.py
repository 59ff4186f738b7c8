"""Small helpers for combining DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgate.functions.text import literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending ``label_column`` with each row's source name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label_column: str, count_column: str
) -> DataFrame:
    """Return the row count of each named DataFrame, including empty ones.

    All DataFrames are counted in one stage, grouped by an integer tag. Each tag gets one
    placeholder row so that empty DataFrames still appear in the result.
    """
    tagged = [df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(dfs.values())]
    placeholders = (
        tagged[0]
        .sparkSession.range(len(tagged), numPartitions=1)
        .selectExpr("int(id) AS tag")
    )
    counts = union_all([*tagged, placeholders]).groupBy("tag").count()
    names = ", ".join(map(literal, dfs))
    return counts.selectExpr(
        f"array({names})[tag] AS {label_column}", f"count - 1 AS {count_column}"
    )


def sum_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum every non-grouping column per group, returning 0 where all values are null."""
    measures = [name for name in df.columns if name not in by]
    return df.groupBy(*by).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in measures)
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning a false literal if there are none."""
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def create_inline_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literals using SQL VALUES, which needs no Python worker."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    if not values:
        return spark.range(0).selectExpr(
            *(f"string(NULL) AS {name}" for name in columns)
        )
    return spark.sql(f"SELECT * FROM VALUES {values} AS declared({', '.join(columns)})")


def add_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position``. The window is unpartitioned, so use only on bounded reports."""
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order_by)))


def get_top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``position`` prepended. Each task emits at most ``n`` rows."""
    return add_row_number(df.orderBy(*order_by).limit(n), order_by).select(
        "position", *df.columns
    )
