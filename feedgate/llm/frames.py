"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.runtime import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the JVM and the Python worker each hold several copies during transfer.
    "spark.sql.execution.arrow.maxBytesPerBatch": "5m",
}
# One salt bucket per bit of a long, so a group's used buckets fit in a bitmask.
_NUM_SALT_BUCKETS = 64


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing existing columns of the same name."""
    temp_name = make_unique_column_name(df, "values")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: df[temp_name][field] for field in fields}).drop(
        temp_name
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch space in small batches and clean up its shuffle files."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def with_group_totals(
    df: DataFrame, key: str, *agg_exprs: Column, spread_by: str, min_rows: int = 1
) -> DataFrame:
    """Add ``group_rows`` and ``agg_exprs`` per ``key``, keeping groups of at least ``min_rows``.

    A window over the key would send all rows of a skewed group to one task. This uses partial
    aggregation instead, and records which salt buckets (hashed from ``spread_by``) each group uses.
    The aggregates are joined back on key and salt, replicated only to those buckets, so small
    groups need few copies.
    """
    salted_df = df.withColumn(
        "_share", F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    totals_df = salted_df.groupBy(key).agg(
        F.count("*").alias("group_rows"),
        F.expr("bit_or(shiftleft(1L, _share)) AS _used"),
        *agg_exprs,
    )
    replicated_df = totals_df.filter(F.col("group_rows") >= min_rows).withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_totals_df = replicated_df.filter("bit_get(_used, _share) = 1").drop("_used")
    return salted_df.join(salted_totals_df.hint("merge"), [key, "_share"]).drop(
        "_share"
    )
