"""Profile a feed's data before loading it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.numbers import from_cents, to_cents
from feedgate.functions.text import fold, normalize_sql
from feedgate.model import Feed
from feedgate.operators.frames import create_inline_table
from feedgate.operators.joins import KEY, lookup
from feedgate.runtime import materialize

# The rank error of a KLL sketch of this size is below a tenth of a percentage point.
QUANTILE_SKETCH_SIZE = 4096


def preview_rows(df: DataFrame, num_rows: int = 2) -> DataFrame:
    """Return any ``num_rows`` rows of a stored table as ``row_json``, numbered by ``position``."""
    # A limit inside a larger query would open every file, so first find a few non-empty files.
    file_path = F.col("_metadata.file_path")
    df = df.filter(
        file_path.isin([path for (path,) in df.select(file_path).take(num_rows)])
    )
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    row_json = F.to_json(F.struct("*"), options)
    preview_df = df.limit(num_rows).agg(
        F.sort_array(F.collect_list(row_json)).alias("rows")
    )
    numbered_df = preview_df.select(F.posexplode("rows").alias("index", "row_json"))
    return numbered_df.selectExpr("index + 1 AS position", "row_json")


def profile_columns(feed: Feed, df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus min and max string lengths.

    The columns are unpivoted in a single scan and pre-aggregated by value before the shuffle.
    """
    casts_sql = ", ".join(f"string({name})" for name in feed.columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
    value_counts_df = unpivoted_df.groupBy("place", "value").count()
    columns = [(position, f.name, f.is_text) for position, f in enumerate(feed.fields)]
    columns_df = create_inline_table(
        df.sparkSession, ["place", "column_name", "is_text"], columns
    )
    stats_df = value_counts_df.groupBy("place").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("min(length(value)) AS min_length"),
        F.expr("max(length(value)) AS max_length"),
    )
    return columns_df.join(stats_df, "place", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({n}, 0) AS {n}"
            for n in ("row_count", "null_count", "distinct_count")
        ),
        *(f"if(is_text, {n}, NULL) AS {n}" for n in ("min_length", "max_length")),
    )


def amount_quantiles(
    df: DataFrame,
    amount: str,
    by: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of a monetary column, grouped by normalized ``by``.

    The ``rows`` count is exact. Amounts are sketched as integer cents, so every estimate is a
    value that occurs in the data.
    """
    sketches_df = (
        df.filter(F.isnotnull(amount))
        .groupBy(fold(by).alias(by))
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint(to_cents(amount), QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    ranks = F.array(*(F.lit(percentile / 100) for percentile in percentiles))
    estimates = F.posexplode(F.kll_sketch_get_quantile_bigint("sketch", ranks))
    return sketches_df.select(by, "rows", estimates.alias("index", "cents")).select(
        by,
        F.get(F.lit(list(percentiles)), "index").alias("percentile"),
        "rows",
        from_cents("cents").alias("amount"),
    )


def drift_by_delivery(
    feed: Feed, columns: Sequence[str], staged_df: DataFrame, trusted_df: DataFrame
) -> DataFrame:
    """Measure distribution drift from the trusted table for each column and delivery.

    ``distance`` is the total variation distance: the fraction of the delivery's ``row_count`` that
    would have to change for the distributions to match. ``unseen_rows`` counts rows whose value is
    absent from the trusted table. Strings are normalized, numbers are bucketed by sign and digit
    count, and null is treated as a value.
    """

    def bucket_sql(name: str) -> str:
        if feed.field(name).is_text:
            return normalize_sql(name)
        return f"string(int(sign({name})) * length(string(abs(bigint({name})))))"

    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {bucket_sql(name)} AS band)"
        for name in columns
    )
    unpivot_sql = f"explode(array({structs_sql})) AS {KEY}"
    trusted_count = trusted_df.select(F.count("*")).scalar()
    baseline_counts_df = trusted_df.selectExpr(unpivot_sql).groupBy(KEY).count()
    baseline_freqs_df = baseline_counts_df.select(
        KEY, (F.col("count") / trusted_count).alias("usual_share")
    )
    delivery_sizes_df = staged_df.groupBy(F.col("delivered_at").alias(KEY)).agg(
        F.count("*").alias("row_count")
    )

    staged_counts_df = (
        staged_df.selectExpr("delivered_at", unpivot_sql)
        .groupBy("delivered_at", KEY)
        .count()
    )
    joined_df = staged_counts_df.join(baseline_freqs_df, KEY, "left").withColumnRenamed(
        KEY, "cell"
    )
    with_sizes_df = lookup(
        joined_df,
        F.col("delivered_at"),
        materialize(delivery_sizes_df),
        sample_from=staged_df,
    )
    excess_freq_sql = "greatest(count / row_count - coalesce(usual_share, 0), 0)"
    return with_sizes_df.groupBy("cell.column_name", "delivered_at", "row_count").agg(
        F.expr("sum(if(usual_share IS NULL, count, 0)) AS unseen_rows"),
        F.expr(f"round(sum({excess_freq_sql}), 6) AS distance"),
    )
