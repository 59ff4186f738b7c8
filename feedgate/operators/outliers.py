"""Price outlier detection using the exact median and median absolute deviation (MAD) per key."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.numbers import from_cents, to_cents
from feedgate.functions.text import fold, literal
from feedgate.operators.joins import KEY, lookup
from feedgate.runtime import materialize

# No task sorts more than 2 ** GROUP_BITS values for a single key.
GROUP_BITS = 16


def compute_median_and_mad(rows: DataFrame, key: str, amount: str) -> DataFrame:
    """Compute the ``median`` and MAD (``deviation``) of a non-negative amount per normalized key.

    The ``rows`` column holds the row count. Both statistics are exact and use the lower middle
    value for even counts. Keys with too many rows to sort use multi-pass radix selection instead.
    """
    non_null_df = rows.dropna(subset=[key, amount])
    values_df = non_null_df.select(
        fold(key).alias("subject"), to_cents(amount).alias("value")
    )
    key_counts_df = values_df.groupBy(F.col("subject").alias(KEY)).count()
    hot_keys_df = materialize(
        key_counts_df.filter(F.col("count") > 2**GROUP_BITS).select(KEY)
    )

    stats_df = _median_and_mad_by_sorting(
        lookup(values_df, F.col("subject"), hot_keys_df, "anti")
    )
    if not hot_keys_df.isEmpty():
        stats_df = stats_df.unionByName(
            _median_and_mad_by_histogram(
                lookup(values_df, F.col("subject"), hot_keys_df, "semi")
            )
        )
    amount_cols = (from_cents(name).alias(name) for name in ("median", "deviation"))
    return stats_df.select(F.col("subject").alias(KEY), "rows", *amount_cols)


def find_price_outliers(
    staged_df: DataFrame,
    history_df: DataFrame,
    min_history: int = 10,
    mad_multiplier: int = 10,
    min_relative_deviation: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Return staged trades with outlier prices, with their security's ``median`` and ``deviation``.

    A price must differ from the median by more than ``mad_multiplier`` MADs and by more than
    ``min_relative_deviation`` times the median, so that a one-cent move is not flagged for a
    security with a constant price history.
    """
    stats_df = compute_median_and_mad(
        history_df.filter("price > 0"), "security_id", "price"
    )
    baseline_df = materialize(
        stats_df.filter(F.col("rows") >= min_history).drop("rows")
    )
    threshold_sql = f"greatest({mad_multiplier} * deviation, {literal(min_relative_deviation)} * median)"
    joined_df = lookup(staged_df, fold("security_id"), baseline_df, "inner")
    return joined_df.filter(f"abs(price - median) > {threshold_sql}")


def _median_and_mad_by_sorting(values_df: DataFrame) -> DataFrame:
    """Compute the median and MAD with two per-key sorts that share one shuffle."""

    def is_median_row_sql(order_by: str) -> str:
        return f"row_number() OVER (PARTITION BY subject ORDER BY {order_by}) = (rows + 1) div 2"

    with_count_df = values_df.selectExpr(
        "*", "count(*) OVER (PARTITION BY subject) AS rows"
    )
    marked_df = with_count_df.selectExpr(
        "*", f"if({is_median_row_sql('value')}, value, NULL) AS middle"
    )
    with_median_df = marked_df.selectExpr(
        "*", "max(middle) OVER (PARTITION BY subject) AS median"
    )
    deviations_df = with_median_df.selectExpr(
        "subject", "rows", "median", "abs(value - median) AS deviation"
    )
    ranked_df = deviations_df.withColumn(
        "is_middle", F.expr(is_median_row_sql("deviation"))
    )
    return ranked_df.filter("is_middle").drop("is_middle")


def _median_and_mad_by_histogram(values_df: DataFrame) -> DataFrame:
    """Compute the median and MAD from value counts, without sending a key's values to one task."""
    histogram_df = materialize(
        values_df.groupBy("subject", "value").agg(F.count("*").alias("weight"))
    )
    num_bits = max(histogram_df.agg(F.max("value")).first()[0].bit_length(), 1)
    medians_df = materialize(
        _radix_select_median(histogram_df, num_bits).toDF(KEY, "median", "rows")
    )
    with_median_df = lookup(histogram_df, F.col("subject"), medians_df, "inner")
    deviations_df = with_median_df.selectExpr(
        "subject", "abs(value - median) AS value", "weight"
    )
    mad_df = _radix_select_median(deviations_df, num_bits).selectExpr(
        "subject", "value AS deviation"
    )
    return lookup(mad_df, F.col("subject"), medians_df, "inner")


def _radix_select_median(histogram_df: DataFrame, num_bits: int) -> DataFrame:
    """Return the median ``value`` and ``total`` weight per ``subject``.

    Values must fit in ``num_bits`` bits. Each pass buckets the values by their leading bits and
    keeps only the bucket containing the median, along with the cumulative weight ``below`` it. In
    the last pass, each bucket is a single value.
    """
    subject_window = Window.partitionBy("subject")
    preceding_window = subject_window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates_df = histogram_df.selectExpr("*", "0L AS below", "bigint(NULL) AS total")
    for shift in reversed(range(0, num_bits, GROUP_BITS)):
        bucket = F.shiftright("value", shift).alias("bucket")
        buckets_df = candidates_df.groupBy("subject", "below", "total", bucket).agg(
            F.sum("weight").alias("weight")
        )
        cumulative_df = buckets_df.withColumns(
            {
                "below": F.col("below")
                + F.coalesce(F.sum("weight").over(preceding_window), F.lit(0)),
                "total": F.coalesce("total", F.sum("weight").over(subject_window)),
            }
        )
        median_bucket_df = cumulative_df.filter(
            "(total + 1) div 2 BETWEEN below + 1 AND below + weight"
        )
        if shift:
            bucket_lookup_df = median_bucket_df.selectExpr(
                f"struct(subject, bucket) AS {KEY}", "below", "total"
            )
            join_key = F.struct("subject", bucket)
            candidates_df = lookup(
                histogram_df, join_key, materialize(bucket_lookup_df), "inner"
            )
    return median_bucket_df.selectExpr("subject", "bucket AS value", "total")
