"""Duplicate detection and deduplication, by key or by content.

A single duplicate group can be a third of a table. To handle this skew, no operator here shuffles
a whole group into one task: groups are reduced by partial aggregation or in two stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.text import content, fold
from feedgate.model import Feed
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, lookup, sparse_lookup
from feedgate.operators.rules import repeated_keys
from feedgate.runtime import materialize


def first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row and the row count (``copies``) for each normalized non-null key.

    Rows are sorted by the ``order_by`` columns, nulls first. Other non-key columns are omitted.
    """
    grouped = df.filter(F.isnotnull(key)).groupBy(fold(key).alias(key))
    first_rows = grouped.agg(
        F.min(F.struct(*order_by)).alias("first"), F.count("*").alias("copies")
    )
    return first_rows.select(key, "first.*", "copies")


def mark_first(
    df: DataFrame, group_key: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add ``is_first``, true for exactly one row per group even when rows are identical.

    Groups are salted by input partition id and ranked. Only the first row for each salt is then
    ranked across the whole group.
    """
    salted = df.withColumns({"_group": group_key, "_heat": F.spark_partition_id()})
    window = Window.partitionBy("_group", "_heat").orderBy(*order_by)
    is_first_in_window = F.row_number().over(window) == 1
    global_salt = -1
    candidates = salted.withColumn(
        "_heat", F.when(is_first_in_window, global_salt).otherwise(F.col("_heat"))
    )
    flagged = candidates.withColumn(
        "is_first", (F.col("_heat") == global_salt) & is_first_in_window
    )
    return flagged.drop("_group", "_heat")


def find_exact_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
    """Return the earliest row and ``copies`` per duplicate key whose staged rows are identical."""
    duplicate_keys = materialize(repeated_keys(df, feed.key).select(KEY))
    row = F.struct(*feed.columns)
    key_stats = (
        sparse_lookup(df, fold(feed.key), duplicate_keys, "semi")
        .groupBy(fold(feed.key))
        .agg(
            F.min(row).alias("least"),
            F.max(row).alias("greatest"),
            F.min("delivered_at").alias("delivered_at"),
            F.count("*").alias("copies"),
        )
    )
    return key_stats.filter("least = greatest").select(
        "least.*", "delivered_at", "copies"
    )


def find_cross_key_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
    """Find keys whose non-key columns all match those of a row with a lower key.

    Each ``copy_id`` is paired with its group's lowest key, ``kept_id``; both are normalized. Rows
    are first counted by content hash, and only rows that share a hash are compared in full.
    """
    keyed_rows = df.filter(F.isnotnull(feed.key))
    values = content(feed.attributes)
    hash_counts = keyed_rows.groupBy(F.xxhash64(values).alias(KEY)).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select(KEY))
    candidates = lookup(keyed_rows, F.xxhash64(values), duplicate_hashes, "semi")
    ids = materialize(
        candidates.select(values.alias("content"), fold(feed.key).alias("copy_id"))
    )
    id_ranges = ids.groupBy(F.col("content").alias(KEY)).agg(
        F.min("copy_id").alias("kept_id"), F.max("copy_id").alias("last_id")
    )
    duplicate_groups = id_ranges.filter("kept_id < last_id").drop("last_id")
    duplicates = lookup(ids, F.col("content"), duplicate_groups, "inner").filter(
        "copy_id != kept_id"
    )
    return duplicates.select("copy_id", "kept_id").distinct()


def audit_duplicate_keys(
    feed: Feed, staged: DataFrame, trusted: DataFrame
) -> DataFrame:
    """Summarize duplicate normalized keys across the union of the staging and trusted tables.

    ``copies`` counts a key's rows, ``staged_copies`` those in staging and ``deliveries`` their
    distinct deliveries. ``versions`` is 1 if the duplicates match and higher if they conflict.
    """
    combined = union_all([staged, trusted])
    duplicate_keys = materialize(repeated_keys(combined, feed.key).select(KEY))
    duplicates = lookup(combined, fold(feed.key), duplicate_keys, "semi")
    return duplicates.groupBy(fold(feed.key).alias(feed.key)).agg(
        F.count("*").alias("copies"),
        F.count("delivered_at").alias("staged_copies"),
        F.count_distinct("delivered_at").alias("deliveries"),
        F.count_distinct(content(feed.attributes)).alias("versions"),
    )
