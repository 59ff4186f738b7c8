"""Suggest repairs for malformed ids. Results are for review only and never applied by a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.conditions import matches
from feedgate.functions.text import fold
from feedgate.model import Feed
from feedgate.operators.cleansing import is_short_number_sql, zero_pad_sql
from feedgate.operators.joins import KEY, select_with_join_key, lookup

_ALL_DIGITS_MASK = (1 << 10) - 1


def repair_long_foreign_keys(
    df: DataFrame, parent: Feed, parent_df: DataFrame, width: int
) -> DataFrame:
    """Return orphan rows, with ``repaired_id`` set where the truncated id matches a parent.

    Ids have a fixed ``width``, so an id with extra characters has exactly one candidate, whereas
    matching by edit distance would give several.
    """
    parent_keys_df = select_with_join_key(parent_df, parent.key).distinct()
    orphans_df = lookup(df, fold(parent.key), parent_keys_df, "anti")
    candidates_df = parent_keys_df.withColumn("repaired_id", F.col(KEY))
    return lookup(
        orphans_df, fold(f"left({parent.key}, {width})"), candidates_df, sample_from=df
    )


def repair_truncated_ids(
    feed: Feed,
    staged_df: DataFrame,
    trusted_df: DataFrame,
    prefix: str,
    num_digits: int,
) -> DataFrame:
    """Find staged sequence ids missing the last of ``num_digits`` digits, and infer the full id.

    ``free_completions`` counts the final digits that no staged or trusted id uses. ``repaired_id``
    is set only when there is exactly one row and one unused digit, so it can never collide. Used
    digits are collected in a bitmask per truncated id, which takes one aggregation and no join.
    """
    truncated_length = len(prefix) + num_digits - 1
    ids_df = select_with_join_key(staged_df, feed.key, "true AS is_staged").union(
        select_with_join_key(trusted_df, feed.key, "false")
    )
    sequence_ids_df = ids_df.filter(
        matches(KEY, rf"\Q{prefix}\E[0-9]{{{num_digits - 1},{num_digits}}}").holds
    )
    used_digits_df = sequence_ids_df.groupBy(
        F.expr(f"left({KEY}, {truncated_length}) AS truncated_id")
    ).agg(
        F.expr(
            f"count_if(is_staged AND length({KEY}) = {truncated_length}) AS staged_rows"
        ),
        F.expr(
            f"bit_or(if(length({KEY}) > {truncated_length}, shiftleft(1, int(right({KEY}, 1))), 0)) used"
        ),
    )
    unused_digits_df = used_digits_df.filter("staged_rows > 0").withColumn(
        "free", F.expr(f"{_ALL_DIGITS_MASK} - used")
    )
    repaired_id_sql = "truncated_id || string(bit_count(free - 1))"
    return unused_digits_df.selectExpr(
        "truncated_id",
        "staged_rows",
        "bit_count(free) AS free_completions",
        f"if(staged_rows = 1 AND bit_count(free) = 1, {repaired_id_sql}, NULL) AS repaired_id",
    )


def repair_short_foreign_keys(
    df: DataFrame, parent: Feed, staged_df: DataFrame, trusted_df: DataFrame, width: int
) -> DataFrame:
    """Return the rows whose foreign key lost its leading zeros, with the key zero-padded.

    ``raw_<column>`` keeps the original value. ``found_in`` reports where the padded key exists:
    ``trusted``, ``staged`` (after padding short staged keys too) or ``none``.
    """
    column = parent.key
    padded_sql = zero_pad_sql(parent.key, width)
    parent_keys_df = select_with_join_key(
        trusted_df, column, "true AS is_trusted"
    ).union(select_with_join_key(staged_df, padded_sql, "false"))
    key_status_df = parent_keys_df.groupBy(KEY).agg(
        F.bool_or("is_trusted").alias("is_trusted")
    )
    short_keys_df = df.filter(is_short_number_sql(column, width))
    padded_df = short_keys_df.withColumns(
        {f"raw_{column}": F.col(column), column: F.expr(padded_sql)}
    )
    found_in_sql = "CASE is_trusted WHEN true THEN 'trusted' WHEN false THEN 'staged' ELSE 'none' END"
    joined_df = lookup(padded_df, F.col(column), key_status_df)
    return joined_df.withColumn("found_in", F.expr(found_in_sql)).drop("is_trusted")
