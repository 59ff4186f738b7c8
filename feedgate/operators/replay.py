"""Determine when rows with late-arriving parents can be released from quarantine.

Each delivery is a separate load. Once trusted, a parent stays trusted, so the time it first became
trusted determines the result of every retry, and all deliveries are processed in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold, normalize_sql, literal
from feedgate.model import Exists, Feed, Unique
from feedgate.operators.gate import trusted_keys_after_load
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.rules import count_broken_rules
from feedgate.runtime import materialize


def get_first_trusted_times(
    parent: Feed, staged_df: DataFrame, trusted_df: DataFrame, today: date
) -> DataFrame:
    """Return the delivery time (``since``) at which each normalized key first becomes trusted.

    Keys that are already trusted get ``datetime.min``; keys that never become trusted are omitted.
    """
    trusted_keys_df = trusted_keys_after_load(
        parent, staged_df, trusted_df, today, per=["delivered_at"]
    )
    first_trusted_at = F.expr(
        f"min(coalesce(delivered_at, {literal(datetime.min)})) AS since"
    )
    return trusted_keys_df.groupBy(KEY).agg(first_trusted_at)


def compute_release_times(
    feed: Feed, staged_df: DataFrame, parents: Mapping[str, DataFrame], today: date
) -> DataFrame:
    """Return rows with a non-null key whose only violation in their delivery is a missing parent.

    ``parents`` maps feed names to the output of :func:`get_first_trusted_times`. ``released_at``
    is the delivery after which all of a row's parents are trusted, or null if one never is.
    """
    expectations = [rule.expects for rule in feed.relational_rules]
    if not all(isinstance(e, Exists | Unique) for e in expectations):
        raise ValueError("rules that compare a row with its parent cannot be replayed")

    valid_df = count_broken_rules(feed, staged_df, today).filter("broken_rules = 0")
    candidates_df = valid_df.filter(F.isnotnull(feed.key)).withColumn(
        "released_at", F.col("delivered_at")
    )
    for foreign_key in (e for e in expectations if isinstance(e, Exists)):
        late_parents_df = _find_late_arriving_parents(
            foreign_key, staged_df, parents[foreign_key.parent.name]
        )
        never_released_sql = (
            f"{foreign_key.column} IS NULL OR (is_late AND since IS NULL)"
        )
        released_at_sql = f"if({never_released_sql}, NULL, if(since > released_at, since, released_at))"
        candidates_df = lookup(
            candidates_df,
            fold(foreign_key.value),
            late_parents_df,
            sample_from=staged_df,
        )
        candidates_df = candidates_df.withColumn(
            "released_at", F.expr(released_at_sql)
        ).drop("is_late", "since")
    quarantined_df = candidates_df.filter("NOT released_at <=> delivered_at")

    for unique_check in (e for e in expectations if isinstance(e, Unique)):
        delivery_key = F.expr(
            f"struct({normalize_sql(unique_check.column)} AS value, delivered_at)"
        )
        counts_df = (
            staged_df.filter(F.isnotnull(unique_check.column))
            .groupBy(delivery_key.alias(KEY))
            .count()
        )
        duplicate_keys_df = materialize(counts_df.filter("count > 1").select(KEY))
        quarantined_df = lookup(
            quarantined_df,
            delivery_key,
            duplicate_keys_df,
            "anti",
            sample_from=staged_df,
        )
    return quarantined_df.select(*staged_df.columns, "released_at")


def find_releasable_rows(
    feed: Feed,
    quarantined_df: DataFrame,
    trusted_df: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the rows quarantined only for missing parents, whose parents are now all trusted.

    Only the latest run that quarantined each key is considered. Keys that have since been loaded
    into the trusted table are excluded.
    """
    foreign_key_rules = [
        rule for rule in feed.rules if isinstance(rule.expects, Exists)
    ]
    other_causes = F.array_except(
        F.split("cause", ", "), F.lit([rule.id for rule in foreign_key_rules])
    )
    latest_runs_df = (
        select_with_join_key(quarantined_df, feed.key, "run_at")
        .groupBy(KEY)
        .agg(F.max("run_at").alias("last_held_at"))
    )

    candidates_df = lookup(
        quarantined_df.filter(F.size(other_causes) == 0),
        fold(feed.key),
        latest_runs_df,
        "inner",
    )
    candidates_df = candidates_df.filter("run_at = last_held_at").select(feed.columns)
    for foreign_key in (rule.expects for rule in foreign_key_rules):
        parent_keys_df = select_with_join_key(
            parents[foreign_key.parent.name], foreign_key.parent.key
        )
        candidates_df = lookup(
            candidates_df,
            fold(foreign_key.value),
            parent_keys_df,
            "semi",
            sample_from=quarantined_df,
        )
    return lookup(
        candidates_df,
        fold(feed.key),
        select_with_join_key(trusted_df, feed.key),
        "anti",
        sample_from=quarantined_df,
    )


def _find_late_arriving_parents(
    foreign_key: Exists, staged_df: DataFrame, first_trusted_df: DataFrame
) -> DataFrame:
    """Return the few parent keys that arrive after their first child, or never (null ``since``)."""
    grouped_children = select_with_join_key(
        staged_df, foreign_key.value, "delivered_at"
    ).groupBy(KEY)
    first_referenced_df = grouped_children.agg(F.min("delivered_at").alias("needed_at"))
    late_parents_df = first_referenced_df.join(first_trusted_df, KEY, "left").filter(
        "since IS NULL OR since > needed_at"
    )
    return materialize(late_parents_df.selectExpr(KEY, "since", "true AS is_late"))
