"""Quality gate between staging and the trusted layer. Each row gets the first matching outcome.

quarantined
    Its key has a rule violation in this run, regardless of which row with that key caused it.
present
    Its key is already in the trusted table. Loads are insert-only, so the row is ignored even if
    it differs.
rejected
    It would violate a constraint of the trusted table, including the primary key.
promoted
    It is valid and new.

Per-key status is computed in one aggregation over narrow rows, so the wide rows are joined only
once. Trusted keys that cannot match a staged key are filtered out beforehand, and during a load
the rows that cannot match a blocked key are written without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold, literal
from feedgate.model import Feed
from feedgate.operators.census import KeyProfile
from feedgate.operators.constraints import with_violations
from feedgate.operators.frames import union_all
from feedgate.operators.joins import (
    KEY,
    fits_broadcast,
    select_with_join_key,
    lookup,
    prefilter_by_keys,
    sparse_lookup,
)
from feedgate.operators.rules import count_broken_rules, find_violations
from feedgate.runtime import materialize

LOAD_OUTCOMES = ("quarantined", "present", "rejected", "promoted")
QUARANTINED, PRESENT, REJECTED, PROMOTED = LOAD_OUTCOMES


def get_load_outcomes_by_key(
    feed: Feed,
    staged_df: DataFrame,
    trusted_df: DataFrame,
    today: date,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per normalized staged or trusted key, plus one row for all null keys.

    Each row has the key's staged row count (``copies``), ``exception_rows``, ``trusted_rows`` and
    load outcome (``fate``), which is enough to score a load without shuffling any wide rows.
    """
    # Row rule violations and duplicate keys are counted inline. Only other rules need extra scans.
    inline_rules = [rule for rule in feed.row_rules if not rule.null_key_as]
    other_rules_feed = feed.with_rules(
        r for r in feed.rules if r not in (*inline_rules, *feed.key_rules)
    )
    checked_df = count_broken_rules(feed.with_rules(inline_rules), staged_df, today)
    checked_df = with_violations(feed, checked_df, today, parents)
    key_dfs = [
        select_with_join_key(
            checked_df,
            feed.key,
            "1 AS copy",
            "broken_rules",
            "breaches IS NOT NULL AS breached",
        ),
        _get_violation_keys(
            other_rules_feed,
            find_violations(other_rules_feed, staged_df, today, parents),
        ),
        select_with_join_key(trusted_df, feed.key, "true AS is_trusted"),
    ]
    duplicate_violations_sql = f"if({KEY} IS NOT NULL AND count(copy) > 1, count(copy) * {len(feed.key_rules)}, 0)"
    inline_violations_sql = (
        f"coalesce(sum(broken_rules), 0) + {duplicate_violations_sql}"
    )
    key_status_df = (
        union_all(key_dfs)
        .groupBy(KEY)
        .agg(
            F.expr("count(copy) AS copies"),
            F.expr(f"count(rule_no) + {inline_violations_sql} AS exception_rows"),
            F.expr(
                f"max(rule_no) >= 0 OR ({KEY} IS NOT NULL AND {inline_violations_sql} > 0) AS logged"
            ),
            F.expr("count(is_trusted) AS trusted_rows"),
            F.expr("bool_or(breached) AS breached"),
        )
    )
    return key_status_df.withColumn(
        "fate",
        _load_outcome_expr("logged", "trusted_rows > 0", "copies > 1 OR breached"),
    )


def with_load_outcomes(
    feed: Feed,
    staged_df: DataFrame,
    violations_df: DataFrame,
    trusted_df: DataFrame,
    today: date,
    parents: Mapping[str, DataFrame] | None = None,
    skip_present: bool = False,
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Add the load outcome (``fate``) and any quarantine or rejection ``cause`` to staged rows.

    ``violations_df`` holds ``rule_id`` and ``pk_1`` for this feed and run only. Promoted rows are
    truncated to the trusted layer's column widths; all other rows keep their staged values.
    ``skip_present`` is cheaper than filtering on ``fate``, which would evaluate constraints twice.
    Given a ``key_profile`` of the staged rows, they are scanned at most twice, and the blocked
    keys may be materialized to scratch storage.
    """
    trusted_keys_df = select_with_join_key(
        trusted_df, feed.key, "int(NULL) AS copy", "true AS is_trusted"
    )
    if key_profile:
        key_dfs = [key_profile.narrow(trusted_keys_df)]
        key_counts_df = key_profile.repeated_keys.withColumnRenamed("copies", "copy")
    else:
        key_dfs = [prefilter_by_keys(trusted_keys_df, staged_df, fold(feed.key))]
        key_counts_df = select_with_join_key(staged_df, feed.key, "1 AS copy")
    if not feed.key_rules:
        # No rule reports duplicate keys, so count them here to enforce the primary key.
        key_dfs.append(key_counts_df)
    bitmask_words_sql = ", ".join(
        f"bit_or(if(shiftright(rule_no, 6) = {word_index}, shiftleft(1L, rule_no % 64), 0L))"
        for word_index in range(len(feed.rules) // 64 + 1)
    )
    all_keys_df = union_all([*key_dfs, _get_violation_keys(feed, violations_df)])
    key_status_df = all_keys_df.groupBy(KEY).agg(
        F.expr(f"array({bitmask_words_sql}) AS rule_bits"),
        F.expr("max(rule_no) >= 0 AS is_logged"),
        F.expr("bool_or(is_trusted) AS is_trusted"),
        F.expr("sum(copy) > 1 AS is_repeated"),
    )
    blocked_keys_df = key_status_df.filter("is_logged OR is_trusted OR is_repeated")
    weights = key_profile.weights(key_profile.repeated_keys) if key_profile else None
    # Every blocked key is in all_keys_df, and therefore staged or trusted, so either count is an
    # upper bound. A key profile makes all_keys_df cheap to count.
    upper_bound_df = (
        all_keys_df if key_profile else staged_df.select().union(trusted_df.select())
    )
    at_most = cache(upper_bound_df.count)
    if key_profile and not fits_broadcast(blocked_keys_df, at_most):
        blocked_keys_df = materialize(blocked_keys_df)
        is_sparse = (
            fits_broadcast(blocked_keys_df)
            or 2 * blocked_keys_df.count() < key_profile.count_rows()
        )
        lookup_fn = sparse_lookup if is_sparse else lookup
        result_df = lookup_fn(
            staged_df, fold(feed.key), blocked_keys_df, weights=weights
        )
    else:
        result_df = lookup(
            staged_df, fold(feed.key), blocked_keys_df, weights=weights, at_most=at_most
        )
    if skip_present:
        result_df = result_df.filter("is_logged OR is_trusted IS NULL")
    outcome = _load_outcome_expr(
        "is_logged", "is_trusted", "is_repeated OR breaches IS NOT NULL"
    )
    result_df = with_violations(feed, result_df, today, parents).withColumn(
        "fate", outcome
    )

    widths = {
        field.name: field.stored_width
        for field in feed.attributes
        if field.stored_width
    }
    select_exprs = [
        (
            f"if(fate = '{PROMOTED}', left({name}, {widths[name]}), {name}) AS {name}"
            if name in widths
            else name
        )
        for name in staged_df.columns
    ]
    rule_ids_sql = "".join(
        f", if(getbit(rule_bits[{rule_index // 64}], {rule_index % 64}) = 1, {literal(rule.id)}, NULL)"
        for rule_index, rule in enumerate(feed.rules)
    )
    constraints_sql = "if(is_repeated, 'primary_key', NULL), breaches"
    cause_sql = f"""
        CASE fate WHEN '{QUARANTINED}' THEN concat_ws(', '{rule_ids_sql})
                  WHEN '{REJECTED}' THEN concat_ws(', ', {constraints_sql}) END"""
    return result_df.selectExpr(*select_exprs, "fate", f"{cause_sql} AS cause")


def is_self_contained(feed: Feed) -> bool:
    """Return whether a key's load outcome depends only on the staged rows with that key."""
    return feed.relational_rules == feed.key_rules and not feed.foreign_keys


def trusted_keys_after_load(
    feed: Feed,
    staged_df: DataFrame,
    trusted_df: DataFrame,
    today: date,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the normalized keys that are already trusted or staged exactly once, in a valid row.

    Requires a self-contained feed and uses a single aggregation. The ``per`` columns split the
    staged rows into separate loads; they are included in the result and are null for trusted rows.
    """
    if not is_self_contained(feed):
        raise ValueError(f"the fate of a row of feed {feed.name} depends on other keys")
    checked_df = with_violations(
        feed, count_broken_rules(feed, staged_df, today), today
    )
    key_dfs = [
        select_with_join_key(
            checked_df,
            feed.key,
            *per,
            "broken_rules > 0 OR breaches IS NOT NULL AS flawed",
        ),
        select_with_join_key(trusted_df, feed.key, "true AS is_trusted"),
    ]
    is_known_sql = "bool_or(is_trusted) OR (count(flawed) = 1 AND NOT bool_or(flawed))"
    key_status_df = (
        union_all(key_dfs).groupBy(KEY, *per).agg(F.expr(f"{is_known_sql} AS is_known"))
    )
    return key_status_df.filter("is_known").drop("is_known")


def _load_outcome_expr(
    violates_rule_sql: str, is_trusted_sql: str, violates_constraint_sql: str
) -> Column:
    return F.expr(f"""CASE WHEN {violates_rule_sql} THEN '{QUARANTINED}'
                 WHEN {is_trusted_sql} THEN '{PRESENT}'
                 WHEN {violates_constraint_sql} THEN '{REJECTED}'
                 ELSE '{PROMOTED}' END""")


def _get_violation_keys(feed: Feed, violations_df: DataFrame) -> DataFrame:
    """Return each violation's key, with the index of its rule in the feed as ``rule_no``.

    The index is -1 for a null key or its logged placeholder, neither of which quarantines rows. A
    rule removed between validation and a restart still quarantines its keys, using an index one
    past the last rule.
    """
    null_key_conditions = ["pk_1 IS NULL"] + [
        f"(rule_id = {literal(rule.id)} AND pk_1 = {literal(rule.null_key_as)})"
        for rule in feed.rules
        if rule.null_key_as
    ]
    cases = [f"WHEN {' OR '.join(null_key_conditions)} THEN -1"]
    cases += [
        f"WHEN rule_id = {literal(rule.id)} THEN {i}"
        for i, rule in enumerate(feed.rules)
    ]
    return select_with_join_key(
        violations_df,
        "pk_1",
        f"CASE {' '.join(cases)} ELSE {len(feed.rules)} END rule_no",
    )
