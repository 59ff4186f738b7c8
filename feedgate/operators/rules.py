"""Data quality rule evaluation.

A feed's row-level rules share one scan. Its duplicate key and foreign key checks share another,
and join only the key and the checked values, so validation never shuffles the wide rows.
With a precomputed key profile, a single scan covers both kinds of rule.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold, literal
from feedgate.model import AgreesWithParent, Exists, Feed, OneOf, Rule, Run
from feedgate.operators import census
from feedgate.operators.census import KeyProfile
from feedgate.operators.frames import any_of, union_all
from feedgate.operators.joins import (
    KEY,
    MAY_MATCH,
    KeyBloomFilter,
    fits_broadcast,
    select_with_join_key,
    lookup,
)
from feedgate.tables import OPEN


def with_business_date(df: DataFrame, today: date | None) -> DataFrame:
    """Add the business date column ``today`` for rule conditions. Defaults to the current date."""
    return df.withColumn("today", F.expr(literal(today) if today else "current_date()"))


def count_broken_rules(feed: Feed, df: DataFrame, today: date | None) -> DataFrame:
    """Add ``broken_rules``, the number of row-level rules each row violates. Supports streaming."""
    violation_count = sum(
        (rule.expects.broken().cast("int") for rule in feed.row_rules), F.lit(0)
    )
    return (
        with_business_date(df, today)
        .withColumn("broken_rules", violation_count)
        .drop("today")
    )


def find_violations(
    feed: Feed,
    staged_df: DataFrame,
    today: date,
    parent_dfs: Mapping[str, DataFrame] | None = None,
    keep: Sequence[str] = (),
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Return one row per staged row and violated rule.

    The columns are ``rule_id``, ``severity``, ``owner``, ``reason``, the row's key as ``pk_1``,
    and those in ``keep``. ``parent_dfs`` maps each parent feed name to its known rows.
    Pass ``key_profile``, if available, to avoid recomputing key counts.
    """
    df, parent_dfs = with_business_date(staged_df, today), parent_dfs or {}
    passthrough_cols = list(dict.fromkeys([feed.key, *keep]))
    for rule in feed.rules:
        needs_parent = isinstance(rule.expects, Exists | AgreesWithParent)
        if needs_parent and (parent := rule.expects.parent.name) not in parent_dfs:
            raise ValueError(f"rule {rule.id} needs the known rows of feed {parent}")

    key_rules = census.get_key_check_rules(feed)
    violation_dfs = [
        _find_violating_rows(rule, df, parent_dfs).selectExpr(
            f"{literal(rule.id)} AS rule_id", *passthrough_cols
        )
        for rule in feed.relational_rules
        if rule not in key_rules
    ]
    if key_rules and key_profile:
        violation_dfs.append(
            _find_violations_from_key_counts(feed, df, passthrough_cols, key_profile)
        )
    else:
        if key_rules:
            violation_dfs.append(
                _find_key_violations(feed, staged_df, parent_dfs, passthrough_cols)
            )
        if feed.row_rules or not violation_dfs:
            violation_dfs.append(
                _find_row_violations(feed.row_rules, df, passthrough_cols)
            )
    return union_all(violation_dfs).selectExpr(
        "rule_id",
        *(
            f"{_rule_attribute_sql(feed, attr)} AS {attr}"
            for attr in ("severity", "owner", "reason")
        ),
        f"coalesce({feed.key}, {_rule_attribute_sql(feed, 'null_key_as')}) AS pk_1",
        *keep,
    )


def find_violations_with_details(
    feed: Feed,
    staged_df: DataFrame,
    today: date,
    masks: Mapping[str, Callable[[Column], Column]],
    parent_dfs: Mapping[str, DataFrame] | None = None,
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Run :func:`find_violations` and add the values each rule checked as ``details_json``.

    Every value is a JSON string or null. Columns named in ``masks`` are masked first.
    """

    def format_value(name: str) -> Column:
        text = F.col(name).cast("string")
        return (masks[name](text) if name in masks else text).alias(name)

    details = F.lit(None).cast("string")
    for rule in feed.rules:
        values = F.struct(*map(format_value, rule.expects.columns))
        values_json = F.to_json(values, {"ignoreNullFields": "false"})
        details = F.when(F.col("rule_id") == rule.id, values_json).otherwise(details)
    checked_cols = list(
        dict.fromkeys(name for rule in feed.rules for name in rule.expects.columns)
    )
    violations_df = find_violations(
        feed, staged_df, today, parent_dfs, checked_cols, key_profile
    )
    return violations_df.withColumn("details_json", details).drop(*checked_cols)


def build_exception_records(
    feed: Feed, violations_df: DataFrame, run: Run
) -> DataFrame:
    """Convert violations to exception log records with an open status."""
    has_details = "details_json" in violations_df.columns
    return violations_df.selectExpr(
        f"{literal(run.at)} AS snapshot_at",
        f"{literal(feed.log_name)} AS source_table",
        "rule_id",
        "severity",
        "reason",
        "pk_1",
        "owner",
        f"{literal(OPEN)} AS status",
        "details_json" if has_details else "CAST(NULL AS string) AS details_json",
    )


def repeated_keys(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate normalized, non-null values of ``column``, with counts in ``copies``."""
    counts_df = (
        select_with_join_key(df, column).groupBy(KEY).agg(F.expr("count(*) AS copies"))
    )
    return counts_df.filter(f"copies > 1 AND {KEY} IS NOT NULL")


def _find_row_violations(
    rules: Sequence[Rule], df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    failure_conditions = {rule.id: rule.expects.broken() for rule in rules}
    rule_ids = F.array(
        *(
            F.when(condition, rule_id)
            for rule_id, condition in failure_conditions.items()
        )
    )
    invalid_df = df.filter(any_of(failure_conditions.values()))
    violations_df = invalid_df.select(
        F.explode(rule_ids.cast("array<string>")).alias("rule_id"), *passthrough_cols
    )
    return violations_df.filter("rule_id IS NOT NULL")


def _find_key_violations(
    feed: Feed,
    staged_df: DataFrame,
    parent_dfs: Mapping[str, DataFrame],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    invalid_df = lookup(
        staged_df.select(
            *passthrough_cols,
            F.explode(F.array(*census.build_tagged_values(feed))).alias("_value"),
        ),
        F.col("_value"),
        census.find_failing_values(feed, staged_df, parent_dfs).select(KEY),
        "semi",
        at_most=lambda: len(census.get_key_check_rules(feed)) * staged_df.count(),
    )
    rule_ids = census.get_rule_ids_for_value(feed, "_value")
    return invalid_df.select(F.explode(rule_ids).alias("rule_id"), *passthrough_cols)


def _find_violations_from_key_counts(
    feed: Feed, df: DataFrame, passthrough_cols: Sequence[str], key_profile: KeyProfile
) -> DataFrame:
    """Evaluate row and key rules in one scan by exploding checked values and failed row rules."""
    tagged_values = census.build_tagged_values(feed)
    failed_rule_ids = [
        F.when(rule.expects.broken(), rule.id) for rule in feed.row_rules
    ]
    explode_expr = F.posexplode(F.array(*tagged_values, *failed_rule_ids)).alias(
        "_place", "_value"
    )
    exploded_df = df.select(*passthrough_cols, explode_expr).filter(
        "_value IS NOT NULL"
    )
    is_row_rule = F.col("_place") >= len(tagged_values)
    join_key = F.when(~is_row_rule, F.col("_value"))

    failing_keys_df = key_profile.failing.selectExpr(KEY, "true AS _fails")
    if not fits_broadcast(failing_keys_df):
        probed_df = KeyBloomFilter.of(failing_keys_df, F.col(KEY)).probe(
            exploded_df, join_key
        )
        exploded_df = probed_df.filter(is_row_rule | F.col(MAY_MATCH))
    joined_df = lookup(
        exploded_df,
        join_key,
        failing_keys_df,
        weights=key_profile.weights(key_profile.failing),
    )
    rule_ids = F.when(is_row_rule, F.array("_value")).otherwise(
        census.get_rule_ids_for_value(feed, "_value")
    )
    return joined_df.filter(is_row_rule | F.col("_fails")).select(
        F.explode(rule_ids).alias("rule_id"), *passthrough_cols
    )


def _find_violating_rows(
    rule: Rule, df: DataFrame, parent_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    expectation = rule.expects
    if isinstance(expectation, OneOf):
        allowed_df = select_with_join_key(
            expectation.values.toDF("value"), "value"
        ).distinct()
        return lookup(
            df.dropna(subset=expectation.column),
            fold(expectation.column),
            allowed_df,
            "anti",
        )

    parent = expectation.parent
    parent_df = select_with_join_key(
        parent_dfs[parent.name],
        parent.key,
        f"struct({', '.join(parent.columns)}) parent",
    )
    return lookup(df, fold(expectation.column), parent_df, "inner").filter(
        expectation.condition.broken()
    )


def _rule_attribute_sql(feed: Feed, attribute: str) -> str:
    """Build a SQL expression that maps ``rule_id`` to the given rule attribute."""
    values = {rule.id: getattr(rule, attribute) for rule in feed.rules}
    branches = [
        f"WHEN {literal(k)} THEN {literal(v)}"
        for k, v in values.items()
        if v is not None
    ]
    return (
        f"CASE rule_id {' '.join(branches)} END" if branches else "CAST(NULL AS string)"
    )
