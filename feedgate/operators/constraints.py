"""Trusted layer constraints. Parquet does not enforce them, so they are checked before writing."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold
from feedgate.model import Constraint, Exists, Feed
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.rules import repeated_keys, with_business_date


def with_violations(
    feed: Feed,
    df: DataFrame,
    today: date,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add ``breaches``, listing the not-null, check and foreign key constraints a row violates.

    It is null for valid rows. Foreign keys already covered by one of the feed's rules are not
    looked up again, since rows that violate them never pass rule validation.
    """
    required = [field.name for field in feed.fields if field.required]
    violations = [
        F.expr(f"if({name} IS NULL, 'not_null({name})', NULL)") for name in required
    ]
    violations += [
        F.when(check.expects.broken(), f"check({check.name})") for check in feed.checks
    ]

    enriched = with_business_date(df, today)
    temp_columns = ["today"]
    for fk in feed.foreign_keys:
        if _is_tested_by_rule(feed, fk):
            continue
        column = fk.expects.column
        parent = fk.expects.parent
        match_flag = f"_has_{fk.name}"
        parent_keys = select_with_join_key(
            parents[parent.name], parent.key, f"true AS {match_flag}"
        )
        enriched = lookup(enriched, fold(column), parent_keys, sample_from=df)
        is_orphan = F.expr(f"{column} IS NOT NULL AND {match_flag} IS NULL")
        violations.append(F.when(is_orphan, f"foreign_key({fk.name})"))
        temp_columns.append(match_flag)
    summary = F.when(
        F.coalesce(*violations).isNotNull(), F.concat_ws(", ", *violations)
    )
    return enriched.withColumn("breaches", summary).drop(*temp_columns)


def count_nulls(feed: Feed, df: DataFrame) -> DataFrame:
    """Count null ``violations`` per required ``column_name``, including zero counts."""
    predicates = {
        field.name: F.isnull(field.name) for field in feed.fields if field.required
    }
    return _count_violations(df, predicates, "column_name")


def count_failed_checks(feed: Feed, df: DataFrame, today: date) -> DataFrame:
    """Count ``violations`` per ``check_name``, including zero counts."""
    predicates = {check.name: check.expects.broken() for check in feed.checks}
    return _count_violations(with_business_date(df, today), predicates, "check_name")


def count_duplicate_keys(feed: Feed, df: DataFrame) -> DataFrame:
    """Return a one-row summary of ``duplicate_keys``, ``duplicate_rows`` and ``most_copies``."""
    return repeated_keys(df, feed.key).selectExpr(
        "count(*) AS duplicate_keys",
        "coalesce(sum(copies), 0) AS duplicate_rows",
        "coalesce(max(copies), 0) AS most_copies",
    )


def count_orphans(fk: Exists, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Return a one-row referential integrity summary for a foreign key.

    ``null_rows`` and ``checked_rows`` count null and non-null foreign keys. ``violations`` counts
    orphan rows and ``missing_keys`` their distinct keys. Both sides are aggregated to one row per
    key, so neither key skew nor duplicate parent keys cause problems.
    """
    key_dfs = [
        select_with_join_key(child_df, fk.value, "1 AS children", "false AS found"),
        select_with_join_key(
            parent_df, fk.parent.key, "0 AS children", "true AS found"
        ),
    ]
    key_counts = (
        union_all(key_dfs)
        .groupBy(KEY)
        .agg(F.expr("sum(children) AS children"), F.expr("bool_or(found) AS found"))
    )
    is_orphan = f"{KEY} IS NOT NULL AND NOT found"
    return key_counts.selectExpr(
        f"coalesce(sum(children) FILTER (WHERE {KEY} IS NULL), 0) AS null_rows",
        f"coalesce(sum(children) FILTER (WHERE {KEY} IS NOT NULL), 0) AS checked_rows",
        f"coalesce(sum(children) FILTER (WHERE {is_orphan}), 0) AS violations",
        f"count_if({is_orphan}) AS missing_keys",
    )


def _is_tested_by_rule(feed: Feed, fk: Constraint) -> bool:
    """Return whether a rule looks up exactly the value that the trusted layer will store."""
    column = fk.expects.column
    parent = fk.expects.parent.name
    expected = (column, parent, feed.field(column).stored_width)
    checks = [rule.expects for rule in feed.rules if isinstance(rule.expects, Exists)]
    return any(
        (check.column, check.parent.name, check.width) == expected for check in checks
    )


def _count_violations(
    df: DataFrame, predicates: Mapping[str, Column], label_column: str
) -> DataFrame:
    counts = df.agg(
        *(F.count_if(predicate).alias(name) for name, predicate in predicates.items())
    )
    return counts.unpivot([], list(predicates), label_column, "violations")
