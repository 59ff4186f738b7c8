"""Change detection between staged and trusted rows with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import normalize_field_sql, fold, normalize_sql
from feedgate.model import Feed
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, select_with_join_key, lookup


def changed_rows(feed: Feed, staged: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return staged rows that differ from their trusted row, ignoring case and trailing spaces.

    ``changed_columns`` lists the differing columns; the ``trusted`` struct has the trusted values.
    """
    predicates = {
        field.name: f"NOT {normalize_field_sql(field)} <=> {normalize_field_sql(field, 'trusted.')}"
        for field in feed.attributes
    }
    names = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in predicates.items()
    )
    changed = _join_trusted(feed, staged, trusted).filter(
        " OR ".join(predicates.values())
    )
    return changed.withColumn(
        "changed_columns", F.expr(f"split(concat_ws(',', {names}), ',')")
    )


def diff_attributes(feed: Feed, staged: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return unmatched normalized keys and distinct value differences, compared exactly.

    ``change`` is ``only_staged``, ``only_trusted`` or ``differs``. ``differs`` rows also include
    ``column_name``, ``staged_value`` and ``trusted_value`` as strings.
    """
    keys = select_with_join_key(staged, feed.key, "true AS is_staged").union(
        select_with_join_key(trusted, feed.key, "false")
    )
    key_sources = (
        keys.filter(F.isnotnull(KEY))
        .groupBy(KEY)
        .agg(
            F.bool_or("is_staged").alias("any_staged"),
            F.bool_and("is_staged").alias("all_staged"),
        )
    )
    unmatched = key_sources.filter("any_staged = all_staged").selectExpr(
        f"{KEY} AS {feed.key}",
        "if(all_staged, 'only_staged', 'only_trusted') AS change",
    )
    pairs = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS staged_value, "
        f"string(trusted.{name}) AS trusted_value)"
        for name in (field.name for field in feed.attributes)
    )
    values = _join_trusted(feed, staged, trusted).selectExpr(
        f"{normalize_sql(feed.key)} AS {feed.key}",
        "'differs' AS change",
        f"inline(array({pairs}))",
    )
    return union_all(
        [values.filter("NOT staged_value <=> trusted_value").distinct(), unmatched]
    )


def _join_trusted(feed: Feed, staged: DataFrame, trusted: DataFrame) -> DataFrame:
    struct_sql = (
        f"struct({', '.join(field.name for field in feed.attributes)}) AS trusted"
    )
    return lookup(
        staged,
        fold(feed.key),
        select_with_join_key(trusted, feed.key, struct_sql),
        "inner",
    )
