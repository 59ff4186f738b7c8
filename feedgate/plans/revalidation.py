"""Revalidate historical trusted data against rules that have changed since it was loaded."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import normalize_sql, literal
from feedgate.model import Exists, Feed, Table
from feedgate.operators.frames import union_with_label, union_all
from feedgate.operators.joins import KEY, lookup
from feedgate.plans.preview import Preview
from feedgate.runtime import run_in_parallel, materialize
from feedgate.sources.folder import TableSource


class _TrustedAsStaging:
    """Table source that exposes the feeds' trusted rows as staging, with empty trusted tables."""

    def __init__(self, tables: TableSource, feeds: Sequence[Feed]):
        self.spark = tables.spark
        self._tables = tables
        self._trusted = {feed.staging.name: feed.trusted for feed in feeds}

    def read(self, table: Table) -> DataFrame:
        if table.name in self._trusted:
            return self._tables.read(self._trusted[table.name])
        is_restaged = table.name in {trusted.name for trusted in self._trusted.values()}
        return self._tables.read(table).filter(F.lit(not is_restaged))


def revalidate(tables: TableSource, feeds: Sequence[Feed], today: date) -> DataFrame:
    """Return one row per trusted row and violated rule in ``feeds``. No table is modified.

    If a parent row would no longer be promoted, the failure cascades to its child rows. For those,
    ``parent_rules`` lists the rules the parent violates; it is empty if the parent does not exist.
    """
    preview = Preview(_TrustedAsStaging(tables, feeds), today, feeds)

    def get_foreign_key_checks(feed: Feed) -> dict[str, Exists]:
        return {
            rule.id: rule.expects
            for rule in feed.rules
            if isinstance(rule.expects, Exists)
        }

    def validate_feed(feed: Feed) -> tuple[str, DataFrame]:
        foreign_key_cols = list(
            {check.column: None for check in get_foreign_key_checks(feed).values()}
        )
        return feed.name, materialize(preview.violations(feed, keep=foreign_key_cols))

    violations_by_feed = dict(run_in_parallel(tables.spark, validate_feed, feeds))
    record_key = F.expr(f"struct(feed, {normalize_sql('pk_1')} AS id)").alias(KEY)
    parent_rules = F.sort_array(F.collect_set("rule_id")).alias("parent_rules")
    parent_names = [parent.name for feed in feeds for parent in feed.parents]
    violations_by_parent = (
        union_with_label("feed", violations_by_feed)
        .filter(F.col("feed").isin(parent_names))
        .groupBy(record_key)
    )

    def with_parent_key(feed: Feed) -> DataFrame:
        cases = "".join(
            f"WHEN {literal(rule_id)} "
            f"THEN struct({literal(check.parent.name)} AS feed, {normalize_sql(check.value)} AS id) "
            for rule_id, check in get_foreign_key_checks(feed).items()
        )
        parent_key_sql = f"CASE rule_id {cases} END" if cases else "NULL"
        return violations_by_feed[feed.name].selectExpr(
            f"{literal(feed.name)} AS feed",
            *("pk_1", "rule_id", "severity", "owner"),
            f"CAST({parent_key_sql} AS struct<feed: string, id: string>) AS parent",
        )

    joined_df = lookup(
        union_all(map(with_parent_key, feeds)),
        F.col("parent"),
        violations_by_parent.agg(parent_rules),
    )
    return joined_df.withColumn(
        "parent_rules", F.coalesce("parent_rules", F.array())
    ).drop("parent")
