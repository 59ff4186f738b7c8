"""Audits, control totals and lineage across staging and the trusted layer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import (
    ACCOUNTS,
    ACTIONS,
    CLEANSING_STEPS,
    FEEDS,
    SECURITIES,
    DRIFT_COLUMNS,
    TRADES,
)
from feedgate.model import Feed
from feedgate.operators.compare import changed_rows, diff_attributes
from feedgate.operators.duplicates import audit_duplicate_keys
from feedgate.operators.frames import union_with_label, union_all
from feedgate.operators.profile import drift_by_delivery, preview_rows, profile_columns
from feedgate.plans.preview import Preview
from feedgate.queries import TODAY
from feedgate.reports.audit import audit_layer, find_missing_parents, reconcile_trades
from feedgate.reports.column_lineage import column_lineage
from feedgate.runtime import run_in_parallel
from feedgate.sources.folder import TableFolder


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two arbitrary rows from each staging table as JSON."""
    tables = TableFolder(spark, data_dir)
    return union_with_label(
        "feed", {feed.name: preview_rows(tables.read(feed.staging)) for feed in FEEDS}
    )


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: row, null and distinct counts, and text lengths."""
    tables = TableFolder(spark, data_dir)
    return union_with_label(
        "feed", {f.name: profile_columns(f, tables.read(f.staging)) for f in FEEDS}
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from the trusted data for each delivery and column."""
    tables = TableFolder(spark, data_dir)

    def compute_drift(feed: Feed) -> tuple[str, DataFrame]:
        staged = tables.read(feed.staging)
        trusted = tables.read(feed.trusted)
        return feed.name, drift_by_delivery(
            feed, DRIFT_COLUMNS[feed.name], staged, trusted
        )

    return union_with_label("feed", dict(run_in_parallel(spark, compute_drift, FEEDS)))


def post_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, orphans and duplicates in the trusted layer and in a simulated unvalidated load."""
    tables = TableFolder(spark, data_dir)

    def read_trusted(feed: Feed) -> DataFrame:
        return tables.read(feed.trusted)

    def read_unvalidated(feed: Feed) -> DataFrame:
        return union_all([read_trusted(feed), tables.read(feed.staging)])

    return union_with_label(
        "layer",
        {
            "trusted": audit_layer(read_trusted),
            "ungated": audit_layer(read_unvalidated),
        },
    )


def duplicate_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade ids with identical or conflicting duplicates across staged and trusted rows."""
    tables = TableFolder(spark, data_dir)
    return audit_duplicate_keys(
        TRADES, tables.read(TRADES.staging), tables.read(TRADES.trusted)
    )


def trade_reconciliation(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Reconcile staged trade counts, quantities and amounts by currency and load outcome."""
    return reconcile_trades(Preview(TableFolder(spark, data_dir), today).rows(TRADES))


def missing_parent_impact(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Report each missing account and security, how many rows it blocks, and why it is missing."""
    preview = Preview(TableFolder(spark, data_dir), today)
    children = {feed: preview.staged(feed) for feed in (TRADES, ACTIONS)}
    missing_parents = {
        kind: find_missing_parents(
            parent, preview.staged(parent), preview.known(parent), children
        )
        for kind, parent in {"account": ACCOUNTS, "security": SECURITIES}.items()
    }
    return union_with_label("parent_kind", missing_parents)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged updates to trusted trades, which an insert-only load skips."""
    tables = TableFolder(spark, data_dir)
    changed = changed_rows(
        TRADES, tables.read(TRADES.staging), tables.read(TRADES.trusted)
    )
    return changed.selectExpr(
        "transaction_id",
        "delivered_at",
        "changed_columns",
        "trusted.trade_amount AS trusted_amount",
        "trade_amount AS staged_amount",
    )


def attribute_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff staged and trusted accounts, reporting unmatched accounts and each differing value."""
    tables = TableFolder(spark, data_dir)
    return diff_attributes(
        ACCOUNTS, tables.read(ACCOUNTS.staging), tables.read(ACCOUNTS.trusted)
    )


def column_lineage_map(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Map each trusted column to its source CSV field, its processing steps and their effects."""
    return column_lineage(TableFolder(spark, data_dir), FEEDS, CLEANSING_STEPS, today)
