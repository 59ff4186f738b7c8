"""Streaming jobs, run by replaying the export with a restart halfway through."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import ACCOUNTS, FEEDS, TRADES
from feedgate.operators.parsing import REASONS
from feedgate.plans.intake import file_counts
from feedgate.plans.staging import staged_deliveries
from feedgate.queries import TODAY
from feedgate.reports.runs import load_report
from feedgate.sources.folder import TableFolder
from feedgate.streaming import monitors
from feedgate.streaming.loads import start_csv_intake, start_incremental_load
from feedgate.streaming.replay import replay_deliveries, replay_files
from feedgate.tables import FEED_LINES


def stream_incremental_load(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Load deliveries incrementally and return the score and row outcomes per table and load."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy(*(feed.trusted for feed in FEEDS))
    start_stream = partial(start_incremental_load, warehouse, today=today)
    replay_deliveries(
        spark, {feed: tables.read(feed.staging) for feed in FEEDS}, start_stream
    )
    report = load_report(warehouse, staged_deliveries(warehouse, FEEDS))
    by_delivery = report.withColumnRenamed("run_at", "delivered_at")
    return by_delivery.drop(
        "rule_id", "exception_rows", "outcome", "broken_constraints"
    )


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage CSV files on arrival and count staged and rejected rows per file with data rows."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy()
    replay_files(tables.read(FEED_LINES), FEEDS, partial(start_csv_intake, warehouse))
    return file_counts(warehouse).filter(f"staged_rows + {' + '.join(REASONS)} > 0")


def stream_daily_trade_quality(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return running counts of total, late and invalid trades per trade date."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy()
    start_stream = partial(monitors.start_daily_quality, warehouse, today=today)
    replay_deliveries(spark, {TRADES: tables.read(TRADES.staging)}, start_stream)
    return warehouse.read(monitors.DAILY_QUALITY)


def stream_duplicate_trade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each trade ID that is duplicated in a later delivery."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy()
    start_stream = partial(monitors.start_duplicate_alerts, warehouse)
    trade_ids = tables.read(TRADES.staging).select("transaction_id", "delivered_at")
    replay_deliveries(spark, {TRADES: trade_ids}, start_stream)
    return warehouse.read(monitors.DUPLICATE_ALERTS)


def stream_parent_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match trades to late-arriving accounts.

    Each trade on a new account is on time, matched within two weeks, or unmatched.
    """
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy(ACCOUNTS.trusted)
    start_stream = partial(monitors.start_account_matching, warehouse)
    trades = tables.read(TRADES.staging).select(monitors.PENDING_TRADES.columns)
    accounts = tables.read(ACCOUNTS.staging).select(monitors.SEEN_ACCOUNTS.columns)
    replay_deliveries(spark, {TRADES: trades, ACCOUNTS: accounts}, start_stream)
    return monitors.account_matches(warehouse)
