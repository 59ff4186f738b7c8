"""Maintenance jobs that create, populate and clean up warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.custody import FEEDS, TRADES
from feedgate.functions.numbers import sum_money
from feedgate.functions.text import literal
from feedgate.model import Table
from feedgate.operators.frames import count_rows, union_all
from feedgate.operators.triage import has_status
from feedgate.plans.maintenance import delete_already_trusted, empty_logs, set_up
from feedgate.plans.staging import stage_deliveries, staged_deliveries
from feedgate.plans.stewardship import auto_resolve, triage_log
from feedgate.reports.audit import delivery_counts
from feedgate.runtime import run_in_parallel
from feedgate.sources.folder import TableFolder
from feedgate.sources.warehouse import Warehouse
from feedgate.tables import EXCEPTIONS, OPEN, RUN_LOG, core_tables


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load the export and rerun setup to show that setup is idempotent."""
    export = TableFolder(spark, data_dir)
    tables = core_tables(FEEDS)
    warehouse = export.working_copy()
    set_up(warehouse)
    initial_summary = _summarize_tables(
        warehouse, tables, "table_name", "rows_when_created"
    )
    run_in_parallel(
        spark, lambda table: warehouse.append(table, export.read(table)), tables
    )
    reopened = Warehouse(spark, warehouse.root)
    set_up(reopened)
    final_summary = _summarize_tables(
        reopened, tables, "table_name", "rows_after_second_setup"
    )
    return initial_summary.join(final_summary, ["table_name", "column_names"])


def staging_append_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries, restage the latest and return counts per delivery.

    Staging is idempotent, so restaging does not duplicate rows.
    """
    export = TableFolder(spark, data_dir)
    warehouse = export.working_copy()
    feed_dfs = {feed: export.read(feed.staging) for feed in FEEDS}
    stage_deliveries(warehouse, feed_dfs)
    is_latest = f"delivered_at = {literal(max(staged_deliveries(warehouse, FEEDS), default=None))}"
    stage_deliveries(
        warehouse, {feed: feed_dfs[feed].filter(is_latest) for feed in FEEDS}
    )
    return delivery_counts({feed: warehouse.read(feed.staging) for feed in FEEDS})


def delete_staged_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete staged trades already in the trusted table and return control totals per delivery."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        TRADES.staging, TRADES.trusted
    )
    before = warehouse.read(TRADES.staging).selectExpr(
        "delivered_at", "false AS remains"
    )
    delete_already_trusted(warehouse, TRADES)
    after = warehouse.read(TRADES.staging).selectExpr("*", "true AS remains")
    return (
        union_all([before, after])
        .groupBy("delivered_at")
        .agg(
            F.expr("count_if(NOT remains) AS rows_before"),
            F.expr("count_if(NOT remains) - count_if(remains) AS deleted_rows"),
            F.expr("count_if(remains) AS rows_after"),
            sum_money("trade_amount").alias("amount_after"),
        )
    )


def purge_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate both logs and return their before/after row counts and preserved columns."""
    logs = [EXCEPTIONS, RUN_LOG]
    warehouse = TableFolder(spark, data_dir).working_copy(*logs)
    before = _summarize_tables(warehouse, logs, "log_name", "rows_before").drop(
        "column_names"
    )
    empty_logs(warehouse)
    after = _summarize_tables(warehouse, logs, "log_name", "rows_after")
    return before.join(after, "log_name").select(
        *before.columns, "rows_after", "column_names"
    )


def exception_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest data steward decisions and return each exception's old and new status."""
    log = triage_log(TableFolder(spark, data_dir).working_copy(EXCEPTIONS))
    issue_cols = ["source_table", "rule_id", "pk_1"]
    return log.selectExpr(
        "snapshot_at", *issue_cols, "old_status", "status AS new_status"
    )


def auto_resolve_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve open exceptions whose key is now in the trusted layer and count them per rule."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        EXCEPTIONS, *(f.trusted for f in FEEDS)
    )
    return (
        auto_resolve(warehouse)
        .groupBy("source_table", "rule_id")
        .agg(
            F.expr(f"count_if({has_status(OPEN, 'old_status')}) AS open_before"),
            F.expr("count_if(status != old_status) AS resolved_now"),
            F.expr(f"count_if({has_status(OPEN)}) AS open_after"),
        )
    )


def _summarize_tables(
    warehouse: Warehouse, tables: list[Table], label: str, total: str
) -> DataFrame:
    """Return the current ``column_names`` and row count of each table."""
    dfs = {table.name: warehouse.read(table) for table in tables}
    column_arrays = {
        name: f"array({', '.join(map(literal, dfs[name].columns))})" for name in dfs
    }
    cases = " ".join(
        f"WHEN '{name}' THEN {array_sql}" for name, array_sql in column_arrays.items()
    )
    counts = count_rows(dfs, label, total)
    return counts.selectExpr(label, f"CASE {label} {cases} END AS column_names", total)
