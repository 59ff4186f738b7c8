"""Ingestion queries for the archived CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import ACCOUNTS, FEEDS, TRADES
from feedgate.model import Feed, Field, Run, Table
from feedgate.operators.frames import count_rows, sum_by_group, union_all
from feedgate.operators.parsing import (
    ACCEPTED,
    REASONS,
    REJECTED,
    select_archived_lines,
    parse_lines,
)
from feedgate.plans.intake import file_counts, load_files, reload_staging
from feedgate.plans.lineage import load_with_lineage
from feedgate.queries import EVENING_RUN
from feedgate.runtime import create_scratch_folder
from feedgate.sources.folder import TableFolder
from feedgate.sources.landing import Landing
from feedgate.tables import FEED_LINES, core_tables

# Label for each feed in the row count check that follows a staging reload.
RELOAD_LABELS = {
    "accounts": "Accounts",
    "securities": "Securities",
    "trades": "Transactions",
    "actions": "Corp_Actions",
}

REJECTED_ARCHIVE_LINES = Table(
    "quarantine",
    "rejected_archive_lines",
    (*FEED_LINES.fields, Field("reason"), Field("column_name")),
)


def files_to_trusted(
    spark: SparkSession, data_dir: str, run: Run = EVENING_RUN
) -> DataFrame:
    """Parse, cleanse and load the files, and return one summary row per table."""
    tables = TableFolder(spark, data_dir)
    report_df = load_files(
        tables.working_copy(*core_tables(FEEDS)), _restore_landing_files(tables), run
    )
    line_count_columns = ["data_lines", "parse_rejects", "cleansed_away"]
    score_columns = [
        "population_count",
        "violations_count",
        "violations_pct",
        "pass_fail",
    ]
    return report_df.select(
        "table_name", *line_count_columns, *score_columns, "promoted", "trusted_rows"
    )


def record_lineage(
    spark: SparkSession, data_dir: str, run: Run = EVENING_RUN
) -> DataFrame:
    """Load the archived lines and return each line's final pipeline stage and outcome."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy(*(feed.trusted for feed in FEEDS))
    return load_with_lineage(warehouse, tables.read(FEED_LINES), run).drop("run_at")


def csv_to_staging(
    spark: SparkSession, data_dir: str, run: Run = EVENING_RUN
) -> DataFrame:
    """Overwrite staging from the files and return file, reject and before/after row counts."""
    tables = TableFolder(spark, data_dir)
    warehouse = tables.working_copy(*(feed.staging for feed in FEEDS))

    def count_staged_rows(count_column: str) -> DataFrame:
        staged_dfs = {
            RELOAD_LABELS[feed.name]: warehouse.read(feed.staging) for feed in FEEDS
        }
        return count_rows(staged_dfs, "label", count_column)

    before_counts_df = count_staged_rows("rows_before")
    reload_staging(warehouse, _restore_landing_files(tables), run.at)
    file_counts_df = (
        file_counts(warehouse)
        .replace(RELOAD_LABELS, subset="feed")
        .selectExpr(
            "feed AS label", "1 AS files", f"{' + '.join(REASONS)} AS rejected_lines"
        )
    )
    return sum_by_group(
        union_all([before_counts_df, file_counts_df, count_staged_rows("staged_rows")]),
        by=["label"],
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail parsing and return each with its reject reason and column."""
    tables = TableFolder(spark, data_dir)
    columns = REJECTED_ARCHIVE_LINES.columns
    rejected_dfs = (
        _parse_archived_lines(tables, feed, REJECTED).select(columns) for feed in FEEDS
    )
    warehouse = tables.working_copy()
    warehouse.append(REJECTED_ARCHIVE_LINES, union_all(rejected_dfs))
    return warehouse.read(REJECTED_ARCHIVE_LINES).select(
        "line_id", "feed", "reason", "column_name"
    )


def csv_typed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully parsed trade lines as typed rows."""
    typed_df = _parse_archived_lines(TableFolder(spark, data_dir), TRADES, ACCEPTED)
    return typed_df.select("line_id", *TRADES.columns)


def csv_typed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successfully parsed account lines as typed rows, preserving leading zeros and region "NA"."""
    typed_df = _parse_archived_lines(TableFolder(spark, data_dir), ACCOUNTS, ACCEPTED)
    return typed_df.select("line_id", *ACCOUNTS.columns)


def _parse_archived_lines(tables: TableFolder, feed: Feed, verdict: str) -> DataFrame:
    lines_df = select_archived_lines(feed, tables.read(FEED_LINES))
    return parse_lines(feed, lines_df).filter(f"verdict = '{verdict}'")


def _restore_landing_files(tables: TableFolder) -> Landing:
    landing = Landing(
        tables.spark, f"{create_scratch_folder(tables.spark, 'files')}/landing"
    )
    landing.restore(tables.read(FEED_LINES), FEEDS)
    return landing
