"""Cleansing, repair and deduplication jobs for the staged feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import (
    ACCOUNTS,
    ACTIONS,
    CLEANSING_STEPS,
    FEEDS,
    SECURITIES,
    TRADES,
)
from feedgate.model import Feed, Run
from feedgate.operators.cleansing import IS_KEPT, cleanse, build_change_log
from feedgate.operators.duplicates import first_per_key, find_cross_key_duplicates
from feedgate.operators.frames import union_with_label, sum_by_group, union_all
from feedgate.plans import repair
from feedgate.plans.cleanse import export_cleansed_feeds
from feedgate.plans.intake import reload_staging
from feedgate.plans.preview import Preview
from feedgate.queries import EVENING_RUN, TODAY
from feedgate.reports.audit import control_totals
from feedgate.sources.folder import TableFolder
from feedgate.sources.landing import Landing
from feedgate.tables import REJECTED_LINES


def cleanse_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four feeds as cleansed CSV files, and count their rows by outcome."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        *(feed.staging for feed in FEEDS)
    )
    return export_cleansed_feeds(
        warehouse, Landing(spark, f"{warehouse.root}/cleansed")
    )


def cleansed_files_to_staging(
    spark: SparkSession, data_dir: str, run: Run = EVENING_RUN
) -> DataFrame:
    """Export the cleansed files and stage them in a separate warehouse.

    Return control totals for verifying that no data was lost.
    """
    tables = TableFolder(spark, data_dir)
    source = tables.working_copy(*(feed.staging for feed in FEEDS))
    target = tables.working_copy()
    landing = Landing(spark, f"{source.root}/cleansed", multiline=True)
    exported_counts = export_cleansed_feeds(source, landing).filter(IS_KEPT)
    reload_staging(target, landing, run.at)
    counts = [
        exported_counts.selectExpr("feed", "row_count AS kept_rows"),
        target.read(REJECTED_LINES).selectExpr("feed", "1 AS rejected_rows"),
        union_with_label(
            "feed", {f.name: control_totals(f, target.read(f.staging)) for f in FEEDS}
        ),
    ]
    return sum_by_group(union_all(counts), by=["feed"])


def cleanse_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad staged account numbers and label each row as kept or with its drop reason."""
    cleansed = _read_and_cleanse(spark, data_dir, ACCOUNTS)
    return cleansed.select("raw_account_number", *ACCOUNTS.columns, "outcome")


def cleanse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each staged action as kept, missing its amount, or a duplicate."""
    return _read_and_cleanse(spark, data_dir, ACTIONS).select(
        *ACTIONS.columns, "outcome"
    )


def cleansing_gain(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compare a load's scorecards on raw and cleansed data, without writing anything."""
    tables = TableFolder(spark, data_dir)
    previews = {
        "raw": Preview(tables, today),
        "cleansed": Preview(tables, today, FEEDS, CLEANSING_STEPS),
    }
    scorecards = union_with_label(
        "variant", {name: preview.scorecard() for name, preview in previews.items()}
    )
    metric_columns = [
        "population_count",
        "violations_count",
        "violations_pct",
        "pass_fail",
    ]
    return scorecards.select("variant", "table_name", *metric_columns, "promoted")


def cleansing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of every value modified and every row dropped by cleansing."""
    return union_all(
        build_change_log(
            feed, _read_and_cleanse(spark, data_dir, feed), CLEANSING_STEPS[feed.name]
        )
        for feed in FEEDS
        if feed.name in CLEANSING_STEPS
    )


def repair_security_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions with an unknown security id, repaired where truncating it gives a known id."""
    return repair.action_security_repairs(TableFolder(spark, data_dir)).selectExpr(
        "action_id",
        "security_id",
        "repaired_id AS repaired_security_id",
        "if(repaired_id IS NULL, 'orphan', 'repaired') AS outcome",
    )


def repair_action_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return action ids missing their last digit, repaired where exactly one unused id matches."""
    return repair.action_id_repairs(TableFolder(spark, data_dir))


def repair_trade_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades whose account number lost leading zeros, and where the padded one is found."""
    repaired = repair.trade_account_repairs(TableFolder(spark, data_dir))
    return repaired.select(
        "transaction_id", "raw_account_number", "account_number", "found_in"
    )


def repair_gain(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Apply unambiguous id repairs to staging, and score trades and actions before and after."""
    tables = (table for feed in FEEDS for table in (feed.staging, feed.trusted))
    warehouse = TableFolder(spark, data_dir).working_copy(*tables)
    scorecards = {"raw": Preview(warehouse, today).scorecard([TRADES, ACTIONS])}
    repair.repair_staging(warehouse)
    scorecards["repaired"] = Preview(warehouse, today).scorecard([TRADES, ACTIONS])
    metric_columns = ["violations_count", "violations_pct", "quarantined", "promoted"]
    return union_with_label("variant", scorecards).select(
        "variant", "table_name", *metric_columns
    )


def first_security_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged securities by id, keeping the first by name with the id's row count."""
    staged = TableFolder(spark, data_dir).read(SECURITIES.staging)
    return first_per_key(
        staged, SECURITIES.key, ["security_name", "asset_type", "isin", "cusip"]
    )


def rekeyed_trade_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trades rebooked under a new id, which the duplicate-id rule cannot detect."""
    return find_cross_key_duplicates(
        TRADES, TableFolder(spark, data_dir).read(TRADES.staging)
    )


def _read_and_cleanse(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return cleanse(
        TableFolder(spark, data_dir).read(feed.staging), CLEANSING_STEPS[feed.name]
    )
