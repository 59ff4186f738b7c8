"""Apply on-demand ID repairs to a delivery after it is staged and before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import (
    ACCOUNT_WIDTH,
    ACCOUNTS,
    ACTION_ID_DIGITS,
    ACTION_ID_PREFIX,
    ACTIONS,
    SECURITIES,
    SECURITY_ID_WIDTH,
    TRADES,
)
from feedgate.functions.text import fold, normalize_sql
from feedgate.model import Feed, Field, Table
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, lookup
from feedgate.operators.repair import (
    repair_long_foreign_keys,
    repair_short_foreign_keys,
    repair_truncated_ids,
)
from feedgate.plans.maintenance import rewrite_batches
from feedgate.runtime import run_in_parallel
from feedgate.sources.folder import TableSource
from feedgate.sources.warehouse import Batch, Warehouse

# Audit log of each normalized value replaced in staging and its replacement.
REPAIRS = Table(
    "audit",
    "repairs",
    (Field("feed"), Field("column_name"), Field("old_value"), Field("new_value")),
)


def trade_account_repairs(tables: TableSource) -> DataFrame:
    """Propose repairs for staged trades whose account number is missing leading zeros."""
    staged_df = tables.read(ACCOUNTS.staging)
    trusted_df = tables.read(ACCOUNTS.trusted)
    trades_df = tables.read(TRADES.staging)
    return repair_short_foreign_keys(
        trades_df, ACCOUNTS, staged_df, trusted_df, ACCOUNT_WIDTH
    )


def action_security_repairs(tables: TableSource) -> DataFrame:
    """Propose repairs for staged actions whose security is neither staged nor trusted."""
    securities_df = union_all(
        [tables.read(SECURITIES.staging), tables.read(SECURITIES.trusted)]
    )
    actions_df = tables.read(ACTIONS.staging)
    return repair_long_foreign_keys(
        actions_df, SECURITIES, securities_df, SECURITY_ID_WIDTH
    )


def action_id_repairs(tables: TableSource) -> DataFrame:
    """Propose repairs for staged action IDs whose last digit was truncated."""
    staged_df = tables.read(ACTIONS.staging)
    trusted_df = tables.read(ACTIONS.trusted)
    return repair_truncated_ids(
        ACTIONS, staged_df, trusted_df, ACTION_ID_PREFIX, ACTION_ID_DIGITS
    )


def repair_staging(warehouse: Warehouse) -> None:
    """Apply all unambiguous repairs and record them in :data:`REPAIRS` in a single commit."""
    account_repairs_df = trade_account_repairs(warehouse).filter("found_in != 'none'")
    security_repairs_df = action_security_repairs(warehouse)
    action_repairs_df = action_id_repairs(warehouse)
    proposals = [
        (
            TRADES,
            "account_number",
            account_repairs_df.select("raw_account_number", "account_number"),
        ),
        (
            ACTIONS,
            "security_id",
            security_repairs_df.select("security_id", "repaired_id"),
        ),
        (ACTIONS, "action_id", action_repairs_df.select("truncated_id", "repaired_id")),
    ]
    audit_df = union_all(_records(*proposal) for proposal in proposals).distinct()
    audit_folders = [warehouse.write(REPAIRS, audit_df)]
    repairs_df = warehouse.read_folders(REPAIRS, audit_folders)

    def rewrite_feed(feed: Feed) -> list[Batch]:
        def apply_repairs(df: DataFrame) -> DataFrame:
            for column in (
                column for target_feed, column, _ in proposals if target_feed is feed
            ):
                column_repairs_df = repairs_df.filter(
                    f"feed = '{feed.name}' AND column_name = '{column}'"
                )
                df = lookup(
                    df,
                    fold(column),
                    column_repairs_df.selectExpr(f"old_value {KEY}", "new_value"),
                )
                df = df.withColumn(column, F.coalesce("new_value", column)).drop(
                    "new_value"
                )
            return df

        return rewrite_batches(warehouse, feed.staging, apply_repairs)

    trade_batches, action_batches = run_in_parallel(
        warehouse.spark, rewrite_feed, [TRADES, ACTIONS]
    )
    warehouse.commit(Batch(REPAIRS, audit_folders), *trade_batches, *action_batches)


def _records(feed: Feed, column: str, replacements_df: DataFrame) -> DataFrame:
    unambiguous_df = replacements_df.toDF("old_value", "new_value").filter(
        "new_value IS NOT NULL"
    )
    return unambiguous_df.selectExpr(
        f"'{feed.name}' AS feed",
        f"'{column}' AS column_name",
        f"{normalize_sql('old_value')} AS old_value",
        "new_value",
    )
