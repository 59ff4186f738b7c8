"""Row-level access control, masked tables and dashboard KPIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.custody import ACCOUNTS, SECURITIES, TRADES
from feedgate.operators.access import (
    measure_k_anonymity,
    review_entitlements,
    visible_accounts,
    visible_trades,
)
from feedgate.operators.frames import union_with_label
from feedgate.plans.sharing import (
    MASKED_ACCOUNTS,
    MASKED_TRADES,
    publish_dashboard_extract,
    publish_masked_tables,
)
from feedgate.queries import TODAY
from feedgate.reports.kpis import quality_by_region, settlement_by_region
from feedgate.sources.folder import TableFolder
from feedgate.tables import GRANTS

# Placeholder user for example runs of the jobs.
EXAMPLE_USER = "desk@bank.example"


def region_visible_accounts(
    spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER
) -> DataFrame:
    """Return the trusted accounts in the regions granted to ``user``."""
    tables = TableFolder(spark, data_dir)
    return visible_accounts(tables.read(ACCOUNTS.trusted), tables.read(GRANTS), user)


def region_visible_trades(
    spark: SparkSession, data_dir: str, user: str = EXAMPLE_USER
) -> DataFrame:
    """Return the trusted trades on accounts in the regions granted to ``user``."""
    tables = TableFolder(spark, data_dir)
    trades = tables.read(TRADES.trusted)
    accounts = tables.read(ACCOUNTS.trusted)
    return visible_trades(trades, accounts, tables.read(GRANTS), user)


def entitlement_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's granted regions and count the trusted accounts and trades they can access."""
    tables = TableFolder(spark, data_dir)
    accounts = tables.read(ACCOUNTS.trusted)
    trades = tables.read(TRADES.trusted)
    return review_entitlements(tables.read(GRANTS), accounts, trades)


def mask_accounts(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """Publish masked accounts and trades. Return the accounts with trade counts joined by token."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        ACCOUNTS.trusted, TRADES.trusted
    )
    publish_masked_tables(warehouse, secret)
    trades_by_token = warehouse.read(MASKED_TRADES).groupBy("account_token")
    trade_counts = trades_by_token.agg(F.count("*").alias("trades"))
    return (
        warehouse.read(MASKED_ACCOUNTS)
        .join(trade_counts, "account_token", "left")
        .fillna(0, "trades")
    )


def masking_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the masked accounts that can be re-identified, with and without the last four digits."""
    trusted = TableFolder(spark, data_dir).read(ACCOUNTS.trusted)
    accounts = trusted.withColumn("account_last4", F.expr("right(account_number, 4)"))
    attributes = [name for name in MASKED_ACCOUNTS.columns if name in ACCOUNTS.columns]
    quasi_identifiers = {
        "attributes": attributes,
        "attributes_and_last4": [*attributes, "account_last4"],
    }
    return union_with_label(
        "shown",
        {
            name: measure_k_anonymity(accounts, quasi_identifiers[name])
            for name in quasi_identifiers
        },
    )


def regional_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish trusted trades by region, excluding PII, and return the extract."""
    sources = (feed.trusted for feed in (TRADES, ACCOUNTS, SECURITIES))
    warehouse = TableFolder(spark, data_dir).working_copy(*sources)
    return publish_dashboard_extract(warehouse)


def settlement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and settlement KPIs for trusted trades by region, month and currency."""
    tables = TableFolder(spark, data_dir)
    return settlement_by_region(
        tables.read(TRADES.trusted), tables.read(ACCOUNTS.trusted)
    )


def regional_quality_kpis(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the percentage of invalid staged trades by region and delivery, with subtotals."""
    tables = TableFolder(spark, data_dir)
    return quality_by_region(
        tables.read(TRADES.staging), tables.read(ACCOUNTS.trusted), today
    )
