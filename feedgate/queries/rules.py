"""Reports on rule and constraint violations in staged rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import (
    ACCOUNTS,
    ACTIONS,
    FEEDS,
    VALID_STATUS,
    PII_MASKS,
    SECURITIES,
    TRADES,
)
from feedgate.functions.conditions import not_null
from feedgate.model import AgreesWithParent, Condition, Feed, Rule
from feedgate.operators.constraints import (
    count_failed_checks,
    count_nulls,
    count_orphans,
    count_duplicate_keys,
)
from feedgate.operators.frames import union_with_label, union_all
from feedgate.operators.rules import find_violations, find_violations_with_details
from feedgate.plans.preview import Preview
from feedgate.plans.revalidation import revalidate
from feedgate.queries import TODAY
from feedgate.sources.folder import TableFolder

_EXCEPTION_COLUMNS = ["rule_id", "severity", "owner", "pk_1"]

# Example custom rules that extend the standard rule set.
EXTRA_TRADE_RULES = (
    Rule(
        id="TRX_AmountMismatch",
        severity="High",
        owner="Trading Ops",
        reason="Amount is not quantity times price",
        expects=Condition(
            "abs(trade_amount - quantity * price) <= 0.01",
            ("trade_amount", "quantity", "price"),
        ),
    ),
    Rule(
        id="TRX_BadStatus",
        severity="Medium",
        owner="Settlement Ops",
        reason="Unknown status",
        expects=VALID_STATUS,
    ),
    Rule(
        id="TRX_BeforeOpen",
        severity="Medium",
        owner="Account Master",
        reason="Trade is dated before its account was opened",
        expects=AgreesWithParent(
            "account_number",
            ACCOUNTS,
            Condition("trade_date >= parent.open_date", ("trade_date",)),
        ),
    ),
)

# Example of stricter validation: each parent feed has one additional rule.
TIGHTENED_FEEDS = (
    ACCOUNTS.revise_rules(
        Rule(
            "ACCT_NoRegion",
            "Medium",
            "Account Master",
            "Region is missing",
            not_null("region"),
        )
    ),
    SECURITIES.revise_rules(
        Rule(
            "SEC_NoISIN",
            "Medium",
            "Securities Master",
            "ISIN is missing",
            not_null("isin"),
        )
    ),
    TRADES,
    ACTIONS,
)


def account_exceptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return staged accounts with a malformed number or currency, one row per violation."""
    return _preview_exceptions(spark, data_dir, ACCOUNTS, today)


def security_exceptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return staged securities with a null or duplicate ID."""
    return _preview_exceptions(spark, data_dir, SECURITIES, today)


def trade_value_exceptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return staged trades with an invalid date, settlement, amount, quantity, account format or currency."""
    return _preview_exceptions(
        spark, data_dir, TRADES.with_rules(TRADES.row_rules), today
    )


def trade_key_exceptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return staged trades with a duplicate ID or a parent that would not be trusted after this load."""
    return _preview_exceptions(
        spark, data_dir, TRADES.with_rules(TRADES.relational_rules), today
    )


def action_exceptions(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return staged corporate actions with a future date, an unknown type or an untrusted security."""
    return _preview_exceptions(spark, data_dir, ACTIONS, today)


def custom_trade_rules(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = EXTRA_TRADE_RULES,
    today: date = TODAY,
) -> DataFrame:
    """Return staged trades that violate `rules`, using the trusted tables for parent lookups."""
    tables = TableFolder(spark, data_dir)
    feed = TRADES.with_rules(rules)
    parent_dfs = {parent.name: tables.read(parent.trusted) for parent in feed.parents}
    violations_df = find_violations(feed, tables.read(feed.staging), today, parent_dfs)
    return violations_df.select(_EXCEPTION_COLUMNS)


def trusted_revalidation(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    feeds: Sequence[Feed] = TIGHTENED_FEEDS,
) -> DataFrame:
    """Return trusted rows that would fail the revised rules, directly or through a failing parent."""
    return revalidate(TableFolder(spark, data_dir), feeds, today)


def exception_details(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return row-level trade exceptions with the offending values as JSON and PII masked."""
    feed = TRADES.with_rules(TRADES.row_rules)
    staged_df = TableFolder(spark, data_dir).read(feed.staging)
    violations_df = find_violations_with_details(feed, staged_df, today, PII_MASKS)
    return violations_df.select("rule_id", "pk_1", "details_json")


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged nulls in each column that is non-nullable in the trusted layer."""
    tables = TableFolder(spark, data_dir)
    return union_with_label(
        "feed", {f.name: count_nulls(f, tables.read(f.staging)) for f in FEEDS}
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, affected rows and the maximum copies of a key in each staged feed."""
    tables = TableFolder(spark, data_dir)
    return union_with_label(
        "feed", {f.name: count_duplicate_keys(f, tables.read(f.staging)) for f in FEEDS}
    )


def check_violations(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count staged rows that would fail each check constraint in the trusted layer."""
    tables = TableFolder(spark, data_dir)
    feeds_with_checks = [feed for feed in FEEDS if feed.checks]
    counts = {
        f.name: count_failed_checks(f, tables.read(f.staging), today)
        for f in feeds_with_checks
    }
    return union_with_label("feed", counts)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged orphan rows, whose parent is neither trusted nor staged, per foreign key."""
    tables, counts = TableFolder(spark, data_dir), {}
    for feed in FEEDS:
        for foreign_key in feed.foreign_keys:
            parent = foreign_key.expects.parent
            parent_df = union_all(
                [tables.read(parent.trusted), tables.read(parent.staging)]
            )
            counts[foreign_key.name] = count_orphans(
                foreign_key.expects, tables.read(feed.staging), parent_df
            )
    return union_with_label("constraint_name", counts).drop("null_rows")


def _preview_exceptions(
    spark: SparkSession, data_dir: str, feed: Feed, today: date
) -> DataFrame:
    return (
        Preview(TableFolder(spark, data_dir), today)
        .violations(feed)
        .select(_EXCEPTION_COLUMNS)
    )
