"""Anomaly detection beyond the static rules, plus history-based rule suggestions and risk models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import ACCOUNTS, FEEDS, SECURITIES, SECURITY_CODE_PATTERNS, TRADES
from feedgate.learning.anomalies import score_trades
from feedgate.learning.risks import predict_ignore_risk, predict_settlement_risk
from feedgate.learning.suggestions import evaluate_suggestions
from feedgate.operators.frames import union_all
from feedgate.operators.identity import find_identity_clusters
from feedgate.operators.outliers import find_price_outliers
from feedgate.operators.profile import amount_quantiles
from feedgate.queries import TODAY
from feedgate.reports.kpis import find_frequent_violators
from feedgate.sources.folder import TableFolder
from feedgate.tables import EXCEPTIONS

# The models train on records before this date and score the rest.
TRAINING_CUTOFF = date(2025, 6, 1)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of staged trade amounts per currency, for tuning range rules."""
    staged = TableFolder(spark, data_dir).read(TRADES.staging)
    quantiles = amount_quantiles(staged, "trade_amount", by="currency_code")
    return quantiles.withColumnRenamed("rows", "trades")


def frequent_offender_accounts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find accounts that each have at least 1/500 of the invalid staged trades."""
    violators = find_frequent_violators(
        TableFolder(spark, data_dir).read(TRADES.staging), today
    )
    return violators.withColumnRenamed("bad_trades", "approx_bad_trades")


def security_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each security id to a cluster of ids connected by shared ISINs or CUSIPs."""
    tables = TableFolder(spark, data_dir)
    securities = union_all(
        [tables.read(SECURITIES.staging), tables.read(SECURITIES.trusted)]
    )
    return find_identity_clusters(securities, SECURITIES.key, SECURITY_CODE_PATTERNS)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged trades priced far from their security's median price in trusted trades."""
    tables = TableFolder(spark, data_dir)
    outliers = find_price_outliers(
        tables.read(TRADES.staging), tables.read(TRADES.trusted)
    )
    trade_columns = ["transaction_id", "security_id", "price"]
    return outliers.selectExpr(*trade_columns, "median AS median_price", "deviation")


def trade_anomaly_scores(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Score how anomalous each staged trade is for its security and account, with the reason."""
    tables = TableFolder(spark, data_dir)
    scored = score_trades(
        tables.read(TRADES.staging), tables.read(TRADES.trusted), today
    )
    return scored.drop("trade_date", "settlement_date", "status", "currency_code")


def settlement_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent trusted trade's settlement failure probability, with its actual outcome."""
    tables = TableFolder(spark, data_dir)
    accounts = tables.read(ACCOUNTS.trusted)
    securities = tables.read(SECURITIES.trusted)
    return predict_settlement_risk(
        tables.read(TRADES.trusted), accounts, securities, cutoff
    )


def exception_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that stewards ignore each recent exception rather than resolve it."""
    return predict_ignore_risk(TableFolder(spark, data_dir).read(EXCEPTIONS), cutoff)


def suggest_rules(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Infer candidate rules from the trusted tables and count the staged rows that violate each."""
    return evaluate_suggestions(TableFolder(spark, data_dir), FEEDS, today)
