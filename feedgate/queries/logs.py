"""Reports on the exception log and the run log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgate.custody import TRADES
from feedgate.functions.text import literal
from feedgate.operators.frames import union_all
from feedgate.queries import TODAY
from feedgate.reports import exceptions, trends
from feedgate.sources.exception_log import ExceptionLog, Request
from feedgate.sources.folder import TableFolder
from feedgate.tables import EXCEPTIONS, RUN_LOG

LATEST = Request()

# Example filters for querying the sample logs.
EXAMPLE_REQUESTS = (
    Request(datetime(2025, 7, 1)),
    Request(datetime(2025, 4, 1), source_table=TRADES.log_name),
    Request(datetime(2025, 6, 6, 22), rule_id="TRX_MissingAccount"),
    Request(datetime(2025, 9, 12)),
)


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent data quality scores."""
    return trends.get_latest_scores(_read_run_log(spark, data_dir))


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation rate and consecutive failure count for each table and run."""
    return trends.compute_violation_rate_trend(_read_run_log(spark, data_dir))


def latest_exceptions(
    spark: SparkSession, data_dir: str, request: Request = LATEST
) -> DataFrame:
    """Return exceptions matching `request`, defaulting to the latest run that logged any."""
    return ExceptionLog(TableFolder(spark, data_dir)).rows(request)


def violations_by_rule(
    spark: SparkSession, data_dir: str, request: Request = LATEST
) -> DataFrame:
    """Count the exceptions matching `request` by rule."""
    return exceptions.count_by_rule(latest_exceptions(spark, data_dir, request))


def exception_sample(
    spark: SparkSession, data_dir: str, request: Request = LATEST
) -> DataFrame:
    """Return the top 10 exceptions matching `request`."""
    return exceptions.get_top_exceptions(latest_exceptions(spark, data_dir, request))


def run_drilldown(
    spark: SparkSession, data_dir: str, requests: Sequence[Request] = EXAMPLE_REQUESTS
) -> DataFrame:
    """Return violation counts and example keys by rule for each requested run, numbered by request."""
    exception_log = ExceptionLog(TableFolder(spark, data_dir))
    return union_all(
        exceptions.drill_down(exception_log.rows(request)).selectExpr(
            f"{request_number} AS request",
            f"CAST({literal(exception_log.run_of(request))} AS timestamp_ntz) AS run_at",
            "*",
        )
        for request_number, request in enumerate(requests, start=1)
    )


def violating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of violating keys for each logged run and table."""
    return exceptions.count_violating_keys(_read_exception_log(spark, data_dir))


def approx_violating_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of violating keys per table, by month and overall."""
    return exceptions.estimate_violating_keys(_read_exception_log(spark, data_dir))


def exception_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, persisting and cleared issues in each run."""
    return trends.compute_issue_churn(
        _read_exception_log(spark, data_dir), _read_run_log(spark, data_dir)
    )


def recurring_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that violated the same rule in three or more consecutive runs."""
    return trends.find_recurring_issues(_read_exception_log(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of rules that fail together on the same key, suggesting a shared root cause."""
    return exceptions.compute_rule_overlap(_read_exception_log(spark, data_dir))


def open_backlog(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Summarize each team's open exceptions by severity and age."""
    return exceptions.summarize_backlog(_read_exception_log(spark, data_dir), today)


def exception_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of 25 keys with open exceptions per rule."""
    return exceptions.sample_for_review(_read_exception_log(spark, data_dir), seed=seed)


def logged_trade_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trades whose IDs were logged as exceptions in earlier runs."""
    tables = TableFolder(spark, data_dir)
    return exceptions.find_previously_logged_rows(
        TRADES, tables.read(TRADES.staging), tables.read(EXCEPTIONS)
    )


def _read_exception_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(EXCEPTIONS)


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read(RUN_LOG)
