"""Reports on data quality trends and recurring issues across runs.

Every window is partitioned by table or issue, so partition size is bounded by the number of runs
regardless of the size of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.text import fold
from feedgate.operators.frames import get_top_rows, union_all
from feedgate.operators.joins import KEY, lookup
from feedgate.runtime import materialize

_ISSUE_KEY_COLUMNS = ["source_table", "rule_id", "pk_1"]


def get_latest_scores(run_log: DataFrame, limit: int = 100) -> DataFrame:
    """Return the latest run log rows, ordered by table within each run, with their ``position``."""
    tiebreakers = [name for name in run_log.columns if name != "run_at"]
    return get_top_rows(run_log, [F.desc("run_at"), *tiebreakers], limit)


def compute_violation_rate_trend(
    run_log: DataFrame, baseline_runs: int = 8
) -> DataFrame:
    """Return the violation ``rate``, previous rate and pooled rolling baseline per table and run.

    ``fail_streak`` counts consecutive failing runs up to the current one. Empty runs are excluded.
    """
    runs = run_log.groupBy("table_name", "run_at").agg(
        F.sum("violations_count").alias("violations"),
        F.sum("population_count").alias("population"),
    )
    run_window = Window.partitionBy("table_name").orderBy("run_at")
    baseline_window = run_window.rowsBetween(-baseline_runs, -1)
    rates = runs.filter("population > 0").withColumns(
        {
            "rate": F.expr("violations / population"),
            "run_no": F.count("*").over(run_window),
        }
    )
    last_passing_run = F.max(F.expr("if(violations > 0, 0, run_no)")).over(run_window)
    pooled_rate = F.sum("violations").over(baseline_window) / F.sum("population").over(
        baseline_window
    )
    return rates.select(
        "table_name",
        "run_at",
        "rate",
        F.lag("rate").over(run_window).alias("previous_rate"),
        pooled_rate.alias("baseline_rate"),
        (F.col("run_no") - last_passing_run).alias("fail_streak"),
    )


def compute_issue_churn(log: DataFrame, run_log: DataFrame) -> DataFrame:
    """Count new, persisting and cleared issues per table and run, including runs with no issues.

    Each occurrence of an issue is tagged with the timestamp of its previous occurrence. Grouping
    by those timestamp pairs gives a small table, and only that is compared with the run history.
    """
    last_seen = F.lag("snapshot_at").over(
        Window.partitionBy(_ISSUE_KEY_COLUMNS).orderBy("snapshot_at")
    )
    occurrences = _get_issue_occurrences(log).withColumn("last_seen", last_seen)
    grouped = occurrences.groupBy(
        "source_table", F.col("snapshot_at").alias("run_at"), "last_seen"
    )
    all_runs = run_log.selectExpr(
        "table_name AS source_table", "run_at", "0L AS issues"
    ).distinct()
    counts = union_all([grouped.agg(F.count("pk_1").alias("issues")), all_runs])

    # Only the group with the latest last_seen can have persisted from the previous run.
    runs = counts.groupBy("source_table", "run_at").agg(
        F.sum("issues").alias("issues"),
        F.max(F.struct("last_seen", "issues")).alias("latest"),
    )
    run_window = "OVER (PARTITION BY source_table ORDER BY run_at)"
    with_previous = runs.selectExpr(
        "*",
        f"if(latest.last_seen = lag(run_at) {run_window}, latest.issues, 0) AS persisting_issues",
        f"lag(issues, 1, 0) {run_window} AS issues_before",
    )
    return with_previous.selectExpr(
        "source_table",
        "run_at",
        "issues - persisting_issues AS new_issues",
        "persisting_issues",
        "issues_before - persisting_issues AS cleared_issues",
    )


def find_recurring_issues(log: DataFrame, min_streak: int = 3) -> DataFrame:
    """Return the issues logged in at least ``min_streak`` consecutive runs of their table."""
    run_key = F.struct("source_table", "snapshot_at")
    run_no = F.row_number().over(
        Window.partitionBy("source_table").orderBy("snapshot_at")
    )
    runs = log.select("source_table", "snapshot_at").distinct()
    run_numbers = materialize(runs.select(run_key.alias(KEY), run_no.alias("run_no")))
    occurrences = lookup(
        _get_issue_occurrences(log).filter("pk_1 IS NOT NULL"),
        run_key,
        run_numbers,
        sample_from=log,
    )

    # Gaps and islands: run_no - occurrence_no is constant across consecutive runs.
    occurrence_no = F.row_number().over(
        Window.partitionBy(_ISSUE_KEY_COLUMNS).orderBy("run_no")
    )
    with_streak_id = occurrences.withColumn("streak", F.col("run_no") - occurrence_no)
    streaks = with_streak_id.groupBy(*_ISSUE_KEY_COLUMNS, "streak").agg(
        F.count("*").alias("length"),
        F.min("snapshot_at").alias("start"),
        F.max("snapshot_at").alias("end"),
    )
    issues = streaks.groupBy(_ISSUE_KEY_COLUMNS).agg(
        F.sum("length").alias("runs"),
        F.max("length").alias("longest_streak"),
        F.min("start").alias("first_seen_at"),
        F.max("end").alias("last_seen_at"),
    )
    return issues.filter(F.col("longest_streak") >= min_streak)


def _get_issue_occurrences(log: DataFrame) -> DataFrame:
    """Deduplicate the log to one row per issue and run, keeping rows with a null ``pk_1``."""
    return (
        log.withColumn("pk_1", fold("pk_1"))
        .select(*_ISSUE_KEY_COLUMNS, "snapshot_at")
        .distinct()
    )
