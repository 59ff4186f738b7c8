"""Exception log reports: rule violations, the open backlog and samples for data steward review."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.text import fold, normalize_sql, literal
from feedgate.model import Feed
from feedgate.operators.frames import add_row_number, get_top_rows
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.triage import ISSUE_KEY, has_status
from feedgate.runtime import materialize
from feedgate.tables import OPEN

# Ordered from most to least urgent.
SEVERITIES = ("Critical", "High", "Medium", "Low")

# A HyperLogLog sketch with 2 ** 15 registers has a relative error of about 0.6%.
KEY_SKETCH_BITS = 15


def count_by_rule(exceptions: DataFrame, by_urgency: bool = False) -> DataFrame:
    """Count ``violations`` per table, rule and severity, with the report order in ``position``."""
    counts = exceptions.groupBy("source_table", "rule_id", "severity").agg(
        F.count("*").alias("violations")
    )
    sort_cols = [
        "source_table",
        F.desc("violations"),
        *_severity_order(by_urgency),
        "rule_id",
    ]
    return add_row_number(counts, sort_cols)


def drill_down(exceptions: DataFrame, max_examples: int = 10) -> DataFrame:
    """Extend :func:`count_by_rule` with each group's smallest distinct keys as ``example_keys``."""
    group_cols = ["source_table", "rule_id", "severity"]
    keys = exceptions.select(*group_cols, "pk_1").dropna(subset="pk_1").distinct()
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy("pk_1"))
    top_keys = keys.withColumn("place", row_number).filter(
        F.col("place") <= max_examples
    )
    examples = top_keys.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("pk_1")).alias("example_keys")
    )
    report = count_by_rule(exceptions).join(examples, group_cols, "left")
    return report.withColumn("example_keys", F.coalesce("example_keys", F.array()))


def get_top_exceptions(
    exceptions: DataFrame, limit: int = 10, by_urgency: bool = False
) -> DataFrame:
    """Return the top ``limit`` exceptions by severity, rule and key, with their ``position``."""
    tiebreakers = [
        name
        for name in exceptions.columns
        if name not in ("severity", "rule_id", "pk_1")
    ]
    return get_top_rows(
        exceptions,
        [*_severity_order(by_urgency), "rule_id", "pk_1", *tiebreakers],
        limit,
    )


def count_violating_keys(log: DataFrame) -> DataFrame:
    """Return exact counts of exception rows, null-key rows and distinct keys per run and table."""
    return log.groupBy("snapshot_at", "source_table").agg(
        F.expr("count(*) AS exception_rows"),
        F.expr("count_if(pk_1 IS NULL) AS null_key_rows"),
        F.expr(f"count(DISTINCT {normalize_sql('pk_1')}) AS violating_keys"),
    )


def estimate_violating_keys(log: DataFrame) -> DataFrame:
    """Count exception rows and estimate distinct keys per table and ``period`` (month or ``all``).

    Monthly HyperLogLog sketches are built in one scan and then merged, so no keys are shuffled.
    """
    key_hash = f"if(pk_1 IS NULL, NULL, xxhash64({normalize_sql('pk_1')}))"
    month = F.expr("trunc(date(snapshot_at), 'month') AS month")
    monthly = log.groupBy("source_table", month).agg(
        F.expr("count(*) AS exception_rows"),
        F.expr(f"hll_sketch_agg({key_hash}, {KEY_SKETCH_BITS}) AS sketch"),
    )
    periods = monthly.withColumn(
        "period", F.expr("explode(array(left(string(month), 7), 'all'))")
    )
    return periods.groupBy("source_table", "period").agg(
        F.expr("sum(exception_rows) AS exception_rows"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_keys"),
    )


def summarize_backlog(log: DataFrame, today: date, overdue_days: int = 90) -> DataFrame:
    """Count open rows, issues and overdue rows per owner and severity, with the oldest run time."""
    is_overdue = f"datediff({literal(today)}, date(snapshot_at)) > {overdue_days}"
    return (
        log.filter(has_status(OPEN))
        .groupBy("owner", "severity")
        .agg(
            F.expr("count(*) AS open_rows"),
            F.expr(
                f"count(DISTINCT if(pk_1 IS NULL, NULL, {ISSUE_KEY})) AS open_issues"
            ),
            F.expr("min(snapshot_at) AS oldest_at"),
            F.expr(f"count_if({is_overdue}) AS rows_over_{overdue_days}_days"),
        )
    )


def find_previously_logged_rows(
    feed: Feed, staged: DataFrame, log: DataFrame
) -> DataFrame:
    """Return staged rows whose key was logged before, with ``logged_rows`` and ``last_logged_at``."""
    logged_keys = select_with_join_key(
        log.filter(F.col("source_table") == feed.log_name), "pk_1", "snapshot_at"
    )
    history = logged_keys.groupBy(KEY).agg(
        F.expr("count(*) AS logged_rows"), F.expr("max(snapshot_at) AS last_logged_at")
    )
    return lookup(staged, fold(feed.key), materialize(history), "inner")


def sample_for_review(log: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Uniformly sample each rule's distinct open keys, with their total count as ``open_keys``.

    Keys are ranked by a seeded hash, so the sample is deterministic regardless of row order. Each
    task emits only its local top ``size`` keys per rule.
    """
    open_exceptions = log.filter(f"pk_1 IS NOT NULL AND {has_status(OPEN)}")
    keys = open_exceptions.select("rule_id", fold("pk_1").alias("pk_1")).distinct()
    window = Window.partitionBy("rule_id").orderBy(
        F.xxhash64(F.lit(seed), "rule_id", "pk_1"), "pk_1"
    )
    sampled = keys.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {size}"
    )
    totals = keys.groupBy("rule_id").agg(F.count("*").alias("open_keys"))
    return sampled.join(totals, "rule_id").select(
        "rule_id", "position", "pk_1", "open_keys"
    )


def compute_rule_overlap(log: DataFrame) -> DataFrame:
    """Count co-occurrences of each rule pair on the same key and run, with each rule's total.

    Violating keys are first aggregated by the set of rules they failed. Pairs are generated only
    within those few sets, so the pair count depends on the rule catalogue, not the data volume.
    """
    keyed_rows = log.filter("pk_1 IS NOT NULL")
    rules_per_key = keyed_rows.groupBy("snapshot_at", "source_table", fold("pk_1")).agg(
        F.expr("sort_array(collect_set(rule_id)) AS rules")
    )
    rule_set_counts = rules_per_key.groupBy("source_table", "rules").count()
    exploded = rule_set_counts.withColumn("rule_a", F.explode("rules"))
    pairs = exploded.withColumn("rule_b", F.explode("rules"))
    pair_counts = pairs.groupBy("source_table", "rule_a", "rule_b").agg(
        F.sum("count").alias("both_count")
    )
    rule_total = "max(if(rule_a = rule_b, both_count, NULL))"
    totals = (
        f"{rule_total} OVER (PARTITION BY source_table, rule_{x}) AS {x}_count"
        for x in "ab"
    )
    return pair_counts.selectExpr("*", *totals).filter("rule_a < rule_b")


def _severity_order(by_urgency: bool) -> Sequence[Column]:
    """Return severity sort keys: most urgent first, or reverse alphabetical as in existing reports."""
    alphabetical_desc = F.desc("severity")
    if not by_urgency:
        return [alphabetical_desc]
    return [
        F.array_position(F.lit(list(SEVERITIES[::-1])), F.col("severity")).desc(),
        alphabetical_desc,
    ]
