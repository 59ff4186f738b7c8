"""Per-table data quality scores for a load: distinct violating keys relative to staged rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.numbers import percent
from feedgate.functions.text import literal
from feedgate.model import Feed
from feedgate.operators.census import KeyProfile
from feedgate.operators.frames import union_with_label, sum_by_group, union_all
from feedgate.operators.gate import LOAD_OUTCOMES
from feedgate.operators.joins import KEY, select_with_join_key

SCORECARD_COLUMNS = (
    "table_name",
    "rule_id",
    "population_count",
    "exception_rows",
    "violations_count",
    "violations_pct",
    "pass_fail",
    *LOAD_OUTCOMES,
    "trusted_rows",
)


def with_pass_fail(counts_df: DataFrame) -> DataFrame:
    """Add ``violations_pct`` and ``pass_fail`` from ``violations_count`` and ``population_count``.

    The status is based on the count, so one invalid key fails a table even if the percentage
    rounds to 0.00.
    """
    pass_fail_sql = """
        CASE WHEN population_count = 0 THEN 'N/A'
             WHEN violations_count = 0 THEN 'Pass'
             ELSE 'Fail' END"""
    violations_pct = percent("violations_count", "population_count")
    return counts_df.withColumns(
        {"violations_pct": violations_pct, "pass_fail": F.expr(pass_fail_sql)}
    )


def score_tables(
    key_profiles: Mapping[Feed, KeyProfile],
    trusted_dfs: Mapping[Feed, DataFrame],
    exceptions_df: DataFrame,
) -> DataFrame:
    """Aggregate a run's exceptions into one run log row per feed, including empty feeds.

    The result omits ``run_at`` and adds ``exception_rows`` and ``trusted_before``, the trusted
    row count before the run.
    """

    def map_table_name(values: Mapping[Feed, str]) -> Column:
        cases = (
            f"WHEN {literal(feed.log_name)} THEN {literal(v)}"
            for feed, v in values.items()
        )
        return F.expr(f"CASE table_name {' '.join(cases)} END")

    key_counts_df = (
        select_with_join_key(exceptions_df, "pk_1", "source_table")
        .groupBy("source_table", KEY)
        .count()
    )
    exception_counts_df = key_counts_df.selectExpr(
        "source_table AS table_name",
        f"int({KEY} IS NOT NULL) AS violations_count",
        "count AS exception_rows",
    )
    trusted_counts = {
        feed.log_name: df.groupBy().count() for feed, df in trusted_dfs.items()
    }
    staged_counts = {
        feed.log_name: profile.population for feed, profile in key_profiles.items()
    }
    count_dfs = [
        exception_counts_df,
        union_with_label("table_name", staged_counts).withColumnRenamed(
            "copies", "population_count"
        ),
        union_with_label("table_name", trusted_counts).withColumnRenamed(
            "count", "trusted_before"
        ),
    ]
    labels = {
        "rule_id": map_table_name({feed: feed.score_id for feed in key_profiles}),
        "rule_desc": map_table_name({feed: feed.score_text for feed in key_profiles}),
    }
    return with_pass_fail(
        sum_by_group(union_all(count_dfs), by=["table_name"])
    ).withColumns(labels)


def scorecard(feed: Feed, key_outcomes_df: DataFrame) -> DataFrame:
    """Aggregate ``get_load_outcomes_by_key`` output into one row of :data:`SCORECARD_COLUMNS`."""
    counts_df = key_outcomes_df.selectExpr(
        f"{literal(feed.log_name)} AS table_name",
        f"{literal(feed.score_id)} AS rule_id",
        "coalesce(sum(copies), 0) AS population_count",
        "coalesce(sum(exception_rows), 0) AS exception_rows",
        f"count_if(exception_rows > 0 AND {KEY} IS NOT NULL) AS violations_count",
        *(
            f"coalesce(sum(copies) FILTER (WHERE fate = '{outcome}'), 0) AS {outcome}"
            for outcome in LOAD_OUTCOMES
        ),
        "coalesce(sum(trusted_rows), 0) AS trusted_before",
    )
    scored_df = with_pass_fail(counts_df).withColumn(
        "trusted_rows", F.expr("trusted_before + promoted")
    )
    return scored_df.select(*SCORECARD_COLUMNS)
