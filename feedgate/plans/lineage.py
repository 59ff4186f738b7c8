"""Load a delivery of archived lines and record the lineage and outcome of each line."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import CLEANSING_STEPS, FEEDS
from feedgate.functions.text import fold, normalize_value, literal
from feedgate.model import RUN_AT, Feed, Field, Run, Table
from feedgate.operators import gate, parsing
from feedgate.operators.cleansing import CleansingStep
from feedgate.operators.frames import union_with_label
from feedgate.operators.joins import KEY, select_with_join_key, lookup
from feedgate.operators.rules import find_violations
from feedgate.plans.intake import intake_batch_key, stage_lines
from feedgate.plans.load import Load
from feedgate.plans.staging import delivery_key
from feedgate.runtime import run_in_parallel
from feedgate.sources.warehouse import Batch, Warehouse
from feedgate.steps import AUDITED, step_name
from feedgate.tables import REJECTED_LINES

_SOURCE_FIELDS = (
    Field("line_id", "bigint"),
    Field("file_name"),
    Field("line_no", "bigint"),
)
_SOURCE_COLUMNS = [field.name for field in _SOURCE_FIELDS]

# ``stage`` is the last pipeline stage a line reached and ``outcome`` is its result there.
# ``broken_rules`` lists only the rules violated by the row itself.
LINE_TRACE = Table(
    "audit",
    "line_trace",
    (
        RUN_AT,
        _SOURCE_FIELDS[0],
        Field("feed"),
        *_SOURCE_FIELDS[1:],
        Field("stage"),
        Field("outcome"),
        Field("row_key"),
        Field("broken_rules", "array<string>"),
    ),
)


def load_with_lineage(
    warehouse: Warehouse,
    archive_df: DataFrame,
    run: Run,
    feeds: Sequence[Feed] = FEEDS,
    cleansing: Mapping[str, Sequence[CleansingStep]] = CLEANSING_STEPS,
) -> DataFrame:
    """Parse, cleanse, stage and load a line archive, and return its stored :data:`LINE_TRACE`.

    Source columns are propagated through staging, and lineage is derived from each step's
    stored output.
    """
    staging_step = f"{run.id}: files staged"
    lineage_step = f"{run.id}: lines traced"
    if not warehouse.has_step(staging_step):
        lines_by_feed = {
            feed: parsing.select_archived_lines(feed, archive_df).drop("feed")
            for feed in feeds
        }
        warehouse.commit(
            *stage_lines(warehouse, lines_by_feed, run.at, cleansing),
            steps=[staging_step],
        )
    Load(warehouse, run, feeds).execute()
    if not warehouse.has_step(lineage_step):
        post_load = warehouse.as_of(step_name(run.at, feeds, AUDITED))
        pre_load = warehouse.as_of(staging_step)
        trace_dfs = run_in_parallel(
            warehouse.spark, lambda feed: _trace(pre_load, post_load, feed, run), feeds
        )
        combined_df = union_with_label(
            "feed", {feed.name: df for feed, df in zip(feeds, trace_dfs)}
        )
        lineage_df = combined_df.withColumn(
            "run_at", F.expr(literal(run.at))
        ).selectExpr(*LINE_TRACE.casts)
        folder = warehouse.write(LINE_TRACE, lineage_df)
        warehouse.commit(Batch(LINE_TRACE, [folder], key=run.id), steps=[lineage_step])
    return warehouse.read(LINE_TRACE, [run.id])


def get_record_source(warehouse: Warehouse, feed: Feed, key: str) -> DataFrame:
    """Return the source run, file and line of a trusted row, if it was loaded with lineage."""
    promoted_df = warehouse.read(LINE_TRACE).filter(F.col("outcome") == gate.PROMOTED)
    matched_df = promoted_df.filter(
        (F.col("feed") == feed.name) & (fold("row_key") == normalize_value(key))
    )
    return matched_df.select("run_at", *_SOURCE_COLUMNS)


def _trace(
    pre_load: Warehouse, post_load: Warehouse, feed: Feed, run: Run
) -> DataFrame:
    def read_with_source_columns(table: Table, batch_key: str) -> DataFrame:
        fields = tuple(dict.fromkeys((*table.fields, *_SOURCE_FIELDS)))
        return pre_load.read(replace(table, fields=fields), [batch_key])

    staged_df = read_with_source_columns(feed.staging, delivery_key(run.at))
    parent_dfs = {
        parent.name: post_load.read(parent.trusted) for parent in feed.parents
    }
    violations_df = find_violations(
        feed, staged_df, run.today, parent_dfs, keep=["line_id"]
    )
    failed_rules_df = violations_df.groupBy("line_id").agg(
        F.expr("sort_array(collect_list(rule_id)) AS rules")
    )

    # Rows with the same key share a load outcome. All are stored except those already present.
    held_df = select_with_join_key(
        post_load.read(feed.held, [run.id]), feed.key, "fate"
    ).distinct()
    promoted_df = select_with_join_key(
        post_load.read(feed.trusted, [run.id]), feed.key, f"'{gate.PROMOTED}' AS fate"
    )
    outcomes_df = lookup(
        staged_df, fold(feed.key), held_df.union(promoted_df).filter(F.isnotnull(KEY))
    )
    outcome_sql = (
        f"coalesce(fate, if({feed.key} IS NULL, '{gate.REJECTED}', '{gate.PRESENT}'))"
    )

    stage_dfs = {
        "parsing": read_with_source_columns(
            REJECTED_LINES, intake_batch_key(feed, run.at)
        ).selectExpr(*_SOURCE_COLUMNS, "reason AS outcome"),
        "cleansing": read_with_source_columns(
            feed.dropped, delivery_key(run.at)
        ).selectExpr(*_SOURCE_COLUMNS, "outcome", f"{feed.key} AS row_key"),
        "load": outcomes_df.join(failed_rules_df, "line_id", "left").selectExpr(
            *_SOURCE_COLUMNS,
            f"{outcome_sql} AS outcome",
            f"{feed.key} AS row_key",
            "rules",
        ),
    }
    return union_with_label("stage", stage_dfs).withColumn(
        "broken_rules", F.coalesce("rules", F.array())
    )
