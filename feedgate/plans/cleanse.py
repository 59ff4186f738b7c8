"""Cleansing job: export cleansed files and store every dropped row with its drop reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import CLEANSING_STEPS, FEEDS
from feedgate.model import Feed
from feedgate.operators.cleansing import KEPT, CleansingStep, cleanse, was_changed_sql
from feedgate.operators.frames import union_all
from feedgate.runtime import run_in_parallel
from feedgate.sources.landing import Landing
from feedgate.sources.warehouse import Batch, Warehouse


def write_cleansed(
    warehouse: Warehouse, feed: Feed, df: DataFrame, steps: Sequence[CleansingStep]
) -> tuple[list[str], list[str]]:
    """Cleanse and write rows in one pass. Return the folders of retained and of dropped rows."""
    partitions = warehouse.write_split(
        feed.staging, _cleanse_with_change_flag(df, steps), by="outcome"
    )
    return partitions.of(KEPT), [
        folder for outcome, folder in partitions.items() if outcome != KEPT
    ]


def export_cleansed_feeds(
    warehouse: Warehouse,
    target: Landing,
    feeds: Sequence[Feed] = FEEDS,
    cleansing: Mapping[str, Sequence[CleansingStep]] = CLEANSING_STEPS,
) -> DataFrame:
    """Cleanse the staged data, export it to ``target`` as CSV, and store the dropped rows.

    Returns ``row_count`` and ``changed_rows`` for each ``feed`` and ``outcome``.
    """

    def export_feed(feed: Feed) -> tuple[DataFrame, Batch]:
        df = warehouse.read(feed.staging)
        steps = cleansing.get(feed.name, ())
        flagged_df = _cleanse_with_change_flag(df, ())
        dropped_folders = []
        if steps:
            retained_folders, dropped_folders = write_cleansed(
                warehouse, feed, df, steps
            )
            df = warehouse.read_folders(feed.staging, retained_folders)
            flagged_df = warehouse.read_folders(
                feed.dropped, retained_folders + dropped_folders
            )
        target.export(feed, df)
        outcomes_df = flagged_df.select(
            F.lit(feed.name).alias("feed"), "outcome", "mended"
        )
        return outcomes_df, Batch(
            feed.dropped, dropped_folders, key=f"export {target.root}"
        )

    outcome_dfs, batches = zip(
        *run_in_parallel(warehouse.spark, export_feed, feeds), strict=True
    )
    warehouse.commit(*batches)
    return (
        union_all(outcome_dfs)
        .groupBy("feed", "outcome")
        .agg(
            F.count("*").alias("row_count"), F.count_if("mended").alias("changed_rows")
        )
    )


def _cleanse_with_change_flag(
    df: DataFrame, steps: Sequence[CleansingStep]
) -> DataFrame:
    return cleanse(df, steps).withColumn("mended", F.expr(was_changed_sql(steps)))
