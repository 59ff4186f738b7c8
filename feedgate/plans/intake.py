"""Ingest CSV files from a landing folder into staging and load them into the trusted layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import CLEANSING_STEPS, FEEDS
from feedgate.functions.text import literal
from feedgate.model import Feed, Field, Run
from feedgate.operators.cleansing import CleansingStep
from feedgate.operators.frames import create_inline_table, union_all
from feedgate.operators.parsing import ACCEPTED, REASONS, REJECTED, SKIPPED, parse_lines
from feedgate.plans.cleanse import write_cleansed
from feedgate.plans.load import run_load
from feedgate.plans.staging import delivery_key
from feedgate.runtime import run_in_parallel
from feedgate.sources.landing import Landing
from feedgate.sources.warehouse import Batch, Warehouse
from feedgate.tables import RECEIVED_LINES, REJECTED_LINES, SKIPPED_FILES

log = logging.getLogger(__name__)

# Source position fields, used when present in the input. Deduplication keeps the first row.
_LINE_ORDER = (
    Field("file_name"),
    Field("line_no", "bigint"),
    Field("line_id", "bigint"),
)


def ingest_lines(
    warehouse: Warehouse, feed: Feed, lines_df: DataFrame, delivered_at: datetime
) -> tuple[list[str], list[Batch]]:
    """Parse and write the lines of a delivery in one pass, without committing.

    Returns the folders of the parsed rows, and the batches of received and rejected lines.
    """
    parsed_df = parse_lines(feed, lines_df).selectExpr(
        "* EXCEPT (line)",
        f"if(verdict = '{ACCEPTED}', NULL, line) AS line",
        f"{literal(feed.name)} AS feed",
        f"{literal(delivered_at)} AS delivered_at",
    )
    partitions = warehouse.write_split(feed.staging, parsed_df, by="verdict")
    batch_key = intake_batch_key(feed, delivered_at)
    return partitions.of(ACCEPTED), [
        Batch(RECEIVED_LINES, list(partitions.values()), batch_key),
        Batch(REJECTED_LINES, partitions.of(REJECTED), batch_key),
    ]


def reload_staging(
    warehouse: Warehouse,
    landing: Landing,
    delivered_at: datetime,
    feeds: Sequence[Feed] = FEEDS,
    cleansing: Mapping[str, Sequence[CleansingStep]] | None = None,
    steps: Sequence[str] = (),
) -> None:
    """Atomically overwrite the staging tables with the contents of the files in ``landing``.

    Rejected lines and rows dropped by ``cleansing`` are stored with their reasons. ``steps`` are
    marked complete in the same commit.
    """
    if not landing.storage.exists(landing.root):
        raise FileNotFoundError(f"there is no landing folder at {landing.root}")
    lines_by_feed = {feed: landing.lines(feed) for feed in feeds}
    skipped_file_batches = (
        record_skipped_files(warehouse, landing, feed, delivered_at) for feed in feeds
    )
    warehouse.commit(
        *stage_lines(warehouse, lines_by_feed, delivered_at, cleansing),
        *skipped_file_batches,
        steps=steps,
    )


def stage_lines(
    warehouse: Warehouse,
    lines_by_feed: Mapping[Feed, DataFrame],
    delivered_at: datetime,
    cleansing: Mapping[str, Sequence[CleansingStep]] | None = None,
) -> list[Batch]:
    """Return batches that overwrite staging with parsed rows and record rejects and drops."""
    batch_key = delivery_key(delivered_at)

    def ingest_feed(feed: Feed) -> list[Batch]:
        staged_folders, batches = ingest_lines(
            warehouse, feed, lines_by_feed[feed], delivered_at
        )
        if cleansing and feed.name in cleansing:
            source_fields = [
                field
                for field in _LINE_ORDER
                if field.name in lines_by_feed[feed].columns
            ]
            staging_with_source = replace(
                feed.staging, fields=(*feed.staging.fields, *source_fields)
            )
            parsed_df = warehouse.read_folders(staging_with_source, staged_folders)
            staged_folders, dropped_folders = write_cleansed(
                warehouse, feed, parsed_df, cleansing[feed.name]
            )
            batches.append(Batch(feed.dropped, dropped_folders, batch_key))
        return [
            *batches,
            Batch(feed.staging, staged_folders, batch_key, replaces_table=True),
        ]

    return [
        batch
        for batches in run_in_parallel(warehouse.spark, ingest_feed, lines_by_feed)
        for batch in batches
    ]


def record_skipped_files(
    warehouse: Warehouse, landing: Landing, feed: Feed, delivered_at: datetime
) -> Batch:
    """Warn about a feed's landing files that Spark skips, and return a batch listing them."""
    paths = landing.storage.hidden_entries(landing.folder(feed))
    folders = []
    if paths:
        log.warning(
            "%d files are skipped for their names, such as %s", len(paths), paths[0]
        )
        rows = [(delivered_at, feed.name, path) for path in paths]
        skipped_df = create_inline_table(warehouse.spark, SKIPPED_FILES.columns, rows)
        folders.append(warehouse.write(SKIPPED_FILES, skipped_df))
    return Batch(SKIPPED_FILES, folders, key=landing.folder(feed))


def load_files(
    warehouse: Warehouse,
    landing: Landing,
    run: Run,
    feeds: Sequence[Feed] = FEEDS,
    cleansing: Mapping[str, Sequence[CleansingStep]] = CLEANSING_STEPS,
    strict: bool = False,
) -> DataFrame:
    """Read, cleanse, stage, load and audit the delivery in ``landing``. Safe to restart.

    Returns the load report with each table's ``data_lines`` and the number removed before
    staging, as ``parse_rejects`` and ``cleansed_away``.
    """
    staging_step = f"{run.id}: files staged"
    if not warehouse.has_step(staging_step):
        reload_staging(
            warehouse, landing, run.at, feeds, cleansing, steps=[staging_step]
        )
    report_df = run_load(warehouse, run, feeds, strict)

    line_counts_df = union_all(
        warehouse.read(RECEIVED_LINES, [intake_batch_key(feed, run.at)]).selectExpr(
            f"{literal(feed.log_name)} AS table_name",
            f"count_if(verdict != '{SKIPPED}') AS data_lines",
            f"count_if(verdict = '{REJECTED}') AS parse_rejects",
        )
        for feed in feeds
    )
    dropped_count = F.expr("data_lines - parse_rejects - population_count")
    return report_df.join(line_counts_df, "table_name").withColumn(
        "cleansed_away", dropped_count
    )


def file_counts(warehouse: Warehouse) -> DataFrame:
    """Count ``staged_rows`` and rejects by reason for each ingested ``feed`` and ``file_name``."""
    return (
        warehouse.read(RECEIVED_LINES)
        .groupBy("feed", "file_name")
        .agg(
            F.expr(f"count_if(verdict = '{ACCEPTED}') AS staged_rows"),
            *(
                F.expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in REASONS
            ),
        )
    )


def intake_batch_key(feed: Feed, delivered_at: datetime) -> str:
    """Return the batch key for a feed's delivery in the received and rejected lines tables."""
    return f"{feed.name} of {delivery_key(delivered_at)}"
