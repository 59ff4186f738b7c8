"""Streaming jobs that stage and load deliveries as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgate.custody import FEEDS
from feedgate.model import Feed
from feedgate.plans.intake import record_skipped_files, ingest_lines
from feedgate.plans.load import load_deliveries
from feedgate.plans.staging import delivery_key, stage_mixed_deliveries
from feedgate.sources.inbox import Inbox
from feedgate.sources.landing import Landing, mark_headers
from feedgate.sources.warehouse import Batch, Warehouse
from feedgate.streaming.sink import start_exactly_once, start_stream


def start_incremental_load(
    warehouse: Warehouse,
    inbox: Inbox,
    today: date | None = None,
    feeds: Sequence[Feed] = FEEDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each inbox delivery and run it through the entire load pipeline, oldest first.

    The trusted tables are the only state. Loads are keyed by delivery time, so a retried
    micro-batch completes any unfinished work and a resent delivery is a no-op. If ``today`` is not
    set, each load uses the date on which it runs.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        stage_mixed_deliveries(warehouse, batch_df, feeds)
        load_deliveries(warehouse, today or date.today(), feeds)

    return start_stream(
        warehouse, "incremental_load", inbox.stream(*feeds), process_batch, interval
    )


def start_csv_intake(
    warehouse: Warehouse,
    landing: Landing,
    feeds: Sequence[Feed] = FEEDS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start one stream per feed to stage new CSV files exactly once and quarantine invalid lines.

    Rows are stamped with their ingestion time. This differs between feeds, so load the accumulated
    rows in a single run rather than one delivery at a time.
    """

    def start_feed_query(feed: Feed) -> StreamingQuery:
        def stage_batch(lines_df: DataFrame) -> list[Batch]:
            now = datetime.now()
            staged_folders, audit_batches = ingest_lines(
                warehouse, feed, mark_headers(lines_df), now
            )
            skipped_files_batch = record_skipped_files(warehouse, landing, feed, now)
            return [
                Batch(feed.staging, staged_folders, delivery_key(now)),
                *audit_batches,
                skipped_files_batch,
            ]

        name = f"csv_intake_{feed.name}"
        return start_exactly_once(
            warehouse, name, landing.stream(feed), stage_batch, interval
        )

    return [start_feed_query(feed) for feed in feeds]
