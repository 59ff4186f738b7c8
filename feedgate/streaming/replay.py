"""Replay stored data through a stream for backfills or pre-production testing.

The data is sent in waves and the streaming queries are restarted for each wave, so a replay also
exercises checkpoint recovery.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedgate.model import Feed
from feedgate.runtime import create_scratch_folder
from feedgate.sources.inbox import Inbox
from feedgate.sources.landing import Landing
from feedgate.streaming.sink import await_all


def replay_deliveries(
    spark: SparkSession,
    dfs_by_feed: Mapping[Feed, DataFrame],
    start_query: Callable[[Inbox], StreamingQuery],
    num_waves: int = 2,
) -> None:
    """Replay staged rows as deliveries, oldest first, through the query from ``start_query``."""
    scratch_folder = create_scratch_folder(spark, "replay")
    inbox = Inbox(spark, f"{scratch_folder}/inbox")
    for wave in _split_into_waves(
        inbox.pack(dfs_by_feed, f"{scratch_folder}/outbox"), num_waves
    ):
        for delivery_path in wave:
            inbox.post(delivery_path)
        await_all([start_query(inbox)])


def replay_files(
    archive_df: DataFrame,
    feeds: Sequence[Feed],
    start_queries: Callable[[Landing], Sequence[StreamingQuery]],
    num_waves: int = 2,
) -> None:
    """Restore archived files and replay them through the queries from ``start_queries``."""
    spark = archive_df.sparkSession
    scratch_folder = create_scratch_folder(spark, "replay")
    outbox = Landing(spark, f"{scratch_folder}/outbox")
    landing = Landing(spark, f"{scratch_folder}/landing")
    outbox.restore(archive_df, feeds)
    waves_by_feed = {
        feed: _split_into_waves(outbox.storage.names(outbox.folder(feed)), num_waves)
        for feed in feeds
    }
    for wave_index in range(num_waves):
        for feed in feeds:
            source = outbox.folder(feed)
            target = landing.folder(feed)
            landing.storage.make_folder(target)
            for name in waves_by_feed[feed][wave_index]:
                landing.storage.move(f"{source}/{name}", f"{target}/{name}")
        await_all(start_queries(landing))


def _split_into_waves(items: Sequence[str], num_waves: int) -> list[Sequence[str]]:
    wave_size = math.ceil(len(items) / num_waves)
    return [items[i * wave_size : (i + 1) * wave_size] for i in range(num_waves)]
