"""Streaming source for an inbox of typed deliveries.

A delivery is a folder with Parquet files under ``feed=<feed name>/`` for each feed. Producers move
the completed folder into the inbox, so a micro-batch never contains a partial delivery.
"""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from feedgate.functions.text import literal
from feedgate.model import Feed, Table
from feedgate.operators.frames import union_all
from feedgate.sources.storage import Storage


def delivery_table(*feeds: Feed) -> Table:
    """Merge the feeds' staging schemas into one table. Rows populate only their feed's columns."""
    fields = {field.name: field for feed in feeds for field in feed.staging.fields}
    return Table("staging", "deliveries", tuple(fields.values()))


class Inbox:
    """Incoming deliveries stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._storage = Storage(spark, root)
        self._storage.make_folder(root)

    def stream(self, *feeds: Feed, session: SparkSession | None = None) -> DataFrame:
        """Stream the given feeds' rows from new deliveries, adding a ``feed`` name column."""
        feed_names = ",".join(feed.name for feed in feeds)
        reader = (session or self.spark).readStream.schema(
            delivery_table(*feeds).schema
        )
        df = reader.option("maxFileAge", "36500d").parquet(
            f"{self.root}/*/feed={{{feed_names}}}"
        )
        feed_path_expr = "substring_index(_metadata.file_path, '/feed=', -1)"
        return df.selectExpr("*", f"substring_index({feed_path_expr}, '/', 1) AS feed")

    def pack(self, dfs_by_feed: Mapping[Feed, DataFrame], outbox: str) -> list[str]:
        """Write one folder per ``delivered_at`` in a new ``outbox``; return them oldest first."""
        deliveries_df = union_all(
            df.selectExpr(
                "*", "delivered_at AS delivery", f"{literal(feed.name)} AS feed"
            )
            for feed, df in dfs_by_feed.items()
        )
        deliveries_df.write.partitionBy("delivery", "feed").parquet(outbox)
        return [f"{outbox}/{name}" for name in self._storage.names(outbox)]

    def post(self, delivery_path: str) -> None:
        """Move a delivery folder written by :meth:`pack` into the inbox."""
        self._storage.move(delivery_path, f"{self.root}/delivery-{uuid4().hex}")
