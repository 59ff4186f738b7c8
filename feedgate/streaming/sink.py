"""Helpers for running streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedgate.sources.warehouse import Batch, Warehouse


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent.

    The checkpoint is stored in the warehouse alongside the output tables. With a trigger
    ``interval`` such as ``"1 minute"`` the query keeps running; without one it processes all
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def start_exactly_once(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], Sequence[Batch]],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that atomically commits each ``write_batch`` result with its micro-batch ID.

    Spark replays a micro-batch if the query stopped before checkpointing it. Micro-batches that
    are already committed to the warehouse are skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.position(name):
            warehouse.commit(*write_batch(batch_df), positions={name: batch_id})

    return start_stream(warehouse, name, stream_df, process_batch, interval)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
