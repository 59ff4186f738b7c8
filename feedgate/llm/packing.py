"""Pack tokenized documents into training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021). The packing plan uses only the histogram of chunk lengths, so its cost
depends on the sequence length rather than the corpus size. Chunks are assigned to slots in the plan
by their rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import get_shuffle_partitions, store, text_or_empty
from feedgate.llm.ragged import to_binary_array, parent_indices, concat_ranges
from feedgate.llm.tasks import Batches, map_batches
from feedgate.llm.tokenizing import DocumentTokenizer

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4
# Salt buckets are hashed to tasks, so several per task are needed to spread a skewed length evenly.
_SALT_BUCKETS_PER_TASK = 4


class Slot(NamedTuple):
    """Assigns consecutively ranked chunks of one length to ``offset`` in consecutive sequences.

    ``pieces`` is the number of chunks assigned.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document and pack the tokens into sequences.

    A document is split only if it exceeds ``sequence_length``. Each output row is a chunk with
    ``doc_id``, its ``start`` in the document, ``length``, the document's ``doc_tokens``, its ``ids``
    as little-endian unsigned 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence.

    A null or empty text produces only the end id. Every row is packed, including duplicates and
    rows with a null ``doc_id``. Chunks of equal length are ranked by a hash of ``doc_id`` and
    ``start``, so packing is deterministic for the same settings. Other columns are ignored, and
    empty input returns no rows.
    """
    chunks = chunk_documents(documents, tokenizer_file, end_id, sequence_length)
    return pack_chunks(chunks, sequence_length)


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int
) -> DataFrame:
    """Tokenize documents and materialize their chunks (first stage of :func:`pack_documents`)."""
    tokenizer = DocumentTokenizer(documents.sparkSession, tokenizer_file, end_id)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return store(
        map_batches(
            texts, partial(_chunk_batches, tokenizer, sequence_length), _CHUNKS_SCHEMA
        )
    )


def pack_chunks(chunks: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each chunk (second stage of :func:`pack_documents`).

    The ``ids`` column is not required.
    """
    slots = plan_slots(
        dict(chunks.groupBy("length").count().collect()), sequence_length
    )
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    plan_df = chunks.sparkSession.createDataFrame(pa.table(list(columns), Slot._fields))
    # Safe to broadcast: each length adds at most three patterns, regardless of corpus size.
    joined_df = _rank_within_length(chunks).join(F.broadcast(plan_df), "length")
    return joined_df.filter("rank >= first_rank AND rank < first_rank + pieces").select(
        *chunks.columns,
        F.expr("first_sequence + rank - first_rank AS sequence_id"),
        "offset",
    )


def plan_slots(histogram: Mapping[int, int], sequence_length: int) -> list[Slot]:
    """Build the packing plan by assigning chunks, longest first, to the least-filled packs.

    A pattern represents consecutive sequences with the same layout. When no pack has room, just
    enough empty packs are added to hold the remaining chunks of the current length.
    """
    patterns: list[tuple[int, int, int]] = []
    slots, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if not patterns or patterns[0][0] + length > sequence_length:
                n_new_packs = -((rank - count) // (sequence_length // length))
                heapq.heappush(patterns, (0, n_sequences, n_new_packs))
                n_sequences += n_new_packs
            offset, first_sequence, n_packs = heapq.heappop(patterns)
            n_assigned = min(n_packs, count - rank)
            slots.append(Slot(length, rank, n_assigned, first_sequence, offset))
            heapq.heappush(patterns, (offset + length, first_sequence, n_assigned))
            if n_assigned < n_packs:
                heapq.heappush(
                    patterns,
                    (offset, first_sequence + n_assigned, n_packs - n_assigned),
                )
            rank += n_assigned
    return slots


def assemble_sequences(
    chunks: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with its padded ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    Trainers need the lengths to prevent attention across document boundaries.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.rpad(concatenated_ids, _ID_BYTES * sequence_length, padding).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _chunk_batches(
    tokenizer: DocumentTokenizer, sequence_length: int, batches: Batches
) -> Batches:
    for batch, ids, doc_offsets in tokenizer.encode(batches):
        doc_tokens = np.diff(doc_offsets)
        chunk_counts = -(-doc_tokens // sequence_length)
        doc_indices = parent_indices(chunk_counts)
        starts = sequence_length * concat_ranges(0, chunk_counts)
        chunk_offsets = np.append(doc_offsets[doc_indices] + starts, doc_offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, chunk_offsets),
            }
        )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each chunk length, using salting to handle skewed lengths."""
    n_salt_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
        chunks.sparkSession
    )
    salted_df = chunks.withColumn(
        "share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_salt_buckets))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    bucket_counts = salted_df.groupBy("length", "share").count()
    bucket_offsets = bucket_counts.select(
        "length", "share", (running_total - F.col("count")).alias("earlier")
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(*chunks.columns)
    rank = F.col("earlier") + F.row_number().over(bucket_window) - 1
    return salted_df.join(bucket_offsets, ["length", "share"]).withColumn("rank", rank)
