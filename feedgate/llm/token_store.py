"""On-disk storage for a tokenized corpus, supporting scans, random access and in-place search.

The token ids of all documents form one stream in ascending ``doc_id`` order. Directory layout:

``shards/``
    One compressed Parquet file per shard, a contiguous range of whole documents. Its single row
    holds the document ids and offsets, plus the bit planes and rank directory of a wavelet matrix
    of the tokens.
``parts/``
    The stream offset at which each write partition's shards begin.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.frames import text_or_empty
from feedgate.llm.ragged import to_binary_array, lengths_to_offsets
from feedgate.llm.tasks import Batches, iter_rows, map_batches
from feedgate.llm.tokenizing import DocumentTokenizer
from feedgate.llm.wavelet import WaveletMatrix

_SHARDS_SCHEMA = (
    "part long, start_in_part long, n_tokens long, doc_ids binary, doc_bounds binary, "
    "alphabet binary, planes binary, ranks binary"
)
_PARTITIONS_SCHEMA = "part long, part_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TOKENS_SCHEMA = "position long, token_id long, doc_id long, offset long"
_OCCURRENCES_PER_BATCH = 1 << 16


class TokenStore:
    """A token store located at ``path``. Each shard is searched by the task that reads it."""

    def __init__(self, spark: SparkSession, path: str):
        # Small enough to broadcast: one row per shuffle partition of the write.
        partitions = F.broadcast(
            spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{path}/parts")
        )
        shards = (
            spark.read.schema(_SHARDS_SCHEMA)
            .parquet(f"{path}/shards")
            .join(partitions, "part")
        )
        self._shards = shards.withColumn("start", F.expr("part_start + start_in_part"))

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 1 << 21,
    ) -> TokenStore:
        """Tokenize ``text``, append ``end_id`` to each document and write a new store.

        A shard is closed once it reaches ``shard_tokens``. Documents are never split, so it can
        exceed that size. Null or empty text is stored as just ``end_id``. Rows with the same
        ``doc_id`` are all stored, ordered by text; rows with a null ``doc_id`` cannot be ordered
        and are dropped. Other columns are ignored. Empty input produces an empty store.
        """
        spark = documents.sparkSession
        texts = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        ordered = (
            texts.dropna()
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
        )
        tokenizer = DocumentTokenizer(spark, tokenizer_path, end_id)
        shards = map_batches(
            ordered, partial(_build_shards, tokenizer, shard_tokens), _SHARDS_SCHEMA
        )
        shards.write.option("maxRecordsPerFile", 1).parquet(
            f"{path}/shards", compression="zstd"
        )

        written_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
        partition_sizes = sorted(
            written_shards.groupBy("part").sum("n_tokens").collect()
        )
        starts = accumulate((n_tokens for _, n_tokens in partition_sizes), initial=0)
        partitions = [
            (partition_id, start)
            for (partition_id, _), start in zip(partition_sizes, starts)
        ]
        columns = list(np.array(partitions, np.int64).reshape(-1, 2).T)
        partitions_df = spark.createDataFrame(pa.table(columns, ["part", "part_start"]))
        partitions_df.coalesce(1).write.parquet(f"{path}/parts")
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, stream ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""
        return map_batches(self._shards, _read_documents, _DOCUMENTS_SCHEMA)

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Look up tokens by stream position, ignoring out-of-range positions.

        Returns ``position``, ``token_id``, ``doc_id`` and the ``offset`` within that document.
        """
        unique_positions = np.unique(np.array(positions, np.int64))
        start, size = F.col("start"), F.col("n_tokens")
        contains_position = F.exists(
            F.lit(unique_positions), lambda pos: (pos >= start) & (pos < start + size)
        )
        return map_batches(
            self._shards.filter(contains_position),
            partial(_read_tokens_at, unique_positions),
            _TOKENS_SCHEMA,
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count ``occurrences`` per ``token_id``, omitting ids that never occur."""
        count_func = partial(_count, np.unique(np.array(token_ids, np.int64)))
        shard_counts = map_batches(
            self._shards, count_func, "token_id long, n long"
        ).filter("n > 0")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every occurrence of ``token_id``, with the same schema as :meth:`tokens_at`."""
        return map_batches(
            self._shards, partial(_find_occurrences, token_id), _TOKENS_SCHEMA
        )


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    doc_bounds: np.ndarray
    matrix: WaveletMatrix

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> pa.RecordBatch:
        doc_idx = np.searchsorted(self.doc_bounds, positions, "right") - 1
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token_id": token_ids.astype(np.int64),
                "doc_id": self.doc_ids[doc_idx],
                "offset": positions - self.doc_bounds[doc_idx],
            }
        )


def _build_shards(
    tokenizer: DocumentTokenizer, shard_tokens: int, batches: Batches
) -> Batches:
    start = 0
    for documents in _group_into_shards(tokenizer, shard_tokens, batches):
        doc_ids, token_arrays = zip(*documents)
        matrix = WaveletMatrix.build(np.concatenate(token_arrays))
        shard = {
            "part": TaskContext.get().partitionId(),
            "start_in_part": start,
            "n_tokens": matrix.size,
            "doc_ids": np.array(doc_ids, "<i8").tobytes(),
            "doc_bounds": lengths_to_offsets(
                np.array([len(ids) for ids in token_arrays])
            )
            .astype("<i8")
            .tobytes(),
        }
        yield pa.RecordBatch.from_pylist([shard | matrix.to_bytes()])
        start += matrix.size


def _group_into_shards(
    tokenizer: DocumentTokenizer, shard_tokens: int, batches: Batches
) -> Iterator[list[tuple[int, np.ndarray]]]:
    documents, n_tokens = [], 0
    for batch, ids, offsets in tokenizer.encode(batches):
        for doc_id, start, stop in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            documents.append((doc_id, ids[start:stop]))
            n_tokens += stop - start
            if n_tokens >= shard_tokens:
                yield documents
                documents, n_tokens = [], 0
    if documents:
        yield documents


def _load_shards(batches: Batches) -> Iterator[_Shard]:
    for row in iter_rows(batches):
        buffers = row["alphabet"], row["planes"], row["ranks"]
        doc_ids, offsets = (
            np.frombuffer(row[key], "<i8") for key in ("doc_ids", "doc_bounds")
        )
        matrix = WaveletMatrix.from_bytes(row["n_tokens"], *buffers)
        yield _Shard(row["start"], doc_ids, offsets, matrix)


def _read_documents(batches: Batches) -> Batches:
    for shard in _load_shards(batches):
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids": to_binary_array(shard.matrix.decode(), shard.doc_bounds),
            }
        )


def _read_tokens_at(wanted: np.ndarray, batches: Batches) -> Batches:
    for shard in _load_shards(batches):
        start, stop = np.searchsorted(
            wanted, (shard.start, shard.start + shard.matrix.size)
        )
        positions = wanted[start:stop] - shard.start
        yield shard.describe(positions, shard.matrix.access(positions))


def _count(token_ids: np.ndarray, batches: Batches) -> Batches:
    for shard in _load_shards(batches):
        yield pa.record_batch(
            {"token_id": token_ids, "n": shard.matrix.count(token_ids)}
        )


def _find_occurrences(token_id: int, batches: Batches) -> Batches:
    for shard in _load_shards(batches):
        (total,) = shard.matrix.count(np.array([token_id]))
        for start in range(0, total, _OCCURRENCES_PER_BATCH):
            positions = shard.matrix.occurrences(
                token_id, start, _OCCURRENCES_PER_BATCH
            )
            yield shard.describe(positions, np.full(len(positions), token_id))
