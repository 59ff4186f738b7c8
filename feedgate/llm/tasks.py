"""Helpers for running NumPy and Arrow code in Spark tasks on slices of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.ragged import lengths_to_offsets, byte_view
from feedgate.runtime import create_scratch_folder
from feedgate.sources.storage import Storage

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from one slice of text fit in the CPU caches.
SLICE_BYTES = 1 << 20
_ARCHIVE_NAME = "feedgate-library.zip"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF, in slices of about ``size`` bytes of the first column."""
    _ship_library(SparkSession.active())

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        # Workers are reused, and Arrow's allocator retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        results = [
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0], size)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, result_type)(*columns)


def iter_slices(values: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` text bytes or list items, without splitting any value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    offsets = (
        values.offsets.to_numpy().astype(np.int64) if is_list else byte_view(values)[1]
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each can hold large arrays."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch[i : i + 1].to_pylist()


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], payload_col: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer ``keys`` to about ``size`` payload bytes of whole groups."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in iter_slices(batch[payload_col], size):
            rows = batch[row_slice]
            last_group_start = int(find_group_offsets(rows, keys)[-2])
            is_same_group = pending and all(
                pending[-1][key][-1] == rows[key][-1] for key in keys
            )
            if not is_same_group and (pending or last_group_start):
                yield pa.concat_batches([*pending, rows[:last_group_start]])
                pending = []
            pending.append(rows[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer ``keys``, followed by the row count."""
    key_values = np.stack([batch[key].to_numpy() for key in keys])
    is_boundary = (key_values[:, 1:] != key_values[:, :-1]).any(axis=0)
    return lengths_to_offsets(np.bincount(np.concatenate(([0], is_boundary.cumsum()))))


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so it need not be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if not package_dir.is_dir() or any(
        file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    scratch_dir = create_scratch_folder(spark, "library")
    storage = Storage(spark, scratch_dir)
    storage.create_file(scratch_dir, _ARCHIVE_NAME, buffer.getvalue())
    sc.addPyFile(storage.qualified(f"{scratch_dir}/{_ARCHIVE_NAME}"))
