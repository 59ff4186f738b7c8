"""Parquet tables with atomic commits.

Spark writes each batch to a new folder that is not yet visible to readers. A commit then adds one
small manifest file referencing those folders. A job that fails before committing leaves no visible
changes, a commit can span multiple tables, and files are never overwritten or deleted.
"""

from __future__ import annotations

import copy
import re
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.model import Table
from feedgate.runtime import run_in_parallel
from feedgate.sources.manifest import Manifests
from feedgate.sources.storage import Storage

_CACHE_SIZE = 64
# Each row group is read by one task, so small row groups keep all cores busy even with few files.
_ROW_GROUP_BYTES = 4 << 20


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. Reopen the warehouse and restart the job."""


class SchemaError(ValueError):
    """The files' schema does not match the table's declared schema."""


@dataclass(frozen=True)
class Batch:
    """Written data folders to add to a table in a commit.

    Replaces any earlier batch with the same ``key``, or all earlier batches if ``replaces_table``
    is set. A batch with no folders only removes the batches it replaces.
    """

    table: Table
    folders: Sequence[str]
    key: str | None = None
    replaces_table: bool = False


class PartitionFolders(dict[str, str]):
    """Output folders of a partitioned write, keyed by partition value."""

    def of(self, *values: str) -> list[str]:
        """Return the folders for the given partition values, skipping any that are missing."""
        return [self[value] for value in values if value in self]


class Warehouse:
    """A snapshot of the tables under ``root`` at open time, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        self._manifests = Manifests(self._storage, f"{self.root}/manifests")
        self._lock = threading.Lock()
        # Written folders are immutable, so cache scans to avoid repeated file listing.
        self._scan = lru_cache(_CACHE_SIZE)(partial(_scan, spark))
        self._state = self._manifests.state(self._manifests.latest_version())

    @property
    def exists(self) -> bool:
        return self._state.version > 0

    def in_session(self, spark: SparkSession) -> Warehouse:
        """Return a copy that reads the same tables using the given Spark session."""
        clone = copy.copy(self)
        clone.spark, clone._scan = spark, lru_cache(_CACHE_SIZE)(partial(_scan, spark))
        return clone

    def folders(self, table: Table, keys: Iterable[str] | None = None) -> list[str]:
        """Return a table's committed folders, optionally limited to the given batch keys."""
        with self._lock:
            batches = self._batches(table)
            selected_keys = batches if keys is None else keys
            paths = [path for key in selected_keys for path in batches.get(key, ())]
        return [
            self.root + path[1:] if path.startswith("./") else path for path in paths
        ]

    def read(self, table: Table, keys: Iterable[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally limited to the given batch keys."""
        return self.read_folders(table, self.folders(table, keys))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read folders with the table's schema. With no folders, return an empty DataFrame."""
        return self._scan(table.schema, *folders)

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name."""
        for name, entry in self._state.tables.items():
            folders = self.folders(Table(entry["namespace"], name, ()))
            self._scan(entry["schema"], *folders).createOrReplaceTempView(name)

    def batch_keys(self, table: Table) -> list[str]:
        with self._lock:
            return list(self._batches(table))

    def declarations(self) -> dict[str, dict]:
        """Return the namespace, schema and constraints of each existing table, keyed by name."""
        return {
            name: {key: value for key, value in entry.items() if key != "batches"}
            for name, entry in self._state.tables.items()
        }

    def has_step(self, step: str) -> bool:
        """Return whether the named step has been committed, so jobs can skip completed work."""
        return step in self._state.steps

    def position(self, stream_name: str) -> int:
        """Return the stream's last committed micro-batch ID, or -1 if there is none."""
        return self._state.positions.get(stream_name, -1)

    def as_of(self, step: str) -> Warehouse:
        """Return a snapshot for time travel reads as of the commit that recorded ``step``."""
        snapshot = copy.copy(self)
        snapshot._state = self._manifests.state(self._state.steps[step])
        return snapshot

    def write(
        self, table: Table, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        """Write rows to a new, uncommitted folder of the table and return its path."""
        folder = f"{self.root}/{table.namespace}/{table.name}/{uuid4().hex}"
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy(*partition_by).parquet(folder)
        return folder

    def write_split(self, table: Table, rows: DataFrame, by: str) -> PartitionFolders:
        """Write rows partitioned by a column, so that one pass can populate multiple tables."""
        return self.parts(
            self.write(table, rows.withColumn("part", F.col(by)), ["part"])
        )

    def parts(self, folder: str) -> PartitionFolders:
        """Return the subfolders of a folder partitioned by ``part``, keyed by partition value."""
        names = self._storage.names(folder)
        return PartitionFolders(
            {unquote(name.removeprefix("part=")): f"{folder}/{name}" for name in names}
        )

    def commit(
        self,
        *batches: Batch,
        steps: Sequence[str] = (),
        positions: Mapping[str, int] | None = None,
    ) -> None:
        """Atomically commit batches along with completed steps and stream positions."""
        with self._lock:
            changes = [self._change(batch) for batch in batches]
            try:
                self._manifests.append(self._state, changes, steps, positions or {})
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root} changed since it was opened"
                ) from error

    def create(self, tables: Iterable[Table]) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        missing_tables = [
            table for table in tables if table.name not in self._state.tables
        ]
        for namespace in {table.namespace for table in missing_tables}:
            self._storage.make_folder(f"{self.root}/{namespace}")
        if missing_tables:
            self.commit(*(Batch(table, []) for table in missing_tables))

    def attach(self, paths_by_table: Mapping[Table, Sequence[str]]) -> None:
        """Register existing Parquet files by absolute path. They are read in place, never modified.

        Each path is added to a table only once, even if the table has since been overwritten. If
        any path has a missing column or a type mismatch, none of the paths are added.
        """
        batches_by_step = {
            f"{path} attached to {table.name}": Batch(table, [path])
            for table in paths_by_table
            for path in paths_by_table[table]
        }
        new_steps = [step for step in batches_by_step if not self.has_step(step)]
        new_batches = [batches_by_step[step] for step in new_steps]
        run_in_parallel(
            self.spark,
            lambda b: check_schema(self.spark, b.table, *b.folders),
            new_batches,
        )
        self.commit(*new_batches, steps=new_steps)

    def append(self, table: Table, rows: DataFrame, key: str | None = None) -> None:
        """Append rows to a table. Reusing a batch key replaces only that batch."""
        self.commit(
            Batch(table, [self.write(table, rows.selectExpr(*table.casts))], key)
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which may be derived from the same table."""
        folder = self.write(table, rows.selectExpr(*table.casts))
        self.commit(Batch(table, [folder], replaces_table=True))

    def truncate(self, *tables: Table) -> None:
        """Remove all rows from the given tables, keeping their schemas."""
        self.commit(*(Batch(table, [], replaces_table=True) for table in tables))

    def unused_folders(self) -> list[str]:
        """Return orphaned data folders: those that were replaced, purged or never committed.

        They are safe to delete once no job is running and no interrupted run awaits a restart.
        """
        tables = self._state.tables.values()
        referenced_paths = (
            path
            for table in tables
            for paths in table["batches"].values()
            for path in paths
        )
        referenced_folders = {
            "/".join(path.split("/")[:4]) for path in referenced_paths
        }
        return [
            f"{self.root}/{namespace}/{name}/{folder}"
            for namespace in sorted({table["namespace"] for table in tables})
            for name in self._storage.names(f"{self.root}/{namespace}")
            for folder in self._storage.names(f"{self.root}/{namespace}/{name}")
            if f"./{namespace}/{name}/{folder}" not in referenced_folders
        ]

    def _batches(self, table: Table) -> dict[str, list[str]]:
        return self._state.tables.get(table.name, {}).get("batches", {})

    def _relative(self, paths: Iterable[str]) -> list[str]:
        """Make paths under the root relative to it, so that the warehouse can be moved."""
        prefix = f"{self.root}/"
        return [
            f"./{path.removeprefix(prefix)}" if path.startswith(prefix) else path
            for path in paths
        ]

    def _change(self, batch: Batch) -> dict:
        table = batch.table
        change = {
            "table": table.name,
            "key": batch.key or uuid4().hex,
            "folders": self._relative(batch.folders),
            "replaces_table": batch.replaces_table,
        }
        if table.name not in self._state.tables:
            declaration = {"namespace": table.namespace, "schema": table.schema}
            change["declaration"] = declaration | {
                "constraints": list(table.constraints)
            }
        return change


def check_schema(spark: SparkSession, table: Table, path: str) -> None:
    """Validate Parquet files against the table schema, as missing columns would read as nulls."""
    storage = Storage(spark, path)
    if not storage.exists(path):
        raise FileNotFoundError(f"there is no {table.name} at {path}")
    actual_types = _read_column_types(spark, path, storage.modified_at(path))
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')} instead of {field.type}"
        for field in table.fields
        if _base_type(actual_types.get(field.name, ""))
        not in (_base_type(field.type), "void")
    ]
    if mismatches:
        raise SchemaError(f"{path} does not hold {table.name}: {'; '.join(mismatches)}")


@lru_cache(_CACHE_SIZE)
def _read_column_types(
    spark: SparkSession, path: str, modified_at: int
) -> dict[str, str]:
    """Return column types, cached by modification time since schema inference runs a Spark job."""
    return {name.lower(): dtype for name, dtype in spark.read.parquet(path).dtypes}


def _base_type(dtype: str) -> str:
    """Strip a type's width, precision and time zone; Spark converts or rejects such mismatches."""
    return re.sub(r"^(tiny|small|big)|_ntz$|\(.*", "", dtype)


def _scan(spark: SparkSession, schema: str, *folders: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders)
