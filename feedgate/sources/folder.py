"""Read-only access to a folder of tables."""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import PurePosixPath
from typing import Protocol
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from feedgate.model import Table
from feedgate.runtime import create_scratch_folder
from feedgate.sources.storage import Storage
from feedgate.sources.warehouse import Batch, Warehouse, check_schema

# SQL expression for the parent folder of a row's source file.
FOLDER_EXPR = "left(_metadata.file_path, length(_metadata.file_path) - length(_metadata.file_name)) _folder"
_EXPORT = "export"


class TableSource(Protocol):
    """Interface for reading tables, implemented by :class:`TableFolder` and :class:`Warehouse`."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read a table using its declared schema."""

    def in_session(self, spark: SparkSession) -> TableSource:
        """Return a copy that reads the same tables using the given Spark session."""


class TableFolder:
    """A warehouse root, or an export that stores each table as ``<table name>.parquet``.

    Each exported table is treated as a single batch and must match its declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._stored = Warehouse(spark, str(folder))

    def in_session(self, spark: SparkSession) -> TableFolder:
        clone = copy.copy(self)
        clone.spark, clone._stored = spark, self._stored.in_session(spark)
        return clone

    def batch_keys(self, table: Table) -> list[str]:
        return self._stored.batch_keys(table) if self._stored.exists else [_EXPORT]

    def folders(self, table: Table, keys: Iterable[str] | None = None) -> list[str]:
        if self._stored.exists:
            return self._stored.folders(table, keys)
        return [f"{self._stored.root}/{table.name}.parquet"] * (
            keys is None or _EXPORT in keys
        )

    def has(self, table: Table) -> bool:
        return all(
            Storage(self.spark, path).exists(path) for path in self.folders(table)
        )

    def read(self, table: Table, keys: Iterable[str] | None = None) -> DataFrame:
        if not self._stored.exists:
            check_schema(self.spark, table, *self.folders(table))
        return self._stored.read_folders(table, self.folders(table, keys))

    def working_copy(self, *tables: Table) -> Warehouse:
        """Shallow-clone the given tables into a scratch warehouse. No file is copied or changed."""
        warehouse = Warehouse(
            self.spark, create_scratch_folder(self.spark, "warehouse")
        )
        if self._stored.exists:
            batches = (
                (table, key) for table in tables for key in self.batch_keys(table)
            )
            warehouse.commit(
                *(Batch(t, self.folders(t, [key]), key) for t, key in batches)
            )
        elif tables:
            warehouse.attach({table: self.folders(table) for table in tables})
        return warehouse


def build_batch_key_lookup(
    source: TableFolder | Warehouse, table: Table, keys: Iterable[str]
) -> Callable[[str], set[str]]:
    """Return a function mapping a :data:`FOLDER_EXPR` value to its candidate batch ``keys``."""
    keys_by_path = defaultdict(set)
    keys_by_parent = defaultdict(set)
    for key in keys:
        for location in source.folders(table, [key]):
            path = _url_to_path(quote(location, safe=":/"))
            keys_by_path[path].add(key)
            # An attached path may be a single file rather than a folder.
            if path.suffix:
                keys_by_parent[path.parent].add(key)

    def get_batch_keys(folder: str) -> set[str]:
        path = _url_to_path(folder)
        matched_keys = keys_by_parent[path].union(
            *(keys_by_path[p] for p in (path, *path.parents))
        )
        return matched_keys or set().union(*keys_by_path.values())

    return get_batch_keys


def _url_to_path(url: str) -> PurePosixPath:
    return PurePosixPath(unquote(urlsplit(url).path))
