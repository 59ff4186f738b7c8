"""Read the exceptions of a single run without scanning the files of other runs."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import literal
from feedgate.model import parse_run_time
from feedgate.sources.folder import FOLDER_EXPR, TableFolder, build_batch_key_lookup
from feedgate.sources.warehouse import Warehouse
from feedgate.tables import EXCEPTIONS, RUN_LOG


@dataclass(frozen=True)
class Request:
    """Filter for the exceptions of one run, optionally restricted by source table and rule.

    Selects the latest run at or before ``up_to``, even if it had no exceptions. If ``up_to`` is
    not set, selects the latest run that logged an exception.
    """

    up_to: datetime | None = None
    source_table: str | None = None
    rule_id: str | None = None


class ExceptionLog:
    """Per-run access to the exception log of a warehouse or an export."""

    def __init__(self, tables: TableFolder | Warehouse):
        self._tables = tables

    def run_of(self, criteria: Request) -> datetime | None:
        if criteria.up_to is None:
            return max(self._batches_by_run, default=None)
        run_times = {*self._batches_by_run, *self._scored_runs}
        return max(
            (run_time for run_time in run_times if run_time <= criteria.up_to),
            default=None,
        )

    def rows(self, criteria: Request = Request()) -> DataFrame:
        run_time = self.run_of(criteria)
        df = self._tables.read(
            EXCEPTIONS, sorted(self._batches_by_run.get(run_time, ()))
        )
        for column in ("source_table", "rule_id"):
            if (filter_value := getattr(criteria, column)) is not None:
                df = df.filter(F.col(column) == filter_value)
        return df.filter(f"snapshot_at = {literal(run_time)}")

    @cached_property
    def _batches_by_run(self) -> dict[datetime, set[str]]:
        """Batch keys grouped by run time.

        Loads encode the run time in their batch keys, so only other batches need to be scanned.
        """
        keys_by_run, unparsed_keys = defaultdict(set), []
        for key in self._tables.batch_keys(EXCEPTIONS):
            if run_time := parse_run_time(key):
                keys_by_run[run_time].add(key)
            else:
                unparsed_keys.append(key)
        if unparsed_keys:
            df = (
                self._tables.read(EXCEPTIONS, unparsed_keys)
                .selectExpr(FOLDER_EXPR, "snapshot_at")
                .dropna()
            )
            get_batch_keys = build_batch_key_lookup(
                self._tables, EXCEPTIONS, unparsed_keys
            )
            for folder, run_time in df.distinct().collect():
                keys_by_run[run_time] |= get_batch_keys(folder)
        return dict(keys_by_run)

    @cached_property
    def _scored_runs(self) -> list[datetime]:
        run_times_df = self._tables.read(RUN_LOG).select("run_at").dropna().distinct()
        return [run_time for (run_time,) in run_times_df.collect()]
