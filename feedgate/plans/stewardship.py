"""Jobs that keep the exception log and the quarantine up to date between loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.custody import FEEDS
from feedgate.functions.text import literal
from feedgate.model import Feed, Field, Run, Table
from feedgate.operators.frames import union_all
from feedgate.operators.replay import (
    get_first_trusted_times,
    find_releasable_rows,
    compute_release_times,
)
from feedgate.operators.rules import build_exception_records
from feedgate.operators.triage import (
    apply_decisions,
    get_latest_decisions,
    resolve_trusted_keys,
)
from feedgate.plans.load import Load
from feedgate.plans.maintenance import batches_holding, rewrite_batches
from feedgate.plans.preview import Preview
from feedgate.plans.staging import delivery_key, stage_deliveries
from feedgate.runtime import materialize
from feedgate.sources.warehouse import Batch, Warehouse
from feedgate.tables import EXCEPTIONS, TRIAGED_LOG

# Rewritten batches also store each row's status just before the triage that wrote them.
_TRIAGED_EXCEPTIONS = replace(
    EXCEPTIONS, fields=(*EXCEPTIONS.fields, Field("status_before"))
)


def log_exceptions(
    warehouse: Warehouse, run: Run, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Append all staged rows' violations to the log without promoting rows. Idempotent per run."""
    step = f"{run.id}: exceptions logged"
    if warehouse.has_step(step):
        return
    preview = Preview(warehouse, run.today, feeds)
    records = union_all(
        build_exception_records(feed, preview.violations(feed), run) for feed in feeds
    )
    partitions = warehouse.write_split(EXCEPTIONS, records, by="status")
    warehouse.commit(
        Batch(EXCEPTIONS, list(partitions.values()), key=step), steps=[step]
    )


def triage_log(
    warehouse: Warehouse, submitted: DataFrame | None = None, feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Close the open exceptions of each issue with a decision in the log or in ``submitted``.

    In the same pass, resolve other open exceptions whose key is now trusted in one of ``feeds``.
    Return the updated log, with each row's status before this call as ``old_status``.
    """
    decisions = materialize(get_latest_decisions(warehouse.read(EXCEPTIONS), submitted))
    trusted = {feed: warehouse.read(feed.trusted) for feed in feeds}

    def close_exceptions(df: DataFrame) -> DataFrame:
        triaged = apply_decisions(df, decisions)
        return resolve_trusted_keys(triaged, trusted) if trusted else triaged

    return _update_log(warehouse, close_exceptions)


def auto_resolve(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Resolve open exceptions whose key is now trusted, without applying any decisions.

    Return the updated log in the same form as :func:`triage_log`.
    """
    trusted = {feed: warehouse.read(feed.trusted) for feed in feeds}
    return _update_log(warehouse, lambda df: resolve_trusted_keys(df, trusted))


def orphan_quarantine_table(feed: Feed) -> Table:
    """Return the quarantine table for rows whose only violation is a missing parent."""
    return Table("quarantine", f"{feed.name}_awaiting_parents", feed.staging.fields)


def replay_quarantine(warehouse: Warehouse, feed: Feed, today: date) -> DataFrame:
    """Replay the deliveries not yet loaded, retrying orphan rows after each one.

    Return every row whose only violation is a missing parent, with ``released_at``. Overwrite
    :func:`orphan_quarantine_table` with the rows that no delivery releases.
    """
    parent_trusted_times = {
        parent.name: get_first_trusted_times(
            parent,
            warehouse.read(parent.staging),
            warehouse.read(parent.trusted),
            today,
        )
        for parent in feed.parents
    }
    orphans = compute_release_times(
        feed, warehouse.read(feed.staging), parent_trusted_times, today
    )
    table = orphan_quarantine_table(feed)
    partitions = warehouse.write_split(
        table, orphans.withColumn("waits", F.isnull("released_at")), "waits"
    )
    warehouse.commit(Batch(table, partitions.of("true"), replaces_table=True))
    result_table = replace(
        table, fields=(*table.fields, Field("released_at", "timestamp_ntz"))
    )
    return warehouse.read_folders(result_table, list(partitions.values()))


def retry_quarantined_rows(
    warehouse: Warehouse, run: Run, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Reload quarantined rows whose missing parents have arrived, as a separate delivery.

    The delivery is removed from staging once loaded, or a later load would read each row twice.
    """

    def build_retry_delivery(feed: Feed) -> DataFrame:
        parents = {
            parent.name: warehouse.read(parent.trusted) for parent in feed.parents
        }
        quarantined = warehouse.read(feed.held)
        trusted = warehouse.read(feed.trusted)
        releasable = find_releasable_rows(feed, quarantined, trusted, parents)
        return releasable.selectExpr("*", f"{literal(run.at)} AS delivered_at")

    child_feeds = [feed for feed in feeds if feed.parents]
    if not warehouse.has_step(run.id):
        stage_deliveries(
            warehouse, {feed: build_retry_delivery(feed) for feed in child_feeds}
        )
    Load(warehouse, run, feeds, batch=delivery_key(run.at)).execute()
    warehouse.commit(
        *(Batch(feed.staging, [], delivery_key(run.at)) for feed in child_feeds)
    )


def _update_log(
    warehouse: Warehouse, close_exceptions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite only the batches (and thus runs) in which ``close_exceptions`` changes a status."""

    def update_statuses(df: DataFrame) -> DataFrame:
        updated = close_exceptions(df.withColumn("status_before", F.col("status")))
        old_status = F.expr("if(status != status_before, status_before, old_status)")
        return updated.withColumn("old_status", old_status)

    changed_batches = batches_holding(
        warehouse,
        TRIAGED_LOG,
        lambda df: update_statuses(df).filter("status != status_before"),
    )
    warehouse.commit(
        *rewrite_batches(warehouse, TRIAGED_LOG, update_statuses, changed_batches)
    )
    unchanged_batches = sorted({*warehouse.batch_keys(EXCEPTIONS)} - {*changed_batches})
    unchanged = warehouse.read(EXCEPTIONS, unchanged_batches).withColumn(
        "old_status", F.col("status")
    )
    return unchanged.union(warehouse.read(_TRIAGED_EXCEPTIONS, changed_batches))
