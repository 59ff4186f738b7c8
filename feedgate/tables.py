"""Tables shared by all feeds. Each feed declares its own staging, trusted and quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from feedgate.model import DELIVERED_AT, RUN_AT, Feed, Field, Table

OPEN = "Open"
RESOLVED = "Resolved"
IGNORED = "Ignored"

# Data quality exception log: one row per failing record, rule and run.
EXCEPTIONS = Table(
    "staging",
    "dq_exceptions",
    (
        Field("snapshot_at", "timestamp_ntz"),
        Field("source_table"),
        Field("rule_id"),
        Field("severity"),
        Field("reason"),
        Field("pk_1"),
        Field("owner"),
        Field("status"),
        Field("details_json"),
    ),
)

# The exception log plus an audit column holding each row's status before triage changed it.
TRIAGED_LOG = replace(EXCEPTIONS, fields=(*EXCEPTIONS.fields, Field("old_status")))

# Data steward decisions. Each sets the status of an issue's exceptions logged up to snapshot_at.
DECISIONS = Table(
    "landing",
    "decisions",
    (
        Field("source_table"),
        Field("rule_id"),
        Field("pk_1"),
        Field("status"),
        Field("snapshot_at", "timestamp_ntz"),
    ),
)

# One data quality score per table and run.
RUN_LOG = Table(
    "staging",
    "dq_run_log",
    (
        RUN_AT,
        Field("table_name"),
        Field("rule_id"),
        Field("rule_desc"),
        Field("violations_count", "bigint"),
        Field("population_count", "bigint"),
        Field("violations_pct", "decimal(5,2)"),
        Field("pass_fail"),
    ),
)

# Row-level access grants: the regions whose accounts each user may view.
GRANTS = Table("trusted", "user_access", (Field("user_email"), Field("region")))

# Per-run scores with two additional row counts. Shares its data files with the run log.
RUN_SCORES = Table(
    "audit",
    "run_scores",
    (
        *RUN_LOG.fields,
        Field("exception_rows", "bigint"),
        Field("trusted_before", "bigint"),
    ),
)

# The outcome of each row a load wrote. Shares its data files with the trusted and quarantine tables.
ROW_OUTCOMES = Table(
    "audit", "row_fates", (RUN_AT, Field("table_name"), Field("fate"), Field("cause"))
)

# Row, orphan and duplicate counts in the trusted layer after each load, and the change it caused.
AUDIT_LOG = Table(
    "audit",
    "audit_log",
    (RUN_AT, Field("measure"), Field("total", "bigint"), Field("change", "bigint")),
)

# Landing files and folders that were skipped because their names begin with "_" or ".".
SKIPPED_FILES = Table(
    "quarantine", "skipped_files", (DELIVERED_AT, Field("feed"), Field("path"))
)

# One row per ingested line. Shares its data files with the staging and rejected lines tables.
RECEIVED_LINES = Table(
    "audit",
    "received_lines",
    (
        DELIVERED_AT,
        Field("feed"),
        Field("file_name"),
        Field("verdict"),
        Field("reason"),
    ),
)

# Raw input lines that could not be staged.
REJECTED_LINES = Table(
    "quarantine",
    "rejected_lines",
    (
        DELIVERED_AT,
        Field("feed"),
        Field("file_name"),
        Field("line"),
        Field("reason"),
        Field("column_name"),
    ),
)

# Delivered CSV files, archived line by line. Line 1 of a file is its header.
FEED_LINES = Table(
    "landing",
    "feed_lines",
    (
        Field("line_id", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("line_no", "bigint"),
        Field("line"),
    ),
)


def core_tables(feeds: Sequence[Feed]) -> list[Table]:
    """Return each feed's staging and trusted tables, the exception and run logs, and the grants."""
    staging_tables = [feed.staging for feed in feeds]
    return [
        *staging_tables,
        *(feed.trusted for feed in feeds),
        EXCEPTIONS,
        RUN_LOG,
        GRANTS,
    ]
