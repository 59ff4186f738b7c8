"""Status updates for the exception log. Each preserves all rows and all other columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import normalize_sql, normalize_value, literal
from feedgate.model import Feed
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, lookup
from feedgate.tables import IGNORED, OPEN, RESOLVED

# An issue is identified by table, rule and record key, regardless of how often it was logged.
ISSUE_KEY = f"struct(source_table, rule_id, {normalize_sql('pk_1')} AS pk_1)"


def has_status(status: str, column: str = "status") -> str:
    """Build a SQL predicate that matches ``status``.

    Data stewards enter statuses manually, so case and trailing spaces are ignored.
    """
    return f"{normalize_sql(column)} = {literal(normalize_value(status))}"


def get_latest_decisions(
    exceptions_df: DataFrame, submitted_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest decision for each issue that has one.

    A decision is a resolved or ignored row in the exception log or in ``submitted_df``, which has
    the schema of :data:`feedgate.tables.DECISIONS`. Resolved takes precedence on timestamp ties.
    """
    df = (
        exceptions_df
        if submitted_df is None
        else union_all([exceptions_df, submitted_df])
    )
    decisions_df = df.filter(
        f"pk_1 IS NOT NULL AND ({has_status(RESOLVED)} OR {has_status(IGNORED)})"
    )
    return decisions_df.groupBy(F.expr(ISSUE_KEY).alias(KEY)).agg(
        F.expr("max(snapshot_at) AS decided_at"),
        F.expr(
            f"max(snapshot_at) FILTER (WHERE {has_status(RESOLVED)}) AS resolved_at"
        ),
    )


def apply_decisions(exceptions_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Apply each issue's latest decision to open exceptions logged at or before that decision."""
    status_sql = f"if(resolved_at = decided_at, '{RESOLVED}', '{IGNORED}')"
    joined_df = lookup(exceptions_df, F.expr(ISSUE_KEY), decisions_df)
    return _close_exceptions(
        joined_df, exceptions_df.columns, "snapshot_at <= decided_at", status_sql
    )


def resolve_trusted_keys(
    exceptions_df: DataFrame, trusted_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Resolve open exceptions whose key exists in their feed's trusted table."""

    def build_join_key_sql(table: str, key: str) -> str:
        return f"struct({table} AS source_table, {normalize_sql(key)} AS pk_1)"

    trusted_keys_df = union_all(
        df.selectExpr(
            f"{build_join_key_sql(literal(feed.log_name), feed.key)} AS {KEY}",
            "true AS is_trusted",
        )
        for feed, df in trusted_dfs.items()
    )
    joined_df = lookup(
        exceptions_df,
        F.expr(build_join_key_sql("source_table", "pk_1")),
        trusted_keys_df,
    )
    return _close_exceptions(
        joined_df, exceptions_df.columns, "is_trusted", literal(RESOLVED)
    )


def _close_exceptions(
    df: DataFrame, columns: list[str], condition: str, status_sql: str
) -> DataFrame:
    updated_status_sql = (
        f"if({has_status(OPEN)} AND {condition}, {status_sql}, status) AS status"
    )
    return df.selectExpr(*(updated_status_sql if c == "status" else c for c in columns))
