"""DuckDB SQL queries that reproduce the results of the maintenance jobs."""

from feedgate.queries.loading_sql import LOG_NAMES
from feedgate.queries.rules_sql import KEYS, norm

_LOGS = ("dq_exceptions", "dq_run_log")
_FEED_TABLES = [f"{layer}_{feed}" for layer in ("stg", "trusted") for feed in KEYS]
_TABLES = (*_FEED_TABLES, *_LOGS, "user_access")

DELIVERIES = " UNION ".join(f"SELECT delivered_at FROM stg_{feed}" for feed in KEYS)


def _column_names(table: str) -> str:
    return f"(SELECT list(column_name) FROM (DESCRIBE {table})) AS column_names"


WAREHOUSE_SETUP = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {_column_names(table)}, 0::BIGINT AS rows_when_created,
               (SELECT count(*) FROM {table}) AS rows_after_second_setup"""
    for table in _TABLES
)

STAGING_APPEND_BY_DELIVERY = "\nUNION ALL\n".join(
    f"""SELECT d.delivered_at, '{feed}' AS feed, count(s.delivered_at) AS row_count,
               count(s.delivered_at) - count({key}) AS null_keys,
               count(DISTINCT {norm(key)}) AS distinct_keys
        FROM ({DELIVERIES}) d LEFT JOIN stg_{feed} s ON s.delivered_at = d.delivered_at
        GROUP BY d.delivered_at""" for feed, key in KEYS.items()
)

DELETE_STAGED_TRADES = f"""
    SELECT delivered_at, count(*) AS rows_before, count(t.transaction_id) AS deleted_rows,
           rows_before - deleted_rows AS rows_after,
           coalesce(sum(s.trade_amount) FILTER (t.transaction_id IS NULL), 0) AS amount_after
    FROM stg_trades s
    LEFT JOIN trusted_trades t ON {norm("t.transaction_id")} = {norm("s.transaction_id")}
    GROUP BY delivered_at"""

PURGE_LOGS = "\nUNION ALL\n".join(
    f"""SELECT '{log}' AS log_name, (SELECT count(*) FROM {log}) AS rows_before,
               0::BIGINT AS rows_after, {_column_names(log)}""" for log in _LOGS
)

EXCEPTION_TRIAGE = f"""
    WITH latest AS (
        SELECT source_table, rule_id, {norm("pk_1")} AS id, snapshot_at,
               if({norm("status")} = 'RESOLVED', 'Resolved', 'Ignored') AS decision
        FROM dq_exceptions WHERE {norm("status")} IN ('RESOLVED', 'IGNORED')
        QUALIFY 1 = row_number() OVER (
            PARTITION BY source_table, rule_id, id ORDER BY snapshot_at DESC, decision DESC))
    SELECT e.snapshot_at, e.source_table, e.rule_id, pk_1, status AS old_status,
           CASE WHEN {norm("status")} = 'OPEN' AND e.snapshot_at <= d.snapshot_at
                THEN decision ELSE status END AS new_status
    FROM dq_exceptions e
    LEFT JOIN latest d
           ON d.source_table = e.source_table AND d.rule_id = e.rule_id AND d.id = {norm("pk_1")}"""

_IS_TRUSTED = " OR ".join(
    f"""(source_table = '{LOG_NAMES[feed][0]}'
         AND {norm("pk_1")} IN (SELECT {norm(key)} FROM trusted_{feed}))"""
    for feed, key in KEYS.items()
)

AUTO_RESOLVE_EXCEPTIONS = f"""
    SELECT source_table, rule_id, count(*) FILTER (is_open) AS open_before,
           count(*) FILTER (is_open AND is_trusted) AS resolved_now,
           open_before - resolved_now AS open_after
    FROM (SELECT *, {norm("status")} = 'OPEN' AS is_open, {_IS_TRUSTED} AS is_trusted
          FROM dq_exceptions)
    GROUP BY source_table, rule_id"""
