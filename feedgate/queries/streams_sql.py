"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from feedgate.queries import rules_sql
from feedgate.queries.intake_sql import DATA_LINES
from feedgate.queries.loading_sql import (
    LOG_NAMES,
    REJECT_CONDITIONS,
    PASS_FAIL_COLUMNS,
    first_trusted_times_sql,
)
from feedgate.queries.rules_sql import BROKEN_VALUE_RULES, KEYS, TODAY, norm
from feedgate.queries.upkeep_sql import DELIVERIES


def _parent_not_yet_trusted_sql(foreign_key: str, parents_sql: str) -> str:
    return f"NOT EXISTS (FROM ({parents_sql}) p WHERE p.id = {norm(foreign_key)} AND since <= delivered_at)"


_MISSING_ACCOUNT = _parent_not_yet_trusted_sql(
    "left(account_number, 10)",
    first_trusted_times_sql("accounts", rules_sql.VALID_ACCOUNT),
)
_MISSING_SECURITY = _parent_not_yet_trusted_sql(
    "security_id", first_trusted_times_sql("securities")
)

# Conditions that flag a row as an exception, evaluated per delivery.
_VIOLATION_CONDITIONS = {
    "accounts": f"{rules_sql.BAD_NUMBER} OR {rules_sql.BAD_CURRENCY}",
    "securities": "copies > 1 OR id IS NULL",
    "trades": f"{BROKEN_VALUE_RULES} > 0 OR {_MISSING_ACCOUNT} OR {_MISSING_SECURITY} OR copies > 1",
    "actions": f"action_date > {TODAY} OR {rules_sql.BAD_ACTION_TYPE} OR {_MISSING_SECURITY}",
}


def _incremental_loads_sql(feed: str) -> str:
    """Build the SQL for a feed's per-delivery load report.

    A key is ``promoted`` in the first delivery where it is valid, and ``present`` in later ones.
    """
    key = norm(KEYS[feed])
    logged_key = "coalesce(id, '(NULL)')" if feed == "securities" else "id"
    return f"""
        WITH counted AS (
            SELECT *, {key} AS id, count(*) OVER (PARTITION BY delivered_at, {key}) AS copies
            FROM stg_{feed}),
        checked AS (
            SELECT id, delivered_at, coalesce({_VIOLATION_CONDITIONS[feed]}, false) AS is_bad,
                   coalesce(id IS NULL OR copies > 1 OR {REJECT_CONDITIONS[feed]}, false) AS is_unfit
            FROM counted),
        judged AS (
            SELECT *, CASE
                WHEN id IS NOT NULL AND bool_or(is_bad) OVER (PARTITION BY delivered_at, id)
                THEN 'quarantined'
                WHEN id IN (SELECT {key} FROM trusted_{feed}) OR delivered_at
                     > min(delivered_at) FILTER (NOT is_bad AND NOT is_unfit) OVER (PARTITION BY id)
                THEN 'present'
                WHEN is_unfit THEN 'rejected' ELSE 'promoted' END AS fate
            FROM checked),
        loads AS (
            SELECT delivered_at, count(fate) AS population_count,
                   count(DISTINCT {logged_key}) FILTER (is_bad) AS violations_count,
                   count(*) FILTER (fate = 'quarantined') AS quarantined,
                   count(*) FILTER (fate = 'present') AS present,
                   count(*) FILTER (fate = 'rejected') AS rejected,
                   count(*) FILTER (fate = 'promoted') AS promoted
            FROM ({DELIVERIES}) LEFT JOIN judged USING (delivered_at) GROUP BY delivered_at)
        SELECT delivered_at, '{LOG_NAMES[feed][0]}' AS table_name, population_count,
               violations_count, {PASS_FAIL_COLUMNS}, quarantined, present, rejected, promoted,
               (sum(promoted) OVER (ORDER BY delivered_at))::BIGINT
                   + (SELECT count(*) FROM trusted_{feed}) AS trusted_rows
        FROM loads"""


STREAM_INCREMENTAL_LOAD = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_incremental_loads_sql(feed)})" for feed in KEYS
)

STREAM_CSV_INTAKE = f"""
    SELECT feed, file_name, count(*) - count(reason) AS staged_rows,
           count(*) FILTER (reason = 'malformed') AS malformed,
           count(*) FILTER (reason = 'bad_value') AS bad_value,
           count(*) FILTER (reason = 'too_wide') AS too_wide
    FROM ({DATA_LINES}) GROUP BY feed, file_name"""

STREAM_DAILY_TRADE_QUALITY = f"""
    SELECT trade_date, count(*) AS trades,
           count(*) FILTER (trade_date < delivered_at::DATE - 7) AS late_trades,
           count(*) FILTER (broken > 0) AS bad_trades, sum(broken)::BIGINT AS exception_rows
    FROM (SELECT *, {BROKEN_VALUE_RULES} AS broken FROM stg_trades) GROUP BY trade_date"""

STREAM_DUPLICATE_TRADE_ALERTS = f"""
    WITH seen AS (SELECT {norm("transaction_id")} AS id, delivered_at, count(*) AS n
                  FROM stg_trades GROUP BY 1, 2)
    SELECT a.id AS transaction_id, a.delivered_at, min(b.delivered_at) AS first_delivered_at,
           a.n AS copies, sum(b.n)::BIGINT AS earlier_copies
    FROM seen a JOIN seen b ON b.id = a.id AND b.delivered_at < a.delivered_at GROUP BY ALL"""

STREAM_PARENT_WAIT = f"""
    SELECT transaction_id, account_number, delivered_at,
           if(earliest <= delivered_at + INTERVAL 336 HOUR, earliest, NULL) AS account_delivered_at,
           CASE WHEN account_delivered_at IS NULL THEN 'unmatched'
                WHEN account_delivered_at > delivered_at THEN 'waited'
                ELSE 'on_time' END AS outcome
    FROM stg_trades
    LEFT JOIN (SELECT {norm("account_number")} AS id, min(delivered_at) AS earliest
               FROM stg_accounts GROUP BY 1) ON id = {norm("account_number")}
    WHERE account_number IS NOT NULL
      AND {norm("account_number")} NOT IN (SELECT {norm("account_number")} FROM trusted_accounts)"""
