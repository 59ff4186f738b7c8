"""DuckDB SQL equivalents of the load queries."""

from feedgate.queries import rules_sql
from feedgate.queries.rules_sql import KEYS, norm, is_duplicate_key_sql

RUN_AT = "TIMESTAMP '2025-09-12 20:00:00'"

# Maps each feed to its (logged table name, score rule ID, score description).
LOG_NAMES = {
    "accounts": ("staging.Accounts_Staging", "ACCT_All", "All account rules"),
    "securities": ("staging.Securities_Staging", "SEC_All", "All security rules"),
    "trades": ("staging.Transactions_Staging", "TRX_All", "All trade rules"),
    "actions": ("staging.Corporate_Actions_Staging", "CA_All", "All action rules"),
}

EXCEPTIONS_BY_FEED = {
    "accounts": rules_sql.ACCOUNT_EXCEPTIONS,
    "securities": rules_sql.SECURITY_EXCEPTIONS,
    "trades": f"{rules_sql.TRADE_VALUE_EXCEPTIONS} UNION ALL {rules_sql.TRADE_KEY_EXCEPTIONS}",
    "actions": rules_sql.ACTION_EXCEPTIONS,
}

# Conditions that reject a row that passed the rules, in addition to a null or duplicate key.
REJECT_CONDITIONS = {
    "accounts": "investor_name IS NULL",
    "securities": "false",
    "trades": f"""trade_date IS NULL OR quantity IS NULL OR price IS NULL OR trade_amount IS NULL
        OR price < 0 OR {rules_sql.BAD_STATUS}""",
    "actions": "action_type IS NULL OR action_date IS NULL",
}


def load_outcomes_sql(feed: str) -> str:
    """Build SQL that returns a feed's staged rows with their load outcome in the `fate` column."""
    key = KEYS[feed]
    return f"""
        SELECT *, CASE
            WHEN {norm(key)} IN (SELECT {norm("pk_1")} FROM ({EXCEPTIONS_BY_FEED[feed]})
                                 WHERE rule_id <> 'SEC_NullID') THEN 'quarantined'
            WHEN {norm(key)} IN (SELECT {norm(key)} FROM trusted_{feed}) THEN 'present'
            WHEN {key} IS NULL OR {is_duplicate_key_sql(feed)} OR {REJECT_CONDITIONS[feed]} THEN 'rejected'
            ELSE 'promoted' END AS fate
        FROM stg_{feed}"""


def percent(numerator: str, denominator: str) -> str:
    """Build a SQL percentage expression, rounded half up to two decimal places."""
    thousandths = f"100000 * {numerator} // greatest({denominator}, 1)"
    return f"((({thousandths}) + 5) // 10 * 0.01)::DECIMAL(5,2)"


PASS_FAIL_COLUMNS = f"""{percent("violations_count", "population_count")} AS violations_pct,
    CASE WHEN population_count = 0 THEN 'N/A' WHEN violations_count = 0 THEN 'Pass'
         ELSE 'Fail' END AS pass_fail"""

FULL_LOAD = "\nUNION ALL\n".join(
    f"""SELECT '{table_name}' AS table_name, '{rule_id}' AS rule_id, population_count,
               exception_rows, violations_count, {PASS_FAIL_COLUMNS}, quarantined, present, rejected,
               promoted, promoted + (SELECT count(*) FROM trusted_{feed}) AS trusted_rows
        FROM (SELECT count(*) AS population_count,
                     count(*) FILTER (fate = 'quarantined') AS quarantined,
                     count(*) FILTER (fate = 'present') AS present,
                     count(*) FILTER (fate = 'rejected') AS rejected,
                     count(*) FILTER (fate = 'promoted') AS promoted
              FROM ({load_outcomes_sql(feed)}))
        POSITIONAL JOIN (SELECT count(*) AS exception_rows,
                                count(DISTINCT {norm("pk_1")}) AS violations_count
                         FROM ({EXCEPTIONS_BY_FEED[feed]}))"""
    for feed, (table_name, rule_id, _) in LOG_NAMES.items()
)

LOAD_PREVIEW = FULL_LOAD

LOAD_RESTART = f"""
    SELECT moment, table_name,
           trusted_rows - if(moment = 'stopped' AND rule_id IN ('TRX_All', 'CA_All'), promoted, 0)
               AS trusted_rows,
           exception_rows, 1::BIGINT AS score_rows
    FROM (SELECT *, unnest(['stopped', 'restarted', 'repeated']) AS moment FROM ({FULL_LOAD}))"""

LOAD_RERUN = f"""
    SELECT {RUN_AT} + to_hours(again) AS run_at, table_name, exception_rows, violations_count,
           present + again * promoted AS present, (1 - again) * promoted AS promoted, trusted_rows,
           (1 + again) * exception_rows
               + (SELECT count(*) FROM dq_exceptions WHERE source_table = table_name) AS log_rows
    FROM (SELECT *, unnest([0, 1]) AS again FROM ({FULL_LOAD}))"""


def _promoted_rows_sql(feed: str, replace_clause: str = "") -> str:
    columns = f"* EXCLUDE (delivered_at, fate) {replace_clause}"
    return f"SELECT {columns} FROM ({load_outcomes_sql(feed)}) WHERE fate = 'promoted'"


_TRUNCATE_CURRENCY = "REPLACE (left(currency_code, 3) AS currency_code)"
PROMOTE_ACCOUNTS = _promoted_rows_sql("accounts", _TRUNCATE_CURRENCY)
PROMOTE_SECURITIES = _promoted_rows_sql("securities")
PROMOTE_TRADES = _promoted_rows_sql("trades", _TRUNCATE_CURRENCY)
PROMOTE_ACTIONS = _promoted_rows_sql("actions")

_REASON = """CASE
    WHEN rule_id IN ('ACCT_BadLen', 'TRX_AcctLen') THEN 'Account number must be ten digits'
    WHEN rule_id LIKE '%CurrencyFmt' THEN 'Currency must be three letters'
    WHEN rule_id LIKE '%MissingSecurity' THEN 'Security is not trusted'
    WHEN rule_id = 'SEC_NullID' THEN 'Security has no id'
    WHEN rule_id = 'SEC_DupID' THEN 'Security id is repeated'
    WHEN rule_id = 'TRX_FutureTrade' THEN 'Trade is dated after the run'
    WHEN rule_id = 'TRX_BadSettlement' THEN 'Settled without a usable date'
    WHEN rule_id = 'TRX_NegAmount' THEN 'Amount is negative'
    WHEN rule_id = 'TRX_NonPosQty' THEN 'Quantity is not positive'
    WHEN rule_id = 'TRX_MissingAccount' THEN 'Account is not trusted'
    WHEN rule_id = 'TRX_DupTxnID' THEN 'Trade id is repeated'
    WHEN rule_id = 'CA_FutureDate' THEN 'Action is dated after the run'
    WHEN rule_id = 'CA_BadType' THEN 'Unknown kind of action' END"""

EXCEPTION_LOG_APPEND = "SELECT * FROM dq_exceptions" + "".join(f"""
    UNION ALL SELECT {RUN_AT}, '{log_names[0]}', rule_id, severity, {_REASON}, pk_1, owner, 'Open', NULL
    FROM ({EXCEPTIONS_BY_FEED[feed]})""" for feed, log_names in LOG_NAMES.items())

_DESCRIPTION = " ".join(
    f"WHEN '{rule_id}' THEN '{description}'"
    for _, rule_id, description in LOG_NAMES.values()
)

RUN_LOG_APPEND = f"""
    SELECT * FROM dq_run_log
    UNION ALL SELECT {RUN_AT}, table_name, rule_id, CASE rule_id {_DESCRIPTION} END,
                     violations_count, population_count, violations_pct, pass_fail
    FROM ({FULL_LOAD})"""


def _held_row_causes_sql(feed: str) -> str:
    violations = [(is_duplicate_key_sql(feed), "primary_key")]
    violations += [
        (f"{column} IS NULL", f"not_null({column})")
        for column in rules_sql.REQUIRED_COLUMNS[feed].split()
    ]
    violations += [
        (predicate, f"check({name})")
        for check_feed, name, predicate in rules_sql.FAILED_CHECKS
        if check_feed == feed
    ]
    cause_arrays = ", ".join(
        f"if({predicate}, ['{name}'], [])" for predicate, name in violations
    )
    return f"""
        SELECT '{LOG_NAMES[feed][0]}' AS table_name, fate,
               if(fate = 'quarantined', rules, flatten([{cause_arrays}])) AS causes
        FROM ({load_outcomes_sql(feed)})
        LEFT JOIN (SELECT {norm("pk_1")} AS id, list(DISTINCT rule_id) AS rules
                   FROM ({EXCEPTIONS_BY_FEED[feed]}) WHERE rule_id <> 'SEC_NullID' GROUP BY 1)
               ON id = {norm(KEYS[feed])}
        WHERE fate IN ('quarantined', 'rejected')"""


HELD_ROW_CAUSES = f"""
    SELECT table_name, fate, cause, count(*) AS held_rows,
           count(*) FILTER (len(causes) = 1) AS sole_cause_rows
    FROM (SELECT *, unnest(causes) AS cause FROM ({" UNION ALL ".join(map(_held_row_causes_sql, KEYS))}))
    GROUP BY ALL"""


def first_trusted_times_sql(feed: str, valid_predicate: str = "true") -> str:
    """Build SQL that returns each parent ID and the earliest delivery time at which it is trusted."""
    key = norm(KEYS[feed])
    return f"""
        SELECT id, min(delivered_at) AS since
        FROM (SELECT {key} AS id, '-infinity'::TIMESTAMP AS delivered_at FROM trusted_{feed}
              UNION ALL SELECT {key}, delivered_at FROM stg_{feed}
              GROUP BY 1, 2 HAVING count(*) = 1 AND bool_and({valid_predicate}))
        GROUP BY id"""


QUARANTINE_REPLAY = f"""
    SELECT transaction_id, delivered_at,
           CASE WHEN a.since IS NOT NULL AND s.since IS NOT NULL
                THEN greatest(a.since, s.since) END AS released_at
    FROM (FROM stg_trades
          QUALIFY count(*) OVER (PARTITION BY delivered_at, {norm("transaction_id")}) = 1)
    LEFT JOIN ({first_trusted_times_sql("accounts", rules_sql.VALID_ACCOUNT)}) a
           ON a.id = {norm("left(account_number, 10)")}
    LEFT JOIN ({first_trusted_times_sql("securities")}) s ON s.id = {norm("security_id")}
    WHERE transaction_id IS NOT NULL AND {rules_sql.BROKEN_VALUE_RULES} = 0
      AND (a.since <= delivered_at AND s.since <= delivered_at) IS NOT TRUE"""


def _exact_duplicates_sql(feed: str) -> str:
    """Build SQL that returns normalized keys whose rows are all exact duplicates, with row counts."""
    return f"""
        SELECT {norm(KEYS[feed])} AS id, sum(n)::BIGINT AS copies
        FROM (SELECT * EXCLUDE (delivered_at), count(*) AS n FROM stg_{feed} GROUP BY ALL)
        WHERE id IS NOT NULL GROUP BY id HAVING count(*) = 1 AND copies > 1"""


_CORRECTED_CTES = ", ".join(
    f"""edited_{feed} AS MATERIALIZED (
            FROM stg_{feed}
            QUALIFY ({norm(key)} IN (SELECT id FROM ({_exact_duplicates_sql(feed)}))) IS NOT TRUE
                 OR row_number() OVER (PARTITION BY {norm(key)}) = 1),
        loaded_{feed} AS MATERIALIZED (FROM trusted_{feed} UNION ALL {_promoted_rows_sql(feed)})"""
    for feed, key in KEYS.items()
)
_TABLE_OVERRIDE_CTES = ", ".join(
    f"stg_{feed} AS (FROM edited_{feed}), trusted_{feed} AS (FROM loaded_{feed})"
    for feed in KEYS
)
_EDIT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{LOG_NAMES[feed][0]}' AS table_name, coalesce(sum(copies), 0)::BIGINT deleted_rows,
               count(*) AS inserted_rows FROM ({_exact_duplicates_sql(feed)})"""
    for feed in KEYS
)
_OUTCOME_COLUMNS = """population_count, violations_count, pass_fail, quarantined, present, rejected,
    promoted, trusted_rows"""

CORRECT_AND_RELOAD = f"""
    WITH {_CORRECTED_CTES}
    SELECT {RUN_AT} AS run_at, table_name, 0::BIGINT AS deleted_rows, 0::BIGINT AS inserted_rows,
           {_OUTCOME_COLUMNS}
    FROM ({FULL_LOAD})
    UNION ALL SELECT {RUN_AT} + INTERVAL 1 HOUR, table_name, deleted_rows, inserted_rows, {_OUTCOME_COLUMNS}
    FROM (WITH {_TABLE_OVERRIDE_CTES} FROM ({FULL_LOAD})) JOIN ({_EDIT_COUNTS}) USING (table_name)"""
