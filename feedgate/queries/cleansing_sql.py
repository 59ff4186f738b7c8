"""DuckDB reference queries for the cleansing and repair reports."""

from feedgate.custody import FEEDS
from feedgate.model import Feed
from feedgate.queries.loading_sql import FULL_LOAD
from feedgate.queries.rules_sql import BAD_NUMBER, norm

_IS_SHORT = "regexp_full_match(account_number, '[0-9]{1,9}')"
_PADDED = (
    f"CASE WHEN {_IS_SHORT} THEN lpad(account_number, 10, '0') ELSE account_number END"
)

CLEANSE_ACCOUNTS = f"""
    SELECT *, CASE WHEN account_number IS NULL OR {BAD_NUMBER} THEN 'bad_number'
                   WHEN {norm("currency_code")} IN (
                       'AED', 'ARS', 'AUD', 'BRL', 'CAD', 'CLP', 'COP', 'EUR',
                       'GBP', 'INR', 'JPY', 'MXN', 'SGD', 'USD', 'ZAR') THEN 'kept'
                   ELSE 'bad_currency' END AS outcome
    FROM (SELECT account_number AS raw_account_number,
                 * EXCLUDE (delivered_at) REPLACE ({_PADDED} AS account_number)
          FROM stg_accounts)"""

_CLASSIFIED_ACTIONS = f"""
    SELECT * EXCLUDE (delivered_at),
           CASE WHEN amount IS NULL THEN 'no_amount'
                WHEN row_number() OVER alike = 1 THEN 'kept' ELSE 'copy' END AS outcome,
           first_value(action_id) OVER alike AS kept_id
    FROM stg_actions
    WINDOW alike AS (
        PARTITION BY {norm("security_id")}, {norm("action_type")}, action_date, amount
        ORDER BY action_id NULLS LAST, security_id NULLS LAST, action_type NULLS LAST)"""

CLEANSE_ACTIONS = f"SELECT * EXCLUDE (kept_id) FROM ({_CLASSIFIED_ACTIONS})"

CLEANSE_FEEDS = f"""
    SELECT feed, outcome, count(*) AS row_count, count(*) FILTER (changed) AS changed_rows
    FROM (SELECT 'accounts' AS feed, outcome, raw_account_number <> account_number AS changed
          FROM ({CLEANSE_ACCOUNTS})
          UNION ALL SELECT 'securities', 'kept', false FROM stg_securities
          UNION ALL SELECT 'trades', 'kept', false FROM stg_trades
          UNION ALL SELECT 'actions', outcome, false FROM ({CLEANSE_ACTIONS}))
    GROUP BY feed, outcome"""

CLEANSING_LINEAGE = f"""
    SELECT 'accounts' AS feed, raw_account_number AS row_key,
           if(outcome = 'kept', 'padded', outcome) AS change,
           if(outcome = 'bad_currency', 'currency_code', 'account_number') AS column_name,
           if(outcome = 'bad_currency', currency_code, raw_account_number) AS old_value,
           if(outcome = 'kept', account_number, NULL) AS new_value
    FROM ({CLEANSE_ACCOUNTS}) WHERE outcome <> 'kept' OR raw_account_number <> account_number
    UNION ALL
    SELECT 'actions', action_id, outcome, if(outcome = 'copy', 'action_id', 'amount'),
           if(outcome = 'copy', action_id, NULL), if(outcome = 'copy', kept_id, NULL)
    FROM ({_CLASSIFIED_ACTIONS}) WHERE outcome <> 'kept'"""

REPAIR_SECURITY_REFS = f"""
    WITH known AS (SELECT {norm("security_id")} AS id FROM stg_securities
                   UNION SELECT {norm("security_id")} FROM trusted_securities)
    SELECT action_id, security_id, cut.id AS repaired_security_id,
           if(cut.id IS NULL, 'orphan', 'repaired') AS outcome
    FROM stg_actions
    LEFT JOIN known whole ON whole.id = {norm("security_id")}
    LEFT JOIN known cut ON cut.id = {norm("left(security_id, 11)")}
    WHERE whole.id IS NULL"""

REPAIR_ACTION_IDS = f"""
    WITH staged AS (SELECT {norm("action_id")} AS id FROM stg_actions),
    used AS (SELECT id FROM staged UNION SELECT {norm("action_id")} FROM trusted_actions),
    truncated AS (SELECT id, count(*) AS staged_rows FROM staged
                  WHERE regexp_full_match(id, 'ACT[0-9]{{8}}') GROUP BY id),
    completions AS (SELECT *, id || unnest(range(10)) AS whole FROM truncated)
    SELECT c.id AS truncated_id, staged_rows,
           (count(*) FILTER (used.id IS NULL))::INT AS free_completions,
           CASE WHEN staged_rows = 1 AND free_completions = 1
                THEN min(whole) FILTER (used.id IS NULL) END AS repaired_id
    FROM completions c LEFT JOIN used ON used.id = whole
    GROUP BY c.id, staged_rows"""

REPAIR_TRADE_ACCOUNTS = f"""
    SELECT transaction_id, account_number AS raw_account_number, padded AS account_number,
           CASE WHEN padded IN (SELECT {norm("account_number")} FROM trusted_accounts)
                THEN 'trusted'
                WHEN padded IN (SELECT {norm(_PADDED)} FROM stg_accounts) THEN 'staged'
                ELSE 'none' END AS found_in
    FROM (SELECT *, {_PADDED} AS padded FROM stg_trades WHERE {_IS_SHORT})"""

FIRST_SECURITY_PER_ID = f"""
    SELECT id AS security_id, security_name, asset_type, isin, cusip,
           count(*) OVER (PARTITION BY id) AS copies
    FROM (SELECT *, {norm("security_id")} AS id FROM stg_securities)
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY id ORDER BY
        security_name NULLS FIRST, asset_type NULLS FIRST, isin NULLS FIRST, cusip NULLS FIRST)"""

TRADE_CONTENT = f"""{norm("account_number")}, {norm("security_id")}, trade_date, settlement_date,
    quantity, price, trade_amount, {norm("status")}, {norm("currency_code")}"""

REKEYED_TRADE_COPIES = f"""
    SELECT DISTINCT {norm("transaction_id")} AS copy_id,
           min({norm("transaction_id")}) OVER (PARTITION BY {TRADE_CONTENT}) AS kept_id
    FROM stg_trades WHERE transaction_id IS NOT NULL
    QUALIFY copy_id <> kept_id"""


def on_cleansed_rows(query: str) -> str:
    """Wrap a query on the staging tables so that it reads only the rows that pass cleansing."""
    return f"""
        WITH kept_accounts AS (FROM ({CLEANSE_ACCOUNTS}) WHERE outcome = 'kept'),
             kept_actions AS (FROM ({CLEANSE_ACTIONS}) WHERE outcome = 'kept')
        FROM (WITH stg_accounts AS (FROM kept_accounts), stg_actions AS (FROM kept_actions)
              FROM ({query}))"""


CLEANSING_GAIN = f"""
    SELECT variant, table_name, population_count, violations_count, violations_pct, pass_fail,
           promoted
    FROM (SELECT 'raw' AS variant, * FROM ({FULL_LOAD})
          UNION ALL SELECT 'cleansed', * FROM ({on_cleansed_rows(FULL_LOAD)}))"""

REPAIR_GAIN = f"""
    WITH repaired_trades AS MATERIALIZED (
        SELECT t.* REPLACE (coalesce(r.account_number, t.account_number) AS account_number)
        FROM stg_trades t
        LEFT JOIN (SELECT DISTINCT raw_account_number, account_number
                   FROM ({REPAIR_TRADE_ACCOUNTS}) WHERE found_in <> 'none') r
               ON r.raw_account_number = {norm("t.account_number")}),
    repaired_actions AS MATERIALIZED (
        SELECT a.* REPLACE (coalesce(repaired_id, a.action_id) AS action_id,
                            coalesce(repaired_security_id, a.security_id) AS security_id)
        FROM stg_actions a
        LEFT JOIN ({REPAIR_ACTION_IDS}) ON truncated_id = {norm("a.action_id")}
        LEFT JOIN (SELECT DISTINCT {norm("security_id")} AS id, repaired_security_id
                   FROM ({REPAIR_SECURITY_REFS})) r ON r.id = {norm("a.security_id")})
    SELECT variant, table_name, violations_count, violations_pct, quarantined, promoted
    FROM (SELECT 'raw' AS variant, * FROM ({FULL_LOAD})
          UNION ALL SELECT 'repaired', * FROM (
              WITH stg_trades AS (FROM repaired_trades), stg_actions AS (FROM repaired_actions)
              FROM ({FULL_LOAD})))
    WHERE rule_id IN ('TRX_All', 'CA_All')"""


def _control_totals_sql(feed: Feed) -> str:
    text_fields = [field for field in feed.fields if field.is_text]
    reject_conditions = [
        f"length({field.name}) > {field.width}" for field in text_fields
    ]
    reject_conditions += [
        f"year({f.name}) NOT BETWEEN 1 AND 9999"
        for f in feed.fields
        if f.type == "date"
    ]
    null_count = " + ".join(
        f"(nullif({name}::VARCHAR, '') IS NULL)::INT" for name in feed.columns
    )
    return f"""
        SELECT '{feed.name}' AS feed, count(*) AS kept_rows,
               count(*) FILTER (NOT fits) AS rejected_rows, count(*) FILTER (fits) AS staged_rows,
               count(*) FILTER (fits AND regexp_matches(text, '[\\n\\r]')) AS multiline_rows,
               coalesce(sum({null_count}) FILTER (fits), 0)::BIGINT AS null_values,
               coalesce(sum(length(text)) FILTER (fits), 0)::BIGINT AS text_length
        FROM (SELECT *, ({" OR ".join(reject_conditions)}) IS NOT TRUE AS fits,
                     concat({", ".join(field.name for field in text_fields)}) AS text
              FROM stg_{feed.name})"""


CLEANSED_FILES_TO_STAGING = on_cleansed_rows(
    " UNION ALL ".join(map(_control_totals_sql, FEEDS))
)
