"""DuckDB reference queries for the audits."""

from feedgate.custody import ACCOUNTS, FEEDS, DRIFT_COLUMNS, TRADES
from feedgate.model import Field
from feedgate.queries.cleansing_sql import TRADE_CONTENT
from feedgate.queries.loading_sql import load_outcomes_sql
from feedgate.queries.rules_sql import KNOWN_ACCOUNTS, KNOWN_SECURITIES, norm

FEED_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{feed.name}' AS feed, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
               min(size)::INT AS min_length, max(size)::INT AS max_length
        FROM (SELECT {field.name} AS value, {"length(value)" if field.is_text else "NULL"} AS size
              FROM stg_{feed.name})"""
    for feed in FEEDS
    for field in feed.fields
)


def _drift_sql(feed_name: str, field: Field) -> str:
    digit_count = f"length(trunc(abs({field.name}::DECIMAL(20,2)))::BIGINT::VARCHAR)"
    bucket = (
        norm(field.name) if field.is_text else f"sign({field.name}) * {digit_count}"
    )
    return f"""
        SELECT '{feed_name}' AS feed, '{field.name}' AS column_name, delivered_at,
               sum(n)::BIGINT AS row_count,
               coalesce(sum(n) FILTER (usual IS NULL), 0)::BIGINT AS unseen_rows,
               round(1 - sum(least(share, coalesce(usual, 0))), 6) AS distance
        FROM (SELECT delivered_at, {bucket} AS band, count(*) AS n,
                     n / sum(n) OVER (PARTITION BY delivered_at) AS share
              FROM stg_{feed_name} GROUP BY 1, 2) s
        LEFT JOIN (SELECT {bucket} AS band, count(*) / sum(count(*)) OVER () AS usual
                   FROM trusted_{feed_name} GROUP BY 1) t ON t.band IS NOT DISTINCT FROM s.band
        GROUP BY delivered_at"""


DELIVERY_DRIFT = "\nUNION ALL\n".join(
    _drift_sql(feed.name, feed.field(name))
    for feed in FEEDS
    for name in DRIFT_COLUMNS[feed.name]
)


def _layer_audit_sql(layer: str, source_template: str) -> str:
    ctes = ", ".join(
        f"{feed.name} AS ({source_template.format(feed=feed.name)})" for feed in FEEDS
    )
    account_key = norm("account_number")
    security_key = norm("security_id")
    return f"""
        SELECT '{layer}' AS layer, * FROM (
            WITH {ctes}
            SELECT 'Accounts' AS measure, count(*) AS total FROM accounts
            UNION ALL SELECT 'Securities', count(*) FROM securities
            UNION ALL SELECT 'Transactions', count(*) FROM trades
            UNION ALL SELECT 'Corporate_Actions', count(*) FROM actions
            UNION ALL SELECT 'Bad_Account_FK', count(*) FROM trades
                WHERE ({account_key} IN (SELECT {account_key} FROM accounts)) IS NOT TRUE
            UNION ALL SELECT 'Bad_Security_FK', count(*) FROM trades
                WHERE ({security_key} IN (SELECT {security_key} FROM securities)) IS NOT TRUE
            UNION ALL SELECT 'Dup_Txn', count(*) FROM (
                SELECT 1 FROM trades WHERE transaction_id IS NOT NULL
                GROUP BY {norm("transaction_id")} HAVING count(*) > 1))"""


POST_LOAD_AUDIT = f"""
    {_layer_audit_sql("trusted", "FROM trusted_{feed}")}
    UNION ALL {_layer_audit_sql("ungated", "FROM trusted_{feed} UNION ALL BY NAME FROM stg_{feed}")}"""

DUPLICATE_TRADE_AUDIT = f"""
    SELECT {norm("transaction_id")} AS transaction_id, count(*) AS copies,
           count(delivered_at) AS staged_copies, count(DISTINCT delivered_at) AS deliveries,
           count(DISTINCT row({TRADE_CONTENT})) AS versions
    FROM (FROM stg_trades UNION ALL BY NAME FROM trusted_trades) t
    WHERE t.transaction_id IS NOT NULL
    GROUP BY 1 HAVING count(*) > 1"""

TRADE_RECONCILIATION = f"""
    SELECT fate, {norm("currency_code")} AS currency_code, count(*) AS trades,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(trade_amount), 0) AS total_amount
    FROM ({load_outcomes_sql("trades")}) GROUP BY 1, 2"""

MISSING_PARENT_IMPACT = f"""
    WITH named AS (
        SELECT 'account' AS parent_kind, {norm("left(account_number, 10)")} AS parent_id,
               true AS by_trade FROM stg_trades
        UNION ALL SELECT 'security', {norm("security_id")}, true FROM stg_trades
        UNION ALL SELECT 'security', {norm("security_id")}, false FROM stg_actions),
    known AS (SELECT 'account' AS parent_kind, id AS parent_id FROM ({KNOWN_ACCOUNTS})
              UNION ALL SELECT 'security', id FROM ({KNOWN_SECURITIES})),
    sent AS (SELECT 'account' AS parent_kind, {norm("account_number")} AS parent_id,
                    'refused' AS cause FROM stg_accounts
             UNION SELECT 'security', {norm("security_id")}, 'refused' FROM stg_securities)
    SELECT parent_kind, parent_id, count(*) FILTER (by_trade) AS blocked_trades,
           count(*) FILTER (NOT by_trade) AS blocked_actions,
           coalesce(any_value(cause), 'never_sent') AS cause
    FROM named ANTI JOIN known USING (parent_kind, parent_id)
    LEFT JOIN sent USING (parent_kind, parent_id)
    WHERE parent_id IS NOT NULL GROUP BY parent_kind, parent_id"""


def _name_if_changed(field: Field) -> str:
    staged = f"s.{field.name}"
    trusted = f"t.{field.name}"
    if field.is_text:
        staged, trusted = norm(staged), norm(trusted)
    return f"if({staged} IS DISTINCT FROM {trusted}, ['{field.name}'], [])"


IGNORED_CORRECTIONS = f"""
    SELECT s.transaction_id, delivered_at,
           flatten([{", ".join(map(_name_if_changed, TRADES.attributes))}]) AS changed_columns,
           t.trade_amount AS trusted_amount, s.trade_amount AS staged_amount
    FROM stg_trades s JOIN trusted_trades t
      ON {norm("t.transaction_id")} = {norm("s.transaction_id")}
    WHERE len(changed_columns) > 0"""

_DIFFERENCES = "".join(
    f"""
    UNION SELECT id, 'differs', '{field.name}', s.{field.name}::VARCHAR, t.{field.name}::VARCHAR
    FROM s JOIN t USING (id) WHERE s.{field.name} IS DISTINCT FROM t.{field.name}"""
    for field in ACCOUNTS.attributes
)

ATTRIBUTE_LINEAGE = f"""
    WITH s AS (SELECT *, {norm("account_number")} AS id FROM stg_accounts WHERE id IS NOT NULL),
         t AS (SELECT *, {norm("account_number")} AS id FROM trusted_accounts)
    SELECT id AS account_number, 'only_staged' AS change, NULL::VARCHAR AS column_name,
           NULL::VARCHAR AS staged_value, NULL::VARCHAR AS trusted_value
    FROM s ANTI JOIN t USING (id)
    UNION SELECT id, 'only_trusted', NULL, NULL, NULL FROM t ANTI JOIN s USING (id)
    {_DIFFERENCES}"""
