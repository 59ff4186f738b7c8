"""DuckDB reference queries for the access reports and dashboard KPIs."""

from feedgate.queries.loading_sql import percent
from feedgate.queries.rules_sql import BROKEN_VALUE_RULES, norm

_ACCOUNT_JOIN = (
    f"trusted_accounts a ON {norm('a.account_number')} = {norm('t.account_number')}"
)

REGION_VISIBLE_ACCOUNTS = f"""
    SELECT * FROM trusted_accounts WHERE {norm("region")} IN (
        SELECT {norm("region")} FROM user_access
        WHERE {norm("user_email")} = 'DESK@BANK.EXAMPLE')"""

REGION_VISIBLE_TRADES = f"""
    SELECT * FROM trusted_trades WHERE {norm("account_number")} IN (
        SELECT {norm("account_number")} FROM ({REGION_VISIBLE_ACCOUNTS}))"""

ENTITLEMENT_REVIEW = f"""
    SELECT {norm("user_email")} AS user_email,
           list_sort(list(DISTINCT {norm("g.region")})) AS regions,
           count(DISTINCT a.account_number) AS visible_accounts,
           count(DISTINCT transaction_id) AS visible_trades
    FROM user_access g
    LEFT JOIN trusted_accounts a ON {norm("a.region")} = {norm("g.region")}
    LEFT JOIN trusted_trades t ON {norm("t.account_number")} = {norm("a.account_number")}
    GROUP BY 1"""

_QUASI_IDENTIFIERS = ", ".join(
    map(norm, ("currency_code", "account_type", "country", "region"))
)

MASKING_EXPOSURE = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS shown, count(*) AS row_count,
               count(*) FILTER (alike = 1) AS unique_rows, count(*) FILTER (alike < 5) exposed_rows
        FROM (SELECT count(*) OVER (PARTITION BY {partition_keys}) AS alike FROM trusted_accounts)"""
    for label, partition_keys in (
        ("attributes", _QUASI_IDENTIFIERS),
        (
            "attributes_and_last4",
            f"{_QUASI_IDENTIFIERS}, {norm('account_number[-4:]')}",
        ),
    )
)

REGIONAL_DASHBOARD_EXTRACT = f"""
    SELECT transaction_id, coalesce(nullif({norm("a.region")}, ''), 'UNKNOWN') AS region,
           account_type, country, security_name, asset_type, trade_date, status, t.currency_code,
           trade_amount
    FROM trusted_trades t LEFT JOIN {_ACCOUNT_JOIN}
    LEFT JOIN trusted_securities s ON {norm("s.security_id")} = {norm("t.security_id")}"""

SETTLEMENT_KPIS = f"""
    SELECT {norm("a.region")} AS region, date_trunc('month', trade_date)::DATE AS trade_month,
           {norm("t.currency_code")} AS currency_code, count(*) AS trades,
           count(*) FILTER ({norm("status")} = 'SETTLED') AS settled,
           count(*) FILTER ({norm("status")} = 'FAILED') AS failed,
           count(*) FILTER ({norm("status")} = 'PENDING') AS pending,
           sum(trade_amount) AS total_amount,
           avg(settlement_date - trade_date) FILTER ({norm("status")} = 'SETTLED')
               AS mean_settlement_days
    FROM trusted_trades t LEFT JOIN {_ACCOUNT_JOIN} GROUP BY 1, 2, 3"""

REGIONAL_QUALITY_KPIS = f"""
    SELECT *, {percent("bad_trades", "trades")} AS bad_pct FROM (
        SELECT CASE grouping(region, delivered_at) WHEN 0 THEN 'delivery' WHEN 1 THEN 'region'
                    ELSE 'total' END AS level,
               region, delivered_at, count(*) AS trades, count(*) FILTER (is_bad) AS bad_trades
        FROM (SELECT coalesce({norm("a.region")}, 'UNKNOWN') AS region, delivered_at, is_bad
              FROM (SELECT *, {BROKEN_VALUE_RULES} > 0 AS is_bad FROM stg_trades) t
              LEFT JOIN {_ACCOUNT_JOIN})
        GROUP BY ROLLUP (region, delivered_at))"""
