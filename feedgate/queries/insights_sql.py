"""DuckDB reference queries for the insights that have an exact, deterministic result."""

from feedgate.queries.rules_sql import BROKEN_VALUE_RULES, norm

FREQUENT_OFFENDER_ACCOUNTS = f"""
    SELECT {norm("t.account_number")} AS account_number, count(*) AS approx_bad_trades,
           (sum(count(*)) OVER ())::BIGINT AS all_bad_trades
    FROM stg_trades t WHERE t.account_number IS NOT NULL AND {BROKEN_VALUE_RULES} > 0
    GROUP BY 1 QUALIFY approx_bad_trades >= all_bad_trades / 500"""

SECURITY_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE listed AS (
        SELECT {norm("security_id")} AS id, {norm("s.isin")} AS isin, {norm("s.cusip")} AS cusip
        FROM (FROM stg_securities UNION ALL BY NAME FROM trusted_securities) s
        WHERE security_id IS NOT NULL),
    codes AS (SELECT id, isin AS code FROM listed WHERE regexp_full_match(isin, '[A-Z0-9]{{12}}')
              UNION SELECT id, cusip FROM listed WHERE regexp_full_match(cusip, '[A-Z0-9]{{9}}')),
    spokes AS (SELECT id, min(id) OVER (PARTITION BY code) AS hub FROM codes),
    links(source, target) AS (SELECT id, hub FROM spokes UNION SELECT hub, id FROM spokes),
    reached(origin, id) AS (
        SELECT id, id FROM listed WHERE id NOT IN (SELECT id FROM spokes WHERE hub < id)
        UNION SELECT origin, target FROM reached JOIN links ON source = id AND origin < target)
    SELECT id AS security_id, min(origin) AS cluster_id,
           count(*) OVER (PARTITION BY min(origin)) AS cluster_size
    FROM reached GROUP BY id"""

PRICE_OUTLIERS = f"""
    WITH history AS (
        SELECT {norm("security_id")} AS id, list_sort(list(price)) AS prices,
               (count(*) + 1) // 2 AS middle
        FROM trusted_trades WHERE price > 0 GROUP BY 1 HAVING count(*) >= 10),
    norms AS (
        SELECT id, prices[middle] AS median_price,
               list_sort([abs(p - prices[middle]) FOR p IN prices])[middle] AS deviation
        FROM history)
    SELECT transaction_id, security_id, price, median_price, deviation::DECIMAL(18,2) AS deviation
    FROM stg_trades JOIN norms ON id = {norm("security_id")}
    WHERE abs(price::DECIMAL(30,2) - median_price) > 10 * norms.deviation::DECIMAL(30,2)
      AND 10 * abs(price::DECIMAL(30,2) - median_price) > median_price"""
