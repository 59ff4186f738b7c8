"""DuckDB SQL equivalents of the exception log and run log reports."""

from feedgate.queries.rules_sql import TODAY, norm

_KEY = norm("pk_1")

RECENT_RUNS = """
    SELECT (row_number() OVER (ORDER BY run_at DESC, table_name, rule_id, rule_desc,
            violations_count, population_count, violations_pct, pass_fail))::INT AS position, *
    FROM dq_run_log QUALIFY position <= 100"""

SCORE_TREND = """
    WITH runs AS (
        SELECT table_name, run_at, sum(violations_count) AS v, sum(population_count) AS p
        FROM dq_run_log GROUP BY 1, 2 HAVING p > 0)
    SELECT table_name, run_at, v / p AS rate, lag(v / p) OVER history AS previous_rate,
           sum(v) OVER baseline / sum(p) OVER baseline AS baseline_rate,
           (SELECT count(*) FROM runs a
            WHERE a.table_name = r.table_name AND a.run_at <= r.run_at AND NOT EXISTS (
                SELECT 1 FROM runs b WHERE b.table_name = r.table_name AND b.v <= 0
                   AND b.run_at BETWEEN a.run_at AND r.run_at)) AS fail_streak
    FROM runs r
    WINDOW history AS (PARTITION BY table_name ORDER BY run_at),
           baseline AS (history ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""

LATEST_EXCEPTIONS = """
    SELECT * FROM dq_exceptions WHERE snapshot_at = (SELECT max(snapshot_at) FROM dq_exceptions)"""

VIOLATIONS_BY_RULE = f"""
    SELECT source_table, rule_id, severity, count(*) AS violations,
           (row_number() OVER (
               ORDER BY source_table, count(*) DESC, severity DESC, rule_id))::INT AS position
    FROM ({LATEST_EXCEPTIONS}) GROUP BY 1, 2, 3"""

EXCEPTION_SAMPLE = f"""
    SELECT (row_number() OVER (ORDER BY severity DESC, rule_id, pk_1 NULLS FIRST, source_table,
            reason, owner NULLS FIRST, status, details_json NULLS FIRST))::INT AS position, *
    FROM ({LATEST_EXCEPTIONS}) QUALIFY position <= 10"""

VIOLATING_KEYS = f"""
    SELECT snapshot_at, source_table, count(*) AS exception_rows,
           count(*) - count(pk_1) AS null_key_rows, count(DISTINCT {_KEY}) AS violating_keys
    FROM dq_exceptions GROUP BY 1, 2"""

EXCEPTION_CHURN = f"""
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY snapshot_at) AS n
        FROM (SELECT source_table, snapshot_at FROM dq_exceptions
              UNION SELECT table_name, run_at FROM dq_run_log)),
    issues AS (SELECT DISTINCT source_table, n, rule_id, {_KEY} AS id
               FROM dq_exceptions JOIN runs USING (source_table, snapshot_at)
               WHERE pk_1 IS NOT NULL),
    compared AS (
        FROM (SELECT *, true AS is_now FROM issues)
        FULL JOIN (SELECT * REPLACE (n + 1 AS n), true AS was_before FROM issues)
        USING (source_table, n, rule_id, id))
    SELECT source_table, snapshot_at AS run_at,
           count(*) FILTER (is_now AND was_before IS NULL) AS new_issues,
           count(*) FILTER (is_now AND was_before) AS persisting_issues,
           count(*) FILTER (is_now IS NULL AND was_before) AS cleared_issues
    FROM runs LEFT JOIN compared USING (source_table, n) GROUP BY 1, 2"""

RECURRING_EXCEPTIONS = f"""
    WITH seen AS (
        SELECT DISTINCT source_table, rule_id, {_KEY} AS id, snapshot_at,
               dense_rank() OVER (PARTITION BY source_table ORDER BY snapshot_at) AS n
        FROM dq_exceptions),
    islands AS (
        SELECT *, n - row_number() OVER (PARTITION BY source_table, rule_id, id ORDER BY n) island
        FROM seen WHERE id IS NOT NULL)
    SELECT source_table, rule_id, id AS pk_1, count(*) AS runs, max(streak) AS longest_streak,
           min(snapshot_at) AS first_seen_at, max(snapshot_at) AS last_seen_at
    FROM (SELECT *, count(*) OVER (PARTITION BY source_table, rule_id, id, island) AS streak
          FROM islands)
    GROUP BY 1, 2, 3 HAVING longest_streak >= 3"""

RULE_OVERLAP = f"""
    WITH hits AS (
        SELECT *, count(*) OVER (PARTITION BY source_table, rule_id) AS total
        FROM (SELECT DISTINCT snapshot_at, source_table, {_KEY} AS id, rule_id
              FROM dq_exceptions WHERE pk_1 IS NOT NULL))
    SELECT source_table, a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS both_count,
           a.total AS a_count, b.total AS b_count
    FROM hits a JOIN hits b USING (snapshot_at, source_table, id)
    WHERE a.rule_id < b.rule_id GROUP BY ALL"""

OPEN_BACKLOG = f"""
    SELECT owner, severity, count(*) AS open_rows,
           count(DISTINCT (source_table, rule_id, {_KEY})) FILTER (pk_1 IS NOT NULL) open_issues,
           min(snapshot_at) AS oldest_at,
           count(*) FILTER (snapshot_at::DATE < {TODAY} - 90) AS rows_over_90_days
    FROM dq_exceptions WHERE {norm("status")} = 'OPEN' GROUP BY 1, 2"""

LOGGED_TRADE_LOOKUP = f"""
    SELECT stg_trades.*, logged_rows, last_logged_at
    FROM stg_trades
    JOIN (SELECT {_KEY} AS id, count(*) AS logged_rows, max(snapshot_at) AS last_logged_at
          FROM dq_exceptions WHERE source_table = 'staging.Transactions_Staging' GROUP BY 1)
      ON id = {norm("transaction_id")}"""

RUN_DRILLDOWN = """
    WITH requests (request, up_to, only_table, only_rule) AS (VALUES
        (1, TIMESTAMP '2025-07-01', NULL, NULL),
        (2, TIMESTAMP '2025-04-01', 'staging.Transactions_Staging', NULL),
        (3, TIMESTAMP '2025-06-06 22:00:00', NULL, 'TRX_MissingAccount'),
        (4, TIMESTAMP '2025-09-12', NULL, NULL)),
    runs AS (SELECT run_at FROM dq_run_log UNION SELECT snapshot_at FROM dq_exceptions)
    SELECT request, run_at, source_table, rule_id, severity, count(*) AS violations,
           (row_number() OVER (PARTITION BY request
                ORDER BY source_table, count(*) DESC, severity DESC, rule_id))::INT AS position,
           coalesce(list_sort(list_distinct(list(pk_1)))[:10], []) AS example_keys
    FROM (SELECT *, (SELECT max(run_at) FROM runs WHERE run_at <= up_to) AS run_at FROM requests)
    JOIN dq_exceptions ON snapshot_at = run_at
    WHERE source_table = coalesce(only_table, source_table)
      AND rule_id = coalesce(only_rule, rule_id)
    GROUP BY request, run_at, source_table, rule_id, severity"""
