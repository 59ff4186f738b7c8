"""DuckDB SQL equivalents of the CSV ingestion queries."""

from feedgate.custody import ACCOUNTS, FEEDS, TRADES
from feedgate.model import Feed, Field
from feedgate.queries.cleansing_sql import CLEANSE_ACCOUNTS, on_cleansed_rows
from feedgate.queries.loading_sql import (
    EXCEPTIONS_BY_FEED,
    FULL_LOAD,
    LOG_NAMES,
    load_outcomes_sql,
)
from feedgate.queries.rules_sql import norm

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def _unquote_sql(column: str) -> str:
    return f"""nullif(if({column} LIKE '"%', replace({column}[2:-2], '""', '"'), {column}), '')"""


def _value(field: Field) -> str:
    text_column = f"text_{field.name}"
    if field.is_text:
        return text_column
    if field.type == "date":
        matches_format = (
            f"regexp_full_match({text_column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
        )
        parsed_date = f"try_strptime({text_column}, '%m/%d/%Y')::DATE"
        return f"if({matches_format} AND {text_column} NOT LIKE '%0000', {parsed_date}, NULL)"
    pattern = "-?[0-9]+" if field.type == "int" else "-?[0-9]+([.][0-9]+)?"
    return f"if(regexp_full_match({text_column}, '{pattern}'), TRY_CAST({text_column} AS {field.type}), NULL)"


def _parsed_lines_sql(feed: Feed) -> str:
    """Build SQL that parses a feed's data lines into typed values and reports any parse error."""
    pattern = ",".join([_CSV_FIELD_PATTERN] * len(feed.fields))
    text_columns = ", ".join(
        f"{_unquote_sql(f'fields.{name}')} AS text_{name}" for name in feed.columns
    )
    typed_columns = ", ".join(
        f"{_value(field)} AS {field.name}" for field in feed.fields
    )
    bad_value_cases = " ".join(
        f"WHEN text_{name} IS NOT NULL AND {name} IS NULL THEN ['bad_value', '{name}']"
        for name in feed.columns
    )
    too_wide_cases = " ".join(
        f"WHEN length({field.name}) > {field.width} THEN ['too_wide', '{field.name}']"
        for field in feed.fields
        if field.is_text
    )
    return f"""
        WITH records AS (SELECT *, if(suffix(line, chr(13)), line[:-2], line) AS record
                         FROM feed_lines WHERE feed = '{feed.name}' AND line_no <> 1),
        split AS (SELECT *, regexp_extract(record, '^{pattern}$', {feed.columns}) AS fields
                  FROM records WHERE record <> ''),
        typed AS (SELECT *, {typed_columns} FROM (SELECT *, {text_columns} FROM split))
        SELECT *, CASE WHEN NOT regexp_full_match(record, '{pattern}') THEN ['malformed', NULL]
                       {bad_value_cases} {too_wide_cases} END AS problem
        FROM typed"""


def _accepted_lines_sql(feed: Feed, *extra_columns: str) -> str:
    columns = ", ".join([*extra_columns, *feed.columns])
    return f"SELECT {columns} FROM ({_parsed_lines_sql(feed)}) WHERE problem IS NULL"


DATA_LINES = "\nUNION ALL\n".join(
    f"""SELECT line_id, feed, file_name, problem[1] AS reason, problem[2] AS column_name
        FROM ({_parsed_lines_sql(feed)})""" for feed in FEEDS
)

CSV_REJECTS = (
    f"SELECT * EXCLUDE (file_name) FROM ({DATA_LINES}) WHERE reason IS NOT NULL"
)
CSV_TYPED_TRADES = _accepted_lines_sql(TRADES, "line_id")
CSV_TYPED_ACCOUNTS = _accepted_lines_sql(ACCOUNTS, "line_id")

CSV_TO_STAGING = "\nUNION ALL\n".join(
    f"""SELECT '{label}' AS label, (SELECT count(*) FROM stg_{feed.name}) AS rows_before,
               (SELECT count(DISTINCT file_name) FROM feed_lines WHERE feed = '{feed.name}') files,
               count(problem) AS rejected_lines, count(*) - count(problem) AS staged_rows
        FROM ({_parsed_lines_sql(feed)})"""
    for feed, label in zip(
        FEEDS, ("Accounts", "Securities", "Transactions", "Corp_Actions")
    )
)

_STAGED_FROM_FILES = ", ".join(
    f"stg_{feed.name} AS MATERIALIZED ({_accepted_lines_sql(feed, 'NULL AS delivered_at')})"
    for feed in FEEDS
)
_LINE_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{LOG_NAMES[feed.name][0]}' AS table_name, count(*) AS data_lines,
               count(problem) AS parse_rejects
        FROM ({_parsed_lines_sql(feed)})""" for feed in FEEDS
)

FILES_TO_TRUSTED = f"""
    WITH {_STAGED_FROM_FILES}
    SELECT table_name, data_lines, parse_rejects,
           data_lines - parse_rejects - population_count AS cleansed_away, population_count,
           violations_count, violations_pct, pass_fail, promoted, trusted_rows
    FROM ({on_cleansed_rows(FULL_LOAD)}) JOIN ({_LINE_COUNTS}) USING (table_name)"""

_SOURCE_COLUMNS = "line_id, feed, file_name, line_no"
_TYPED_CTES = ", ".join(
    f"typed_{feed.name} AS MATERIALIZED ({_accepted_lines_sql(feed, _SOURCE_COLUMNS, 'NULL AS delivered_at')})"
    for feed in FEEDS
)
_LOADED_LINES = "\nUNION ALL\n".join(
    f"""SELECT {_SOURCE_COLUMNS}, 'load', fate, {feed.key}, coalesce(rules, [])
        FROM ({load_outcomes_sql(feed.name)})
        LEFT JOIN (SELECT line_id, list(rule_id ORDER BY rule_id) AS rules
                   FROM ({EXCEPTIONS_BY_FEED[feed.name].replace("AS pk_1", "AS pk_1, line_id")})
                   GROUP BY line_id) USING (line_id)""" for feed in FEEDS
)

RECORD_LINEAGE = f"""
    WITH {_TYPED_CTES},
    judged_accounts AS (WITH stg_accounts AS (FROM typed_accounts) {CLEANSE_ACCOUNTS}),
    judged_actions AS (
        SELECT *, CASE WHEN amount IS NULL THEN 'no_amount'
                       WHEN row_number() OVER alike = 1 THEN 'kept' ELSE 'copy' END AS outcome
        FROM typed_actions
        WINDOW alike AS (
            PARTITION BY {norm("security_id")}, {norm("action_type")}, action_date, amount
            ORDER BY action_id, security_id, action_type, file_name, line_no, line_id)),
    stg_accounts AS MATERIALIZED (FROM judged_accounts WHERE outcome = 'kept'),
    stg_securities AS (FROM typed_securities),
    stg_trades AS (FROM typed_trades),
    stg_actions AS MATERIALIZED (FROM judged_actions WHERE outcome = 'kept')
    SELECT line_id, l.feed, l.file_name, line_no, 'parsing' AS stage, reason AS outcome,
           NULL::VARCHAR AS row_key, []::VARCHAR[] AS broken_rules
    FROM ({DATA_LINES}) JOIN feed_lines l USING (line_id) WHERE reason IS NOT NULL
    UNION ALL SELECT {_SOURCE_COLUMNS}, 'cleansing', outcome, account_number, []
    FROM judged_accounts WHERE outcome <> 'kept'
    UNION ALL SELECT {_SOURCE_COLUMNS}, 'cleansing', outcome, action_id, []
    FROM judged_actions WHERE outcome <> 'kept'
    UNION ALL {_LOADED_LINES}"""
