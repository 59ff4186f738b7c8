"""DuckDB SQL equivalents of the rule and constraint reports."""

TODAY = "DATE '2025-09-12'"
BAD_NUMBER = "NOT regexp_full_match(account_number, '[0-9]{10}')"
BAD_CURRENCY_FORMAT = "NOT regexp_full_match(rtrim(currency_code, ' '), '[A-Za-z]{3}')"
BAD_CURRENCY = f"(currency_code IS NULL OR {BAD_CURRENCY_FORMAT})"


def norm(column: str) -> str:
    """Build SQL that normalizes an ID or code by uppercasing it and trimming trailing spaces."""
    return f"upper(rtrim({column}, ' '))"


BAD_SETTLEMENT = f"""({norm("status")} = 'SETTLED'
    AND (settlement_date IS NULL OR settlement_date < trade_date))"""
BAD_STATUS = f"{norm('status')} NOT IN ('SETTLED', 'FAILED', 'PENDING')"
BAD_ACTION_TYPE = f"""{norm("action_type")}
    NOT IN ('DIVIDEND', 'SPLIT', 'MERGER', 'SPINOFF', 'RIGHTSISSUE')"""

TRADE_VALUE_RULES = (
    ("TRX_FutureTrade", "Critical", "Trading Ops", f"trade_date > {TODAY}"),
    ("TRX_BadSettlement", "High", "Settlement Ops", BAD_SETTLEMENT),
    ("TRX_NegAmount", "High", "Trading Ops", "trade_amount < 0"),
    ("TRX_NonPosQty", "High", "Trading Ops", "quantity <= 0"),
    ("TRX_AcctLen", "High", "Account Master", BAD_NUMBER),
    ("TRX_CurrencyFmt", "Medium", "Trading Ops", BAD_CURRENCY),
)
BROKEN_VALUE_RULES = " + ".join(
    f"coalesce({rule[3]}, false)::INT" for rule in TRADE_VALUE_RULES
)

KEYS = {
    "accounts": "account_number",
    "securities": "security_id",
    "trades": "transaction_id",
    "actions": "action_id",
}


def is_duplicate_key_sql(feed: str) -> str:
    """Build a SQL predicate that matches staged rows with a duplicate normalized key."""
    key = norm(KEYS[feed])
    return f"{key} IN (SELECT {key} FROM stg_{feed} GROUP BY 1 HAVING count(*) > 1)"


def _rule_violations_sql(
    feed: str, *rules: tuple[str, str, str, str], key: str | None = None
) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{rule_id}' AS rule_id, '{severity}' AS severity, '{owner}' AS owner,
                   {key or KEYS[feed]} AS pk_1
            FROM stg_{feed} WHERE {predicate}"""
        for rule_id, severity, owner, predicate in rules
    )


VALID_ACCOUNT = f"NOT {BAD_NUMBER} AND investor_name IS NOT NULL AND NOT {BAD_CURRENCY}"
KNOWN_ACCOUNTS = f"""
    SELECT {norm("account_number")} AS id FROM trusted_accounts
    UNION SELECT {norm("account_number")} FROM stg_accounts WHERE account_number IS NOT NULL
    GROUP BY 1 HAVING count(*) = 1 AND bool_and({VALID_ACCOUNT})"""
KNOWN_SECURITIES = f"""
    SELECT {norm("security_id")} AS id FROM trusted_securities
    UNION SELECT {norm("security_id")} FROM stg_securities WHERE security_id IS NOT NULL
    GROUP BY 1 HAVING count(*) = 1"""
_MISSING_ACCOUNT = (
    f"({norm('left(account_number, 10)')} IN ({KNOWN_ACCOUNTS})) IS NOT TRUE"
)
_MISSING_SECURITY = f"({norm('security_id')} IN ({KNOWN_SECURITIES})) IS NOT TRUE"

ACCOUNT_EXCEPTIONS = _rule_violations_sql(
    "accounts",
    ("ACCT_BadLen", "High", "Account Master", BAD_NUMBER),
    ("ACCT_CurrencyFmt", "Medium", "Account Master", BAD_CURRENCY),
)

SECURITY_EXCEPTIONS = _rule_violations_sql(
    "securities",
    ("SEC_NullID", "Critical", "Securities Master", "security_id IS NULL"),
    ("SEC_DupID", "High", "Securities Master", is_duplicate_key_sql("securities")),
    key="coalesce(security_id, '(null)')",
)

TRADE_VALUE_EXCEPTIONS = _rule_violations_sql("trades", *TRADE_VALUE_RULES)

TRADE_KEY_EXCEPTIONS = _rule_violations_sql(
    "trades",
    ("TRX_MissingAccount", "High", "Account Master", _MISSING_ACCOUNT),
    ("TRX_MissingSecurity", "High", "Securities Master", _MISSING_SECURITY),
    ("TRX_DupTxnID", "Critical", "Trading Ops", is_duplicate_key_sql("trades")),
)

ACTION_EXCEPTIONS = _rule_violations_sql(
    "actions",
    ("CA_FutureDate", "Medium", "Corp Actions", f"action_date > {TODAY}"),
    ("CA_MissingSecurity", "High", "Securities Master", _MISSING_SECURITY),
    ("CA_BadType", "High", "Corp Actions", BAD_ACTION_TYPE),
)

_BEFORE_OPEN = f"""EXISTS (
    SELECT 1 FROM trusted_accounts a
    WHERE {norm("a.account_number")} = {norm("stg_trades.account_number")}
      AND stg_trades.trade_date < a.open_date)"""
_AMOUNT_MISMATCH = "abs(trade_amount - quantity * price::DECIMAL(28,2)) > 0.01"

CUSTOM_TRADE_RULES = _rule_violations_sql(
    "trades",
    ("TRX_AmountMismatch", "High", "Trading Ops", _AMOUNT_MISMATCH),
    ("TRX_BadStatus", "Medium", "Settlement Ops", BAD_STATUS),
    ("TRX_BeforeOpen", "Medium", "Account Master", _BEFORE_OPEN),
)

_DETAILS = {
    "TRX_FutureTrade": "'trade_date', trade_date::VARCHAR",
    "TRX_BadSettlement": """'trade_date', trade_date::VARCHAR,
        'settlement_date', settlement_date::VARCHAR, 'status', status""",
    "TRX_NegAmount": "'trade_amount', trade_amount::VARCHAR",
    "TRX_NonPosQty": "'quantity', quantity::VARCHAR",
    "TRX_AcctLen": """'account_number',
        repeat('*', greatest(length(account_number) - 4, 0)) || right(account_number, 4)""",
    "TRX_CurrencyFmt": "'currency_code', currency_code",
}

EXCEPTION_DETAILS = "\nUNION ALL\n".join(
    f"""SELECT '{rule_id}' AS rule_id, transaction_id AS pk_1,
               json_object({_DETAILS[rule_id]})::VARCHAR AS details_json
        FROM stg_trades WHERE {predicate}"""
    for rule_id, _, _, predicate in TRADE_VALUE_RULES
)

REQUIRED_COLUMNS = {
    "accounts": "account_number investor_name currency_code",
    "securities": "security_id",
    "trades": "transaction_id account_number security_id trade_date quantity price trade_amount",
    "actions": "action_id security_id action_type action_date",
}

NOT_NULL_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS violations
        FROM stg_{feed} WHERE {column} IS NULL"""
    for feed, columns in REQUIRED_COLUMNS.items()
    for column in columns.split()
)

PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, count(*) AS duplicate_keys,
               coalesce(sum(n), 0)::BIGINT AS duplicate_rows, coalesce(max(n), 0) AS most_copies
        FROM (SELECT count(*) AS n FROM stg_{feed} WHERE {key} IS NOT NULL GROUP BY {norm(key)})
        WHERE n > 1""" for feed, key in KEYS.items()
)

FAILED_CHECKS = (
    ("accounts", "number", BAD_NUMBER),
    ("accounts", "currency", BAD_CURRENCY_FORMAT),
    ("trades", "quantity", "quantity <= 0"),
    ("trades", "price", "price < 0"),
    ("trades", "amount", "trade_amount < 0"),
    ("trades", "status", BAD_STATUS),
    ("trades", "currency", BAD_CURRENCY_FORMAT),
    ("trades", "date", f"trade_date > {TODAY}"),
    ("trades", "settlement", BAD_SETTLEMENT),
    ("actions", "type", BAD_ACTION_TYPE),
    ("actions", "date", f"action_date > {TODAY}"),
)

CHECK_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{name}' AS check_name, count(*) AS violations
        FROM stg_{feed} WHERE {predicate}""" for feed, name, predicate in FAILED_CHECKS
)

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS constraint_name, count(*) AS checked_rows,
               count(*) FILTER (p.id IS NULL) AS violations,
               count(DISTINCT c.id) FILTER (p.id IS NULL) AS missing_keys
        FROM (SELECT {norm(KEYS[parent])} AS id FROM stg_{child}) c
        LEFT JOIN (SELECT {norm(KEYS[parent])} AS id FROM stg_{parent}
                   UNION SELECT {norm(KEYS[parent])} FROM trusted_{parent}) p ON c.id = p.id
        WHERE c.id IS NOT NULL"""
    for name, child, parent in (
        ("trade_account", "trades", "accounts"),
        ("trade_security", "trades", "securities"),
        ("action_security", "actions", "securities"),
    )
)

_NO_REGION = _rule_violations_sql(
    "accounts", ("ACCT_NoRegion", "Medium", "Account Master", "region IS NULL")
)
_NO_ISIN = _rule_violations_sql(
    "securities", ("SEC_NoISIN", "Medium", "Securities Master", "isin IS NULL")
)

TRUSTED_REVALIDATION = f"""
    WITH {", ".join(f"stg_{feed} AS (FROM trusted_{feed})" for feed in KEYS)},
    parents AS (
        SELECT 'accounts' AS feed, * FROM ({ACCOUNT_EXCEPTIONS} UNION ALL {_NO_REGION})
        UNION ALL SELECT 'securities', * FROM ({SECURITY_EXCEPTIONS} UNION ALL {_NO_ISIN})),
    sound_accounts AS (FROM stg_accounts WHERE region IS NOT NULL AND {VALID_ACCOUNT}),
    sound_securities AS (FROM stg_securities WHERE isin IS NOT NULL),
    children AS (
        WITH stg_accounts AS (FROM sound_accounts), trusted_accounts AS (FROM sound_accounts),
             stg_securities AS (FROM sound_securities),
             trusted_securities AS (FROM sound_securities)
        SELECT 'trades' AS feed, e.*, left(account_number, 10) AS account_number, security_id
        FROM ({TRADE_VALUE_EXCEPTIONS} UNION ALL {TRADE_KEY_EXCEPTIONS}) e
        JOIN stg_trades ON pk_1 = transaction_id
        UNION ALL SELECT 'actions', e.*, NULL, security_id
        FROM ({ACTION_EXCEPTIONS}) e JOIN stg_actions ON pk_1 = action_id)
    SELECT feed, pk_1, rule_id, severity, owner, []::VARCHAR[] AS parent_rules FROM parents
    UNION ALL SELECT feed, pk_1, rule_id, severity, owner, coalesce(rules, []) FROM children
    LEFT JOIN (SELECT feed || {norm("pk_1")} AS parent, list(rule_id ORDER BY rule_id) AS rules
               FROM parents GROUP BY parent)
           ON parent = CASE
               WHEN rule_id LIKE '%MissingAccount' THEN 'accounts' || {norm("account_number")}
               WHEN rule_id LIKE '%MissingSecurity' THEN 'securities' || {norm("security_id")}
           END"""
