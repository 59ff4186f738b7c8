"""Definitions of the four custody feeds, with their rules, constraints and cleansing steps.

Accounts and securities are the parent tables referenced by trades and corporate actions. Column
widths, rule ids, severities, owners and code lists form the contract with producers and consumers.
"""

from __future__ import annotations

from feedgate.functions.conditions import (
    implies,
    in_order,
    in_range,
    in_set,
    matches,
    not_future,
    not_null,
)
from feedgate.functions.masking import keep_last_four, redact
from feedgate.model import Audit, Constraint, Exists, Feed, Field, Rule, Unique
from feedgate.operators.cleansing import DropDuplicates, DropUnless, PadDigits

ACCOUNT_WIDTH = 10
SECURITY_ID_WIDTH = 11
ACTION_ID_PREFIX = "ACT"
ACTION_ID_DIGITS = 9
MONEY_TYPE = "decimal(18,2)"
UNKNOWN_REGION = "UNKNOWN"

# Allowed trade statuses and corporate action types.
TRADE_STATUSES = ("Settled", "Failed", "Pending")
ACTION_TYPES = ("Dividend", "Split", "Merger", "SpinOff", "RightsIssue")

# Allowed account currencies (ISO 4217 codes).
CURRENCIES = tuple(
    "AED ARS AUD BRL CAD CLP COP EUR GBP INR JPY MXN SGD USD ZAR".split()
)

# Identifiers that are stable across reissues of a security, and their validation patterns.
SECURITY_CODE_PATTERNS = {"isin": "[A-Z0-9]{12}", "cusip": "[A-Z0-9]{9}"}

VALID_ACCOUNT_FORMAT = matches("account_number", f"[0-9]{{{ACCOUNT_WIDTH}}}")
VALID_CURRENCY_FORMAT = matches("currency_code", "[A-Za-z]{3} *")
HAS_CURRENCY = not_null("currency_code") & VALID_CURRENCY_FORMAT
POSITIVE_QUANTITY = in_range("quantity", low=1)
NON_NEGATIVE_AMOUNT = in_range("trade_amount", low=0)
VALID_STATUS = in_set("status", TRADE_STATUSES)
VALID_ACTION_TYPE = in_set("action_type", ACTION_TYPES)
VALID_SETTLEMENT_DATE = implies(
    in_set("status", ["Settled"]),
    in_order("trade_date", "settlement_date") & not_null("settlement_date"),
)

ACCOUNTS = Feed(
    name="accounts",
    entity="Accounts",
    score_id="ACCT_All",
    score_text="All account rules",
    fields=(
        Field("account_number", width=20, required=True),
        Field("investor_name", width=200, required=True),
        Field("currency_code", width=10, stored_width=3, required=True),
        Field("account_type", width=50),
        Field("country", width=50),
        Field("region", width=20),
        Field("open_date", "date"),
    ),
    rules=(
        Rule(
            id="ACCT_BadLen",
            severity="High",
            owner="Account Master",
            reason="Account number must be ten digits",
            expects=VALID_ACCOUNT_FORMAT,
        ),
        Rule(
            id="ACCT_CurrencyFmt",
            severity="Medium",
            owner="Account Master",
            reason="Currency must be three letters",
            expects=HAS_CURRENCY,
        ),
    ),
    checks=(
        Constraint("number", VALID_ACCOUNT_FORMAT),
        Constraint("currency", VALID_CURRENCY_FORMAT),
    ),
)

SECURITIES = Feed(
    name="securities",
    entity="Securities",
    score_id="SEC_All",
    score_text="All security rules",
    fields=(
        Field("security_id", width=20, required=True),
        Field("security_name", width=200),
        Field("asset_type", width=50),
        Field("isin", width=20),
        Field("cusip", width=20),
    ),
    rules=(
        Rule(
            id="SEC_NullID",
            severity="Critical",
            owner="Securities Master",
            reason="Security has no id",
            expects=not_null("security_id"),
            null_key_as="(null)",
        ),
        Rule(
            id="SEC_DupID",
            severity="High",
            owner="Securities Master",
            reason="Security id is repeated",
            expects=Unique("security_id"),
        ),
    ),
    searched_by=("asset_type",),
)

# Truncate a trade's account number to ten characters for the lookup, as the trusted layer would.
ACCOUNT_EXISTS = Exists("account_number", ACCOUNTS, width=ACCOUNT_WIDTH)
SECURITY_EXISTS = Exists("security_id", SECURITIES)

TRADES = Feed(
    name="trades",
    entity="Transactions",
    score_id="TRX_All",
    score_text="All trade rules",
    fields=(
        Field("transaction_id", width=20, required=True),
        Field("account_number", width=20, stored_width=ACCOUNT_WIDTH, required=True),
        Field("security_id", width=20, required=True),
        Field("trade_date", "date", required=True),
        Field("settlement_date", "date"),
        Field("quantity", "int", required=True),
        Field("price", MONEY_TYPE, required=True),
        Field("trade_amount", MONEY_TYPE, required=True),
        Field("status", width=20),
        Field("currency_code", width=10, stored_width=3),
    ),
    rules=(
        Rule(
            id="TRX_FutureTrade",
            severity="Critical",
            owner="Trading Ops",
            reason="Trade is dated after the run",
            expects=not_future("trade_date"),
        ),
        Rule(
            id="TRX_BadSettlement",
            severity="High",
            owner="Settlement Ops",
            reason="Settled without a usable date",
            expects=VALID_SETTLEMENT_DATE,
        ),
        Rule(
            id="TRX_NegAmount",
            severity="High",
            owner="Trading Ops",
            reason="Amount is negative",
            expects=NON_NEGATIVE_AMOUNT,
        ),
        Rule(
            id="TRX_NonPosQty",
            severity="High",
            owner="Trading Ops",
            reason="Quantity is not positive",
            expects=POSITIVE_QUANTITY,
        ),
        Rule(
            id="TRX_AcctLen",
            severity="High",
            owner="Account Master",
            reason="Account number must be ten digits",
            expects=VALID_ACCOUNT_FORMAT,
        ),
        Rule(
            id="TRX_CurrencyFmt",
            severity="Medium",
            owner="Trading Ops",
            reason="Currency must be three letters",
            expects=HAS_CURRENCY,
        ),
        Rule(
            id="TRX_MissingAccount",
            severity="High",
            owner="Account Master",
            reason="Account is not trusted",
            expects=ACCOUNT_EXISTS,
        ),
        Rule(
            id="TRX_MissingSecurity",
            severity="High",
            owner="Securities Master",
            reason="Security is not trusted",
            expects=SECURITY_EXISTS,
        ),
        Rule(
            id="TRX_DupTxnID",
            severity="Critical",
            owner="Trading Ops",
            reason="Trade id is repeated",
            expects=Unique("transaction_id"),
        ),
    ),
    checks=(
        Constraint("quantity", POSITIVE_QUANTITY),
        Constraint("price", in_range("price", low=0)),
        Constraint("amount", NON_NEGATIVE_AMOUNT),
        Constraint("status", VALID_STATUS),
        Constraint("currency", VALID_CURRENCY_FORMAT),
        Constraint("date", not_future("trade_date")),
        Constraint("settlement", VALID_SETTLEMENT_DATE),
    ),
    foreign_keys=(
        Constraint("trade_account", Exists("account_number", ACCOUNTS)),
        Constraint("trade_security", SECURITY_EXISTS),
    ),
    searched_by=("trade_date", "status", "account_number", "security_id"),
    audits=(
        Audit("Bad_Account_FK", Exists("account_number", ACCOUNTS)),
        Audit("Bad_Security_FK", SECURITY_EXISTS),
        Audit("Dup_Txn", Unique("transaction_id")),
    ),
)

ACTIONS = Feed(
    name="actions",
    entity="Corporate_Actions",
    score_id="CA_All",
    score_text="All action rules",
    fields=(
        Field("action_id", width=20, required=True),
        Field("security_id", width=20, required=True),
        Field("action_type", width=50, required=True),
        Field("action_date", "date", required=True),
        Field("amount", MONEY_TYPE),
    ),
    rules=(
        Rule(
            id="CA_FutureDate",
            severity="Medium",
            owner="Corp Actions",
            reason="Action is dated after the run",
            expects=not_future("action_date"),
        ),
        Rule(
            id="CA_MissingSecurity",
            severity="High",
            owner="Securities Master",
            reason="Security is not trusted",
            expects=SECURITY_EXISTS,
        ),
        Rule(
            id="CA_BadType",
            severity="High",
            owner="Corp Actions",
            reason="Unknown kind of action",
            expects=VALID_ACTION_TYPE,
        ),
    ),
    checks=(
        Constraint("type", VALID_ACTION_TYPE),
        Constraint("date", not_future("action_date")),
    ),
    foreign_keys=(Constraint("action_security", SECURITY_EXISTS),),
    searched_by=("security_id", "action_date"),
)

FEEDS = (ACCOUNTS, SECURITIES, TRADES, ACTIONS)

# Cleansing steps per feed, applied in order before staging.
CLEANSING_STEPS = {
    ACCOUNTS.name: (
        PadDigits("padded", "account_number", ACCOUNT_WIDTH),
        DropUnless("bad_number", not_null("account_number") & VALID_ACCOUNT_FORMAT),
        DropUnless(
            "bad_currency",
            not_null("currency_code") & in_set("currency_code", CURRENCIES),
        ),
    ),
    ACTIONS.name: (
        DropUnless("no_amount", not_null("amount")),
        DropDuplicates("copy", ACTIONS.key, ACTIONS.attributes),
    ),
}

# Columns whose value distribution should remain stable across deliveries.
DRIFT_COLUMNS = {
    ACCOUNTS.name: ("currency_code", "account_type", "country", "region"),
    SECURITIES.name: ("asset_type",),
    TRADES.name: ("status", "currency_code", "quantity", "price", "trade_amount"),
    ACTIONS.name: ("action_type", "amount"),
}

# PII columns and the masking function applied to each for unauthorized users.
PII_MASKS = {"account_number": keep_last_four, "investor_name": redact}
