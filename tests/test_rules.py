"""Tests for rules and constraints, using valid rows with injected defects."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedgate import AgreesWithParent, Condition, Feed, Field, Rule, Unique
from feedgate.custody import ACCOUNTS, ACTIONS, FEEDS, PII_MASKS, SECURITIES, TRADES
from feedgate.functions.conditions import in_range, in_set, not_null
from feedgate.model import resolve_load_order
from feedgate.operators.rules import find_violations, find_violations_with_details
from feedgate.operators.scoring import with_pass_fail
from feedgate.sources.folder import TableFolder
from tests.builders import (
    ACCOUNT,
    TODAY,
    account,
    action,
    collect_multiset,
    get_physical_plan,
    make_df,
    security,
    trade,
)

TOMORROW = TODAY + timedelta(1)

TRADE_CASES = [
    ({}, ""),
    ({"trade_date": TODAY, "settlement_date": TODAY}, ""),
    ({"trade_date": TOMORROW, "settlement_date": TOMORROW}, "FutureTrade"),
    ({"trade_date": None, "quantity": None, "trade_amount": None, "status": None}, ""),
    ({"settlement_date": None}, "BadSettlement"),
    (
        {"settlement_date": None, "status": "settled  ", "trade_date": None},
        "BadSettlement",
    ),
    ({"settlement_date": date(2025, 7, 29)}, "BadSettlement"),
    ({"settlement_date": None, "status": "Pending"}, ""),
    ({"settlement_date": None, "status": None}, ""),
    ({"trade_amount": Decimal(0)}, ""),
    ({"trade_amount": Decimal("-0.01")}, "NegAmount"),
    ({"quantity": 0}, "NonPosQty"),
    ({"price": Decimal(-1), "status": "Cancelled"}, ""),
    ({"account_number": ACCOUNT + "9"}, "AcctLen"),
    ({"account_number": ACCOUNT + " "}, "AcctLen"),
    ({"account_number": ACCOUNT + "\n"}, "AcctLen"),
    ({"account_number": ACCOUNT[1:]}, "AcctLen MissingAccount"),
    ({"account_number": ACCOUNT[:-1] + "７"}, "AcctLen MissingAccount"),
    ({"account_number": None}, "MissingAccount"),
    ({"security_id": None}, "MissingSecurity"),
    ({"security_id": " SEC00000001"}, "MissingSecurity"),
    ({"security_id": "sec00000001 "}, ""),
    *(({"currency_code": code}, "") for code in ("XXX", "usd", "USD ")),
    *(
        ({"currency_code": code}, "CurrencyFmt")
        for code in (None, "US", "EURO", "U5D", "Aß")
    ),
]


@pytest.fixture(scope="module")
def parents(spark):
    return {
        "accounts": make_df(spark, ACCOUNTS.trusted, [account()]),
        "securities": make_df(spark, SECURITIES.trusted, [security()]),
    }


@pytest.fixture(scope="module")
def trade_violations(spark, parents):
    rows = [
        trade(str(number), **overrides)
        for number, (overrides, _) in enumerate(TRADE_CASES)
    ]
    return violations(spark, TRADES, rows, parents)


def violations(spark, feed, rows, parents=None):
    violations_df = find_violations(
        feed, make_df(spark, feed.staging, rows), TODAY, parents
    )
    return collect_multiset(violations_df, "rule_id", "pk_1")


@pytest.mark.parametrize("number", range(len(TRADE_CASES)))
def test_trade_violates_exactly_the_expected_rules(trade_violations, number):
    violated_rule_ids = {
        rule_id for rule_id, key in trade_violations if key == str(number)
    }
    assert violated_rule_ids == {
        f"TRX_{name}" for name in TRADE_CASES[number][1].split()
    }


def test_null_or_duplicate_account_number_is_not_a_violation(spark):
    rows = [account(None), account(), account(), account(None, currency_code="US")]
    assert violations(spark, ACCOUNTS, rows) == {("ACCT_CurrencyFmt", None): 1}


def test_unique_rule_flags_all_duplicates_and_ignores_null_ids(spark):
    rows = [
        security("A"),
        security("a "),
        security("A"),
        security("B"),
        *[security(None)] * 3,
    ]
    assert violations(spark, SECURITIES, rows) == {
        ("SEC_DupID", "A"): 2,
        ("SEC_DupID", "a "): 1,
        ("SEC_NullID", "(null)"): 3,
    }


def test_action_rules(spark, parents):
    rows = [
        action("fine", action_type="dividend ", action_date=TODAY),
        action("fine", action_type=None, action_date=None),
        action("bad", action_type="Buyback", action_date=TOMORROW, security_id=None),
    ]
    expected = Counter((rule.id, "bad") for rule in ACTIONS.rules)
    assert violations(spark, ACTIONS, rows, parents) == expected


def test_custom_rules_support_column_parent_and_unique_constraints(spark, parents):
    def make_rule(rule_id, constraint):
        return Rule(rule_id, "Low", "Test Team", "It's a test", constraint)

    same_currency = Condition("currency_code = parent.currency_code")
    feed = TRADES.with_rules(
        [
            make_rule("small", Condition(F.col("quantity") < 100) & not_null("price")),
            make_rule(
                "home", AgreesWithParent("account_number", ACCOUNTS, same_currency)
            ),
            make_rule("once", Unique("status")),
        ]
    )
    rows = [
        trade("1", quantity=100),
        trade("2", currency_code="EUR"),
        trade(
            "3",
            currency_code="EUR",
            account_number="unknown",
            status=None,
            quantity=None,
        ),
    ]
    expected = [("small", "1"), ("home", "2"), ("once", "1"), ("once", "2")]
    assert violations(spark, feed, rows, parents) == Counter(expected)


def test_in_set_escapes_special_characters(spark):
    allowed_values = ["it's", "back\\slash", "${env:HOME}"]
    feed = ACCOUNTS.with_rules(
        [Rule("R", "Low", "Team", "Test", in_set("country", allowed_values))]
    )
    rows = [account(value, country=value) for value in [*allowed_values, "other"]]
    assert violations(spark, feed, rows) == {("R", "other"): 1}


def test_violation_details_include_checked_values_with_pii_masked(spark, parents):
    staged_df = make_df(
        spark, TRADES.staging, [trade(account_number="12345678", settlement_date=None)]
    )
    violations_df = find_violations_with_details(
        TRADES, staged_df, TODAY, PII_MASKS, parents
    )
    settlement_details = {
        "trade_date": "2025-07-30",
        "settlement_date": None,
        "status": "Settled",
    }
    assert {
        row.rule_id: json.loads(row.details_json) for row in violations_df.collect()
    } == {
        "TRX_AcctLen": {"account_number": "****5678"},
        "TRX_MissingAccount": {"account_number": "****5678"},
        "TRX_BadSettlement": settlement_details,
    }


def test_row_rules_use_single_pruned_scan_without_shuffle(spark, awkward_export):
    staged_df = TableFolder(spark, awkward_export).read(TRADES.staging)
    plan = get_physical_plan(
        find_violations(TRADES.with_rules(TRADES.row_rules), staged_df, TODAY)
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan and "security_id" not in plan


def test_percentages_round_half_up_and_pass_fail_uses_violation_count(spark):
    counts_sql = "VALUES (1, 800), (1, 30000), (0, 5), (0, 0), (3, 3)"
    scores_df = with_pass_fail(
        spark.sql(counts_sql).toDF("violations_count", "population_count")
    )
    assert [
        (str(row.violations_pct), row.pass_fail) for row in scores_df.collect()
    ] == [
        ("0.13", "Fail"),
        ("0.00", "Fail"),
        ("0.00", "Pass"),
        ("0.00", "N/A"),
        ("100.00", "Fail"),
    ]


def test_parents_load_before_children_regardless_of_input_order():
    assert resolve_load_order(FEEDS[::-1]) == [
        [SECURITIES, ACCOUNTS],
        [ACTIONS, TRADES],
    ]


def test_invalid_definitions_are_rejected(spark):
    with pytest.raises(ValueError, match="two rules"):
        TRADES.add_rules(TRADES.rules[0])
    with pytest.raises(ValueError, match="required text"):
        Feed("things", "Things", "THING_All", "All rules", (Field("id"),))
    for column_name in ("fate", "Trade Date"):
        with pytest.raises(ValueError, match="cannot have a column"):
            replace(TRADES, fields=(*TRADES.fields, Field(column_name)))
    with pytest.raises(ValueError, match="bound"):
        in_range("quantity")
    with pytest.raises(ValueError, match="needs the known rows"):
        find_violations(TRADES, make_df(spark, TRADES.staging), TODAY)
