"""Tests for the load outcome assigned to each staged row."""

from collections import Counter
from datetime import date
from decimal import Decimal

import hypothesis
import pytest
from hypothesis import strategies as st

from feedgate import Condition, Preview, Rule
from feedgate.custody import ACCOUNTS, FEEDS, SECURITIES, TRADES
from feedgate.operators.gate import with_load_outcomes
from feedgate.operators.rules import find_violations
from feedgate.queries.rules import EXTRA_TRADE_RULES
from feedgate.sources.folder import TableFolder
from tests.builders import (
    TODAY,
    account,
    collect_multiset,
    get_physical_plan,
    make_df,
    security,
    trade,
    make_warehouse,
)
from tests.load_model import compute_row_outcomes, normalize_text


def classify_rows(spark, feed, staged, trusted=()):
    parents = {
        "accounts": make_df(spark, ACCOUNTS.trusted, [account()]),
        "securities": make_df(spark, SECURITIES.trusted, [security()]),
    }
    staged_df = make_df(spark, feed.staging, staged)
    violations = find_violations(feed, staged_df, TODAY, parents)
    return with_load_outcomes(
        feed,
        staged_df,
        violations,
        make_df(spark, feed.trusted, trusted),
        TODAY,
        parents,
    )


def test_account_load_outcomes_and_causes(spark):
    account_number = "000000000{}".format
    staged = [
        account(account_number(1), currency_code="usd  "),
        account(account_number(2)),
        account(account_number(2), currency_code="EURO"),
        account(account_number(3), investor_name=None),
        account(account_number(4)),
        account(account_number(4), investor_name=None),
        account(None),
    ]
    outcomes_df = classify_rows(
        spark,
        ACCOUNTS,
        staged,
        trusted=[account(account_number(2)), account(account_number(3))],
    )
    assert collect_multiset(
        outcomes_df, "account_number", "currency_code", "fate", "cause"
    ) == Counter(
        [
            (account_number(1), "usd", "promoted", None),
            (account_number(2), "USD", "quarantined", "ACCT_CurrencyFmt"),
            (account_number(2), "EURO", "quarantined", "ACCT_CurrencyFmt"),
            (account_number(3), "USD", "present", None),
            (account_number(4), "USD", "rejected", "primary_key"),
            (
                account_number(4),
                "USD",
                "rejected",
                "primary_key, not_null(investor_name)",
            ),
            (None, "USD", "rejected", "not_null(account_number)"),
        ]
    )


# Keep cardinality low so duplicate keys, formatting variants and already trusted keys are common.
ACCOUNT_ROW_STRATEGY = st.builds(
    account,
    st.sampled_from(
        [None, "1", "0000000001", "0000000001 ", "0000000002", "0000000003"]
    ),
    investor_name=st.sampled_from(["Test Investor", None]),
    currency_code=st.sampled_from(["USD", "usd ", "US", None]),
)


@hypothesis.settings(max_examples=12, deadline=None, database=None, derandomize=True)
@hypothesis.given(st.lists(ACCOUNT_ROW_STRATEGY, max_size=6))
def test_each_row_has_one_outcome_and_promotion_is_idempotent(spark, staged):
    trusted = [account("0000000002")]
    _, expected = compute_row_outcomes(
        ACCOUNTS, staged, {"accounts": {"0000000002"}, "securities": set()}
    )
    first_load = classify_rows(spark, ACCOUNTS, staged, trusted).collect()
    assert Counter(
        (normalize_text(row.account_number), row.fate) for row in first_load
    ) == Counter(expected)

    trusted += [row.asDict() for row in first_load if row.fate == "promoted"]
    assert "promoted" not in collect_multiset(
        classify_rows(spark, ACCOUNTS, staged, trusted), "fate"
    )


def test_null_key_placeholder_does_not_quarantine_matching_id(spark):
    outcomes_df = classify_rows(spark, SECURITIES, [security(None), security("(null)")])
    assert collect_multiset(outcomes_df, "security_id", "fate") == {
        (None, "rejected"): 1,
        ("(null)", "promoted"): 1,
    }


def test_constraints_reject_invalid_rows_that_pass_rules(spark):
    staged = [
        trade("1", price=Decimal(-1)),
        trade("2", status="Cancelled", quantity=None),
        trade(None, trade_amount=Decimal(-1)),
    ]
    assert collect_multiset(classify_rows(spark, TRADES, staged), "fate", "cause") == {
        ("rejected", "check(price)"): 1,
        ("rejected", "not_null(quantity), check(status)"): 1,
        ("rejected", "not_null(transaction_id), check(amount)"): 1,
    }


def test_key_constraints_are_enforced_without_rules(spark):
    staged = [
        trade("1", account_number="9" * 10),
        trade("2", security_id="?"),
        trade("3"),
    ]
    outcomes_df = classify_rows(
        spark, TRADES.with_rules([]), [*staged, trade("4"), trade("4 ")]
    )
    assert collect_multiset(outcomes_df, "cause") == {
        "foreign_key(trade_account)": 1,
        "foreign_key(trade_security)": 1,
        "primary_key": 2,
        None: 1,
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_scorecard_counts_match_row_level_outcomes(spark, awkward_export, feed):
    preview = Preview(TableFolder(spark, awkward_export), TODAY, [feed])
    scorecard = preview.scorecard().first()
    outcome_counts = collect_multiset(preview.rows(feed), "fate")
    assert len(outcome_counts) == 4
    assert outcome_counts == {outcome: scorecard[outcome] for outcome in outcome_counts}


def test_preview_validates_against_parents_promoted_in_same_load(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        stg_accounts=[account(open_date=date(2025, 8, 1))],
        stg_securities=[security()],
        stg_trades=[trade()],
    )
    trades_feed = TRADES.add_rules(*EXTRA_TRADE_RULES)
    assert collect_multiset(
        Preview(warehouse, TODAY).violations(trades_feed), "rule_id"
    ) == {"TRX_BeforeOpen": 1}


def test_small_batch_does_not_shuffle_large_trusted_table(spark, tmp_path, settings):
    trusted = [security(f"SEC{i}") for i in range(20_000)]
    staged = [security("sec7 "), security("new")]
    warehouse = make_warehouse(
        spark, tmp_path, stg_securities=staged, trusted_securities=trusted
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        outcomes_df = Preview(warehouse, TODAY).rows(SECURITIES)
        assert (
            "LeftSemi, BuildRight"
            in get_physical_plan(outcomes_df).split("trusted_sec")[0]
        )
        assert collect_multiset(outcomes_df, "fate") == {"present": 1, "promoted": 1}


def test_feed_supports_any_number_of_rules(spark, tmp_path):
    rules = [
        Rule(f"R{n}", "Low", "Test", "", Condition(f"quantity != {n}"))
        for n in range(130)
    ]
    staged = [trade("a", quantity=n) for n in (0, 63, 64, 129)] + [
        trade("b", quantity=130)
    ]
    parents = {"trusted_accounts": [account()], "trusted_securities": [security()]}
    warehouse = make_warehouse(spark, tmp_path, stg_trades=staged, **parents)
    outcomes_df = Preview(warehouse, TODAY, []).rows(TRADES.with_rules(rules))
    assert collect_multiset(outcomes_df, "cause") == {"R0, R63, R64, R129": 4, None: 1}
