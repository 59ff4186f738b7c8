"""Tests for cleansing and repair, using synthetic malformed IDs."""

from collections import Counter

from feedgate.custody import ACCOUNTS, ACTIONS, CLEANSING_STEPS, SECURITIES, TRADES
from feedgate.operators.cleansing import cleanse, kept_rows, build_change_log
from feedgate.operators.repair import repair_long_foreign_keys, repair_truncated_ids
from feedgate.plans.repair import REPAIRS, repair_staging
from tests.builders import (
    account,
    action,
    collect_multiset,
    make_df,
    security,
    trade,
    make_warehouse,
)


def test_pads_short_account_numbers_and_drops_long_ones(spark):
    account_numbers = ["12345678", "1234567890", "12345678901", "123 ", "", None]
    staged_df = make_df(spark, ACCOUNTS.staging, map(account, account_numbers))
    steps = CLEANSING_STEPS["accounts"]
    assert collect_multiset(
        cleanse(staged_df, steps), "account_number", "outcome"
    ) == Counter(
        [
            ("0012345678", "kept"),
            ("1234567890", "kept"),
            *((n, "bad_number") for n in account_numbers[2:]),
        ]
    )
    cleansed_df = kept_rows(staged_df, steps)
    assert collect_multiset(kept_rows(cleansed_df, steps)) == collect_multiset(
        cleansed_df
    )


def test_deduplicates_across_partitions(spark):
    rows = [action("B"), action(None), action("A", action_type="dividend ")] * 200
    staged_df = make_df(
        spark, ACTIONS.staging, [*rows, action("0", amount=None)]
    ).repartition(7)
    cleansed_df = cleanse(staged_df, CLEANSING_STEPS["actions"])

    assert collect_multiset(cleansed_df.filter("outcome = 'kept'"), "action_id") == {
        "A": 1
    }
    changes = collect_multiset(
        build_change_log(ACTIONS, cleansed_df, CLEANSING_STEPS["actions"]),
        "change",
        "new_value",
    )
    assert changes == {("copy", "A"): 599, ("no_amount", None): 1}


def test_truncates_long_foreign_key_only_if_prefix_matches_a_security(spark):
    security_ids = ["SEC00000001", "sec000000019", "SEC0000000", "SEC000000029", None]
    actions_df = make_df(
        spark,
        ACTIONS.staging,
        [action(security_id=security_id) for security_id in security_ids],
    )
    securities_df = make_df(
        spark, SECURITIES.staging, [security(), security(), security(None)]
    )
    repaired_df = repair_long_foreign_keys(actions_df, SECURITIES, securities_df, 11)
    assert collect_multiset(repaired_df, "security_id", "repaired_id") == Counter(
        [
            ("sec000000019", "SEC00000001"),
            *((security_id, None) for security_id in security_ids[2:]),
        ]
    )


def test_repairs_truncated_id_only_if_unambiguous(spark):
    gaps = {17, 21, 22, 30}
    trusted_df = make_df(
        spark, ACTIONS.trusted, [action(f"A{n}") for n in {*range(10, 50)} - gaps]
    )
    staged_df = make_df(
        spark, ACTIONS.staging, map(action, ["a1 ", "A2", "A3", "A3", "A4", None])
    )
    assert set(
        collect_multiset(repair_truncated_ids(ACTIONS, staged_df, trusted_df, "A", 2))
    ) == {
        ("A1", 1, 1, "A17"),
        ("A2", 1, 2, None),
        ("A3", 2, 1, None),
        ("A4", 1, 0, None),
    }


def test_unambiguous_repairs_are_applied_and_logged_idempotently(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        trusted_accounts=[account()],
        trusted_securities=[security()],
        trusted_actions=[action(f"ACT00000000{digit}") for digit in range(9)],
        stg_trades=[trade(account_number="1"), trade(account_number="2")],
        stg_actions=[action("act00000000", security_id="SEC000000017"), action(None)],
    )
    repair_staging(warehouse)
    repair_staging(warehouse)

    assert collect_multiset(warehouse.read(TRADES.staging), "account_number") == {
        "0000000001": 1,
        "2": 1,
    }
    actions = collect_multiset(
        warehouse.read(ACTIONS.staging), "action_id", "security_id"
    )
    assert actions == {("ACT000000009", "SEC00000001"): 1, (None, "SEC00000001"): 1}
    logged_repairs = collect_multiset(warehouse.read(REPAIRS), "old_value")
    assert logged_repairs == {"1": 1, "ACT00000000": 1, "SEC000000017": 1}
