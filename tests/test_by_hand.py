"""Tests for reports on small tables with hand-computed expected results."""

from datetime import date, datetime

import pytest

from feedgate.custody import TRADES
from tests.builders import (
    JOBS,
    WEEKLY_TIMESTAMPS,
    account,
    action,
    collect_multiset,
    make_exception,
    security,
    trade,
    write_export,
)

TABLE = TRADES.log_name
SPRING = datetime(2025, 4, 4, 18)
FIRST, SECOND, THIRD = WEEKLY_TIMESTAMPS[:3]
NEGATIVE, ZERO = "TRX_NegAmount", "TRX_NonPosQty"
LATE = "0000000002"
UNSENT = "0000000003"
DORMANT = "0000000004"


def score(run_at, violations_count, population_count):
    counts = {
        "violations_count": violations_count,
        "population_count": population_count,
    }
    return {"run_at": run_at, "table_name": TABLE, "rule_id": "TRX_All"} | counts


TABLES = {
    "trusted_accounts": [account(), account(DORMANT)],
    "trusted_securities": [security()],
    "trusted_trades": [
        trade("A"),
        trade("X", status="settled ", settlement_date=date(2025, 8, 4)),
        trade("Y", status="Failed", currency_code="usd"),
        trade("Z", status=None, account_number=UNSENT),
    ],
    "stg_accounts": [
        account(country="chile"),
        account(LATE, delivered_at=SECOND),
        account(None, currency_code="US"),
    ],
    "stg_securities": [
        security("s2 ", security_name="Beta", isin="B"),
        security("S2", security_name="Alpha", isin="A"),
        security("S2", security_name="Gamma"),
    ],
    "stg_trades": [
        trade("1", account_number=LATE),
        trade("2", account_number=UNSENT),
        trade("3", account_number=UNSENT, quantity=0, status="Lost"),
        trade("3 ", price=None, delivered_at=SECOND),
    ],
    "stg_actions": [action(security_id=None, action_type="Gift")],
    "dq_exceptions": [
        make_exception("A", snapshot_at=SPRING),
        make_exception("B", snapshot_at=SPRING, status="Resolved"),
        make_exception("a ", snapshot_at=FIRST),
        make_exception("A", snapshot_at=SECOND),
        make_exception("A", snapshot_at=SECOND, rule_id=ZERO),
        make_exception("C", snapshot_at=SECOND, rule_id=ZERO),
        make_exception(None, snapshot_at=SECOND, rule_id=ZERO, owner=None),
    ],
    "dq_run_log": [score(FIRST, 1, 4), score(SECOND, 3, 6), score(THIRD, 0, 5)],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("by_hand"), TABLES)


def test_reports_not_null_violations(spark, export):
    actual = collect_multiset(JOBS["not_null_violations"](spark, export))
    assert len(actual) == 15 and {row for row in actual if row[2]} == {
        ("accounts", "account_number", 1),
        ("trades", "price", 1),
        ("actions", "security_id", 1),
    }


def test_reports_check_constraint_violations(spark, export):
    actual = collect_multiset(JOBS["check_violations"](spark, export))
    assert len(actual) == 11 and {row for row in actual if row[2]} == {
        ("accounts", "currency", 1),
        ("trades", "quantity", 1),
        ("trades", "status", 1),
        ("actions", "type", 1),
    }


def test_reports_trade_status_drift(spark, export):
    drift_df = JOBS["delivery_drift"](spark, export).filter("column_name = 'status'")
    actual = collect_multiset(
        drift_df, "delivered_at", "row_count", "unseen_rows", "distance"
    )
    assert set(actual) == {(FIRST, 3, 1, 0.5), (SECOND, 1, 0, 0.5)}
