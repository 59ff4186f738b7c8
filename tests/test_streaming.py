"""Tests for streaming query restarts and micro-batch replay."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from feedgate import Landing, Warehouse
from feedgate.custody import ACCOUNTS, SECURITIES, TRADES
from feedgate.sources.inbox import Inbox
from feedgate.streaming import monitors
from feedgate.streaming.loads import start_csv_intake
from feedgate.streaming.sink import await_all
from feedgate.tables import REJECTED_LINES
from tests.builders import (
    TODAY,
    WEEKLY_TIMESTAMPS,
    account,
    collect_multiset,
    make_df,
    write_landing_file,
    trade,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


def send_deliveries(inbox, feed, *rows):
    outbox = f"{Path(inbox.root).parent}/outbox-{uuid4().hex}"
    for delivery in inbox.pack(
        {feed: make_df(inbox.spark, feed.staging, rows)}, outbox
    ):
        inbox.post(delivery)


def run(warehouse, start_query):
    """Run a query from persisted state until it catches up, and return the reopened warehouse."""
    reopened = Warehouse(warehouse.spark, warehouse.root)
    await_all([start_query(reopened)])
    return reopened


def crash_after_commit(warehouse, start_query):
    """Fail a query after the warehouse commits a micro-batch but before Spark checkpoints it."""

    class CrashingWarehouse(Warehouse):
        def commit(self, *batches, **progress):
            super().commit(*batches, **progress)
            raise OSError("the process was killed")

    with pytest.raises(StreamingQueryException):
        await_all([start_query(CrashingWarehouse(warehouse.spark, warehouse.root))])


def test_each_file_is_staged_exactly_once(spark, warehouse, tmp_path):
    def start_query(target_warehouse):
        return start_csv_intake(
            target_warehouse, Landing(spark, str(tmp_path / "in")), [SECURITIES]
        )[0]

    write_landing_file(
        tmp_path / "in",
        SECURITIES,
        "1.csv",
        "id,name,type,isin,cusip\nA,,,,\nA,,,,\nbroken\n",
    )
    crash_after_commit(warehouse, start_query)
    for name in "BC":
        write_landing_file(
            tmp_path / "in",
            SECURITIES,
            f"{name}.csv",
            f"id,name,type,isin,cusip\n{name},,,,\n",
        )
    final_warehouse = run(warehouse, start_query)

    assert collect_multiset(
        final_warehouse.read(SECURITIES.staging), "security_id"
    ) == {"A": 2, "B": 1, "C": 1}
    assert collect_multiset(
        final_warehouse.read(REJECTED_LINES), "file_name", "line"
    ) == {("1.csv", "broken"): 1}


def test_daily_counts_include_late_trades_without_double_counting(warehouse, inbox):
    def start_query(target_warehouse):
        return monitors.start_daily_quality(target_warehouse, inbox, TODAY)

    send_deliveries(inbox, TRADES, trade(quantity=0, currency_code=None))
    crash_after_commit(warehouse, start_query)
    send_deliveries(inbox, TRADES, trade(delivered_at=WEEKLY_TIMESTAMPS[4]))
    counts = collect_multiset(run(warehouse, start_query).read(monitors.DAILY_QUALITY))
    assert counts == {(trade()["trade_date"], 2, 1, 1, 2): 1}


def test_seen_ids_persist_across_restarts_and_duplicates_alert_once(warehouse, inbox):
    def start_query(target_warehouse):
        return monitors.start_duplicate_alerts(target_warehouse, inbox)

    send_deliveries(inbox, TRADES, trade("A"), trade("A"), trade(None))
    run(warehouse, start_query)
    later_trades = [
        trade(key, delivered_at=WEEKLY_TIMESTAMPS[3]) for key in ("a ", "B", None)
    ]
    send_deliveries(inbox, TRADES, *later_trades)
    crash_after_commit(warehouse, start_query)
    send_deliveries(inbox, TRADES, *later_trades)
    alerts = collect_multiset(
        run(warehouse, start_query).read(monitors.DUPLICATE_ALERTS)
    )
    assert alerts == {("A", WEEKLY_TIMESTAMPS[3], WEEKLY_TIMESTAMPS[0], 1, 2): 1}


def test_pending_trades_expire_after_two_weeks_of_account_event_time(warehouse, inbox):
    def start_query(target_warehouse):
        return monitors.start_account_matching(target_warehouse, inbox)

    later_trade = trade("ahead", account_number="A", delivered_at=WEEKLY_TIMESTAMPS[4])
    send_deliveries(
        inbox, TRADES, *(trade(key, account_number=key) for key in "ABC"), later_trade
    )
    interim_warehouse = run(warehouse, start_query)
    assert interim_warehouse.read(monitors.PENDING_TRADES).count() == 4
    interim_warehouse.append(
        ACCOUNTS.trusted, make_df(inbox.spark, ACCOUNTS.trusted, [account("A")])
    )

    past_deadline = WEEKLY_TIMESTAMPS[2] + timedelta(microseconds=1)
    send_deliveries(
        inbox,
        ACCOUNTS,
        account("a ", delivered_at=WEEKLY_TIMESTAMPS[2]),
        account("B", delivered_at=past_deadline),
    )
    final_warehouse = run(warehouse, start_query)
    assert final_warehouse.read(monitors.PENDING_TRADES).isEmpty()
    matches_df = monitors.account_matches(final_warehouse)
    assert set(
        collect_multiset(
            matches_df, "transaction_id", "account_delivered_at", "outcome"
        )
    ) == {
        ("A", WEEKLY_TIMESTAMPS[2], "waited"),
        ("B", None, "unmatched"),
        ("C", None, "unmatched"),
        ("ahead", WEEKLY_TIMESTAMPS[2], "on_time"),
    }


def test_query_with_trigger_interval_processes_data_arriving_after_start(
    warehouse, inbox
):
    query = monitors.start_daily_quality(warehouse, inbox, interval="100 milliseconds")
    try:
        send_deliveries(inbox, TRADES, trade())
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_multiset(
        warehouse.read(monitors.DAILY_QUALITY), "trades", "bad_trades"
    ) == {(1, 0): 1}
    assert (
        Path(urlparse(warehouse.root).path) / "streams" / "daily_trade_quality"
    ).is_dir()
