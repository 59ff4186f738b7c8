"""Read, shuffle and write costs of the jobs with automatic broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from feedgate import Warehouse
from feedgate.custody import ACCOUNTS, TRADES
from feedgate.sources.inbox import Inbox
from feedgate.sources.warehouse import Batch
from feedgate.streaming import monitors
from feedgate.streaming.sink import await_all
from tests.builders import (
    JOBS,
    WEEKLY_TIMESTAMPS,
    account,
    security,
    trade,
)
from tests.events import recorded
from tests.test_queries import UNSCALABLE_OPERATORS
from tests.test_streaming import send_deliveries


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    ):
        yield


@pytest.mark.parametrize(
    "name", ["files_to_trusted", "auto_resolve_exceptions", "mask_accounts"]
)
def test_write_plans_have_no_cross_joins_or_python_udfs(
    spark, tmp_path, awkward_export, name
):
    with recorded(spark, tmp_path / "events") as events:
        JOBS[name](spark, awkward_export)
    assert "WriteFiles" in events.operators()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in events.operators()
    ]


@pytest.mark.parametrize(
    "start", [monitors.start_duplicate_alerts, monitors.start_account_matching]
)
def test_micro_batch_shuffles_only_matching_state_rows(
    spark, warehouse, tmp_path, start
):
    state_df = spark.range(50_000).select(
        *(F.col("id").alias(name) for name in (TRADES.key, ACCOUNTS.key, "copies")),
        F.lit(WEEKLY_TIMESTAMPS[0].isoformat()).alias("delivered_at"),
    )
    warehouse.append(monitors.SEEN_TRADE_IDS, state_df)
    warehouse.append(monitors.SEEN_ACCOUNTS, state_df)
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    send_deliveries(
        inbox, TRADES, trade("7", account_number="8", delivered_at=WEEKLY_TIMESTAMPS[1])
    )
    with recorded(spark, tmp_path / "events") as events:
        await_all([start(warehouse, inbox)])
    output_tables = monitors.DUPLICATE_ALERTS, monitors.ACCOUNT_MATCHES
    assert sum(warehouse.read(table).count() for table in output_tables) == 1
    assert events.shuffled_rows() < 500


def test_manifest_size_does_not_grow_with_commit_history(spark, warehouse, tmp_path):
    for i in range(600):
        batch = Batch(TRADES.staging, [f"/data/{i}"], key=f"batch {i}")
        warehouse.commit(batch, steps=[f"step {i}"], positions={"stream": i})
    sizes = [
        file.stat().st_size
        for file in sorted(tmp_path.glob("warehouse/manifests/*.json"))
    ]
    assert sizes[-1] < 1.1 * sizes[100] and sum(sizes) < 1_000 * len(sizes)

    reopened = Warehouse(spark, warehouse.root)
    assert (len(reopened.folders(TRADES.staging)), reopened.position("stream")) == (
        600,
        599,
    )
    for i in (0, 30, 31, 32, 511, 598):
        assert len(reopened.as_of(f"step {i}").folders(TRADES.staging)) == i + 1
