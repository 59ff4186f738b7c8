"""Check that rule suggestion scales by adding tasks rather than increasing task size."""

from feedgate.custody import SECURITIES
from feedgate.learning import suggestions
from tests.builders import TODAY, collect_multiset
from tests.events import recorded


def test_shuffle_read_per_task_is_bounded(
    spark, warehouse, tmp_path, settings, monkeypatch
):
    row_count = 40_000
    monkeypatch.setattr(suggestions, "TASK_BYTES", 24 << 10, raising=False)
    null_exprs = [f"NULL AS {field.name}" for field in SECURITIES.attributes]
    securities_df = spark.range(row_count, numPartitions=1).selectExpr(
        "'SEC' || id AS security_id", *null_exprs
    )
    warehouse.append(SECURITIES.trusted, securities_df)
    warehouse.append(
        SECURITIES.staging,
        securities_df.selectExpr("*", "'2025-09-12' AS delivered_at"),
    )
    low_parallelism_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with settings(low_parallelism_conf), recorded(spark, tmp_path / "events") as events:
        report_df = suggestions.evaluate_suggestions(warehouse, [SECURITIES], TODAY)
        actual = collect_multiset(report_df, "kind", "staged_rows", "staged_violations")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"

    assert actual["key", row_count, 0] == 1
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in events.tasks
    )
    assert max_records_read < row_count / 4
