"""Tests for exception log triage, sampling and approximate distinct counts."""

from collections import Counter, defaultdict
from feedgate.plans.stewardship import triage_log
from feedgate.reports import exceptions
from feedgate.sources.folder import TableFolder
from feedgate.tables import EXCEPTIONS
from tests.builders import (
    WEEKLY_TIMESTAMPS,
    account,
    collect_multiset,
    make_exception,
    get_physical_plan,
    make_df,
    read_export,
    trade,
    make_warehouse,
)
from tests.load_model import normalize_text


def test_triage_closes_open_rows_up_to_decision_time_and_prefers_resolved_on_ties(
    spark, tmp_path
):
    history = [
        ("A", 0, "open ", "Resolved"),
        ("A", 0, "In review", "In review"),
        ("a ", 1, "ignored", "ignored"),
        ("A", 1, "RESOLVED", "RESOLVED"),
        ("A", 2, "Open", "Open"),
        ("B", 0, "Resolved", "Resolved"),
        ("B", 1, "Ignored", "Ignored"),
        ("B", 1, "Open", "Ignored"),
        (None, 0, "Open", "Open"),
        (None, 1, "Resolved", "Resolved"),
    ]
    rows = [
        make_exception(key, snapshot_at=WEEKLY_TIMESTAMPS[week], status=old)
        for key, week, old, _ in history
    ]
    warehouse = make_warehouse(spark, tmp_path, dq_exceptions=rows)
    triaged_df = triage_log(warehouse)
    expected = Counter(
        (key, WEEKLY_TIMESTAMPS[week], old, new) for key, week, old, new in history
    )
    assert (
        collect_multiset(triaged_df, "pk_1", "snapshot_at", "old_status", "status")
        == expected
    )
    assert triage_log(warehouse).filter("status != old_status").isEmpty()


def test_severity_sorts_lexicographically_unless_by_urgency_is_set(spark):
    log_df = make_df(
        spark,
        EXCEPTIONS,
        [make_exception(severity=s) for s in ("High", "Critical", "Medium")],
    )

    def get_severity_order(by_urgency):
        rows = exceptions.get_top_exceptions(log_df, by_urgency=by_urgency).collect()
        return [row.severity for row in sorted(rows)]

    assert get_severity_order(by_urgency=False) == ["Medium", "High", "Critical"]
    assert get_severity_order(by_urgency=True) == ["Critical", "High", "Medium"]


def test_review_sample_is_deterministic_and_limited_before_shuffle(spark):
    rows = [make_exception(f"k{i}") for i in range(60)] + [make_exception("K0 ")] * 50
    rows += [
        make_exception("few", rule_id="rare"),
        make_exception(None),
        make_exception("x", status="Resolved"),
    ]
    sample_df = exceptions.sample_for_review(make_df(spark, EXCEPTIONS, rows))
    shuffled_df = make_df(spark, EXCEPTIONS, rows[::-1]).repartition(5)

    assert "row_number(), 25, Partial" in get_physical_plan(sample_df)
    expected_positions = [(1, 1), *((position, 60) for position in range(1, 26))]
    assert collect_multiset(sample_df, "position", "open_keys") == Counter(
        expected_positions
    )
    assert len(collect_multiset(sample_df, "pk_1")) == 26
    assert collect_multiset(
        exceptions.sample_for_review(shuffled_df)
    ) == collect_multiset(sample_df)
    assert collect_multiset(
        exceptions.sample_for_review(shuffled_df, seed=1)
    ) != collect_multiset(sample_df)


def test_keys_are_sampled_uniformly_regardless_of_frequency(spark):
    keys = ["often"] * 7 + ["b", "c", "d"]
    rows = [
        make_exception(key, rule_id=f"rule {i}") for i in range(1000) for key in keys
    ]
    sample_counts = collect_multiset(
        exceptions.sample_for_review(make_df(spark, EXCEPTIONS, rows), size=1), "pk_1"
    )
    assert len(sample_counts) == 4 and all(
        200 < count < 300 for count in sample_counts.values()
    )


def test_approx_distinct_key_counts_are_within_tolerance(
    spark, sample_data, awkward_export
):
    for folder in (sample_data / "sf0.1", awkward_export):
        keys_by_group = defaultdict(list)
        for row in read_export(folder, EXCEPTIONS)["dq_exceptions"]:
            for period in (f"{row['snapshot_at']:%Y-%m}", "all"):
                keys_by_group[row["source_table"], period].append(
                    normalize_text(row["pk_1"])
                )
        log_df = TableFolder(spark, folder).read(EXCEPTIONS)
        estimates = exceptions.estimate_violating_keys(log_df).collect()

        assert len(estimates) == len(keys_by_group)
        for row in estimates:
            keys = keys_by_group[row.source_table, row.period]
            exact_count = len(set(keys) - {None})
            assert row.exception_rows == len(keys)
            assert abs(row.approx_keys - exact_count) <= 0.03 * exact_count
