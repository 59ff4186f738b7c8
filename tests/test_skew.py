"""Tests that force the code paths for large or skewed data to run on small datasets."""

import random
import re
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedgate.custody import SECURITIES, SECURITY_CODE_PATTERNS, TRADES
from feedgate.operators import joins, outliers
from feedgate.operators.identity import find_identity_clusters
from feedgate.operators.joins import KEY, lookup
from feedgate.runtime import estimated_bytes
from tests.builders import (
    JOBS,
    collect_multiset,
    get_physical_plan,
    make_df,
    run_sql,
    security,
    get_reference_sql,
    trade,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def everything_is_large(settings, monkeypatch):
    """Disable broadcast joins and make hot key detection trigger on a few rows."""
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_SHARE", 0.05)
    with settings(NO_BROADCAST_CONF):
        yield


def skewed_data(spark):
    """Return a skewed DataFrame and its lookup table.

    One third of the rows share a hot key, one third have a null key, and half of the rest
    have a match in the lookup table.
    """
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    skewed_df = spark.range(240_000, numPartitions=32).selectExpr(key_expr)
    return skewed_df, spark.range(0, 240_000, 2).selectExpr(
        f"id AS {KEY}", "id + 1 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, settings, how):
    skewed_df, lookup_df = skewed_data(spark)
    checksum_exprs = "count(*)", "sum(hash(*))"
    with settings(NO_BROADCAST_CONF):
        salted_df = lookup(skewed_df, F.col("k"), lookup_df, how)
        unsalted_df = skewed_df.join(lookup_df, F.col("k") == F.col(KEY), how).drop(KEY)
        assert "_salt" in get_physical_plan(salted_df)
        assert (
            salted_df.selectExpr(*checksum_exprs).first()
            == unsalted_df.selectExpr(*checksum_exprs).first()
        )


def test_hot_key_is_split_across_partitions(spark, settings):
    skewed_df, lookup_df = skewed_data(spark)
    with settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(skewed_df, F.col("k"), lookup_df).withColumn(
            "task", F.spark_partition_id()
        )
        assert (
            joined_df.groupBy("task", "k").count().agg(F.max("count")).first()[0]
            <= 80_000 / 3
        )


def test_lookup_table_is_broadcast_only_within_size_threshold(spark, settings):
    skewed_df, lookup_df = skewed_data(spark)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed_df, F.col("k"), lookup_df)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        plan = get_physical_plan(lookup(skewed_df, F.col("k"), lookup_df))
    # Only the short list of hot keys is still broadcast.
    assert set(re.findall(r"BroadcastExchange.*\n\W*(\w+)", plan)) == {"LocalTableScan"}
    large_df = spark.range(10**15)
    assert not joins.fits_broadcast(large_df.join(large_df, "id", "left"))


def test_row_count_upper_bound_avoids_evaluating_dataframe(spark):
    failing_df = spark.range(500_000).filter("assert_true(id < 0) IS NULL")
    assert joins.fits_broadcast(failing_df, at_most=lambda: joins.MAX_BROADCAST_ROWS)
    assert not joins.fits_broadcast(
        failing_df, at_most=lambda: joins.MAX_BROADCAST_ROWS + 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "custom_trade_rules",
        "exception_triage",
        "recurring_exceptions",
        "cleansing_lineage",
        "rekeyed_trade_copies",
        "repair_security_refs",
        "regional_dashboard_extract",
        "security_identity_clusters",
        "stream_parent_wait",
    ],
)
def test_job_matches_reference_sql_with_salted_joins(
    spark, awkward_export, everything_is_large, name
):
    _, expected = run_sql(awkward_export, get_reference_sql(name))
    assert collect_multiset(JOBS[name](spark, awkward_export)) == expected


def test_large_table_is_not_broadcast_despite_small_compressed_size(spark, tmp_path):
    spark.range(2_000_000).selectExpr(f"id AS {KEY}").write.parquet(
        str(tmp_path / "keys")
    )
    lookup_df = spark.read.parquet(str(tmp_path / "keys"))
    assert estimated_bytes(lookup_df) < 10 << 20
    assert "Broadcast" not in get_physical_plan(
        lookup(spark.range(10**6), F.col("id"), lookup_df)
    )


def test_salts_exactly_the_keys_that_would_overload_a_task(spark, settings):
    key_counts_df = spark.range(100_000).selectExpr(
        f"id AS {KEY}", "if(id < 3000, 1e9, 1e5) AS copies"
    )
    with settings({"spark.sql.shuffle.partitions": "8000"}):
        salt_counts = joins.compute_hot_key_salt_counts(key_counts_df)
    assert len(salt_counts) == 3_000 and sum(salt_counts.values()) < 100_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, settings):
    with settings(NO_BROADCAST_CONF):
        bloom_filter = joins.KeyBloomFilter.of(
            spark.range(0, 300_000, 100), F.col("id")
        )
        match_counts = collect_multiset(
            bloom_filter.narrow(spark.range(300_000), F.col("id")).selectExpr(
                "id % 100 = 0"
            )
        )
    assert match_counts[True,] == 3_000 and match_counts[False,] < 3_000


def test_multi_pass_median_and_mad_are_exact(spark, monkeypatch):
    monkeypatch.setattr(outliers, "GROUP_BITS", 6)
    rng = random.Random(3)
    group_sizes = {"ONE": 1, "TWO": 2, "ODD": 301, "EVEN": 500}
    prices = {
        k: [Decimal(rng.randrange(9999)) / 100 for _ in range(n)]
        for k, n in group_sizes.items()
    }
    prices["FLAT"] = [Decimal(5)] * 40
    rows = [
        trade(security_id=key, price=price) for key in prices for price in prices[key]
    ]
    history_df = make_df(spark, TRADES.trusted, rows)
    stats_df = outliers.compute_median_and_mad(history_df, "security_id", "price")

    expected = set()
    for key, values in prices.items():
        median = statistics.median_low(values)
        mad = statistics.median_low(abs(value - median) for value in values)
        expected.add((key, len(values), median, mad))
    assert set(collect_multiset(stats_df)) == expected


def test_long_chain_and_large_star_each_become_one_cluster(spark):
    chain_ids = [
        f"C{number:03d}" for number in random.Random(5).sample(range(200), 200)
    ]
    rows = [
        security(
            security_id, isin=f"XS{index // 2:010d}", cusip=f"{(index + 1) // 2:09d}"
        )
        for index, security_id in enumerate(chain_ids)
    ]
    rows += [
        security(f"S{number:03d}", isin="xs9999999999 ", cusip="N/A")
        for number in range(500)
    ]
    rows += [
        security("alone", cusip="N/A"),
        security(None, isin="XS9999999999", cusip="0" * 9),
    ]
    securities_df = make_df(spark, SECURITIES.trusted, rows)
    clusters_df = find_identity_clusters(
        securities_df, "security_id", SECURITY_CODE_PATTERNS
    )
    assert collect_multiset(clusters_df, "cluster_id", "cluster_size") == Counter(
        {("C000", 200): 200, ("S000", 500): 500, ("ALONE", 1): 1}
    )
