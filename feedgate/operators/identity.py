"""Entity resolution: find records that represent the same entity under different ids.

Shared codes link ids into a graph whose connected components are found by alternating large-star
and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The
number of iterations is logarithmic in the longest path, and the edge count never grows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.conditions import matches
from feedgate.functions.text import fold, normalize_sql
from feedgate.operators.joins import KEY, lookup
from feedgate.runtime import materialize


def find_identity_clusters(
    df: DataFrame, key: str, code_patterns: Mapping[str, str]
) -> DataFrame:
    """Return each distinct normalized key with its ``cluster_id`` and ``cluster_size``.

    ``cluster_id`` is the minimum key in the cluster. ``code_patterns`` maps each linking column to
    the regex that a valid normalized value must match, so placeholders don't link unrelated ids.
    """
    keyed_df = df.filter(F.isnotnull(key))
    valid_codes_sql = ", ".join(
        f"if({matches(normalize_sql(column), pattern).holds}, '{column}:' || {normalize_sql(column)}, NULL)"
        for column, pattern in code_patterns.items()
    )
    id_codes_df = keyed_df.selectExpr(
        f"{normalize_sql(key)} AS high", f"explode(array({valid_codes_sql})) AS code"
    )
    id_codes_df = id_codes_df.filter("code IS NOT NULL")
    # Link ids that share a code to their minimum id instead of generating every pair.
    id_ranges_df = id_codes_df.groupBy(F.col("code").alias(KEY)).agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    shared_codes_df = materialize(id_ranges_df.filter("low < last").drop("last"))
    edges_df = lookup(id_codes_df, F.col("code"), shared_codes_df, "inner").filter(
        "low < high"
    )
    components_df = connected_components(edges_df.select("high", "low"))

    ids_df = keyed_df.select(fold(key).alias(key)).distinct()
    members_df = ids_df.join(components_df.withColumnRenamed("high", key), key, "left")
    clustered_df = members_df.select(key, F.coalesce("low", key).alias("cluster_id"))
    sizes_df = components_df.groupBy(F.col("low").alias(KEY)).agg(
        F.count("*").alias("others")
    )
    cluster_ids_df = components_df.withColumnRenamed("low", "cluster_id")
    with_sizes_df = lookup(
        clustered_df, F.col("cluster_id"), sizes_df, sample_from=cluster_ids_df
    )
    return with_sizes_df.selectExpr(
        key, "cluster_id", "coalesce(others, 0) + 1 AS cluster_size"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the minimum node of its component.

    Input edges must satisfy ``low < high``.
    """
    edges_df = materialize(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df), sample_from=edges_df))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup(edges_df, F.col("low"), _get_min_neighbours(edges_df))
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges_df: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = _get_min_neighbours(edges_df)
    joined_df = lookup(
        edges_df, F.col("high"), min_neighbours_df, "inner", sample_from=sample_from
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(KEY)).agg(F.min("low").alias("lowest"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "posexplode(array(low, high)) AS (is_high, node)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("max(is_high) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes_df.filter("is_inner").isEmpty()
