import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgate.llm.annuli import (
    NO_SCORE,
    Run,
    TopKMatches,
    distances,
    compute_distance_bounds,
)
from feedgate.llm.vector_search import PivotIndex, quantize
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -score


def collect_search_results(spark, rows, queries, k, **options):
    vectors_df, queries_df = (
        spark.createDataFrame(data, VECTOR_SCHEMA).coalesce(2)
        for data in (rows, queries)
    )
    index = PivotIndex.build(
        with_conflicting_columns(vectors_df, "pivot", "rank"), **options
    )
    return sorted(map(tuple, index.search(queries_df, k).collect()))


def test_matches_brute_force_with_clusters_noise_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    clusters = rng.integers(-60, 60, (6, 8)).repeat(150, axis=0) + rng.integers(
        -3, 3, (900, 8)
    )
    vectors = [*clusters.tolist(), *rng.integers(-200, 200, (300, 8)).tolist()]
    vectors += [[90] * 8] * 600 + [[0] * 8] * 30
    rows = list(zip((rng.permutation(len(vectors)) - 500).tolist(), vectors))
    actual = collect_search_results(
        spark, rows, rows[::15], 7, pivots=8, sample_size=200, run_vectors=40
    )
    assert actual == sorted(brute_force_search(rows, rows[::15], 7))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    large_value = 2**30 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [large_value, -1]),
        (5, [large_value, 3, 1]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [5, 5]), (8, [2**62])]
    queries = [*valid_rows, (9, [1, 1, 1, 1, 1])]
    actual = collect_search_results(
        spark, valid_rows + invalid_rows, queries + invalid_rows, 20
    )
    assert actual == sorted(brute_force_search(valid_rows, queries, 20))


@pytest.mark.parametrize(("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input(spark, rows, queries):
    assert collect_search_results(spark, rows, queries, 3) == []


def test_distance_bounds_prune_candidates():
    angles = np.linspace(0, np.pi, 5_000)
    pivot = np.array([10_000.0, 0])
    vectors = (10_000 * np.column_stack((np.cos(angles), np.sin(angles)))).astype(
        np.int64
    )
    pivot_distances = distances(vectors, pivot[None])[:, 0]
    order = np.argsort(pivot_distances)
    arrays = order, vectors[order], np.zeros(5_000, int), pivot_distances[order]
    shard = Run(*arrays)
    queries = Run(*(array[100:2_000:100] for array in arrays))
    matches = TopKMatches(queries, np.full(19, NO_SCORE), k=3)
    matches.search(shard, pivot)
    scores = np.where(
        queries.ids[:, None] == np.arange(5_000), 0, queries.vectors @ vectors.T
    )
    assert np.array_equal(matches.scores, -np.sort(-scores)[:, :3])
    assert matches.scored_pairs < 0.15 * scores.size
    lower, upper = compute_distance_bounds(
        queries, matches.scores[:, -1], pivot[None], shard.squares.max(keepdims=True)
    )
    assert np.all(upper - lower < 0.05 * pivot_distances.max())


def test_quantize_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), 1e30, None]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert embeddings_df.select(quantize(F.col("embedding"), 64)).first()[0] == [
        32,
        -1,
        *[None] * 4,
    ]
