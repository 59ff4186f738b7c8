"""Exact top-k search by inner product over integer vectors.

As in Jagadish et al., "iDistance" (2005), each vector is keyed by its nearest pivot and its
distance from it. A shard is a size-limited sorted run of one pivot's keys, so skewed pivots simply
get more shards.

Queries are processed in blocks. Each block first searches the shards overlapping its own keys,
which gives each query a lower bound: its k-th best score so far. By the triangle inequality, only
a band (range) of keys can still reach that score, so the second pass only searches shards in some
query's band. Pruning efficiency depends on how clustered the vectors are; results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.annuli import (
    NO_SCORE,
    Run,
    TopKMatches,
    as_matrix,
    choose_pivots,
    distances,
    compute_distance_bounds,
)
from feedgate.llm.frames import store
from feedgate.llm.tasks import (
    Batches,
    iter_rows,
    find_group_offsets,
    map_batches,
    iter_slices,
)

_SORT_KEYS = ("pivot", "distance", "vec_id")
_KEYED_SCHEMA = "vec_id long, vector array<long>, pivot long, distance double"
_RUNS_SCHEMA = (
    "run long, pivot long, near double, far double, max_square double, "
    "ids binary, item_type string, vectors binary, pivots binary, distances binary"
)
_ARRAY_COLUMNS = ("ids", "item_type", "vectors", "pivots", "distances")
_BANDS_SCHEMA = "block long, pivot long, low double, high double"
_MATCHES_SCHEMA = "block long, slot long, query_id long, vec_id long, score long"
# Target shards per lane, a hash bucket that a block scans in order, tightening its score bounds.
_LANE_SHARDS = 32


def quantize(embedding: Column, scale: float) -> Column:
    """Multiply each component by ``scale`` and floor it; null if non-finite or outside long range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """An index of rows with a ``vec_id`` and an integer ``vector``.

    A row is excluded, as candidate or query, if its id, its vector or a component is null, or if
    its squared norm is at least 2**62, since scores could overflow a long. Short vectors are
    zero-padded. All other rows are kept, including duplicates. Other columns are ignored.
    """

    pivots: np.ndarray
    shards: DataFrame
    run_vectors: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int = 64,
        sample_size: int = 10_000,
        run_vectors: int = 2_048,
    ) -> PivotIndex:
        """Fit the pivots on at most ``sample_size`` rows, then index every valid row."""
        valid_vectors = _filter_valid_vectors(vectors)
        dimensions = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = (
            valid_vectors.orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()["vector"]
        )
        centres = choose_pivots(as_matrix(sample.combine_chunks(), dimensions), pivots)
        return cls(
            centres,
            _build_sorted_runs(valid_vectors, centres, run_vectors, by_pivot=True),
            run_vectors,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Ties go to the smaller id, and rows with the query's own id are skipped. A query with fewer
        than ``k`` candidates returns them all. An empty index or query set returns no rows.
        """
        runs = _build_sorted_runs(
            _filter_valid_vectors(queries),
            self.pivots,
            self.run_vectors,
            by_pivot=False,
        )
        blocks = runs.select(F.col("run").alias("block"), *_ARRAY_COLUMNS)
        pivot_stats = (
            self.shards.groupBy("pivot")
            .agg(F.max("max_square"), F.count("*"))
            .collect()
        )
        max_squared_norms = np.zeros(len(self.pivots))
        for pivot, squared_norm, _ in pivot_stats:
            max_squared_norms[pivot] = squared_norm
        num_lanes = (
            sum(num_shards for *_, num_shards in pivot_stats) // _LANE_SHARDS + 1
        )

        unbounded_blocks = blocks.withColumn(
            "floors", F.lit(None).cast("map<long, long>")
        )
        initial_pairs = self._visits(unbounded_blocks, _compute_initial_bands)
        initial_matches = store(
            _select_top_k(self._meet(unbounded_blocks, initial_pairs, num_lanes, k), k)
        )
        min_scores = F.map_from_entries(
            F.collect_list(F.struct("slot", "score"))
        ).alias("floors")
        kth_scores = (
            initial_matches.filter(F.col("rank") == k).groupBy("block").agg(min_scores)
        )
        bounded_blocks = store(blocks.join(kth_scores, "block", "left"))
        candidate_pairs = self._visits(
            bounded_blocks,
            partial(_compute_candidate_bands, self.pivots, max_squared_norms),
        )
        remaining_matches = self._meet(
            bounded_blocks, candidate_pairs.subtract(initial_pairs), num_lanes, k
        )
        top_k = _select_top_k(initial_matches.drop("rank").union(remaining_matches), k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _visits(
        self, blocks: DataFrame, compute_bands: Callable[[Batches], Batches]
    ) -> DataFrame:
        """Pair each query block with the shards that overlap its key ranges."""
        bands = map_batches(blocks, compute_bands, _BANDS_SCHEMA)
        shard_ranges = self.shards.select("run", "pivot", "near", "far")
        overlaps = bands.join(shard_ranges, "pivot").filter(
            "near <= high AND far >= low"
        )
        return store(overlaps.select("block", "run"))

    def _meet(
        self, blocks: DataFrame, pairs: DataFrame, num_lanes: int, k: int
    ) -> DataFrame:
        """Search the block-shard ``pairs`` and return each query's top ``k`` matches per lane.

        Within a lane, the block's row sorts first, followed by the shards assigned to that lane.
        """
        bucketed = pairs.withColumn("lane", F.pmod(F.xxhash64("run"), F.lit(num_lanes)))
        block_rows = bucketed.select("block", "lane").distinct().join(blocks, "block")
        shards = bucketed.join(self.shards.select("run", *_ARRAY_COLUMNS), "run")
        rows = block_rows.unionByName(shards, allowMissingColumns=True).repartition(
            "block", "lane"
        )
        ordered = rows.sortWithinPartitions("block", "lane", F.asc_nulls_first("run"))
        return map_batches(
            ordered, partial(_search_lanes, self.pivots, k), _MATCHES_SCHEMA
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return typed.filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))


def _build_sorted_runs(
    vectors: DataFrame, pivots: np.ndarray, size: int, by_pivot: bool
) -> DataFrame:
    keyed = store(map_batches(vectors, partial(_assign_pivots, pivots), _KEYED_SCHEMA))
    ordered = keyed.repartitionByRange(*_SORT_KEYS).sortWithinPartitions(*_SORT_KEYS)
    return store(
        map_batches(
            ordered,
            partial(_split_into_runs, pivots.shape[1], size, by_pivot),
            _RUNS_SCHEMA,
        )
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("block", "slot").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _assign_pivots(pivots: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_slices(batch["vector"]):
            pivot_distances = distances(
                as_matrix(batch["vector"][chunk], pivots.shape[1]), pivots
            )
            keyed = batch[chunk].append_column(
                "pivot", pa.array(pivot_distances.argmin(axis=1))
            )
            yield keyed.append_column("distance", pa.array(pivot_distances.min(axis=1)))


def _split_into_runs(
    dimensions: int, size: int, by_pivot: bool, batches: Batches
) -> Batches:
    run_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        offsets = find_group_offsets(batch, ["pivot"]) if by_pivot else (0, len(batch))
        for group_start, group_end in pairwise(offsets):
            for start in range(group_start, group_end, size):
                rows = batch[start : min(start + size, group_end)]
                pivots, pivot_distances, ids = (
                    rows[name].to_numpy() for name in _SORT_KEYS
                )
                run = Run(
                    ids, as_matrix(rows["vector"], dimensions), pivots, pivot_distances
                )
                yield pa.RecordBatch.from_pylist(
                    [{"run": next(run_ids)} | run.to_row()]
                )


def _compute_initial_bands(batches: Batches) -> Batches:
    for row in iter_rows(batches):
        queries = Run.from_row(row)
        pivot_ids, starts = np.unique(
            queries.pivots.astype(np.int64), return_index=True
        )
        high = np.maximum.reduceat(queries.distances, starts)
        yield _build_bands_batch(
            row["block"], pivot_ids, queries.distances[starts], high
        )


def _compute_candidate_bands(
    pivots: np.ndarray, longest: np.ndarray, batches: Batches
) -> Batches:
    for row in iter_rows(batches):
        queries = Run.from_row(row)
        low, high = compute_distance_bounds(
            queries, _floors(row, queries), pivots, longest
        )
        yield _build_bands_batch(
            row["block"], np.arange(len(pivots)), low.min(axis=0), high.max(axis=0)
        )


def _build_bands_batch(
    block_id: int, pivot_ids: np.ndarray, low: np.ndarray, high: np.ndarray
) -> pa.RecordBatch:
    block_ids = np.full(len(pivot_ids), block_id)
    return pa.record_batch(
        {"block": block_ids, "pivot": pivot_ids, "low": low, "high": high}
    )


def _search_lanes(pivots: np.ndarray, k: int, batches: Batches) -> Batches:
    for (block_id, _), rows in groupby(
        iter_rows(batches), lambda row: (row["block"], row["lane"])
    ):
        block_row = next(rows)
        queries = Run.from_row(block_row)
        matches = TopKMatches(queries, _floors(block_row, queries), k)
        for shard in map(Run.from_row, rows):
            matches.search(shard, pivots[shard.pivots[0]])
        query_idx, match_idx = np.nonzero(matches.scores != NO_SCORE)
        yield pa.record_batch(
            {
                "block": np.full(len(query_idx), block_id),
                "slot": query_idx,
                "query_id": queries.ids[query_idx],
                "vec_id": matches.ids[query_idx, match_idx],
                "score": matches.scores[query_idx, match_idx],
            }
        )


def _floors(block_row: dict, queries: Run) -> np.ndarray:
    min_scores = np.full(len(queries.ids), NO_SCORE)
    for query_idx, score in block_row["floors"] or ():
        min_scores[query_idx] = score
    return min_scores
