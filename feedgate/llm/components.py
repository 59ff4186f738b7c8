"""Connected components of a graph of linked documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedgate.llm.frames import store
from feedgate.llm.tasks import Batches, map_batches
from feedgate.operators.identity import connected_components

MAX_EDGES_IN_MEMORY = 1 << 19


def find_connected_components(
    edges_df: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    Input edges must have ``low < high``. Like a map-side combiner, each task first contracts a
    bounded chunk of edges into star graphs, so only a few join iterations are needed afterwards.
    """
    materialized_df = store(edges_df)
    coalesced_df = materialized_df.coalesce(
        materialized_df.count() // edges_in_memory + 1
    )

    def combine(batches: Batches) -> Batches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    return connected_components(
        map_batches(coalesced_df, combine, "high long, low long")
    )


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Attach each root to its smallest adjacent root and compress paths until no edges remain."""
    nodes, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"high": nodes[non_roots], "low": nodes[roots[non_roots]]})
