"""Group exact and near-duplicate documents.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. An inverted index is built from the representatives' bottom-k sketches. A matching pair shares
   many values, so each document can skip its most frequent ones, which are boilerplate.
3. Posting lists with the same lowest id are merged into a *bucket* (the ``cell`` column). Every
   matching pair shares a bucket.
4. Buckets are hash-partitioned into blocks of bounded size, in which overlaps are counted,
   estimated and verified. A block emits only edges that connect separate components.
5. In multi-block buckets, documents outside the largest component are compared with all the rest.
   Documents with too many unique shingles to match are pruned first.

The cost of a large group of duplicates, or of pages built from one template, is therefore linear in
its size. Step 5 is superlinear only when many documents fall just below the similarity threshold
with one another, and even then task size stays bounded.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedgate.llm.bottom_k import ShingleBlock, SimilarityConfig
from feedgate.llm.components import find_connected_components
from feedgate.llm.frames import make_unique_column_name, store, with_group_totals
from feedgate.llm.ragged import lengths_to_offsets, to_list_array, to_struct_array
from feedgate.llm.tasks import (
    Batches,
    find_group_offsets,
    map_batches,
    map_values,
    iter_slices,
    rebatch_by_group,
)

# Target number of shingles per block. Each document counts as at least 1,000.
BLOCK_SHINGLES = 1_000_000
_MIN_WEIGHT = 1_000
# Above this many blocks per bucket, counting shingles is cheaper than comparing all block pairs.
_LARGE_BUCKET_BLOCKS = 8
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, sketch: array<long>>"
_BLOCK_PAIR_KEYS = ["cell", "probes", "targets"]


def find_near_duplicate_groups(
    documents: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Each connected component is identified by its lowest id, and that document is kept. Words are
    split on ASCII whitespace. A text shorter than the shingle size forms a single shingle; a null
    or blank text has no shingles and never matches.

    Rows are deduplicated by ``doc_id``, keeping the text with the lowest hash. Rows with a null id
    are dropped. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sketches = store(_sketches(texts.filter("doc_id IS NOT NULL"), resemblance))
    buckets = store(_assign_buckets(sketches, resemblance, block_shingles))
    candidates = store(_select_documents(texts, buckets))

    def find_edges(block_pairs: DataFrame) -> DataFrame:
        joined_df = block_pairs.join(candidates, "doc_id").repartition(
            *_BLOCK_PAIR_KEYS
        )
        sorted_df = joined_df.sortWithinPartitions(*_BLOCK_PAIR_KEYS, "doc_id")
        return map_batches(
            sorted_df, partial(_link_block_pairs, resemblance), "high long, low long"
        )

    components = find_connected_components(find_edges(_build_self_block_pairs(buckets)))
    large_buckets = _with_component_labels(buckets.filter("blocks > 1"), components)
    max_blocks = buckets.agg(F.max("blocks")).first()[0] or 0
    if max_blocks > _LARGE_BUCKET_BLOCKS:
        large_buckets = store(_prune_outliers(large_buckets, candidates, resemblance))
    if max_blocks > 1:
        block_pairs = _build_unresolved_block_pairs(large_buckets, block_shingles)
        components = find_connected_components(
            components.union(find_edges(block_pairs))
        )

    members = _with_component_labels(sketches.drop("sketch"), components)
    min_label = F.min("label").alias("component_id")
    grouped_df = with_group_totals(members, "digest", min_label, spread_by="doc_id")
    component_id = F.expr("if(n_shingles = 0, doc_id, component_id) AS component_id")
    result_df = grouped_df.select("doc_id", "n_shingles", component_id)
    return result_df.withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row for each document that :func:`find_near_duplicate_groups` keeps.

    Rows with a null id belong to no group and are all preserved.
    """
    kept_ids = store(
        find_near_duplicate_groups(documents, resemblance)
        .filter("kept")
        .select("doc_id")
    )
    return _select_documents(documents, kept_ids).union(
        documents.filter(documents["doc_id"].isNull())
    )


def _sketches(texts: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return one row per id with the size, digest and sketch of its shingle set."""
    summary = map_values(
        partial(_compute_sketches, resemblance), _SKETCH_SCHEMA, F.col("text")
    )
    summary_df = texts.select(
        "doc_id", F.xxhash64("text").alias("version"), summary.alias("summary")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("version"))
    return (
        summary_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("doc_id", "summary.*")
    )


def _compute_sketches(resemblance: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = resemblance.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.concatenate(
        [shingles[: resemblance.sketch_size] for shingles in shingle_sets]
    )
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array([xxh3_128_digest(shingles) for shingles in shingle_sets]),
        sketch=to_list_array(
            sketches, lengths_to_offsets(np.minimum(sizes, resemblance.sketch_size))
        ),
    )


def _assign_buckets(
    sketches: DataFrame, resemblance: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the members of each multi-document bucket and the number of ``blocks`` it needs."""
    distinct_sketches = sketches.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
    )
    postings = distinct_sketches.select(
        "doc_id", "n_shingles", F.explode("sketch").alias("value")
    )
    bucket_id = F.min("doc_id").alias("cell")
    shared_postings = with_group_totals(
        postings, "value", bucket_id, spread_by="doc_id", min_rows=2
    )

    # Prefix filtering: a matching pair's rarest shared value ranks after its other shared values
    # in both documents, so it always passes the filter.
    min_overlap = F.least(
        F.lit(resemblance.min_shared),
        F.ceil(F.col("n_shingles") * resemblance.percent / 100),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("group_rows"), "value"
    )
    ranked_postings = shared_postings.withColumn(
        "place", F.row_number().over(frequency_window)
    )
    rare_postings = ranked_postings.filter(F.col("place") >= min_overlap)
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    members = rare_postings.select("cell", "doc_id", "n_shingles", weight).distinct()
    n_blocks = F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    buckets = with_group_totals(
        members, "cell", n_blocks, spread_by="doc_id", min_rows=2
    )
    return buckets.drop("group_rows")


def _build_self_block_pairs(buckets: DataFrame) -> DataFrame:
    """Pair each block with itself.

    Multi-block buckets are partitioned twice, with different seeds, to connect their blocks.
    """
    n_blocks = F.col("blocks")
    first_block = _hash_to_block(n_blocks, 0)
    second_block = n_blocks + _hash_to_block(n_blocks, 1)
    block_ids = F.when(n_blocks > 1, F.array(first_block, second_block)).otherwise(
        F.array(first_block)
    )
    return buckets.select(
        "cell", "doc_id", F.explode(block_ids).alias("block")
    ).selectExpr("*", "block AS probes", "block AS targets", "doc_id AS label")


def _prune_outliers(
    members: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Drop members with too many unique shingles to match any document in their bucket.

    ``oddness`` is the ratio of unique to shared shingles. Each member is checked against the best
    case, which is the lowest ratio in its bucket.
    """
    shingle_set = map_values(
        partial(_compute_shingle_sets, resemblance), "array<long>", F.col("text")
    )
    shingles = texts.join(members, "doc_id", "semi").select(
        "doc_id", F.explode(shingle_set)
    )
    doc_frequencies = shingles.groupBy("col").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    unique_ratio = F.expr("coalesce(own / greatest(n_shingles - own, 1), 0)")
    scored_df = members.join(unique_counts, "doc_id", "left").withColumn(
        "oddness", unique_ratio
    )
    with_min_df = with_group_totals(
        scored_df, "cell", F.min("oddness").alias("least"), spread_by="doc_id"
    )
    return with_min_df.filter(
        F.col("oddness") + F.col("least") <= resemblance.max_oddness
    )


def _compute_shingle_sets(resemblance: SimilarityConfig, texts: pa.Array) -> pa.Array:
    return pa.array(resemblance.shingle_sets(texts), pa.list_(pa.int64()))


def _build_unresolved_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Pair each block outside a bucket's largest component with every block in that bucket."""
    components = members.groupBy("cell", "blocks", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = components.groupBy("cell", F.col("blocks").alias("shares")).agg(
        F.max(F.struct("weight", "label"))["label"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
        F.ceil(F.max("weight") / block_shingles).alias("settled_blocks"),
    )
    unresolved_buckets = buckets.filter("stray_blocks > 0")
    salted_buckets = unresolved_buckets.selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share"
    )
    joined_df = members.withColumn("share", _hash_to_block(F.col("blocks"), 0)).join(
        salted_buckets, ["cell", "share"]
    )
    n_unresolved_blocks = F.col("stray_blocks")
    n_resolved_blocks = F.col("settled_blocks")
    block_id = F.when(
        F.expr("label = largest"),
        n_unresolved_blocks + _hash_to_block(n_resolved_blocks, 0),
    )
    assigned_df = joined_df.withColumn(
        "block", block_id.otherwise(_hash_to_block(n_unresolved_blocks, 0))
    )
    last_partner_expr = "stray_blocks + if(label = largest, 0, settled_blocks) - 1"
    return assigned_df.selectExpr(
        "*", f"explode(sequence(0, {last_partner_expr})) AS partner"
    ).selectExpr(
        "cell",
        "doc_id",
        "block",
        "least(block, partner) AS probes",
        "greatest(block, partner) AS targets",
        "label",
    )


def _hash_to_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "cell", F.lit(seed)), n_blocks)


def _link_block_pairs(resemblance: SimilarityConfig, batches: Batches) -> Batches:
    """For each block pair, emit an edge from every merged label to its component's lowest label."""
    for batch in rebatch_by_group(batches, _BLOCK_PAIR_KEYS, "text"):
        texts = batch["text"]
        shingle_sets = [
            shingles
            for part in iter_slices(texts)
            for shingles in resemblance.shingle_sets(texts[part])
        ]
        labels, block_ids = batch["label"].to_numpy(), batch["block"].to_numpy()
        is_probe, is_target = (
            block_ids == batch[column].to_numpy() for column in ("probes", "targets")
        )
        merged_labels = labels.copy()
        for start, stop in pairwise(find_group_offsets(batch, _BLOCK_PAIR_KEYS)):
            pair_slice = slice(start, stop)
            block = ShingleBlock(shingle_sets[pair_slice], resemblance)
            merged_labels[pair_slice] = block.merge(
                labels[pair_slice], is_probe[pair_slice], is_target[pair_slice]
            )
        yield pa.record_batch(
            {
                "high": labels[merged_labels < labels],
                "low": merged_labels[merged_labels < labels],
            }
        )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``label`` column with the lowest id that each document is known to be connected to."""
    joined_df = df.join(
        components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("label", F.coalesce("low", "doc_id")).drop("low")


def _select_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return one full row per requested ``doc_id``, choosing the row whose text was sketched."""
    rank_col = make_unique_column_name(documents, "place")
    matched_df = documents.join(doc_ids.select("doc_id"), "doc_id", "semi").select(
        documents["*"]
    )
    version_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(F.col("text").cast("string"))
    )
    return (
        matched_df.withColumn(rank_col, F.row_number().over(version_window))
        .filter(f"{rank_col} = 1")
        .drop(rank_col)
    )
