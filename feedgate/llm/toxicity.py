"""Train a toxicity model on labelled examples and use it to score a corpus.

The features are lower-cased words and their byte prefixes, which act as stems so that the model
generalizes to unseen inflections. Spark counts features by grade to select those associated with
severity; a sparse ordinal regression then keeps only the few that are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.bottom_k import SimilarityConfig
from feedgate.llm.frames import store, text_or_empty
from feedgate.llm.ordinal import (
    SparseColumn,
    predict_expected_grades,
    fit_cumulative_link,
)
from feedgate.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    byte_view,
    parent_indices,
)
from feedgate.llm.tasks import Batches, map_batches, map_values, iter_slices
from feedgate.llm.words import WordSpans, mix64

_STEM_BYTES = (8, 7, 6, 5, 4)
_KIND_MASK = np.uint64(7)
_FILTER_BITS = 20
_MIN_ODDS_RATIO = 3
# Punctuation and spaces from Latin-1 and the Unicode general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: sorted ``features`` hashes, their ``weights`` and grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 1_000,
        penalty: float = 0.5,
    ) -> SeverityModel:
        """Fit on ``labels`` with a ``doc_id`` and an integer ``grade`` (higher is more toxic).

        Up to ``max_examples`` labelled documents are sampled by id hash, and most near-duplicates
        among them are removed. At most ``max_examples * max_features`` counts are collected for
        the fit. A document with multiple labels gets its highest grade; labels with a null or no
        matching document are ignored. If all examples have the same grade, the model always
        predicts that grade; with no examples it predicts 0.
        """
        examples = _build_training_examples(documents, labels, max_examples)
        example_grades = (
            examples.select("example", "grade").toArrow().sort_by("example")
        )
        grades, levels = np.unique(
            example_grades["grade"].to_numpy(), return_inverse=True
        )
        if len(grades) < 2:
            fallback_grades = grades if len(grades) else np.zeros(1, int)
            return cls(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), fallback_grades)

        features = _select_features(examples, grades[levels], max_features)
        columns = _build_distinct_feature_columns(
            examples, features, example_grades["example"].to_numpy()
        )
        weights, thresholds = fit_cumulative_link(
            list(columns.values()), levels, penalty
        )
        active = np.array(list(columns), np.int64)[weights != 0]
        return cls(
            np.sort(active),
            weights[weights != 0][np.argsort(active)],
            thresholds,
            grades,
        )

    def severity(self, texts: pa.Array) -> pa.Array:
        """Predict the expected grade of each text, without truncation."""
        text_idx, feature_idx, counts = _count_known_features(texts, self.features)
        scores = np.bincount(
            text_idx, self.weights[feature_idx] * _sublinear_tf(counts), len(texts)
        )
        return pa.array(
            predict_expected_grades(scores, self.thresholds, self.grades), pa.float64()
        )


def score_toxicity(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add the expected ``severity`` of ``text`` and a ``toxic`` flag (``severity >= threshold``).

    Null or empty text scores the same as any text with no known features. Each row is scored
    independently on its full text, so duplicates are preserved and empty input gives empty output.
    Existing ``severity`` and ``toxic`` columns are overwritten; all others are kept.
    """
    scored = documents.withColumn(
        "severity", map_values(model.severity, "double", text_or_empty())
    )
    return scored.withColumn("toxic", F.col("severity") >= threshold)


def drop_toxic(
    documents: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` would flag, leaving the rest unchanged."""
    return documents.filter(
        map_values(model.severity, "double", text_or_empty()) < threshold
    )


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, deduplicate by grade and MinHash, and assign example ids.

    Near-duplicates usually share their minimum shingle hash, so most are removed.
    """
    valid_labels = labels.select("doc_id", F.col("grade").cast("long")).dropna()
    grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sampled_labels = F.broadcast(
        grades.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    texts = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = texts.select("grade", text_or_empty().alias("text"))
    hashed = texts.withColumn(
        "signature", map_values(_min_shingle_hash, "long", F.col("text"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("grade", "signature").orderBy("text")
    )
    deduped = hashed.withColumn("place", row_number).filter("place = 1")
    return store(
        deduped.select(
            F.xxhash64("grade", "signature").alias("example"), "grade", "text"
        )
    )


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    shingle_sets = SimilarityConfig().shingle_sets(texts)
    return pa.array(
        [shingles[0] if len(shingles) else 0 for shingles in shingle_sets], pa.int64()
    )


def _select_features(
    examples: DataFrame, grades: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most significantly associated with grades above the minimum.

    Whole words win ties. Features must also meet a minimum odds ratio: in a large sample even a
    weak association is significant, but it reflects a language or topic and would bias the model
    against its ordinary vocabulary.
    """
    labelled = examples.select(
        "text", (F.col("grade") > int(grades.min())).cast("int").alias("bad")
    )
    counts = map_batches(
        labelled, _count_features, "feature long, examples long, bad double"
    )
    totals = (
        counts.groupBy("feature").sum("examples", "bad").toDF("feature", "n", "bad")
    )
    n = F.col("n")
    n_pos = F.col("bad")
    base_rate = float(np.mean(grades > grades.min()))
    candidates = totals.filter(
        (n > 1) & (n_pos * (1 - base_rate) >= _MIN_ODDS_RATIO * (n - n_pos) * base_rate)
    )
    kind = F.col("feature").bitwiseAND(int(_KIND_MASK))
    ranked = candidates.orderBy((n * base_rate - n_pos) / F.sqrt(n), kind, "feature")
    return ranked.limit(max_features).toArrow()["feature"].to_numpy()


def _build_distinct_feature_columns(
    examples: DataFrame, features: np.ndarray, example_ids: np.ndarray
) -> dict[int, SparseColumn]:
    """Build sparse feature columns, keeping the first feature for each distinct set of examples."""
    known = np.sort(features)
    schema = "example long, feature int, count int"
    entries = map_batches(
        examples, partial(_count_features_per_example, known), schema
    ).toArrow()
    entries = entries.sort_by([("feature", "ascending"), ("example", "ascending")])
    rows = np.searchsorted(example_ids, entries["example"].to_numpy())
    values = _sublinear_tf(entries["count"].to_numpy())
    offsets = lengths_to_offsets(
        np.bincount(entries["feature"].to_numpy(), minlength=len(known))
    )
    slices = {
        feature: slice(*span)
        for feature, span in zip(known.tolist(), pairwise(offsets))
    }
    feature_by_rows = {}
    for feature in features.tolist():
        feature_by_rows.setdefault(rows[slices[feature]].tobytes(), feature)
    return {
        key: (rows[slices[key]], values[slices[key]])
        for key in feature_by_rows.values()
    }


def _count_features(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            text_idx, features = _extract_features(batch["text"][chunk])
            encoded = pa.array(features).dictionary_encode()
            pairs = pc.unique(
                encoded.indices.to_numpy().astype(np.int64) << 32 | text_idx
            ).to_numpy()
            feature_idx = pairs >> 32
            is_positive = batch["bad"][chunk].to_numpy()[pairs & 0xFFFFFFFF]
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "examples": np.bincount(feature_idx),
                    "bad": np.bincount(feature_idx, is_positive).astype(float),
                }
            )


def _count_features_per_example(known: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            text_idx, feature_idx, counts = _count_known_features(
                batch["text"][chunk], known
            )
            yield pa.record_batch(
                {
                    "example": batch["example"][chunk].take(text_idx),
                    "feature": feature_idx.astype(np.int32),
                    "count": counts.astype(np.int32),
                }
            )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature occurrence's text index and hash, whose low bits encode its kind."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    data, offsets = byte_view(normalized)
    words = WordSpans.of(to_binary_array(_PUNCTUATION_TO_SPACE.take(data), offsets))
    text_idx = parent_indices(words.counts)
    lengths = words.ends - words.starts
    prefixes = words.beginnings()
    index_arrays = [text_idx]
    feature_arrays = [words.hashes() & ~_KIND_MASK]
    for kind, stem_bytes in enumerate(_STEM_BYTES, start=1):
        eligible_idx = np.flatnonzero(lengths >= stem_bytes)
        stems = mix64(prefixes[eligible_idx] & np.uint64((1 << 8 * stem_bytes) - 1))
        index_arrays.append(text_idx[eligible_idx])
        feature_arrays.append(stems & ~_KIND_MASK | np.uint64(kind))
    return np.concatenate(index_arrays), np.concatenate(feature_arrays).view(np.int64)


def _count_known_features(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text index, feature index in the sorted ``known``, and count."""
    text_idx, features = _extract_features(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[known >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(prefilter[features >> 64 - _FILTER_BITS])
    feature_idx = np.searchsorted(known, features[candidates]).clip(max=len(known) - 1)
    pairs = (text_idx[candidates] << 32 | feature_idx)[
        known[feature_idx] == features[candidates]
    ]
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    return unique_pairs >> 32, unique_pairs & 0xFFFFFFFF, counts


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    """Log-scale term frequencies: one occurrence gives 1, and each additional one adds less."""
    return np.log2(1 + counts)
