"""Exact substring deduplication: remove passages that occur more than once in a corpus.

The full suffix tree is never materialized. Following Mansour et al., "ERA: Efficient Serial and
Parallel Suffix Tree Construction for Very Long Strings" (2011), prefixes are counted and extended
until each prefix's suffixes fit in memory, and each group's subtree is then built independently.

The tree is sparse. Each window of words selects one suffix starting inside it, its minimizer, by
content alone, so identical windows select identical suffixes and adjacent windows usually share
one. A suffix is shuffled only if its prefix occurs at least twice, and carries only the words of
its windows. Oversized prefix groups are mostly exact duplicates, so they are deduplicated before
being regrouped by a longer prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import (
    make_unique_column_name,
    store,
    with_struct_fields,
    with_group_totals,
)
from feedgate.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    item_view,
    to_list_array,
    parent_indices,
    concat_ranges,
    to_struct_array,
)
from feedgate.llm.suffix_tree import find_maximal_repeats
from feedgate.llm.tasks import (
    Batches,
    map_batches,
    map_values,
    iter_slices,
    rebatch_by_group,
)
from feedgate.llm.words import WordSpans, rolling_hashes

# A passage is a document, or a span of one, starting at word offset ``origin``. ``version`` is a
# hash of the text that distinguishes rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
_PASSAGE_KEYS = [*_DOCUMENT_KEYS, "origin"]
_SUFFIXES_SCHEMA = (
    "doc_id long, version long, origin long, "
    "prefix long, word long, lead long, byte long, bytes long"
)
_SPANS_SCHEMA = "doc_id long, version long, span long"
_DEDUP_RESULT_SCHEMA = (
    "struct<text: string, n_words: long, n_removed: long, "
    "removed: array<struct<start: long, stop: long>>>"
)
_LOW_32_MASK = (1 << 32) - 1


def remove_duplicate_substrings(
    documents: DataFrame,
    window: int = 35,
    shortest_prefix: int = 8,
    group_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input and all occurrences are removed, including those within one document.
    Each output row has the deduplicated ``text``, the original ``n_words``, ``n_removed``, and the
    maximal ``removed`` spans of word positions. Existing columns with those names are replaced and
    all others are preserved.

    Text with nothing to remove, such as null, empty or short text, is unchanged byte for byte.
    Identical rows count as duplicates. ``doc_id`` may be null or non-unique. Empty input produces
    empty output.

    ``shortest_prefix`` and ``group_bytes`` (maximum text size per subtree) only affect performance.
    """
    version = F.xxhash64(documents["text"].cast("string"))
    doc_id = F.coalesce(documents["doc_id"].cast("long"), F.lit(0))
    passages = documents.select(
        doc_id.alias("doc_id"),
        version.alias("version"),
        F.lit(0).cast("long").alias("origin"),
        documents["text"].cast("string").cast("binary").alias("text"),
    )
    span_dfs = _find_duplicate_spans(
        passages, window, min(shortest_prefix, window), group_bytes
    )
    spans = reduce(DataFrame.union, span_dfs).groupBy(*_DOCUMENT_KEYS)
    spans = store(spans.agg(F.sort_array(F.collect_set("span")).alias("spans")))

    join_condition = (doc_id == spans["doc_id"]) & (version == spans["version"])
    spans_col = make_unique_column_name(documents, "spans")
    joined = documents.join(spans, join_condition, "left").select(
        documents["*"], spans["spans"].alias(spans_col)
    )
    dedup_result = map_values(
        _remove_spans,
        _DEDUP_RESULT_SCHEMA,
        F.col("text").cast("string"),
        F.col(spans_col),
    )
    return with_struct_fields(joined, dedup_result).drop(spans_col)


def _find_duplicate_spans(
    passages: DataFrame, window: int, prefix_words: int, group_bytes: int
) -> Iterator[DataFrame]:
    """Yield duplicate spans by prefix group, recursing on oversized groups with longer prefixes."""
    suffixes = store(
        _find_shared_prefix_suffixes(passages, window, prefix_words, group_bytes)
    )
    groups = (
        suffixes.filter("NOT is_crowded")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    yield map_batches(groups, partial(_search_subtrees, window), _SPANS_SCHEMA)

    oversized = suffixes.filter("is_crowded").select(*_PASSAGE_KEYS, "text")
    if oversized.isEmpty():
        return
    yield _find_identical_suffix_spans(oversized)
    if prefix_words < window:
        distinct = store(oversized.dropDuplicates(["text"]))
        next_prefix_words = min(2 * prefix_words, window)
        yield from _find_duplicate_spans(
            distinct, window, next_prefix_words, group_bytes
        )


def _find_identical_suffix_spans(suffixes: DataFrame) -> DataFrame:
    """Return the full span of each suffix whose text exactly matches that of another."""
    word_count = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^ \t-\r]+"))
    span = (F.shiftleft("origin", 32) + F.col("origin") + word_count).alias("span")
    digests = suffixes.select(
        *_DOCUMENT_KEYS, span, F.unhex(F.sha2("text", 256)).alias("digest")
    )
    duplicates = with_group_totals(digests, "digest", spread_by="doc_id", min_rows=2)
    return duplicates.select(*_DOCUMENT_KEYS, "span")


def _find_shared_prefix_suffixes(
    passages: DataFrame, window: int, prefix_words: int, group_bytes: int
) -> DataFrame:
    """Return minimizer suffixes that share a prefix, as passages with ``lead`` preceding words."""
    minimizers = store(
        map_batches(
            passages,
            partial(_select_minimizer_suffixes, window, prefix_words),
            _SUFFIXES_SCHEMA,
        )
    )
    is_oversized = (F.sum("bytes") > group_bytes).alias("is_crowded")
    candidates = with_group_totals(
        minimizers, "prefix", is_oversized, spread_by="doc_id", min_rows=2
    )
    candidate_struct = F.struct("prefix", "is_crowded", "word", "lead", "byte", "bytes")
    by_passage = store(
        candidates.groupBy(*_PASSAGE_KEYS).agg(
            F.collect_set(candidate_struct).alias("picks")
        )
    )
    # Force a sort-merge join: duplicates compress so well that Spark would broadcast either side.
    joined = passages.join(by_passage.hint("merge"), _PASSAGE_KEYS)
    return joined.select(*_PASSAGE_KEYS, "text", F.inline("picks")).selectExpr(
        *_DOCUMENT_KEYS,
        "origin + word AS origin",
        "prefix",
        "is_crowded",
        "lead",
        "substring(text, byte + 1, bytes) AS text",
    )


def _select_minimizer_suffixes(
    window: int, prefix_words: int, batches: Batches
) -> Batches:
    """Emit the suffix with the smallest in-window prefix hash, once per run of windows."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = WordSpans.of(batch["text"][row_slice])
            window_starts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
            )
            if not window_starts.size:
                continue
            prefix_hashes = rolling_hashes(words.hashes(), prefix_words)
            minimizers = _sliding_argmin(prefix_hashes, window - prefix_words + 1)[
                window_starts
            ]
            run_offsets = np.flatnonzero(np.diff(minimizers, prepend=-1, append=-1))
            first = window_starts[run_offsets[:-1]]
            last = window_starts[run_offsets[1:] - 1]
            suffix_starts = minimizers[run_offsets[:-1]]
            passage_idx = np.searchsorted(words.bounds, first, "right") - 1
            yield pa.record_batch(
                {
                    **{
                        key: batch[key][row_slice].take(passage_idx)
                        for key in _PASSAGE_KEYS
                    },
                    "prefix": prefix_hashes[suffix_starts].view(np.int64),
                    "word": first - words.bounds[passage_idx],
                    "lead": suffix_starts - first,
                    "byte": words.starts[first] - words.byte_bounds[passage_idx],
                    "bytes": words.ends[last + window - 1] - words.starts[first],
                }
            )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing the high 32 bits."""
    minima = hashes.view(np.int64) & ~_LOW_32_MASK | np.arange(len(hashes))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima & _LOW_32_MASK


def _search_subtrees(window: int, batches: Batches) -> Batches:
    """Find duplicate spans per prefix group. Small groups are batched as subtrees of one tree."""
    for suffixes in rebatch_by_group(batches, ["prefix"], "text"):
        words = WordSpans.of(suffixes["text"])
        left_lengths = suffixes["lead"].to_numpy()
        match_idx, start, stop = find_maximal_repeats(
            words.symbols(), words.bounds, left_lengths, window
        )
        origin = suffixes["origin"].to_numpy()[match_idx]
        span = pa.array((origin + start) << 32 | (origin + stop))
        yield suffixes.select(_DOCUMENT_KEYS).take(match_idx).append_column(
            "span", span
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = WordSpans.of(texts)
    doc_idx, start, stop = _merge_spans(words, *item_view(spans))
    first_word = words.bounds[doc_idx]
    is_trailing = stop == words.bounds[doc_idx + 1]

    # Remove the whitespace after each span, or on both sides if the span ends the text.
    prev_word_end = np.where(
        start > first_word, words.ends[start - 1], words.byte_bounds[doc_idx]
    )
    byte_start = np.where(is_trailing, prev_word_end, words.starts[start])
    byte_stop = np.where(
        is_trailing, words.byte_bounds[doc_idx + 1], words.starts[stop - is_trailing]
    )
    run_lengths = np.diff(
        np.column_stack((byte_start, byte_stop)).ravel(),
        prepend=0,
        append=len(words.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)

    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    deduplicated = to_binary_array(
        words.data[keep_mask],
        words.byte_bounds - lengths_to_offsets(byte_stop - byte_start)[span_offsets],
    )
    return to_struct_array(
        text=pc.if_else(texts.is_valid(), deduplicated.view(pa.string()), None),
        n_words=words.counts,
        n_removed=np.diff(lengths_to_offsets(stop - start)[span_offsets]),
        removed=to_list_array(
            to_struct_array(start=start - first_word, stop=stop - first_word),
            span_offsets,
        ),
    )


def _merge_spans(
    words: WordSpans, spans: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's sorted spans if overlapping or adjacent, using batch-wide word offsets."""
    doc_idx = parent_indices(np.diff(offsets))
    start = words.bounds[doc_idx] + (spans >> 32)
    max_stop = np.maximum.accumulate(words.bounds[doc_idx] + (spans & _LOW_32_MASK))
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (start[1:] > max_stop[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return doc_idx[is_boundary[:-1]], start[is_boundary[:-1]], max_stop[is_boundary[1:]]
