import random
from collections import Counter

import numpy as np
import pytest

from feedgate.llm.repeats import remove_duplicate_substrings
from feedgate.llm.suffix_tree import SuffixTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)


def brute_force_remove_repeats(texts, window):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(spark, texts, window, **options):
    rows = sorted(
        remove_duplicate_substrings(
            documents(spark, texts), window, **options
        ).collect()
    )
    assert [split_words(row.text) for row in rows] == list(
        brute_force_remove_repeats(texts, window)
    )
    for row, text in zip(rows, texts):
        assert row.n_words == len(split_words(text))
        assert row.n_removed == row.n_words - len(split_words(row.text))
        assert row.n_removed == sum(stop - start for start, stop in row.removed)
        assert all(
            left.stop < right.start for left, right in zip(row.removed, row.removed[1:])
        )
        assert row.n_removed or row.text == text


def test_internal_nodes_group_suffixes_by_common_prefix():
    banana = np.array([ord(letter) for letter in "banana"], np.int32)
    tree = SuffixTree.of_runs(banana, np.arange(6), 6 - np.arange(6), 1)
    for depth, expected in {
        1: [{1, 3, 5}, {2, 4}],
        2: [{1, 3}, {2, 4}],
        3: [{1, 3}],
        4: [],
    }.items():
        nodes = tree.nodes_at(depth)
        leaf_groups = [set(np.flatnonzero(nodes == node)) for node in np.unique(nodes)]
        assert [group for group in leaf_groups if len(group) > 1] == expected


def test_shared_passages_near_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 50)} {passage} {generate_text(4, 50)}",
        passage.replace(" ", "\n ") + f" {generate_text(5, 10)}",
        f"{generate_text(6, 20)} {generate_text(7, 35)}",
        f"{generate_text(7, 35)} {generate_text(8, 20)}",
        f"{generate_text(9, 34)} {generate_text(10, 20)} {generate_text(9, 34)}",
        f"{generate_text(11, 40)} between {generate_text(11, 40)}",
        "again " * 35,
        "over " * 36,
        passage.upper(),
        base_text,
        mutate_text(base_text, 1, 5),
        f"{generate_text(12, 300_000)} {passage}",
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("group_bytes", [1 << 20, 300])
def test_removes_dense_repeats_with_and_without_prefix_extension(spark, group_bytes):
    rng = random.Random(group_bytes)
    texts = [
        generate_text(seed, rng.randrange(60), vocabulary=3) for seed in range(150)
    ]
    texts += [
        f"{generate_text(seed, 6)} {generate_text(0, 12)} {generate_text(seed + 50, 6)}"
        for seed in range(1, 30)
    ]
    assert_matches_brute_force(
        spark, texts, 9, shortest_prefix=3, group_bytes=group_bytes
    )


def test_preserves_whitespace_in_retained_text(spark):
    texts = [" a\nb  x y z\tc ", "d\n\nx y z\n", "x y z e", " x y z "]
    deduped_df = remove_duplicate_substrings(documents(spark, texts), window=3)
    assert [row.text for row in sorted(deduped_df.collect())] == [
        " a\nb  c ",
        "d",
        "e",
        "",
    ]


def test_handles_duplicate_rows_duplicate_ids_and_conflicting_columns(spark):
    duplicate_text = generate_text(1, 40)
    unique_text = generate_text(2, 40)
    null_id_text = generate_text(3, 40)
    docs_df = make_documents_df(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (1, unique_text),
            (None, null_id_text),
            (None, duplicate_text),
        ],
    )
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_df, "cut", "version", "spans", "n_words", "a.b")
    )
    assert Counter(
        (row.doc_id, row.text, row.n_words) for row in deduped_df.collect()
    ) == Counter(
        [
            (1, "", 40),
            (1, "", 40),
            (1, unique_text, 40),
            (None, null_id_text, 40),
            (None, "", 40),
        ]
    )
    assert deduped_df.columns[2:] == [
        "cut",
        "version",
        "spans",
        "n_words",
        "a.b",
        "n_removed",
        "removed",
    ]


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
