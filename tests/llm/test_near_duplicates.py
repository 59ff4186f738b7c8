import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from feedgate.llm.bottom_k import SimilarityConfig
from feedgate.llm.components import find_connected_components
from feedgate.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.events import recorded
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts):
    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


def collect_duplicate_groups(df, **options):
    return sorted(map(tuple, find_near_duplicate_groups(df, **options).collect()))


def test_matches_brute_force_on_thresholds_chains_and_edge_cases(spark):
    words = generate_text(1, 404).split()
    chain_words = generate_text(2, 1_500).split()
    long_text = generate_text(3, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Four WORDS are one",
        "four words\nare ONE",
        "É x",
        "é x",
        " ".join(words),
        " ".join(words[:304]),
        " ".join(words[101:]),
        *(" ".join(chain_words[start : start + 200]) for start in range(1_300, 0, -25)),
        long_text,
        mutate_text(long_text, 1, 2_000),
        long_text[: len(long_text) // 2],
    ]
    assert collect_duplicate_groups(documents(spark, texts)) == brute_force_groups(
        texts
    )


@pytest.mark.parametrize("block_shingles", [1_000_000, 10_000])
def test_large_sparse_groups_stay_connected_across_blocks(spark, block_shingles):
    base_text = generate_text(1, 150)
    template = generate_text(2, 100)
    texts = [mutate_text(base_text, seed, 1 + seed % 7) for seed in range(120)] + [
        mutate_text(base_text, 0, 1)
    ] * 50
    templated_texts = [
        f"{template} {generate_text(seed, 30)}" for seed in range(10, 110)
    ]
    texts += templated_texts + [
        text.rsplit(" ", 25)[0] + " end" for text in templated_texts[::9]
    ]
    groups = collect_duplicate_groups(
        documents(spark, texts), block_shingles=block_shingles
    )
    assert groups == brute_force_groups(texts)


@pytest.mark.parametrize("edges_in_memory", [10_000, 100])
def test_finds_connected_components_of_long_chains_within_or_across_tasks(
    spark, edges_in_memory
):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    chains = nodes[:400], nodes[400:]
    edges = sorted(
        (max(pair), min(pair)) for chain in chains for pair in pairwise(chain)
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "high long, low long"), edges_in_memory
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_sketch_overlap_threshold_depends_on_miss_rate():
    assert (
        SimilarityConfig(miss_rate=1e-12).min_shared
        < SimilarityConfig().min_shared
        < 0.5 * 64
    )
    assert SimilarityConfig(percent=100).min_shared == 64


def test_shared_template_does_not_cause_all_pairs_comparison(spark, tmp_path):
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 20)}" for seed in range(1, 2_001)
    ]
    with recorded(spark, tmp_path / "events") as event_log:
        groups = collect_duplicate_groups(documents(spark, texts), block_shingles=5_000)
    assert all(is_kept for *_, is_kept in groups)
    assert event_log.shuffled_rows() < 300 * len(texts)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    unrelated_text = generate_text(2, 80)
    rows = [
        (5, text),
        (5, text),
        (9, mutate_text(text, 1, 1)),
        (7, unrelated_text),
        (8, None),
        (None, text),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "place", "kept", "label", "a.b"
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(
        [
            (5, text, "mine"),
            (7, unrelated_text, "mine"),
            (8, None, "mine"),
            (None, text, "mine"),
        ]
    )


def test_treats_rows_with_same_id_as_one_document(spark):
    df = make_documents_df(
        spark,
        [
            (1, generate_text(1, 9)),
            (1, generate_text(2, 9)),
            (None, generate_text(1, 9)),
        ],
    )
    assert collect_duplicate_groups(df) == [(1, 5, 1, True)]


def test_handles_empty_input(spark):
    assert collect_duplicate_groups(documents(spark, [])) == []
