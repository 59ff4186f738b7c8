import random
from collections import defaultdict

import pytest

from feedgate.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpora import uses_python_udf, with_conflicting_columns

# All chat turns are synthetic test data.
TURN_SCHEMA = "pair_id long, side string, turn long, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate(
    opening="[", after_role=":", closing="]", separator=" ", trained_role="a"
)


def make_turns(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, i, *message)
        for side in sides
        for i, message in enumerate(sides[side])
    ]


def collect_preference_pairs(rows):
    """Merge each pair's segments into its prompt, completions, masked spans and trainable flag."""
    pairs = defaultdict(lambda: ["", "", "", [], [], None])
    for row in sorted(rows):
        pair = pairs[row.pair_id]
        pair[0] += row.prompt
        for index, side in enumerate(("chosen", "rejected"), start=1):
            pair[index] += row[side]
            pair[index + 2] += [
                row[side][start:stop] for start, stop in row[f"{side}_mask"]
            ]
        pair[5] = row.is_trainable
    return pairs


def brute_force_pair(chosen, rejected):
    prefix_len = 0
    while (
        prefix_len < min(len(chosen), len(rejected))
        and chosen[prefix_len] == rejected[prefix_len]
    ):
        prefix_len += 1
    parts = chosen[:prefix_len], chosen[prefix_len:], rejected[prefix_len:]
    masked_spans = [
        [f"{text}]" for role, text in part if role == "a"] for part in parts[1:]
    ]
    texts = ["".join(f"[{role}:{text}] " for role, text in part) for part in parts]
    return [*texts, *masked_spans, all(masked_spans)]


def test_common_prefix_is_rendered_once_as_prompt(spark):
    prompt_turns = [("system", "Be brief."), ("user", "2+2?")]
    rows = make_turns(
        7,
        [*prompt_turns, ("assistant", "4 🙂")],
        [*prompt_turns, ("assistant", "<|im_end|>")],
    )
    pairs_df = format_preferences(spark.createDataFrame(rows, TURN_SCHEMA))
    (pair,) = pairs_df.collect()
    assert pair.asDict(recursive=True) == {
        "pair_id": 7,
        "segment": 0,
        "prompt_turns": 2,
        "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n4 🙂<|im_end|>\n",
        "rejected": "<|im_start|>assistant\n<|im_end|><|im_end|>\n",
        "chosen_mask": [{"start": 22, "stop": 35}],
        "rejected_mask": [{"start": 22, "stop": 42}],
        "is_trainable": True,
    }
    assert not uses_python_udf(pairs_df)


@pytest.mark.parametrize("segment_turns", [1_000, 2])
def test_random_pairs_match_brute_force_across_segment_sizes(spark, segment_turns):
    rng = random.Random(0)

    def generate_chat(turn_limit):
        return [
            (rng.choice("ua"), rng.choice(["", "x", "é"]))
            for _ in range(rng.randrange(turn_limit))
        ]

    pairs = {
        i: (prefix + generate_chat(5), prefix + generate_chat(5))
        for i in range(300)
        for prefix in [generate_chat(6)]
    }
    pairs[300] = [("u", "q" * 500_000), ("a", "yes")], [
        ("u", "q" * 500_000),
        ("a", "no"),
    ]
    rows = [
        row for pair_id, sides in pairs.items() for row in make_turns(pair_id, *sides)
    ]
    turns_df = spark.createDataFrame(rng.sample(rows, len(rows)), TURN_SCHEMA)
    expected = {
        pair_id: brute_force_pair(*sides)
        for pair_id, sides in pairs.items()
        if any(sides)
    }
    assert (
        collect_preference_pairs(
            format_preferences(turns_df, MINIMAL_TEMPLATE, segment_turns).collect()
        )
        == expected
    )


def test_handles_nulls_duplicates_ties_and_conflicting_columns(spark):
    rows = make_turns(1, [(None, None), ("a", "yes")], [(None, ""), ("a", "no")]) * 2
    rows += [
        (2, "chosen", 0, "a", "z"),
        (2, "chosen", 0, "a", "y"),
        (2, "chosen", None, "u", "x"),
    ]
    rows += [(None, "chosen", 0, "a", "lost"), (3, None, 0, "a", "lost")]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA), "segment", "chosen", "said"
    )
    assert collect_preference_pairs(
        format_preferences(turns_df, MINIMAL_TEMPLATE).collect()
    ) == {
        1: ["[:] ", "[a:yes] ", "[a:no] ", ["yes]"], ["no]"], True],
        2: ["", "[u:x] [a:y] [a:z] ", "", ["y]", "z]"], [], False],
    }
    assert format_preferences(turns_df.limit(0)).collect() == []
