"""Rendering pairs of a chosen and a rejected conversation for preference training.

The turns that both share at their start are rendered once, as the prompt. The rest of each is its
completion, with a mask of the text that the loss applies to. Only built-in functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import text_or_empty

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    The loss applies to the text and closing of turns by ``trained_role``. The defaults are ChatML.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        return F.array_join(F.transform(turns, self._rendered), "")

    def mask(self, turns: Column) -> Column:
        """The ``start`` and ``stop`` in code points of each trained stretch of that text.

        They come from lengths and not from parsing, so markers inside a text cannot move them.
        """

        def advance(state: Column, turn: Column) -> Column:
            end = state["end"] + F.length(self._rendered(turn))
            stop = end - len(self.separator)
            start = stop - len(self.closing) - F.length(turn["text"])
            span = F.struct(start.alias("start"), stop.alias("stop"))
            longer = F.concat(state["spans"], F.array(span))
            spans = F.when(turn["role"] == self.trained_role, longer).otherwise(
                state["spans"]
            )
            return F.struct(end.alias("end"), spans.alias("spans"))

        nothing = F.array().cast("array<struct<start: int, stop: int>>")
        empty = F.struct(F.lit(0).alias("end"), nothing.alias("spans"))
        return F.aggregate(turns, empty, advance)["spans"]

    def _rendered(self, turn: Column) -> Column:
        head = F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))
        return F.concat(head, turn["text"], F.lit(self.closing + self.separator))


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1_000,
) -> DataFrame:
    """From rows of ``pair_id``, ``side``, ``turn``, ``role`` and ``text``, one row per pair.

    It holds the ``prompt`` and its ``prompt_turns``, the ``chosen`` and ``rejected`` completions,
    and their ``chosen_mask`` and ``rejected_mask``. A pair ``is_trainable`` if each completion has
    a trained turn; equal conversations, or a missing side, give a pair that is not.

    No task ever holds an endless conversation: each range of ``segment_turns`` turn numbers makes
    a row of its own, and the texts of a pair's rows join up in the order of ``segment``. So both
    sides should number their shared turns alike.

    A null role or text is empty, and a null turn comes first. Repeated rows count once, and turns
    with the same number are ordered by role and text. Rows with no ``pair_id``, or with a ``side``
    other than "chosen" or "rejected", are left out. Other columns are ignored; no rows give none.
    """
    number = F.col("turn").cast("long")
    rows = turns.filter(
        F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    ).select(
        "pair_id",
        "side",
        F.greatest(F.floor(number / segment_turns), F.lit(0)).alias("segment"),
        F.struct(
            number.alias("turn"),
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        ).alias("said"),
    )
    segments = rows.groupBy("pair_id", "segment").agg(
        *(
            F.sort_array(
                F.collect_set(F.when(F.col("side") == side, F.col("said")))
            ).alias(side)
            for side in SIDES
        )
    )
    agrees = F.zip_with(
        *SIDES,
        lambda one, other: one.dropFields("turn").eqNullSafe(other.dropFields("turn")),
    )
    compared = segments.withColumn(
        "fork", F.nullif(F.array_position(agrees, False), F.lit(0)) - 1
    )
    placed = compared.join(
        _compute_pair_metadata(compared, template), ["pair_id", "segment"]
    )

    shared = F.when(F.col("is_after_fork"), 0).otherwise(
        F.coalesce("fork", F.size("chosen"))
    )
    cut = placed.withColumn("prompt_turns", shared.cast("int"))
    rest = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in SIDES
    }
    return cut.select(
        "pair_id",
        "segment",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(template.render(rest[side]).alias(side) for side in SIDES),
        *(template.mask(rest[side]).alias(f"{side}_mask") for side in SIDES),
        "is_trainable",
    )


def _compute_pair_metadata(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """What each segment must know of the others of its pair, found without moving their texts."""

    def trains_from(side: str, turn: Column | int) -> Column:
        roles = F.slice(F.col(f"{side}.role"), turn + 1, F.size(side))
        return F.coalesce(F.array_contains(roles, template.trained_role), F.lit(False))

    flags = segments.select(
        "pair_id",
        "segment",
        F.when(F.col("fork").isNotNull(), F.col("segment")).alias("forked"),
        *(trains_from(side, 0).alias(f"{side}_whole") for side in SIDES),
        *(trains_from(side, F.col("fork")).alias(f"{side}_rest") for side in SIDES),
    )
    pair = Window.partitionBy("pair_id")
    is_after_fork = F.coalesce(
        F.col("segment") > F.min("forked").over(pair), F.lit(False)
    )
    chosen, rejected = (
        F.expr(f"bool_or(if(is_after_fork, {side}_whole, {side}_rest))").over(pair)
        for side in SIDES
    )
    return flags.withColumn("is_after_fork", is_after_fork).select(
        "pair_id", "segment", "is_after_fork", (chosen & rejected).alias("is_trainable")
    )
