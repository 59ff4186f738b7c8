"""Fingerprints that tell how alike two texts are, and where they agree.

The anchors are closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021): runs
of ``k`` words whose least run of ``s`` words lies at their start or end. A run is chosen by its own
words alone, so a shared passage has the same anchors whatever surrounds it, and no two neighbouring
anchors are more than ``k - s`` words apart. Only built-in functions are used.

A fingerprint is an array of longs in text order, each a word position above a 32-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.frames import text_or_empty

# Thai, Lao, kana and Chinese characters, which are written without spaces and each count as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|\S"
_HASH_MASK = (1 << 32) - 1
_RIGHT_SIDE_FLAG = 1 << 31
_CHAIN_SCHEMA = "struct<anchors: long, shift: long, first: long, last: long>"


@dataclass(frozen=True)
class SyncmerConfig:
    """About ``2 / (k - s + 1)`` of all positions are anchors."""

    k: int = 6
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k")

    def fingerprint(self, text: Column) -> Column:
        """The anchors of a whole text. One too short to have any is a single anchor itself."""

        def of_words(words: Column) -> Column:
            whole = F.when(
                F.size(words) > 0, F.array(_pack_anchor(F.lit(0), F.hash(words)))
            )
            inner = F.transform(
                _window_starts(words, self.s),
                lambda at: F.xxhash64(*_window_items(words, at, self.s)),
            )
            return _evaluate_once(
                _evaluate_once(inner, self._anchors),
                lambda found: F.when(F.size(found) > 0, found).otherwise(
                    F.coalesce(whole, found)
                ),
            )

        return _evaluate_once(
            F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0),
            of_words,
        )

    def shared_passage(self, left: Column, right: Column) -> Column:
        """The stretch in which most anchors of two fingerprints match at one shift, or null.

        It gives ``left_start`` and ``right_start`` as word positions, its length in ``words`` up
        to the end of its last ``k``-word run, and the number of matching ``anchors`` in it.
        """

        def extend(state: Column, match: Column) -> Column:
            shift = match["shift"]
            start = match["left"]
            current = state["current"]
            longer = F.struct(
                current["anchors"] + 1, shift, current["first"], start
            ).cast(_CHAIN_SCHEMA)
            new = F.struct(F.lit(1), shift, start, start).cast(_CHAIN_SCHEMA)
            chain = F.when(current["shift"] == shift, longer).otherwise(new)
            return F.struct(
                chain.alias("current"), F.greatest(chain, state["best"]).alias("best")
            )

        def shifted(match: Column) -> Column:
            shift = match["right"] - match["left"]
            return F.struct(shift.alias("shift"), match["left"].alias("left"))

        def described(best: Column) -> Column:
            return F.struct(
                best["first"].alias("left_start"),
                (best["first"] + best["shift"]).alias("right_start"),
                (best["last"] - best["first"] + self.k).alias("words"),
                best["anchors"].alias("anchors"),
            )

        nothing = F.lit(None).cast(_CHAIN_SCHEMA)
        return F.aggregate(
            F.sort_array(F.transform(match_anchors(left, right), shifted)),
            F.struct(nothing.alias("current"), nothing.alias("best")),
            extend,
            lambda state: F.when(state["best"].isNotNull(), described(state["best"])),
        )

    def _anchors(self, inner: Column) -> Column:
        width = self.k - self.s + 1

        def is_closed(at: Column) -> Column:
            first, *middle, last = _window_items(inner, at, width)
            return (
                F.least(first, last) <= F.least(*middle, last)
                if middle
                else F.lit(True)
            )

        return F.transform(
            F.filter(_window_starts(inner, width), is_closed),
            lambda at: _pack_anchor(at, F.hash(*_window_items(inner, at, width))),
        )


def with_fingerprints(
    documents: DataFrame,
    syncmers: SyncmerConfig = SyncmerConfig(),
    text: str = "text",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Add or replace the ``fingerprint`` of each row's whole ``text``, and keep other columns.

    A null, empty or blank text has no anchors. Where inner runs tie for least, one at an edge is
    enough. Each row is handled alone, so repeated rows repeat and no rows give none.
    """
    return documents.withColumn(fingerprint, syncmers.fingerprint(text_or_empty(text)))


def likeness(left: Column, right: Column) -> Column:
    """The share of two fingerprints' distinct anchors that both have. It is 1 if both are empty."""

    def jaccard(hashes: Column) -> Column:
        common = F.size(F.array_intersect(hashes[0], hashes[1]))
        either = F.size(F.array_union(hashes[0], hashes[1]))
        return F.coalesce(F.try_divide(common, either), F.lit(1.0))

    hashes = (
        F.transform(one, lambda anchor: anchor.bitwiseAND(_HASH_MASK))
        for one in (left, right)
    )
    return _evaluate_once(F.array(*hashes), jaccard)


def match_anchors(left: Column, right: Column) -> Column:
    """For each anchor that two fingerprints share, its first ``left`` and ``right`` position.

    Both are sorted together by hash, the left in falling and the right in rising position, which
    brings each match side by side without comparing all pairs.
    """

    def keyed(fingerprint: Column, place: Callable[[Column], Column]) -> Column:
        return F.transform(
            fingerprint,
            lambda anchor: F.shiftleft(anchor, 32) + place(F.shiftright(anchor, 32)),
        )

    def neighbours(keys: Column) -> Column:
        def is_match(at: Column) -> Column:
            return F.shiftrightunsigned(keys[at].bitwiseXOR(keys[at + 1]), 31) == 1

        return F.transform(
            F.filter(_window_starts(keys, 2), is_match),
            lambda at: F.struct(
                (_RIGHT_SIDE_FLAG - 1 - keys[at].bitwiseAND(_HASH_MASK)).alias("left"),
                (keys[at + 1].bitwiseAND(_HASH_MASK) - _RIGHT_SIDE_FLAG).alias("right"),
            ),
        )

    falling = keyed(left, lambda position: _RIGHT_SIDE_FLAG - 1 - position)
    rising = keyed(right, lambda position: _RIGHT_SIDE_FLAG + position)
    return _evaluate_once(F.sort_array(F.concat(falling, rising)), neighbours)


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as its anchors in hexadecimal, with spaces between them."""
    return F.array_join(F.transform(fingerprint, lambda anchor: F.hex(anchor)), " ")


def _pack_anchor(position: Column, hashed: Column) -> Column:
    return F.shiftleft(position.cast("long"), 32) + hashed.cast("long").bitwiseAND(
        _HASH_MASK
    )


def _window_starts(items: Column, length: int) -> Column:
    """Each position from 0 at which ``length`` items begin."""
    last = F.size(items) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array())


def _window_items(items: Column, start: Column, length: int) -> list[Column]:
    return [items[start + step] if step else items[start] for step in range(length)]


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once. Written inside a lambda, it would be computed for every item."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
