"""Single-pass profiling of the staged values checked by uniqueness and foreign key rules.

Each checked column is assigned a *slot*; slot 0 is the primary key. Values are tagged by slot,
so one aggregation finds both duplicate and orphan keys, and one join retrieves their rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import fold, literal
from feedgate.model import Exists, Feed, Rule, Unique
from feedgate.operators.frames import union_all
from feedgate.operators.joins import (
    KEY,
    KeyBloomFilter,
    select_with_join_key,
    prefilter_by_keys,
)
from feedgate.runtime import materialize_split

_PRIMARY_KEY_SQL = f"if(startswith({KEY}, '0:'), substring({KEY}, 3), NULL)"
# Grouping keys for value counts. Hashing the same columns keeps each Bloom filter word in one task.
_GROUP_KEYS = ("place", "value")


@dataclass(frozen=True)
class KeyProfile:
    """Statistics on staged keys that a load needs before it reads the full rows.

    ``failing`` holds each duplicate or orphan tagged value, with its row count in ``copies``.
    ``own_keys`` is a Bloom filter of the feed's primary keys, with a row count for each word.
    """

    failing: DataFrame
    own_keys: KeyBloomFilter

    @classmethod
    def take(
        cls, feed: Feed, staged: DataFrame, parents: Mapping[str, DataFrame]
    ) -> KeyProfile:
        """Profile keys in one pass and materialize the relatively small result in scratch space."""
        size = KeyBloomFilter.size_for(staged.select(feed.key))
        word, bits = KeyBloomFilter.marks(F.hash(*_GROUP_KEYS), size)
        counts = _count_values(
            {0: Unique(feed.key)} | _get_checks_by_slot(feed), staged, parents
        )
        flags = (
            "if(place > 0, array(true), if(fails, array(true, false), array(false)))"
        )
        flagged = counts.filter("fails OR place = 0").selectExpr(
            "*", f"explode({flags}) is_finding"
        )
        failing_value = F.when(flagged.is_finding, F.col(KEY)).alias(KEY)
        key_word = F.when(~flagged.is_finding, word).alias("word")
        summary = flagged.groupBy("is_finding", failing_value, key_word).agg(
            F.sum("copies").alias("copies"), F.bit_or(bits).alias("bits")
        )
        failing, words = materialize_split(summary, "is_finding")
        return cls(failing.select(KEY, "copies"), KeyBloomFilter(words, size))

    @property
    def population(self) -> DataFrame:
        """Partial counts (``copies``) that sum to the staged row count."""
        return self.own_keys.words.select("copies")

    @property
    def repeated_keys(self) -> DataFrame:
        """Duplicate primary keys, normalized, with their row counts in ``copies``."""
        return self.failing.selectExpr(
            f"{_PRIMARY_KEY_SQL} AS {KEY}", "copies"
        ).dropna()

    def count_rows(self) -> int:
        """Return the staged row count without rescanning the data."""
        return self.population.agg(F.sum("copies")).first()[0] or 0

    def narrow(self, keys: DataFrame) -> DataFrame:
        """Prefilter to rows whose normalized :data:`KEY` is staged. False positives may remain."""
        return self.own_keys.narrow(keys, F.struct(F.lit(0), KEY))

    def weights(self, key_counts: DataFrame) -> DataFrame:
        """Return the per-key ``copies``, plus null-key rows that sum to the staged row count."""
        return union_all([key_counts, self.population])


def get_key_check_rules(feed: Feed) -> list[Rule]:
    """Return the uniqueness and foreign key rules, which are evaluated from value counts."""
    return [rule for rule in feed.rules if isinstance(rule.expects, Unique | Exists)]


def build_tagged_values(feed: Feed) -> list[Column]:
    """Build a tagged value expression for each slot that a rule checks."""
    return [
        _tag_value(F.lit(str(slot)), fold(check.value))
        for slot, check in _get_checks_by_slot(feed).items()
    ]


def find_failing_values(
    feed: Feed, staged: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``failing`` values of a :class:`KeyProfile` without materializing anything."""
    return (
        _count_values(_get_checks_by_slot(feed), staged, parents)
        .filter("fails")
        .select(KEY, "copies")
    )


def get_rule_ids_for_value(feed: Feed, value_sql: str) -> Column:
    """Return the ids of the rules that check a tagged value's slot."""
    ids_by_slot: dict[int, list[str]] = {}
    for slot, rule in _assign_rule_slots(feed):
        ids_by_slot.setdefault(slot, []).append(literal(rule.id))
    cases = " ".join(
        f"WHEN '{slot}' THEN array({', '.join(ids)})"
        for slot, ids in ids_by_slot.items()
    )
    return F.expr(f"CASE substring_index({value_sql}, ':', 1) {cases} END")


def _assign_rule_slots(feed: Feed) -> list[tuple[int, Rule]]:
    rules = enumerate(get_key_check_rules(feed), start=1)
    return [(0 if rule in feed.key_rules else slot, rule) for slot, rule in rules]


def _get_checks_by_slot(feed: Feed) -> dict[int, Unique | Exists]:
    return {slot: rule.expects for slot, rule in _assign_rule_slots(feed)}


def _tag_value(slot: Column, value: Column) -> Column:
    """Format a normalized value as ``<slot>:<value>``, or just ``<slot>`` if it is null."""
    return F.concat_ws(":", slot, value)


def _count_values(
    checks: Mapping[int, Unique | Exists],
    staged: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute ``copies`` and a ``fails`` flag per check index (``place``) and staged ``value``.

    Only failing values get a tagged value in :data:`KEY`.
    """
    foreign_keys = {
        index: check
        for index, check in enumerate(checks.values())
        if isinstance(check, Exists)
    }
    values = F.posexplode(F.array(*(fold(check.value) for check in checks.values())))
    value_dfs = [staged.select(values.alias(*_GROUP_KEYS), F.lit(1).alias("copies"))]
    for index, fk in foreign_keys.items():
        parent_keys = select_with_join_key(parents[fk.parent.name], fk.parent.key)
        filtered_keys = prefilter_by_keys(parent_keys, staged, fold(fk.value))
        value_dfs.append(
            filtered_keys.selectExpr(
                f"{index} AS place", f"{KEY} AS value", "0 AS copies"
            )
        )
    is_fk = (
        f"place IN ({', '.join(map(str, foreign_keys))})" if foreign_keys else "false"
    )
    fails = f"if({is_fk}, min(copies) = 1 OR isnull(value), sum(copies) > 1 AND isnotnull(value))"
    agg_exprs = F.sum("copies").alias("copies"), F.expr(fails).alias("fails")
    counts = (
        union_all(value_dfs).groupBy(*_GROUP_KEYS).agg(*agg_exprs).filter("copies > 0")
    )
    slot = F.lit([str(slot) for slot in checks])[F.col("place")]
    return counts.withColumn(
        KEY, F.when(F.col("fails"), _tag_value(slot, F.col("value")))
    )
