"""Pre-staging cleansing: correct fixable values and flag other bad rows with a drop reason.

Steps set ``outcome`` instead of filtering rows out, so every input row can be reconciled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.conditions import matches
from feedgate.functions.text import content, literal
from feedgate.model import Condition, Feed, Field
from feedgate.operators.duplicates import mark_first
from feedgate.operators.frames import union_all
from feedgate.operators.joins import KEY, lookup

KEPT = "kept"
IS_KEPT = f"outcome = '{KEPT}'"
IS_DROPPED = f"outcome != '{KEPT}'"


def is_short_number_sql(column: str, width: int) -> str:
    """Return a SQL predicate matching strings of only ASCII digits, shorter than ``width``."""
    return f"length({column}) < {width} AND {matches(column, '[0-9]+').holds}"


def zero_pad_sql(column: str, width: int) -> str:
    """Return SQL that zero-pads short numeric strings and leaves other values unchanged."""
    return f"if({is_short_number_sql(column, width)}, lpad({column}, {width}, '0'), {column})"


@dataclass(frozen=True)
class PadDigits:
    """Restore leading zeros stripped by a spreadsheet. ``raw_<column>`` keeps the original."""

    name: str
    column: str
    width: int

    def apply(self, df: DataFrame) -> DataFrame:
        padded = F.expr(zero_pad_sql(self.column, self.width))
        return df.withColumns(
            {f"raw_{self.column}": F.col(self.column), self.column: padded}
        )

    def changes(self, cleansed: DataFrame) -> DataFrame:
        changed = cleansed.filter(f"{IS_KEPT} AND raw_{self.column} != {self.column}")
        return changed.selectExpr(
            "*", f"raw_{self.column} old_value", f"{self.column} new_value"
        )


@dataclass(frozen=True)
class DropUnless:
    """Mark rows that violate a condition as dropped."""

    name: str
    condition: Condition

    @property
    def column(self) -> str:
        return self.condition.columns[0]

    def apply(self, df: DataFrame) -> DataFrame:
        should_drop = F.expr(IS_KEPT) & self.condition.broken()
        return df.withColumn(
            "outcome", F.when(should_drop, self.name).otherwise(F.col("outcome"))
        )

    def changes(self, cleansed: DataFrame) -> DataFrame:
        dropped = cleansed.filter(F.col("outcome") == self.name)
        return dropped.selectExpr(
            "*", f"{self.column} AS old_value", "NULL AS new_value"
        )


@dataclass(frozen=True)
class DropDuplicates:
    """Deduplicate on ``fields``, keeping the row with the lowest ``column`` value."""

    name: str
    column: str
    fields: tuple[Field, ...]

    def apply(self, df: DataFrame) -> DataFrame:
        # Sort by every column for a deterministic result: only identical rows can tie.
        order_by = [
            F.asc_nulls_last(name) for name in dict.fromkeys([self.column, *df.columns])
        ]
        flagged = mark_first(df.filter(IS_KEPT), content(self.fields), order_by)
        outcome = F.when(F.col("is_first"), KEPT).otherwise(self.name)
        with_outcome = flagged.withColumn("outcome", outcome).drop("is_first")
        return with_outcome.unionByName(df.filter(IS_DROPPED))

    def changes(self, cleansed: DataFrame) -> DataFrame:
        dedup_key = content(self.fields)
        new_value = F.col(self.column).alias("new_value")
        retained = cleansed.filter(IS_KEPT).select(dedup_key.alias(KEY), new_value)
        duplicates = lookup(
            cleansed.filter(F.col("outcome") == self.name), dedup_key, retained, "inner"
        )
        return duplicates.withColumn("old_value", F.col(self.column))


CleansingStep = PadDigits | DropUnless | DropDuplicates


def cleanse(df: DataFrame, steps: Sequence[CleansingStep]) -> DataFrame:
    """Apply the steps and set each row's ``outcome``: ``kept``, or the first step to drop it."""
    cleansed = df.withColumn("outcome", F.lit(KEPT))
    for step in steps:
        cleansed = step.apply(cleansed)
    return cleansed


def kept_rows(df: DataFrame, steps: Sequence[CleansingStep]) -> DataFrame:
    """Return the cleansed rows that were not dropped, with only the input columns."""
    return cleanse(df, steps).filter(IS_KEPT).select(df.columns) if steps else df


def was_changed_sql(steps: Sequence[CleansingStep]) -> str:
    """Return a SQL predicate matching cleansed rows with at least one corrected value."""
    padded_columns = [step.column for step in steps if isinstance(step, PadDigits)]
    return (
        " OR ".join(f"NOT raw_{name} <=> {name}" for name in padded_columns) or "false"
    )


def build_change_log(
    feed: Feed, cleansed: DataFrame, steps: Sequence[CleansingStep]
) -> DataFrame:
    """Return one row per value :func:`cleanse` changed in a retained row, and per dropped row.

    ``change`` is the step name and ``row_key`` is the raw source key. ``new_value`` is the
    corrected value or, for a duplicate, the key of the retained row.
    """
    raw_key = f"raw_{feed.key}" if f"raw_{feed.key}" in cleansed.columns else feed.key
    return union_all(
        step.changes(cleansed).selectExpr(
            f"{literal(feed.name)} AS feed",
            f"{raw_key} AS row_key",
            f"{literal(step.name)} AS change",
            f"{literal(step.column)} AS column_name",
            "string(old_value) AS old_value",
            "string(new_value) AS new_value",
        )
        for step in steps
    )
