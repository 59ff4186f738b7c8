"""Infer candidate data quality rules from the trusted layer and evaluate them on staged data.

Candidates are derived by profiling all values of each trusted column. They are regular rules, so
the rule evaluator can run them and a team can add any of them to its feed.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedgate.custody import PII_MASKS
from feedgate.functions.conditions import in_range, matches, not_null
from feedgate.functions.numbers import percent
from feedgate.functions.text import fold
from feedgate.model import Condition, Exists, Feed, Field, OneOf, Rule, Unique
from feedgate.operators.frames import create_inline_table, union_all
from feedgate.operators.joins import KEY, select_with_join_key
from feedgate.operators.rules import find_violations
from feedgate.runtime import (
    estimated_bytes,
    run_in_parallel,
    materialize,
    session_with_task_size_limit,
)
from feedgate.sources.folder import TableSource

# Fraction of trusted rows allowed to violate a candidate, since trusted data also has errors.
TOLERANCE = 0.005
# Keep task inputs small: counting or sorting values takes about 20x their stored size.
TASK_BYTES = 8 << 20
# Approximate maximum ratio of shuffle size to file size when each value is shuffled as its own row.
SHUFFLE_GROWTH = 2

# Shape symbols for digit, letter and alphanumeric. Folded values never contain lowercase letters.
_CLASSES = {"d": "[0-9]", "l": "[A-Z]", "x": "[A-Z0-9]"}
_REPORTED = ["rule_id", "feed", "column_name", "kind", "rule", "support"]


@dataclass(frozen=True)
class RuleSuggestion:
    """A candidate rule of a given ``kind`` for one column, inferred from ``support`` values."""

    column: str
    kind: str
    expects: Condition | Unique | OneOf | Exists
    support: int

    @property
    def text(self) -> str:
        if isinstance(self.expects, Unique):
            return f"{self.column} is unique"
        if isinstance(self.expects, OneOf):
            return f"{self.column} is one of the codes in the trusted table"
        if isinstance(self.expects, Exists):
            return f"{self.column} exists in {self.expects.parent.name}"
        return self.expects.holds

    def as_rule(self, severity: str = "Low", owner: str = "Data Office") -> Rule:
        return Rule(
            f"{self.column}_{self.kind}", severity, owner, self.text, self.expects
        )


def propose_rules(
    feed: Feed, trusted: DataFrame, today: date, feeds: Sequence[Feed] = ()
) -> list[RuleSuggestion]:
    """Suggest rules for every column of a non-empty trusted table.

    ``feeds`` are the potential parents for foreign key rules. A column with no inferred rules gets
    a single candidate of kind ``none``, which every row passes.
    """
    date_cols = [field.name for field in feed.fields if field.type == "date"]
    profile = trusted.selectExpr(
        "count(*) AS _rows",
        *(
            f"{_tail_stats_sql(field.name, field.type)} AS {field.name}"
            for field in feed.fields
        ),
        *(
            f"{_tail_stats_sql(f'datediff({col}, {date_cols[0]})', 'int')} AS _lag_{col}"
            for col in date_cols[1:]
        ),
    ).first()
    singleton_counts, shapes = _profile_text_columns(feed, trusted, profile)
    parents = {other.key: other for other in feeds if other.name != feed.name}

    def generate_candidates(
        field: Field,
    ) -> Iterator[tuple[str, Condition | Unique | OneOf | Exists]]:
        name, stats = field.name, profile[field.name]
        if stats.support == profile["_rows"]:
            yield "required", not_null(name)
        if name in parents:
            yield "foreign_key", Exists(name, parents[name])
        if field.is_text:
            if singleton_counts[name] == stats.support:
                yield "key", Unique(name)
            # The fraction of values seen only once estimates the probability of an unseen value.
            is_categorical = singleton_counts[name] <= TOLERANCE * stats.support
            if is_categorical and name not in parents and name not in PII_MASKS:
                yield "domain", OneOf(name, trusted.select(name))
            elif pattern := _infer_format(
                shapes[name], stats.support, name in PII_MASKS
            ):
                yield "format", matches(name, pattern)
        elif name not in date_cols:
            yield "range", _infer_numeric_range(field, stats)
        elif name == date_cols[0] or not profile[f"_lag_{name}"].support:
            max_date_check = Condition(
                f"{name} <= today + {max((stats.high - today).days, 0)}", (name,)
            )
            yield "range", in_range(
                name, low=date(stats.low.year, 1, 1)
            ) & max_date_check
        else:
            lag = profile[f"_lag_{name}"]
            lag_sql = f"datediff({name}, {date_cols[0]}) BETWEEN {min(lag.low, 0)} AND {max(lag.high, 0)}"
            yield "lag", Condition(lag_sql, (date_cols[0], name))

    suggestions = []
    for field in feed.fields if profile["_rows"] else ():
        support = profile[field.name].support
        candidates = list(generate_candidates(field) if support else ()) or [
            ("none", Condition("true"))
        ]
        suggestions += [
            RuleSuggestion(field.name, kind, expects, support)
            for kind, expects in candidates
        ]
    return suggestions


def evaluate_suggestions(
    tables: TableSource, feeds: Sequence[Feed], today: date
) -> DataFrame:
    """Report each candidate's trusted and staged violation counts, and whether it ``holds``.

    The result belongs to a separate Spark session that caps task size regardless of table size.
    """
    source_dfs = [
        tables.read(table) for feed in feeds for table in (feed.trusted, feed.staging)
    ]
    shuffle_bytes = SHUFFLE_GROWTH * max(map(estimated_bytes, source_dfs))
    spark = session_with_task_size_limit(tables.spark, shuffle_bytes, TASK_BYTES)
    tables = tables.in_session(spark)

    def evaluate_feed(feed: Feed) -> DataFrame:
        suggestions = propose_rules(feed, tables.read(feed.trusted), today, feeds)
        trial_feed = feed.with_rules(suggestion.as_rule() for suggestion in suggestions)
        rule_metadata = [
            (
                rule.id,
                feed.name,
                suggestion.column,
                suggestion.kind,
                suggestion.text,
                suggestion.support,
            )
            for rule, suggestion in zip(trial_feed.rules, suggestions, strict=True)
        ]
        report_df = create_inline_table(spark, _REPORTED, rule_metadata).withColumn(
            "support", F.expr("bigint(support)")
        )
        for layer in ("trusted", "staged"):
            layer_df = tables.read(feed.trusted if layer == "trusted" else feed.staging)
            parent_dfs = {
                parent.name: _get_parent_keys(tables, parent, layer)
                for parent in trial_feed.parents
            }
            violations_by_rule = find_violations(
                trial_feed, layer_df, today, parent_dfs
            ).groupBy("rule_id")
            counts_df = violations_by_rule.agg(
                F.count("*").alias(f"{layer}_violations")
            )
            row_count = layer_df.select(F.count("*")).scalar()
            report_df = report_df.withColumn(f"{layer}_rows", row_count).join(
                counts_df, "rule_id", "left"
            )
        return report_df.fillna(0).drop("rule_id")

    return union_all(run_in_parallel(spark, evaluate_feed, feeds)).withColumns(
        {
            "staged_pct": percent("staged_violations", "staged_rows"),
            "holds": F.col("trusted_violations") <= TOLERANCE * F.col("trusted_rows"),
        }
    )


def _get_parent_keys(tables: TableSource, parent: Feed, layer: str) -> DataFrame:
    """Return the valid parent keys for a layer. Only staged rows may reference staged parents."""
    trusted = tables.read(parent.trusted)
    if layer == "trusted":
        return trusted
    keys_df = select_with_join_key(
        union_all([trusted, tables.read(parent.staging)]), parent.key
    ).distinct()
    return keys_df.withColumnRenamed(KEY, parent.key)


def _tail_stats_sql(expr: str, data_type: str) -> str:
    """Build SQL for the non-null count and, for non-string types, approximate tail percentiles."""
    if data_type == "string":
        return f"struct(count({expr}) AS support)"
    if data_type.startswith("decimal"):
        expr = f"double({expr})"
    percentiles = (
        f"percentile_approx({expr}, array({TOLERANCE / 4}, {1 - TOLERANCE / 4}), 2000)"
    )
    return f"struct(count({expr}) AS support, {percentiles}[0] AS low, {percentiles}[1] AS high)"


def _profile_text_columns(
    feed: Feed, trusted: DataFrame, profile: Row
) -> tuple[dict[str, int], dict[str, list[Row]]]:
    """Return each text column's count of values seen only once, and its frequent shapes.

    Each value has three shapes, one per ``level``: 0 keeps the leading letters and maps the rest to
    character classes, 1 uses only character classes, and 2 merges letters and digits into one class.
    """
    text_cols = [field.name for field in feed.fields if field.is_text]
    values_df = trusted.select(
        F.posexplode(F.array(*map(fold, text_cols))).alias("place", "value")
    )
    counts_df = materialize(values_df.dropna().groupBy("place", "value").count())
    singleton_counts = (
        counts_df.groupBy("place").agg(F.count_if(F.col("count") == 1)).collect()
    )

    classes_sql = "regexp_replace(regexp_replace(value, '[0-9]', 'd'), '[A-Z]', 'l')"
    prefix_sql = "regexp_extract(value, '^[A-Z]*', 0)"
    classes_df = counts_df.selectExpr(
        "*", f"{classes_sql} AS classes", f"{prefix_sql} AS letters"
    )
    levels_sql = "overlay(classes, letters, 1), classes, translate(classes, 'dl', 'xx')"
    shapes_df = classes_df.selectExpr(
        "place", "count", f"posexplode(array({levels_sql})) (level, shape)"
    )
    shape_counts_df = shapes_df.groupBy("place", "level", "shape").agg(
        F.sum("count").alias("uses")
    )
    supports = F.lit([profile[name].support for name in text_cols])
    shapes = defaultdict(list)
    for row in shape_counts_df.filter(
        F.col("uses") > TOLERANCE * supports[F.col("place")]
    ).collect():
        shapes[text_cols[row.place]].append(row)
    return {text_cols[col_idx]: count for col_idx, count in singleton_counts}, shapes


def _infer_format(shapes: Sequence[Row], support: int, is_pii: bool) -> str | None:
    """Build a regex from the fewest, most specific shapes that cover nearly all values, if any.

    PII columns skip level 0, because its literal prefixes would leak values into the report.
    """
    by_level = (
        [row for row in shapes if row.level == level] for level in range(is_pii, 3)
    )
    min_coverage = (1 - TOLERANCE) * support
    covering_levels = [
        rows for rows in by_level if sum(row.uses for row in rows) >= min_coverage
    ]
    if not covering_levels:
        return None
    patterns = sorted(
        _shape_to_regex(row.shape) for row in min(covering_levels, key=len)
    )
    return f"(?iu)(?:{'|'.join(patterns)}) *"


def _shape_to_regex(shape: str) -> str:
    runs = ((symbol, len(list(run))) for symbol, run in itertools.groupby(shape))
    return "".join(
        (
            f"{_CLASSES[symbol]}{{{count}}}"
            if symbol in _CLASSES
            else re.escape(symbol * count)
        )
        for symbol, count in runs
    )


def _infer_numeric_range(field: Field, stats: Row) -> Condition:
    """Infer a range from the observed sign and the next power of ten, leaving room for growth."""
    high = 10 ** len(str(int(max(abs(stats.low), abs(stats.high)))))
    low = (
        -high
        if stats.low < 0
        else int(field.type in ("int", "bigint") and stats.low > 0)
    )
    return in_range(field.name, low, high)
