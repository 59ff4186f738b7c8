"""Column-level lineage from each CSV field to its trusted column.

The report is generated from the definitions the pipeline runs, so it cannot drift from the code.
Each stage includes metrics on the current data to show where values are lost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.csv import DATE_FORMAT, split_record, unquote
from feedgate.functions.text import literal
from feedgate.model import Feed, Field
from feedgate.operators.cleansing import CleansingStep, cleanse, build_change_log
from feedgate.operators.frames import create_inline_table, union_all
from feedgate.operators.parsing import select_archived_lines, parse_lines
from feedgate.plans.preview import Preview
from feedgate.sources.folder import TableSource
from feedgate.tables import FEED_LINES

_BOM_AND_CR = "\N{ZERO WIDTH NO-BREAK SPACE}\r"
_METADATA_COLUMNS = (
    "feed",
    "trusted_table",
    "column_name",
    "field_position",
    "typing",
    "cleansing",
    "rules",
    "constraints",
    "on_promotion",
)
_METRIC_COLUMNS = (
    "rejected_lines",
    "staged_values",
    "cleansed_rows",
    "exception_rows",
    "trusted_values",
)


def column_lineage(
    tables: TableSource,
    feeds: Sequence[Feed],
    cleansing: Mapping[str, Sequence[CleansingStep]],
    today: date,
) -> DataFrame:
    """Build the lineage report, with one row per trusted column.

    ``field_position`` and ``file_field`` identify the source field in the archived files.
    ``typing``, ``cleansing``, ``rules``, ``constraints`` and ``on_promotion`` describe the
    processing stages in order. The per-column metrics count rejected archived lines, non-null
    staged values, staged rows changed or dropped by cleansing, rule exceptions and non-null
    trusted values.
    """
    archive = tables.read(FEED_LINES)
    preview = Preview(tables, today, feeds)
    steps = {feed: cleansing.get(feed.name, ()) for feed in feeds}
    metadata_rows = [
        _describe_column(feed, field, steps[feed])
        for feed in feeds
        for field in feed.fields
    ]
    metadata = create_inline_table(
        archive.sparkSession, _METADATA_COLUMNS, metadata_rows
    )

    def compute_metrics(feed: Feed) -> DataFrame:
        lines = select_archived_lines(feed, archive)
        staged = tables.read(feed.staging)
        metric_dfs = [
            _header_names(feed, lines),
            _count_by_column_name(parse_lines(feed, lines), "rejected_lines"),
            _non_null_counts(feed, staged, "staged_values"),
            _exception_counts(feed, preview.violations(feed)),
            _non_null_counts(feed, tables.read(feed.trusted), "trusted_values"),
        ]
        if steps[feed]:
            changes = build_change_log(feed, cleanse(staged, steps[feed]), steps[feed])
            metric_dfs.append(_count_by_column_name(changes, "cleansed_rows"))
        return union_all(metric_dfs).withColumn("feed", F.lit(feed.name))

    zeros = metadata.selectExpr(
        "feed", "column_name", *(f"0L AS {name}" for name in _METRIC_COLUMNS)
    )
    metrics = (
        union_all([zeros, *map(compute_metrics, feeds)])
        .groupBy("feed", "column_name")
        .agg(
            F.min("file_field").alias("file_field"),
            *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
        )
    )
    return metadata.join(metrics, ["feed", "column_name"]).select(
        *_METADATA_COLUMNS[:4], "file_field", *_METADATA_COLUMNS[4:], *_METRIC_COLUMNS
    )


def _describe_column(feed: Feed, field: Field, steps: Sequence[CleansingStep]) -> tuple:
    name = field.name
    type_descriptions = {
        "string": f"text of up to {field.width} characters" if field.width else "text",
        "date": f"date as {DATE_FORMAT}",
    }
    constraints = ["primary_key"] * (name == feed.key) + ["not_null"] * field.required
    for kind, definitions in {
        "check": feed.checks,
        "foreign_key": feed.foreign_keys,
    }.items():
        constraints += [
            f"{kind}({c.name})" for c in definitions if name in c.expects.columns
        ]
    return (
        feed.name,
        feed.trusted.name,
        name,
        feed.columns.index(name) + 1,
        type_descriptions.get(field.type, field.type),
        ", ".join(step.name for step in steps if step.column == name),
        ", ".join(rule.id for rule in feed.rules if name in rule.expects.columns),
        ", ".join(constraints),
        (
            f"cut to {field.stored_width} characters"
            if field.stored_width
            else "unchanged"
        ),
    )


def _header_names(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the field names from the most frequent header with the expected field count."""
    names_expr = split_record(f"btrim(line, {literal(_BOM_AND_CR)})")
    headers = lines.filter("is_header").selectExpr(f"{names_expr} AS names")
    valid_headers = headers.filter(F.array_size("names") == len(feed.fields))
    most_frequent = valid_headers.select(
        F.mode("names", deterministic=True).alias("names")
    )
    fields = most_frequent.selectExpr("posexplode(names) AS (place, field)")
    column = F.get(F.lit(feed.columns), "place").alias("column_name")
    return fields.select(column, F.expr(unquote("field")).alias("file_field"))


def _exception_counts(feed: Feed, violations: DataFrame) -> DataFrame:
    rule_columns = [
        (rule.id, name) for rule in feed.rules for name in rule.expects.columns
    ]
    mapping = create_inline_table(
        violations.sparkSession, ["rule_id", "column_name"], rule_columns
    )
    per_rule = violations.groupBy("rule_id").agg(F.count("*").alias("exception_rows"))
    return per_rule.join(mapping, "rule_id").drop("rule_id")


def _non_null_counts(feed: Feed, df: DataFrame, metric_name: str) -> DataFrame:
    counts = df.selectExpr(*(f"count({name}) AS {name}" for name in feed.columns))
    return counts.unpivot([], feed.columns, "column_name", metric_name)


def _count_by_column_name(df: DataFrame, metric_name: str) -> DataFrame:
    return df.groupBy("column_name").agg(F.count("*").alias(metric_name))
