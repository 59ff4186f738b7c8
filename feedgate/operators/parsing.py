"""Parse CSV lines into typed staging rows, recording a reason for every rejected line."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedgate.functions.csv import split_record, parse_value, unquote
from feedgate.functions.text import literal
from feedgate.model import Feed

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
MALFORMED, BAD_VALUE, TOO_WIDE = REASONS = ("malformed", "bad_value", "too_wide")


def select_archived_lines(feed: Feed, archive_df: DataFrame) -> DataFrame:
    """Select the feed's lines from a line archive, in the format :func:`parse_lines` expects."""
    lines_df = archive_df.filter(f"feed = {literal(feed.name)}")
    return lines_df.selectExpr("*", "line_no = 1 AS is_header")


def parse_lines(feed: Feed, lines_df: DataFrame) -> DataFrame:
    """Add the feed's typed columns and a ``verdict`` to rows with ``line`` and ``is_header``.

    Each line is one record. One trailing carriage return is stripped, and fields are mapped by
    position. Headers and empty lines are skipped. A rejected line gets the first matching
    ``reason`` and the leftmost ``column_name`` it applies to:

    malformed
        A stray or unclosed quote, the wrong number of fields, or invalid UTF-8.
    bad_value
        A date or number cannot be parsed exactly or does not fit its type.
    too_wide
        A string exceeds its column width.

    The typed columns are valid only for accepted lines. Bad input lines never fail the job.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "is_header"]
    raw_cols = {field.name: f"_text_{field.name}" for field in feed.fields}

    record_sql = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    records_df = lines_df.selectExpr("*", f"{record_sql} AS _record")
    split_df = records_df.selectExpr(
        *passthrough_cols,
        "is_header OR _record = '' AS _skipped",
        f"if(is_valid_utf8(line), {split_record('_record')}, NULL) AS _fields",
    )
    unquoted_df = split_df.selectExpr(
        *passthrough_cols,
        "_skipped",
        f"NOT array_size(_fields) <=> {len(feed.fields)} AS _malformed",
        *(
            f"{unquote(f'get(_fields, {i})')} AS {raw_col}"
            for i, raw_col in enumerate(raw_cols.values())
        ),
    )
    typed_df = unquoted_df.selectExpr(
        "*",
        *(
            f"{parse_value(field, raw_cols[field.name])} AS {field.name}"
            for field in feed.fields
        ),
    )

    cases = [
        ("_skipped", _parse_result_sql(SKIPPED)),
        ("_malformed", _parse_result_sql(REJECTED, MALFORMED)),
    ]
    cases += [
        (
            f"{f.name} IS NULL AND {raw_cols[f.name]} IS NOT NULL",
            _parse_result_sql(REJECTED, BAD_VALUE, f.name),
        )
        for f in feed.fields
        if not f.is_text
    ]
    cases += [
        (f"length({f.name}) > {f.width}", _parse_result_sql(REJECTED, TOO_WIDE, f.name))
        for f in feed.fields
        if f.width
    ]
    branches_sql = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    # Emit the verdict from a generator to block predicate pushdown. A pushed-down filter on it
    # would duplicate the line-splitting expression for every field it checks.
    verdict_sql = (
        f"inline(array(CASE {branches_sql} ELSE {_parse_result_sql(ACCEPTED)} END))"
    )
    return typed_df.selectExpr(*passthrough_cols, *feed.columns, verdict_sql)


def _parse_result_sql(
    verdict: str, reason: str | None = None, column: str | None = None
) -> str:
    struct_fields = {"verdict": verdict, "reason": reason, "column_name": column}
    field_exprs = (
        f"string({literal(value)}) AS {name}" for name, value in struct_fields.items()
    )
    return f"struct({', '.join(field_exprs)})"
