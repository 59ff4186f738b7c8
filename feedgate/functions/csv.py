"""SQL expressions for strict CSV parsing.

Spark's CSV reader tolerates stray quotes, trims numbers and cannot report which field was invalid.
Malformed lines must be rejected individually with a reason, so they are split and cast here.
"""

from __future__ import annotations

from feedgate.functions.text import literal
from feedgate.model import Field

DATE_FORMAT = "M/d/yyyy"

# An RFC 4180 field: quoted, with inner quotes doubled, or free of quotes and commas. Possessive
# quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_record(line: str) -> str:
    """Return SQL that splits a line into still-quoted fields; null on a stray or unclosed quote."""
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE {literal(_RECORD_PATTERN)}
             THEN regexp_extract_all({line} || ',', {literal(f"({_FIELD_PATTERN}),")}, 1) END"""


def unquote(field: str) -> str:
    """Return SQL that unquotes a field without trimming it. An empty field becomes null."""
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"')
             THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field} END"""


def parse_value(field: Field, text: str) -> str:
    """Return SQL that strictly parses ``text`` as the field's type; null if it is invalid."""
    if field.is_text:
        return text
    if field.type == "date":
        pattern = _DATE_PATTERN
        value_sql = f"right({text}, 4) || '-' || replace(substring_index({text}, '/', 2), '/', '-')"
    elif field.type in ("int", "bigint"):
        pattern, value_sql = _INTEGER_PATTERN, text
    elif field.type.startswith("decimal"):
        pattern, value_sql = _DECIMAL_PATTERN, text
    else:
        raise ValueError(
            f"CSV feeds cannot hold {field.type}, the type of {field.name}"
        )
    return f"if({text} RLIKE {literal(pattern)}, try_cast({value_sql} AS {field.type}), NULL)"
