"""Helpers for normalizing ids and codes for comparison and for formatting SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.model import Field


def normalize_sql(expression: str) -> str:
    """Return SQL that uppercases an id or code and trims trailing spaces for comparison."""
    return f"upper(rtrim({expression}))"


def fold(expression: str) -> Column:
    """Return :func:`normalize_sql` as a column for comparison. Values are stored as received."""
    return F.expr(normalize_sql(expression))


def normalize_value(text: str) -> str:
    """Normalize a constant for comparison with a normalized column."""
    return text.rstrip(" ").upper()


def normalize_field_sql(field: Field, prefix: str = "") -> str:
    """Return SQL for a field's comparison value: normalized if text, otherwise unchanged."""
    return normalize_sql(prefix + field.name) if field.is_text else prefix + field.name


def content(fields: Iterable[Field]) -> Column:
    """Build a struct of the normalized fields for null-safe row comparison."""
    fields_sql = ", ".join(
        f"{normalize_field_sql(field)} AS {field.name}" for field in fields
    )
    return F.expr(f"struct({fields_sql})")


def literal(value: str | int | Decimal | date | datetime | None) -> str:
    """Format a SQL literal. A ``datetime`` becomes TIMESTAMP_NTZ in any session time zone."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape ${...} because Spark applies variable substitution even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    return format(value, "f") if isinstance(value, Decimal) else str(value)
