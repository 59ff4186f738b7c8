"""Condition builders for rules and checks. Nulls pass every condition except :func:`not_null`."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from feedgate.functions.text import normalize_sql, normalize_value, literal
from feedgate.model import Condition

Bound = int | Decimal | date


def not_null(column: str) -> Condition:
    """Require a non-null value. Empty and blank strings pass."""
    return Condition(f"{column} IS NOT NULL", (column,))


def matches(column: str, pattern: str) -> Condition:
    """Require the entire value, including any trailing newline, to match a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return Condition(f"{column} RLIKE {literal(anchored_pattern)}", (column,))


def in_set(column: str, values: Iterable[str]) -> Condition:
    """Require the value to be one of ``values``, ignoring case and trailing spaces."""
    values_sql = ", ".join(literal(normalize_value(value)) for value in values)
    return Condition(f"{normalize_sql(column)} IN ({values_sql})", (column,))


def in_range(
    column: str, low: Bound | None = None, high: Bound | None = None
) -> Condition:
    """Require the value to be within the given inclusive bounds."""
    bounds = ((">=", low), ("<=", high))
    predicates = [
        f"{column} {op} {literal(bound)}" for op, bound in bounds if bound is not None
    ]
    if not predicates:
        raise ValueError("in_range needs at least one bound")
    return Condition(" AND ".join(predicates), (column,))


def not_future(column: str) -> Condition:
    """Require the date to be on or before the run's business date."""
    return Condition(f"{column} <= today", (column,))


def in_order(start_column: str, end_column: str) -> Condition:
    """Require ``end_column`` to be on or after ``start_column``."""
    return Condition(f"{start_column} <= {end_column}", (start_column, end_column))


def implies(premise: Condition, consequence: Condition) -> Condition:
    """Require ``consequence`` wherever ``premise`` is true. Both must be defined as SQL strings."""
    if not (isinstance(premise.holds, str) and isinstance(consequence.holds, str)):
        raise TypeError("implies combines SQL conditions; combine columns with ~a | b")
    columns = tuple(dict.fromkeys(consequence.columns + premise.columns))
    return Condition(f"NOT ({premise.holds}) OR ({consequence.holds})", columns)
