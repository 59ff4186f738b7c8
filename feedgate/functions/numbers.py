"""Exact arithmetic for scores and control totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: str, total: str) -> Column:
    """Return 100 * part / total, rounded half up to two decimal places, or 0 if total is 0.

    Integer division avoids floating-point errors when rounding ties.
    """
    basis_points = f"(20000 * {part} + {total}) div nullif(2 * {total}, 0)"
    return F.expr(f"CAST(coalesce({basis_points}, 0) * 0.01 AS decimal(5,2))")


def sum_money(amount: str) -> Column:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return F.expr(f"CAST(coalesce(sum({amount}), 0) AS decimal(38,2))")


def to_cents(amount: str) -> Column:
    """A decimal(18,2) as an integer, without loss."""
    return F.expr(f"CAST({amount} * 100 AS bigint)")


def from_cents(cents: str) -> Column:
    """Convert integer cents to a decimal(18,2) amount; the inverse of :func:`to_cents`."""
    return F.expr(f"CAST({cents} * 0.01 AS decimal(18,2))")
