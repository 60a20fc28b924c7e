"""Null, NaN and infinity predicates, and argmax over probability arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col) -> Column:
    """True for a null or NaN cell."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def is_infinite(col) -> Column:
    """True for +inf or -inf (never for null)."""
    c = _c(col)
    return F.coalesce(F.abs(c) == F.lit(float("inf")), F.lit(False))


def is_finite(col) -> Column:
    """True for a non-null, non-NaN, finite value."""
    return ~is_missing(col) & ~is_infinite(col)


def argmax_index(col) -> Column:
    """0-based position of the largest element; the lowest position wins a tie.

    NaN entries are ignored; an array without a comparable element gives null.
    """
    arr = _c(col)
    best = F.array_max(F.filter(arr, lambda x: ~F.isnan(x)))
    return (F.array_position(arr, best) - 1).cast("int")
