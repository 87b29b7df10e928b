"""Exact text patterns that numeric feed fields must match before they are typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import DECIMAL_PATTERN, INTEGER_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_integer(c: str | Column) -> Column:
    """True when the text is an optional leading minus and digits, nothing else."""
    return _col(c).rlike(INTEGER_PATTERN)


def matches_decimal(c: str | Column) -> Column:
    """True when the text is an optional minus, digits and an optional fraction."""
    return _col(c).rlike(DECIMAL_PATTERN)


LARGE = 1e15  # doubles of this size and above have no cents


def exact_money(c: str | Column) -> Column:
    """A money amount as a decimal, NULL if it is too large for one that can be summed."""
    return F.when(F.abs(_col(c)) < LARGE, _col(c).cast("decimal(38,10)"))


def large_money(c: str | Column) -> Column:
    """A money amount that :func:`exact_money` leaves out."""
    return F.when(F.abs(_col(c)) >= LARGE, _col(c))


def money_sum(c: str | Column) -> Column:
    """Exact, order-independent sum of a double money column, returned as double.

    Summing doubles directly depends on the order rows arrive in; summing a wide
    decimal does not, so the result is the same on any partitioning.  Amounts that
    no decimal sum could hold are summed as doubles and added.
    """
    exact, large = F.sum(exact_money(c)).cast("double"), F.sum(large_money(c))
    return F.coalesce(exact + large, exact, large)
