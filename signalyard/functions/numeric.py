"""Ratios and rounding with explicit zero guards and rounding modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator * 100`` of two counts rounded half-up, NULL at a zero denominator.

    Divides decimals, so that exact halves such as 29 of 800 (3.625) round up.
    """
    hundredfold = numerator.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)")
    return F.round(F.try_divide(hundredfold, denominator.cast("decimal(20,0)")), scale).cast("double")


def ratio_half_even(numerator: Column, denominator: Column, scale: int = 4) -> Column:
    """Exact ratio of two integer counts rounded half-to-even, as a double.

    The division is done in decimal arithmetic so that a ratio that is exactly
    half-way (for example 1/32 at four places) rounds to the even neighbour,
    independent of binary floating-point representation.
    """
    exact = F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))
    return F.bround(exact, scale).cast("double")
