"""Exact rounding rules.

Two rules are in use. Features round half to even on exact decimal values.
Reports round half away from zero on exact ratios: they are computed in
integer arithmetic, so neither engine's floating-point ``round`` decides a
value that sits on a half.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even(value: Column, places: int) -> Column:
    """Round half to even; exact on decimals."""
    return F.bround(value, places)


def scaled_rint(value: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals (scale, rint, unscale)."""
    scale = float(10**places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def integral_div(a: Column, b: Column) -> Column:
    """Truncating integer division of two bigint columns (SQL ``div``)."""
    return F.call_function("div", a.cast("long"), b.cast("long"))


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    Both inputs must be integral. The magnitude is formed exactly as
    ``(2 |a| 10^d + b) div (2 b)`` and the sign restored afterwards, so the
    result is the double nearest the correctly rounded decimal. Null when the
    denominator is null or not positive.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    scale = 10**places
    magnitude = integral_div(F.lit(2) * F.abs(a) * F.lit(scale) + b, F.lit(2) * b)
    signed = F.when(a < 0, -magnitude).otherwise(magnitude)
    return F.when(b > 0, signed.cast("double") / F.lit(float(scale)))


def cents(money: Column) -> Column:
    """Exact whole cents of a 2-decimal money value, as bigint."""
    return (money * F.lit(100)).cast("long")


def exact_half_even(value: Fraction | None, places: int) -> float | None:
    """Round an exact rational half to even at ``places`` decimals; return a double.

    Used on the driver for the few ratios computed from counts (metrics, leaf
    shares), so that no floating-point division decides a half.
    """
    if value is None:
        return None
    scaled = value * 10**places
    whole = math.floor(scaled)
    rest = scaled - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and whole % 2 == 1):
        whole += 1
    return whole / 10**places
