"""Exact arithmetic for shares, means and money.

Ratios of counts or cents are rounded with integer arithmetic, half away from
zero, so a result never depends on binary floating point or on an
intermediate decimal rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative whole numbers, exactly, as decimal(38,0)."""
    a = a.cast(_WIDE)
    b = b.cast(_WIDE)
    return ((a - F.pmod(a, b)) / b).cast(_WIDE)


def round_ratio(
    numerator: Column | str,
    denominator: Column | str,
    places: int,
    precision: int = 10,
) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places``.

    Both inputs must be whole numbers (counts, cents, day totals).  The result
    is ``decimal(precision, places)``, or ``bigint`` when ``places`` is 0; it
    is null when the denominator is null or zero.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    scale = 10**places
    an = F.abs(n)
    ad = F.abs(d)
    q = int_div(F.lit(2) * an * F.lit(scale) + ad, F.lit(2) * ad)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    if places == 0:
        value = signed.cast("bigint")
    else:
        value = (signed / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d != 0, value)


def cents(amount: Column | str) -> Column:
    """A decimal money amount with two places as a whole number of cents."""
    return (_col(amount) * F.lit(100)).cast(_WIDE)


def millions(amount: Column | str, precision: int = 22) -> Column:
    """A money amount divided by one million, rounded half away from zero to 2 places."""
    return round_ratio(cents(amount), F.lit(100_000_000), 2, precision)
