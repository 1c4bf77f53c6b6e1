"""Labelling and date expressions.

Every function returns a ``Column`` made of Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign

# Customer age bands: (lowest age, highest age, label), both ends inclusive.
# Ages outside every band, under-18 and missing ages take the fallback label.
FIVE_AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (18, 30, "18-30"),
    (31, 40, "31-40"),
    (41, 50, "41-50"),
    (51, 60, "51-60"),
)
FIVE_AGE_BANDS_OTHER = "60+"

FOUR_AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (18, 30, "18-30"),
    (31, 45, "31-45"),
    (46, 55, "46-55"),
)
FOUR_AGE_BANDS_OTHER = "55+"

# Calendar text is month/day/year with one- or two-digit month and day.
_CALENDAR_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_period(ts: Column | str, campaign: Campaign = DEFAULT_CAMPAIGN) -> Column:
    """Label a timestamp with its sale period, comparing calendar dates.

    Both ends of the window are inclusive; a null timestamp matches neither
    test and therefore lands in the period after the sale.
    """
    day = _col(ts).cast("date")
    return (
        F.when(day < F.lit(campaign.first_day), F.lit(campaign.before))
        .when(day <= F.lit(campaign.last_day), F.lit(campaign.during))
        .otherwise(F.lit(campaign.after))
    )


def age_band(
    age: Column | str,
    bands: Sequence[tuple[int, int, str]] = FIVE_AGE_BANDS,
    other: str | None = None,
) -> Column:
    """Label an age with the first inclusive band that holds it."""
    if other is None:
        other = FIVE_AGE_BANDS_OTHER if tuple(bands) == FIVE_AGE_BANDS else FOUR_AGE_BANDS_OTHER
    a = _col(age)
    expr = None
    for low, high, label in bands:
        cond = a.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def product_name(product_type: Column | str = "product_type", brand: Column | str = "brand") -> Column:
    """``type-brand`` as stored; null when either part is null."""
    return F.concat(_col(product_type), F.lit("-"), _col(brand))


def calendar_date(text: Column | str) -> Column:
    """Parse month/day/year text; anything else or an impossible day is null."""
    t = _col(text)
    return F.when(t.rlike(_CALENDAR_TEXT), F.try_to_date(t, "M/d/yyyy"))


def sunday_week(day: Column | str) -> Column:
    """Week number with weeks starting on Sunday; days before the first Sunday are week 0."""
    d = _col(day)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour spans from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed real number of hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(3.6e9)


def clean_category(raw: Column | str) -> Column:
    """Trim Unicode white space and lower-case; an empty result becomes null."""
    trimmed = F.regexp_replace(_col(raw), r"(?U)^\s+|\s+$", "")
    low = F.lower(trimmed)
    return F.when(low != F.lit(""), low)
