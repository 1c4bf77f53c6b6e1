"""Placing daily facts on the shop calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.functions.columns import calendar_date, sunday_week


def calendar_weeks(calendar: DataFrame, text: str = "full_date") -> DataFrame:
    """Each calendar row with its parsed ``calendar_date`` and Sunday-based ``week_no``."""
    day = calendar_date(text)
    return calendar.select(F.col(text), day.alias("calendar_date")).withColumn(
        "week_no", sunday_week("calendar_date")
    )


def daily_counts_on_calendar(calendar: DataFrame, daily: DataFrame, date_col: str) -> DataFrame:
    """Join per-day facts to calendar rows, one output row per calendar row.

    ``daily`` must hold at most one row per ``date_col``.  Both sides are
    bounded by the number of calendar days, so the outer join is small no
    matter how many orders there are.  A repeated calendar row repeats its
    day's facts; a row whose text does not parse matches nothing.
    """
    weeks = calendar_weeks(calendar)
    return weeks.join(daily, weeks["calendar_date"] == daily[date_col], "left").drop(date_col)
