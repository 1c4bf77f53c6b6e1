"""Means per day on which something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salewatch.functions.numeric import round_ratio


def per_active_day(
    daily: DataFrame,
    by: Sequence[str],
    measure: Column | str,
    day: str = "order_date",
    places: int = 0,
    unit: int = 1,
) -> DataFrame:
    """Sum a daily table per group and divide by the days present in that group.

    ``daily`` has one row per group and day.  Days without a row don't count,
    and a null day adds to the total only.  ``measure`` is a whole number;
    ``unit`` scales the mean down.  Output: ``by..., total, active_days,
    per_day``, the last rounded half away from zero to ``places``.
    """
    total = F.sum(measure).alias("total")
    per = daily.groupBy(*by).agg(total, F.count(day).alias("active_days"))
    return per.withColumn("per_day", round_ratio("total", F.col("active_days") * F.lit(unit), places, 22))
