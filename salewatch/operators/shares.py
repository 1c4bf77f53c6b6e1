"""Percent of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewatch.functions.numeric import round_ratio


def share_of_total(
    df: DataFrame,
    value: str,
    out: str = "percentage",
    places: int = 2,
    by: Sequence[str] = (),
    precision: int = 10,
) -> DataFrame:
    """Add ``out`` = 100 * value / total, rounded half away from zero.

    With ``by`` the total is taken within each group through a partitioned
    window over already aggregated rows.  Without it the grand total is a
    scalar subquery: Spark reduces it as a tree of partial sums and hands the
    single value to every task, so no row moves to one partition and no
    cross join is planned.
    """
    if by:
        total = F.sum(value).over(Window.partitionBy(*by))
    else:
        total = df.select(F.sum(value)).scalar()
    return df.withColumn(out, round_ratio(F.col(value) * F.lit(100), total, places, precision))
