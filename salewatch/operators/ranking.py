"""Top-N with ties, best and worst per group, and the Pareto cut."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewatch.operators.running import running_totals


def top_n_with_ties(
    df: DataFrame,
    value: str,
    n: int | None,
    by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Keep rows whose ``value`` is among the ``n`` highest distinct values per group.

    A dense rank keeps every tie, so more than ``n`` rows can come back; null
    values rank last.  ``n=None`` keeps all rows and only ranks them.  With a
    rank filter Spark inserts a per-partition group limit before the shuffle,
    so only candidate rows travel even when ``by`` is empty.
    """
    order = F.col(value).desc_nulls_last()
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    ranked = df.withColumn("__rank", F.dense_rank().over(w))
    if n is not None:
        ranked = ranked.where(F.col("__rank") <= F.lit(n))
    if rank_col:
        return ranked.withColumnRenamed("__rank", rank_col)
    return ranked.drop("__rank")


def extremes(
    df: DataFrame,
    by: Sequence[str],
    label: str,
    value: str,
    top_label: str,
    bottom_label: str,
    top_value: str | None = None,
    bottom_value: str | None = None,
) -> DataFrame:
    """One row per group with its best and worst label.

    The best value is the highest non-null one; the worst is null when any row
    has a null value, else the lowest.  Among rows holding a place, the
    greatest non-null label in binary order wins, so ties resolve the same way
    at both ends.
    """
    # the greatest label of each value first, so that each group then compares distinct values only
    labelled = df.groupBy(*by, value).agg(F.max(label).alias("__label"))
    held = F.struct(F.col(value).alias("v"), F.col("__label").alias("label"))
    ends = labelled.groupBy(*by).agg(F.max(held).alias("__top"), F.min(held).alias("__bottom"))
    chosen = [F.col("__top.label").alias(top_label), F.col("__bottom.label").alias(bottom_label)]
    if top_value:
        chosen.append(F.col("__top.v").alias(top_value))
    if bottom_value:
        chosen.append(F.col("__bottom.v").alias(bottom_value))
    return ends.select(*by, *chosen)


def pareto_cut(
    df: DataFrame,
    label: str,
    value: str,
    share: Decimal | str = Decimal("0.7"),
) -> DataFrame:
    """Leading rows whose running total stays within ``share`` of the grand total.

    Rows are ordered by value descending (nulls last), then label ascending
    (nulls first).  The row that crosses the threshold is excluded.
    """
    share = Decimal(str(share))
    total = df.select(F.sum(value)).scalar()
    order = [F.col(value).desc_nulls_last(), F.col(label).asc_nulls_first()]
    running = running_totals(df, order, {"__running": value})
    return running.where(F.col("__running") <= F.lit(share) * total).drop("__running")
