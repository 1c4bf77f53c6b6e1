"""Relating orders to their return requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_returned(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Orders whose order_id has no return request (an anti join; no row multiplication)."""
    return orders.join(returns.select("order_id"), "order_id", "left_anti")


def return_counts(returns: DataFrame, *by: str) -> DataFrame:
    """Return requests per order_id (and optional extra keys), aggregated map-side first."""
    return returns.groupBy("order_id", *by).agg(F.count(F.lit(1)).alias("return_count"))


def with_return_counts(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add ``return_count`` (0 when none) to each order row.

    Returns are first reduced to one row per order, so the join never
    multiplies order rows; a caller weights by the count instead of pairing.
    """
    counts = return_counts(returns)
    return orders.join(counts, "order_id", "left").withColumn(
        "return_count", F.coalesce(F.col("return_count"), F.lit(0).cast("bigint"))
    )
