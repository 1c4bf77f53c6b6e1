"""Attach catalogue prices to facts after shrinking the facts first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def priced_groups(
    facts: DataFrame,
    products: DataFrame,
    by: Sequence[str] = (),
    how: str = "inner",
    attributes: Sequence[str] = ("product_type", "brand"),
    weight: str | None = None,
) -> DataFrame:
    """Count fact rows per ``(by..., product_id)`` and attach product attributes.

    The facts are aggregated before the lookup, so the join sees at most one
    row per group and product instead of every order.  That keeps a
    best-selling product from piling its orders into one join task, and the
    exact money total is recovered as ``amount = price * rows``.

    ``how='inner'`` keeps only facts whose product exists; ``how='left'``
    keeps unknown and null products with a null price.  ``weight`` names the
    column that tells how many facts a row stands for, if not one.
    Output: ``by..., product_id, rows, attributes..., price, amount``.
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    counted = facts.groupBy(*by, "product_id").agg(rows.alias("rows"))
    catalogue = products.select("product_id", *attributes, "price")
    joined = counted.join(catalogue, "product_id", how)
    return joined.withColumn("amount", F.col("price") * F.col("rows"))
