"""Basket contents: distinct product types per order and type pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_list(col: Column | str, sep: str = ",") -> Column:
    """Aggregate: the group's distinct non-null values, sorted in binary order and joined.

    Null when the group has no value.  ``collect_set`` keeps only distinct
    values, so its size is bounded by the value domain, not the group.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.count(c) > 0, F.array_join(F.array_sort(F.collect_set(c)), sep))


def basket_type_sets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, types``: each basket's sorted distinct non-null product types."""
    typed = lines.select("order_id", "product_id").join(
        products.select("product_id", "product_type"), "product_id", "left"
    )
    return typed.groupBy("order_id").agg(F.array_sort(F.collect_set("product_type")).alias("types"))


def type_pairs(types: Column) -> Column:
    """All unordered pairs ``(type_a < type_b)`` of a sorted array of distinct values."""
    size = F.size(types)

    def pairs_from(i: Column) -> Column:
        rest = F.slice(types, i + F.lit(1), size - i)
        return F.transform(
            rest, lambda b: F.struct(F.element_at(types, i).alias("type_a"), b.alias("type_b"))
        )

    return F.when(
        size >= 2, F.flatten(F.transform(F.sequence(F.lit(1), size - F.lit(1)), pairs_from))
    )
