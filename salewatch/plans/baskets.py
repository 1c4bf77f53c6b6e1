"""What goes into a basket."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.functions.columns import product_name
from salewatch.operators.baskets import basket_type_sets, distinct_list, type_pairs
from salewatch.operators.bundles import bundle_rules, frequent_sets, named_baskets
from salewatch.operators.shares import share_of_total
from salewatch.plans._common import count_rows
from salewatch.sources.tables import ShopTables
from salewatch.staging import staged


def order_basket_types(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Per basket: its smallest product id and its distinct product types joined by commas."""
    t = ShopTables.resolve(spark, tables)
    typed = t.order_lines.select("order_id", "product_id").join(
        t.products.select("product_id", "product_type"), "product_id", "left"
    )
    # a basket's lines take less room in a shuffle than sets of their types do
    return (
        typed.repartition("order_id")
        .groupBy("order_id")
        .agg(F.min("product_id").alias("product_id"), distinct_list("product_type").alias("product_combo"))
        .orderBy("order_id")
    )


def basket_type_pairs(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """How many baskets hold each unordered pair of different product types.

    Baskets are first grouped by their whole type set, so pairs are expanded
    once per distinct combination (weighted by its basket count), never per
    basket; a combination holds at most one entry per product type.
    """
    t = ShopTables.resolve(spark, tables)
    combos = basket_type_sets(t.order_lines, t.products).groupBy("types").agg(count_rows("baskets"))
    pairs = combos.select(F.explode(type_pairs(F.col("types"))).alias("p"), "baskets")
    return pairs.groupBy(
        F.col("p").getField("type_a").alias("type_a"), F.col("p").getField("type_b").alias("type_b")
    ).agg(F.sum("baskets").cast("bigint").alias("baskets"))


def basket_size_distribution(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Number of baskets by how many lines they hold, with each size's percent."""
    t = ShopTables.resolve(spark, tables)
    sizes = t.order_lines.groupBy("order_id").agg(count_rows("basket_lines"))
    per = sizes.groupBy("basket_lines").agg(count_rows("baskets"))
    return share_of_total(per, "baskets").select(
        F.col("basket_lines").cast("bigint"), F.col("baskets").cast("bigint"), "percentage"
    )


def product_bundle_rules(
    spark: SparkSession, tables: ShopTables | str, min_support: Decimal | str = Decimal("0.001")
) -> DataFrame:
    """Which product to offer with which others: baskets, confidence and lift of every frequent combination.

    Items are product names (type-brand).  A combination of two or more counts
    when at least ``min_support`` of all baskets with items hold it; it gives
    one row per member, with the other members as ``antecedent``.  A lift
    above 1 means that baskets with the others hold the product more often than most.
    """
    t = ShopTables.resolve(spark, tables)
    names = t.products.select("product_id", product_name().alias("item"))
    baskets = staged(named_baskets(t.order_lines, names), "named-baskets")
    total = baskets.count()
    return bundle_rules(frequent_sets(baskets, total, min_support), total)
