"""Where orders go: postal codes, the cities and regions that they belong to, and what each region buys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.functions.columns import product_name
from salewatch.functions.numeric import round_ratio
from salewatch.operators.delivery import is_late
from salewatch.plans._common import MONEY
from salewatch.sources.tables import ShopTables

UNKNOWN = "unknown"


def clean_pincode(raw: Column) -> Column:
    """The trimmed code when it is exactly six digits, else null."""
    code = F.trim(raw)
    return F.when(code.rlike("^[1-9][0-9]{5}$"), code)


def _delivery_codes(t: ShopTables) -> DataFrame:
    """One row per distinct order with the code it rolls up under.

    Replayed order rows are identical copies, so ``distinct`` over the few
    columns used here removes them with a hash aggregate that combines on the
    map side.  Only orders without a delivery code are joined to the customer
    table, so the bulk of the feed never shuffles for that lookup.
    """
    orders = t.shop_orders.select(
        "order_id",
        "customer_id",
        "product_id",
        clean_pincode(F.col("pincode")).alias("code"),
        is_late().alias("late"),
        F.col("actual_delivery_timestamp").isNotNull().alias("delivered"),
    ).distinct()
    with_code = orders.where(F.col("code").isNotNull()).drop("customer_id")
    homes = t.shoppers.select("customer_id", clean_pincode(F.col("pincode")).alias("code"))
    fallback = orders.where(F.col("code").isNull()).drop("code").join(homes, "customer_id", "left").drop("customer_id")
    return with_code.unionByName(fallback)


def city_region_rollup(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Orders, sales and late deliveries of every postal code, city and region, and of all together.

    ``level`` says which: ``pincode``, ``city``, ``region`` or ``all``; the
    coarser columns are filled on finer rows and null above their level.
    Orders without a delivery code count for the customer's home code.  Codes
    that aren't six digits or aren't listed, and places without a name, are ``unknown``.
    Cities of one name in different regions stay apart.  Sales are the list prices of distinct orders,
    unknown products adding nothing; the late rate is over delivered orders.
    """
    t = ShopTables.resolve(spark, tables)
    prices = t.products.select("product_id", "price")
    # totals per postal code first: few rows then meet the lookup, and the rollup copies each of its input rows once per level
    per_code = (
        _delivery_codes(t)
        .join(prices, "product_id", "left")
        .groupBy(F.col("code").alias("pincode"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price").alias("sales"),
            F.count_if(F.col("delivered")).alias("delivered_orders"),
            F.count_if(F.col("late")).alias("late_orders"),
        )
    )
    levels = ["region", "city", "pincode"]
    placed = per_code.join(t.postal_areas, "pincode", "left").fillna(UNKNOWN, levels)
    rolled = placed.rollup(*levels).agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("sales"),
        F.sum("delivered_orders").alias("delivered_orders"),
        F.sum("late_orders").alias("late_orders"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "pincode").when(F.col("gid") == 1, "city").when(F.col("gid") == 3, "region").otherwise("all")
    )
    return rolled.select(
        *[level.alias("level"), *levels, "orders", "sales", "delivered_orders", "late_orders"],
        round_ratio(F.col("late_orders") * 100, "delivered_orders", 2).alias("late_rate_percentage"),
    )


def regional_product_demand(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Orders per region and product name, with the day that had the most, to plan regional stock.

    Returned orders count, as they had to be in stock too.  Orders to unlisted
    postal codes form a region of their own without a name.  Orders without a time have no day; of
    equally busy days, the first is given.
    """
    t = ShopTables.resolve(spark, tables)
    day = F.col("order_timestamp").cast("date").alias("day")
    orders = t.shop_orders.dropDuplicates(["order_id"]).groupBy("product_id", "pincode", day).agg(F.count("*").alias("n"))
    named = orders.join(t.products.select("product_id", product_name().alias("product_name")), "product_id")
    daily = named.join(t.postal_areas.select("pincode", "region"), "pincode", "left").groupBy("region", "product_name", "day")
    dated = F.when(F.col("day").isNotNull(), F.struct("n", (-F.unix_date("day")).alias("back")))
    busiest = F.max(dated)
    return daily.agg(F.sum("n").alias("n")).groupBy("region", "product_name").agg(
        F.sum("n").alias("orders"),
        F.date_from_unix_date(-busiest["back"]).alias("peak_day"),
        busiest["n"].alias("peak_day_orders"),
    )
