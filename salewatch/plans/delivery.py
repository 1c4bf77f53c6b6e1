"""Delivery performance against the promised date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import whole_days
from salewatch.functions.numeric import round_ratio
from salewatch.operators.delivery import is_late, is_on_time
from salewatch.operators.ranking import top_n_with_ties
from salewatch.operators.shares import share_of_total
from salewatch.plans._common import count_rows, with_period
from salewatch.sources.tables import ShopTables


def _sla(df: DataFrame, *by: str, places: int, precision: int) -> DataFrame:
    counts = df.groupBy(*by).agg(
        count_rows("total"),
        F.count_if(is_on_time()).alias("on_time"),
        F.count_if(is_late()).alias("late"),
    )
    return counts.select(
        *by,
        round_ratio(F.col("on_time") * 100, "total", places, precision).alias(
            "ontime_delivery_percentage"
        ),
        round_ratio(F.col("late") * 100, "total", places, precision).alias(
            "late_delivery_percentage"
        ),
    )


def delivery_sla_overall(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """One row: percent of all orders delivered on time and percent late (4 places).

    Undelivered orders count only in the denominator.
    """
    t = ShopTables.resolve(spark, tables)
    return _sla(t.shop_orders, places=4, precision=10)


def delivery_sla_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """On-time and late percents per period (2 places)."""
    t = ShopTables.resolve(spark, tables)
    return _sla(with_period(t.shop_orders, campaign), "timing", places=2, precision=10)


def late_share_by_partner(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Each delivery partner's percent of all late orders (not its own late rate)."""
    t = ShopTables.resolve(spark, tables)
    late = t.shop_orders.where(is_late()).groupBy("delivery_partner").agg(count_rows())
    return share_of_total(late, "n", "percentage_delayed").select(
        "delivery_partner", "percentage_delayed"
    )


def delay_day_histogram(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Percent of late orders by whole days late, sorted by days."""
    t = ShopTables.resolve(spark, tables)
    late = t.shop_orders.where(is_late()).groupBy(
        whole_days("expected_delivery_timestamp", "actual_delivery_timestamp").alias("day_delay")
    ).agg(count_rows())
    return (
        share_of_total(late, "n", places=0)
        .select(F.col("day_delay").cast("bigint"), "percentage")
        .orderBy("day_delay")
    )


def top_late_pincodes(spark: SparkSession, tables: ShopTables | str, top: int = 5) -> DataFrame:
    """Delivery postal codes with the most late orders (ties kept) and their share of all late orders."""
    t = ShopTables.resolve(spark, tables)
    late = t.shop_orders.where(is_late()).groupBy("pincode").agg(count_rows("delay_orders"))
    shared = share_of_total(late, "delay_orders")
    return top_n_with_ties(shared, "delay_orders", top).select(
        "pincode", F.col("delay_orders").cast("bigint"), "percentage"
    )


def _late_rate(df: DataFrame, *by: str) -> DataFrame:
    counts = df.groupBy(*by).agg(count_rows("orders"), F.count_if(is_late()).alias("late_orders"))
    return counts.select(
        *by,
        F.col("orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        round_ratio(F.col("late_orders") * 100, "orders", 2).alias("late_rate_percentage"),
    )


def partner_late_rate_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Each delivery partner's own late-delivery rate in each period."""
    t = ShopTables.resolve(spark, tables)
    return _late_rate(with_period(t.shop_orders, campaign), "timing", "delivery_partner")


def pincode_late_rate(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Late-delivery rate per delivery postal code."""
    t = ShopTables.resolve(spark, tables)
    return _late_rate(t.shop_orders, "pincode")


def late_orders_by_partner_pincode(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Orders, late orders and late rate per (delivery partner, delivery postal code)."""
    t = ShopTables.resolve(spark, tables)
    return _late_rate(t.shop_orders, "delivery_partner", "pincode")


def delivery_time_by_partner(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Mean whole days to deliver and mean whole days late per partner and period."""
    t = ShopTables.resolve(spark, tables)
    delivered = with_period(
        t.shop_orders.where(
            F.col("order_timestamp").isNotNull() & F.col("actual_delivery_timestamp").isNotNull()
        ),
        campaign,
    )
    sums = delivered.groupBy("timing", "delivery_partner").agg(
        count_rows("delivered_orders"),
        F.sum(whole_days("order_timestamp", "actual_delivery_timestamp")).alias("dd"),
        F.sum(whole_days("expected_delivery_timestamp", "actual_delivery_timestamp")).alias("dl"),
    )
    return sums.select(
        "timing",
        "delivery_partner",
        F.col("delivered_orders").cast("bigint"),
        round_ratio("dd", "delivered_orders", 2).alias("avg_delivery_days"),
        round_ratio("dl", "delivered_orders", 2).alias("avg_delay_days"),
    )


def parcels_in_transit(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Parcels on the way at the end of each clock hour, per delivery partner, with those ordered and delivered in it.

    A parcel is on the way from its order until its delivery; one never
    delivered stays.  Only hours in which something changes have a row, and the
    count holds until the next.  Orders without a time, or delivered before it, are left out.
    """
    t = ShopTables.resolve(spark, tables)
    placed, done = F.col("order_timestamp"), F.col("actual_delivery_timestamp")
    parcels = t.shop_orders.dropDuplicates(["order_id"]).where(placed.isNotNull() & (done.isNull() | (done >= placed)))
    changes = F.array(
        F.struct(F.date_trunc("hour", placed).alias("hour"), F.lit(1).alias("ordered"), F.lit(0).alias("delivered")),
        F.struct(F.date_trunc("hour", done).alias("hour"), F.lit(0).alias("ordered"), F.lit(1).alias("delivered")),
    )
    hourly = parcels.select("delivery_partner", F.inline(changes)).where("hour IS NOT NULL").groupBy("delivery_partner", "hour")
    # one row per partner and hour from here on
    counts = hourly.agg(F.sum("ordered").alias("ordered"), F.sum("delivered").alias("delivered"))
    upto = Window.partitionBy("delivery_partner").orderBy("hour")
    return counts.withColumn("in_transit", F.sum(F.col("ordered") - F.col("delivered")).over(upto))
