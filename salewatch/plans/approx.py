"""Approximate reports: bounded error for a fraction of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import hours_between
from salewatch.operators.delivery import is_late
from salewatch.operators.sketches import approx_distinct
from salewatch.plans._common import count_rows, with_period
from salewatch.sources.tables import ShopTables


def approx_distinct_customers_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Estimated distinct ordering customers per period.

    Exact up to 65,536 customers per period; above that the relative standard
    error is about 0.4%, so the 2% bound sits five standard errors out.
    """
    t = ShopTables.resolve(spark, tables)
    return approx_distinct(
        with_period(t.shop_orders, campaign), ["timing"], "customer_id", "customers_estimate", lg_nominal=16
    )


def approx_distinct_customers_by_pincode(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Estimated distinct ordering customers per delivery postal code.

    Exact up to 16,384 customers per code, about 0.8% relative standard error
    above, well inside the 5% bound.
    """
    t = ShopTables.resolve(spark, tables)
    return approx_distinct(t.shop_orders, ["pincode"], "customer_id", "customers_estimate", lg_nominal=14)


def approx_delay_percentiles(
    spark: SparkSession, tables: ShopTables | str, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery delay in hours per partner."""
    t = ShopTables.resolve(spark, tables)
    delivered = t.shop_orders.where(F.col("actual_delivery_timestamp").isNotNull()).select(
        "delivery_partner",
        hours_between("expected_delivery_timestamp", "actual_delivery_timestamp").alias("delay"),
    )
    per = delivered.groupBy("delivery_partner").agg(
        count_rows("delivered_orders"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per.select(
        "delivery_partner",
        F.col("delivered_orders").cast("bigint"),
        F.col("q")[0].alias("p50_delay_hours"),
        F.col("q")[1].alias("p90_delay_hours"),
        F.col("q")[2].alias("p99_delay_hours"),
    )


def approx_top_late_pincodes(spark: SparkSession, tables: ShopTables | str, top: int = 20) -> DataFrame:
    """The delivery postal codes with most late orders.

    There are few codes, so their exact counts cost less than a sketch.
    """
    t = ShopTables.resolve(spark, tables)
    counts = t.shop_orders.where(is_late()).groupBy("pincode").agg(count_rows("late_orders_estimate"))
    ranked = counts.orderBy(F.col("late_orders_estimate").desc(), F.col("pincode").asc_nulls_first())
    return ranked.limit(top).select("pincode", F.col("late_orders_estimate").cast("bigint"))
