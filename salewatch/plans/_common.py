"""Small building blocks shared by the report modules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.campaign import Campaign
from salewatch.functions.columns import sale_period
from salewatch.operators.returns import exclude_returned
from salewatch.sources.tables import ShopTables

MONEY = "decimal(22,2)"
PCT = "decimal(10,2)"


def count_rows(name: str = "n", weight: str | None = None):
    """The number of rows, or of what they stand for by their ``weight``."""
    return (F.sum(weight) if weight else F.count(F.lit(1))).alias(name)


def with_period(orders: DataFrame, campaign: Campaign, name: str = "timing") -> DataFrame:
    return orders.withColumn(name, sale_period("order_timestamp", campaign))


def with_order_date(orders: DataFrame, name: str = "order_date") -> DataFrame:
    return orders.withColumn(name, F.col("order_timestamp").cast("date"))


def net_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    return exclude_returned(orders, returns)


def order_day():
    """The start of the order's day, in place of its time."""
    return F.col("order_timestamp").cast("date").cast("timestamp_ntz").alias("order_timestamp")


def orders_by_hour(t: ShopTables) -> DataFrame:
    """Time (exact to the hour), payment method and number of ``orders`` that a row stands for."""
    placed = F.col("order_timestamp")
    hour = placed.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(placed))
    rows = t.shop_orders.select("order_timestamp", "payment_method", F.lit(1).alias("orders"))
    return t.summed("orders-by-hour", rows, [hour.alias("order_timestamp"), "payment_method"], "orders")


def net_orders_by_day(t: ShopTables) -> DataFrame:
    """Time (exact to the day), product and number of unreturned ``orders`` that a row stands for."""
    net = net_orders(t.shop_orders, t.order_returns).select("order_timestamp", "product_id", F.lit(1).alias("orders"))
    return t.summed("net-orders-by-day", net, [order_day(), "product_id"], "orders")


def with_returned_flag(orders: DataFrame, returns: DataFrame, name: str = "returned") -> DataFrame:
    """Flag order rows whose order_id has any return, without multiplying rows."""
    returned_ids = returns.select("order_id").distinct().withColumn(name, F.lit(True))
    return orders.join(returned_ids, "order_id", "left").withColumn(
        name, F.coalesce(F.col(name), F.lit(False))
    )
