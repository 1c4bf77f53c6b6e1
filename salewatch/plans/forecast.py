"""Expected orders of the coming days, for warehouses and couriers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.operators.pricing import priced_groups
from salewatch.sources.tables import ShopTables
from salewatch.staging import staged


def _ordinary_days(first_day: date, campaign: Campaign, n: int) -> list[date]:
    """The last ``n`` days before ``first_day`` outside the sale, whose volume says nothing about other days."""
    found, day = [], first_day
    while len(found) < n:
        day -= timedelta(days=1)
        if not campaign.first_day <= day <= campaign.last_day:
            found.append(day)
    return found


def demand_forecast(
    spark: SparkSession,
    tables: ShopTables | str,
    first_day: date = date(2024, 10, 18),
    days: int = 14,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    history: int = 28,
) -> DataFrame:
    """Expected and actual orders per product type for ``days`` days from ``first_day`` on.

    A day's expected orders are the shop's mean on that weekday times the type's
    share of all orders, both over the last ``history`` days outside the sale.  Single days and
    types are too noisy on their own.  Only orders dated before ``first_day`` that had reached the feed by then
    count as known.  Every product type with known orders gets a row per day; one without
    recent orders is expected to have none.  Days without any known order are left out of the means.
    """
    t = ShopTables.resolve(spark, tables)
    day = F.col("order_timestamp").cast("date")
    known = (day < F.lit(first_day)) & (F.col("loaded_at") < F.lit(str(first_day)).cast("timestamp_ntz"))
    coming = [first_day + timedelta(days=i) for i in range(days)]
    orders = t.shop_orders.where(F.col("order_timestamp").isNotNull()).dropDuplicates(["order_id"])
    orders = orders.select("product_id", day.alias("order_date"), known.alias("known")).where(
        F.col("known") | F.col("order_date").between(coming[0], coming[-1])
    )
    counted = priced_groups(orders, t.products, by=["order_date", "known"]).groupBy("product_type", "order_date", "known")
    counted = staged(counted.agg(F.sum("rows").alias("orders")), "daily-demand")  # one row per type and day

    recent = F.col("order_date").isin(_ordinary_days(first_day, campaign, history))
    per_type = counted.where("known").groupBy("product_type").agg(
        F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("type_orders")
    )
    per_day = counted.where(F.col("known") & recent).groupBy("order_date").agg(F.sum("orders").alias("orders"))
    # windows over ``history`` and ``days`` rows
    everything, weekday = Window.partitionBy(F.lit(0)), F.weekday("order_date").alias("weekday")
    shop = per_day.select(weekday, "orders").groupBy("weekday").agg(F.sum("orders").alias("orders"), F.count("*").alias("n"))
    calendar = spark.createDataFrame([(d,) for d in coming], "order_date date").select("order_date", weekday)
    total = F.sum("orders").over(everything)
    shop = shop.select("weekday", (F.col("orders") / F.col("n") / total).alias("part"))  # of all recent orders
    usual = F.avg("part").over(everything)
    parts = calendar.join(shop, "weekday", "left").select("order_date", F.coalesce("part", usual, F.lit(0.0)).alias("part"))

    expected = per_type.select("product_type", "type_orders", F.explode(F.array(*map(F.lit, coming))).alias("order_date"))
    expected = expected.join(F.broadcast(parts), "order_date")  # ``days`` rows
    actual = counted.where(~F.col("known")).select(F.col("product_type").alias("type"), F.col("order_date").alias("day"), "orders")
    same = F.col("product_type").eqNullSafe(F.col("type")) & (F.col("order_date") == F.col("day"))
    return expected.join(actual, same, "left").select(
        "product_type",
        "order_date",
        (F.col("type_orders") * F.col("part")).alias("forecast_orders"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("actual_orders"),
    )
