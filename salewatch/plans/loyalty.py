"""Who to win back: customer value, and how soon customers order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import sale_period, whole_days
from salewatch.operators.asof import next_event
from salewatch.operators.running import quantile_scores
from salewatch.plans._common import MONEY, with_returned_flag
from salewatch.sources.tables import ShopTables
from salewatch.staging import staged


def customer_value_scores(spark: SparkSession, tables: ShopTables | str, levels: int = 5) -> DataFrame:
    """Every ordering customer with its latest order, net orders, net sales and a score for each.

    Scores run from 1 to ``levels``: a customer scores by the share of
    customers who aren't ahead of it, so equal customers score alike and the
    best always get the top score.  Customers of unknown accounts take part; a
    customer without any order date comes last in recency.
    """
    t = ShopTables.resolve(spark, tables)
    orders = t.shop_orders.select("order_id", "customer_id", "product_id", "order_timestamp").dropDuplicates(["order_id"])
    # per customer and product first: a bulk buyer's orders shrink to its distinct products before prices are looked up
    bought = with_returned_flag(orders, t.order_returns).groupBy("customer_id", "product_id").agg(
        F.max("order_timestamp").alias("latest"), F.count_if(~F.col("returned")).alias("kept")
    )
    priced = bought.join(t.products.select("product_id", "price"), "product_id", "left")
    customers = priced.groupBy("customer_id").agg(
        F.max("latest").cast("date").alias("last_order_date"),
        F.sum("kept").alias("net_orders"),
        F.coalesce(F.sum(F.col("price") * F.col("kept")), F.lit(0)).cast(MONEY).alias("net_sales"),
    )
    customers = staged(customers, "customer-values")
    score = quantile_scores(customers, ["last_order_date", "net_orders", "net_sales"], levels)
    return customers.select(
        *customers.columns,
        score["last_order_date"].alias("recency_score"),
        score["net_orders"].alias("order_score"),
        score["net_sales"].alias("sales_score"),
    )


def next_order_after_return(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Each return with the customer's first order after it and the whole days until then.

    Both are null for customers who didn't come back and for returns without a time.
    """
    t = ShopTables.resolve(spark, tables)
    # returned orders only, before their copies are dropped: that leaves few ids to keep in memory
    buyers = t.shop_orders.select("order_id", "customer_id").join(t.order_returns, "order_id", "left_semi")
    buyers = buyers.dropDuplicates(["order_id"])
    returned = t.order_returns.join(buyers, "order_id").drop("order_id")
    orders = t.shop_orders.select("customer_id", "order_timestamp")
    found = next_event(returned, orders, "customer_id", "returned_at", "order_timestamp", "next_order_timestamp")
    return found.select(
        *["return_id", "customer_id", "return_reason", "returned_at", "next_order_timestamp"],
        whole_days("returned_at", "next_order_timestamp").alias("days_to_next_order"),
    )


def time_to_second_order(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Share of customers who have ordered again within N days, by the period of their first order.

    Customers who haven't come back yet count as waiting for as long as they
    have been watched, and then drop out of the estimate (Kaplan and Meier's),
    so recent customers don't lower it.
    """
    t = ShopTables.resolve(spark, tables)
    placed = t.shop_orders.where("order_timestamp IS NOT NULL").select("customer_id", "order_timestamp")
    firsts = placed.groupBy("customer_id").agg(F.min("order_timestamp").alias("first"))
    later = placed.join(firsts, "customer_id").where(F.col("order_timestamp") > F.col("first"))
    seconds = later.groupBy("customer_id").agg(F.min("order_timestamp").alias("second"))
    end = placed.select(F.max("order_timestamp")).scalar()
    waits = firsts.join(seconds, "customer_id", "left").select(
        sale_period("first", campaign).alias("first_timing"),
        whole_days("first", F.coalesce("second", end)).alias("days"),
        F.col("second").isNotNull().alias("back"),
    )
    # one row per period and day from here on
    per_day = waits.groupBy("first_timing", "days").agg(F.count("*").alias("n"), F.count_if("back").alias("second_orders"))
    longest_first = Window.partitionBy("first_timing").orderBy(F.col("days").desc())
    known = per_day.withColumn("waiting", F.sum("n").over(longest_first)).where("second_orders > 0")
    upto = Window.partitionBy("first_timing").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    still_away = F.product(1 - F.col("second_orders") / F.col("waiting")).over(upto)
    return known.select("first_timing", "days", "waiting", "second_orders", (1 - still_away).alias("share_back"))
