"""Order volume and revenue before, during and after the sale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import sale_period
from salewatch.functions.numeric import cents, round_ratio
from salewatch.operators.calendar import daily_counts_on_calendar
from salewatch.operators.days import per_active_day
from salewatch.operators.pricing import priced_groups
from salewatch.operators.ranking import top_n_with_ties
from salewatch.operators.shapes import pivot_fixed
from salewatch.operators.shares import share_of_total
from salewatch.plans._common import (
    MONEY,
    count_rows,
    net_orders,
    net_orders_by_day,
    orders_by_hour,
    with_order_date,
    with_period,
    with_returned_flag,
)
from salewatch.sources.tables import ShopTables


def _period_days(orders: DataFrame, campaign: Campaign, *by: str) -> DataFrame:
    """``orders`` per (by..., timing, order_date): the daily grain most period reports start from."""
    dated = with_order_date(with_period(orders, campaign))
    return dated.groupBy(*by, "timing", "order_date").agg(count_rows(weight="orders"))


def orders_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Orders, active days and orders per active day in each period (returns included)."""
    t = ShopTables.resolve(spark, tables)
    daily = _period_days(orders_by_hour(t), campaign)
    return per_active_day(daily, ["timing"], "n").select(
        "timing",
        F.col("active_days").cast("bigint").alias("days_count"),
        F.col("total").cast("bigint").alias("total_orders"),
        F.col("per_day").alias("avg_orders_per_day"),
    )


def net_sales_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Exact sales value of never-returned orders per period, unrounded.

    Orders of unknown products still form their period but add no value.
    """
    t = ShopTables.resolve(spark, tables)
    net = with_period(net_orders_by_day(t), campaign)
    priced = priced_groups(net, t.products, by=["timing"], how="left", attributes=(), weight="orders")
    return priced.groupBy("timing").agg(F.sum("amount").cast(MONEY).alias("total_sales"))


def net_sales_per_day_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Net sales per period and per active net-sales day, in millions."""
    t = ShopTables.resolve(spark, tables)
    net = with_order_date(with_period(net_orders_by_day(t), campaign))
    priced = priced_groups(
        net, t.products, by=["timing", "order_date"], how="left", attributes=(), weight="orders"
    )
    daily = priced.groupBy("timing", "order_date").agg(F.sum("amount").alias("s"))
    per = per_active_day(daily, ["timing"], cents("s"), places=2, unit=100_000_000)
    return per.select(
        "timing",
        round_ratio("total", F.lit(100_000_000), 2, 22).alias("total_sales_millions"),
        F.col("per_day").alias("sales_per_day_millions"),
    )


def peak_hours_by_period(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 2,
) -> DataFrame:
    """The busiest hours of day by order count in each period, ties kept."""
    t = ShopTables.resolve(spark, tables)
    hourly = with_period(orders_by_hour(t), campaign).groupBy(
        "timing", F.hour("order_timestamp").alias("hour_no")
    ).agg(count_rows("total_orders", weight="orders"))
    return top_n_with_ties(hourly, "total_orders", top, by=["timing"]).select(
        "timing", "hour_no", F.col("total_orders").cast("bigint")
    )


def payment_daily_orders_pivot(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Orders per active day for each payment method, one column per period."""
    t = ShopTables.resolve(spark, tables)
    daily = _period_days(orders_by_hour(t), campaign, "payment_method")
    per = per_active_day(daily, ["payment_method", "timing"], "n")
    wide = pivot_fixed(per, ["payment_method"], "timing", list(campaign.labels), "per_day")
    return wide.select("payment_method", *[F.col(c).cast("bigint") for c in campaign.labels])


def weekly_orders(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Orders per Sunday-based calendar week number; calendar weeks without orders show 0.

    Orders are reduced to one row per day before they meet the calendar, so
    the outer join is between two tables bounded by the number of days.
    """
    t = ShopTables.resolve(spark, tables)
    daily = with_order_date(orders_by_hour(t)).groupBy("order_date").agg(count_rows(weight="orders"))
    placed = daily_counts_on_calendar(t.calendar_days, daily, "order_date")
    return (
        placed.groupBy("week_no")
        .agg(F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("total_orders"))
        .orderBy(F.col("week_no").asc_nulls_first())
    )


def daily_orders_and_sales(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Orders, net orders and net sales per order date, labelled with the period."""
    t = ShopTables.resolve(spark, tables)
    flagged = with_order_date(with_returned_flag(t.shop_orders, t.order_returns))
    priced = priced_groups(flagged, t.products, by=["order_date", "returned"], how="left", attributes=())
    kept = ~F.col("returned")
    per = priced.groupBy("order_date").agg(
        F.sum("rows").alias("orders"),
        F.sum(F.when(kept, F.col("rows")).otherwise(0)).alias("net_orders"),
        F.sum(F.when(kept, F.col("amount"))).alias("net_sales"),
    )
    return per.select(
        "order_date",
        sale_period("order_date", campaign).alias("timing"),
        F.col("orders").cast("bigint"),
        F.col("net_orders").cast("bigint"),
        F.coalesce(F.col("net_sales"), F.lit(0)).cast(MONEY).alias("net_sales"),
    )


def weekly_net_sales(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Net orders and net sales per calendar week number; empty weeks show 0."""
    t = ShopTables.resolve(spark, tables)
    net = with_order_date(net_orders(t.shop_orders, t.order_returns))
    priced = priced_groups(net, t.products, by=["order_date"], how="left", attributes=())
    daily = priced.groupBy("order_date").agg(F.sum("rows").alias("n"), F.sum("amount").alias("s"))
    placed = daily_counts_on_calendar(t.calendar_days, daily, "order_date")
    return (
        placed.groupBy("week_no")
        .agg(
            F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("net_orders"),
            F.coalesce(F.sum("s"), F.lit(0)).cast(MONEY).alias("net_sales"),
        )
        .orderBy(F.col("week_no").asc_nulls_first())
    )


def payment_share_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Each payment method's percent of the orders within each period."""
    t = ShopTables.resolve(spark, tables)
    counts = with_period(t.shop_orders, campaign).groupBy("timing", "payment_method").agg(
        count_rows("orders")
    )
    return share_of_total(counts, "orders", by=["timing"]).select(
        "timing", "payment_method", F.col("orders").cast("bigint"), "percentage"
    )


def hourly_orders_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Full hour-of-day order profile per period with each hour's percent of the period."""
    t = ShopTables.resolve(spark, tables)
    hourly = with_period(t.shop_orders, campaign).groupBy(
        "timing", F.hour("order_timestamp").alias("hour_no")
    ).agg(count_rows("total_orders"))
    return share_of_total(hourly, "total_orders", by=["timing"]).select(
        "timing", "hour_no", F.col("total_orders").cast("bigint"), "percentage"
    )


def campaign_uplift(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Orders and net sales per active day in each period, and the sale's ratio to the others.

    Ratios are formed from exact integers (counts and cents), then rounded.
    """
    t = ShopTables.resolve(spark, tables)
    flagged = with_order_date(with_period(with_returned_flag(t.shop_orders, t.order_returns), campaign))
    priced = priced_groups(
        flagged, t.products, by=["timing", "order_date", "returned"], how="left", attributes=()
    )
    kept = ~F.col("returned")
    daily = priced.groupBy("timing", "order_date").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(kept, F.col("rows")).otherwise(0)).alias("net_rows"),
        F.sum(F.when(kept, F.col("amount"))).alias("net_amount"),
    )
    per = daily.groupBy("timing").agg(
        F.sum("rows").alias("o"),
        F.count("order_date").alias("do"),
        F.sum("net_amount").alias("s"),
        F.count(F.when(F.col("net_rows") > 0, F.col("order_date"))).alias("dn"),
    )
    wide_aggs = []
    for label, short in zip(campaign.labels, ("pre", "dur", "post")):
        is_p = F.col("timing") == F.lit(label)
        for m in ("o", "do", "s", "dn"):
            wide_aggs.append(F.max(F.when(is_p, F.col(m))).alias(f"{m}_{short}"))
    wide = per.agg(*wide_aggs)

    def metric(name: str, num: str, den: str, num_unit) -> DataFrame:
        def value(short: str):
            return round_ratio(num_unit(F.col(f"{num}_{short}")), F.col(f"{den}_{short}") * F.lit(100 if num == "s" else 1), 2, 22)

        def uplift(other: str):
            n_d = num_unit(F.col(f"{num}_dur"))
            n_o = num_unit(F.col(f"{num}_{other}"))
            d_d = F.col(f"{den}_dur")
            d_o = F.col(f"{den}_{other}")
            defined = (n_d != 0) & (n_o != 0) & (d_d != 0) & (d_o != 0)
            return F.when(defined, round_ratio(n_d * d_o, d_d * n_o, 4, 20))

        return wide.select(
            F.lit(name).alias("metric"),
            value("pre").alias(campaign.before),
            value("dur").alias(campaign.during),
            value("post").alias(campaign.after),
            uplift("pre").alias("uplift_vs_pre"),
            uplift("post").alias("uplift_vs_post"),
        )

    return metric("orders_per_day", "o", "do", lambda c: c).unionByName(
        metric("net_sales_per_day", "s", "dn", cents)
    )


SaleWindow = tuple[str, date, date]
DEFAULT_WINDOWS: tuple[SaleWindow, ...] = (("sale", date(2024, 9, 9), date(2024, 9, 19)),)


def multi_campaign_orders(
    spark: SparkSession,
    tables: ShopTables | str,
    windows: Sequence[SaleWindow] = DEFAULT_WINDOWS,
) -> DataFrame:
    """Orders, active days and net sales inside each of several (possibly overlapping) windows.

    Orders are first reduced to one row per day; each window is expanded to
    its days, so membership is an equi-join on the date instead of a range
    join of every order against every window.
    """
    t = ShopTables.resolve(spark, tables)
    flagged = with_order_date(with_returned_flag(t.shop_orders, t.order_returns))
    priced = priced_groups(flagged, t.products, by=["order_date", "returned"], how="left", attributes=())
    daily = priced.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(~F.col("returned"), F.col("amount"))).alias("net_amount"),
    )
    schema = T.StructType(
        [
            T.StructField("campaign_name", T.StringType(), False),
            T.StructField("first_day", T.DateType(), False),
            T.StructField("last_day", T.DateType(), False),
        ]
    )
    spans = spark.createDataFrame([tuple(w) for w in windows], schema)
    days = spans.select(
        "campaign_name", F.explode(F.sequence("first_day", "last_day")).alias("day")
    )
    joined = days.join(daily, days["day"] == daily["order_date"], "left")
    per = joined.groupBy("campaign_name").agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orders"),
        F.count("order_date").cast("bigint").alias("days_count"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast(MONEY).alias("net_sales"),
    )
    return spans.select("campaign_name").join(per, "campaign_name", "left").select(
        "campaign_name",
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("days_count", F.lit(0).cast("bigint")).alias("days_count"),
        F.coalesce("net_sales", F.lit(0).cast(MONEY)).alias("net_sales"),
    )


def order_value_by_payment_method(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Net sales and mean order value per payment method, over orders that were never returned.

    Orders of unknown products or without a price count as orders but not in the mean.
    """
    t = ShopTables.resolve(spark, tables)
    returned = t.order_returns.select("order_id").distinct()
    kept = t.shop_orders.join(returned, "order_id", "left_anti").groupBy("payment_method", "product_id")
    priced = kept.agg(F.count("*").alias("n")).join(t.products.select("product_id", "price"), "product_id", "left")
    per = priced.groupBy("payment_method").agg(
        F.sum("n").alias("net_orders"),
        F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0)).cast("decimal(22,2)").alias("net_sales"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).alias("with_price"),
    )
    mean = round_ratio(cents("net_sales"), F.col("with_price") * 100, 2, 22)
    return per.select("payment_method", "net_orders", "net_sales", mean.alias("mean_order_value"))
