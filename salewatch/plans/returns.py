"""Returned orders: lost value, reasons, products and delivery around returns.

A return request pairs with every stored row of its order.  Instead of
materialising those pairs, returns are first counted per order (and reason),
and each order row carries the count as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import product_name, whole_days
from salewatch.functions.numeric import cents, millions, round_ratio
from salewatch.operators.calendar import daily_counts_on_calendar
from salewatch.operators.delivery import is_late
from salewatch.operators.ranking import top_n_with_ties
from salewatch.operators.returns import return_counts, with_return_counts
from salewatch.operators.shares import share_of_total
from salewatch.plans._common import count_rows, order_day, with_order_date, with_period, with_returned_flag
from salewatch.sources.tables import ShopTables

NO_LONGER_NEEDED = "No Longer Needed"


def _return_pairs(t: ShopTables, *by: str, returns: DataFrame | None = None) -> DataFrame:
    """Order rows joined to their return counts per ``by`` (e.g. reason); weight column ``pairs``."""
    counts = return_counts(returns if returns is not None else t.order_returns, *by)
    return t.shop_orders.join(counts, "order_id").withColumnRenamed("return_count", "pairs")


def _reason_pairs(t: ShopTables) -> DataFrame:
    """Order time (exact to the day), product and return reason, with the ``pairs`` that a row stands for."""
    pairs = _return_pairs(t, "return_reason")
    return t.summed("returns-by-reason", pairs, [order_day(), "return_reason", "product_id"], "pairs")


def return_loss_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Returned value, gross sales (both in millions) and their percent per period.

    An order returned twice counts twice in both sums; an unreturned order once.
    """
    t = ShopTables.resolve(spark, tables)
    weighted = with_period(with_return_counts(t.shop_orders, t.order_returns), campaign)
    per_product = weighted.groupBy("timing", "product_id").agg(
        F.sum(F.greatest(F.col("return_count"), F.lit(1))).alias("gross_rows"),
        F.sum("return_count").alias("returned_rows"),
    )
    priced = per_product.join(t.products.select("product_id", "price"), "product_id", "left")
    per = priced.groupBy("timing").agg(
        F.sum(F.col("price") * F.col("returned_rows")).alias("r"),
        F.sum(F.col("price") * F.col("gross_rows")).alias("g"),
    )
    r = F.coalesce(F.col("r"), F.lit(0))
    return per.select(
        "timing",
        millions(r).alias("return_products_amount"),
        millions("g").alias("total_sales"),
        round_ratio(cents(r) * 100, cents("g"), 2).alias("return_amount_percentage"),
    )


def return_reason_share(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Each (period, reason) as a percent of all returns, sorted by period label."""
    t = ShopTables.resolve(spark, tables)
    pairs = with_period(_reason_pairs(t), campaign)
    counts = pairs.groupBy("timing", "return_reason").agg(F.sum("pairs").alias("n"))
    return (
        share_of_total(counts, "n")
        .select("timing", "return_reason", "percentage")
        .orderBy("timing")
    )


def top_products_by_return_reason(
    spark: SparkSession, tables: ShopTables | str, top: int = 2
) -> DataFrame:
    """Top product names by number of returns for each reason, ties kept."""
    t = ShopTables.resolve(spark, tables)
    per_product = _reason_pairs(t).groupBy("return_reason", "product_id").agg(
        F.sum("pairs").alias("n")
    )
    named = per_product.join(t.products.select("product_id", "product_type", "brand"), "product_id")
    counts = named.groupBy("return_reason", product_name().alias("product_name")).agg(
        F.sum("n").alias("return_orders")
    )
    return top_n_with_ties(counts, "return_orders", top, by=["return_reason"]).select(
        "return_reason", "product_name", F.col("return_orders").cast("bigint")
    )


def top_return_reasons_by_period(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 3,
) -> DataFrame:
    """Top return reasons per period among orders of known products, ties kept."""
    t = ShopTables.resolve(spark, tables)
    pairs = with_period(_reason_pairs(t), campaign)
    per_product = pairs.groupBy("timing", "return_reason", "product_id").agg(
        F.sum("pairs").alias("n")
    )
    known = per_product.join(t.products.select("product_id"), "product_id", "left_semi")
    counts = known.groupBy("timing", "return_reason").agg(F.sum("n").alias("return_orders"))
    return top_n_with_ties(counts, "return_orders", top, by=["timing"]).select(
        "timing", "return_reason", F.col("return_orders").cast("bigint")
    )


def late_returns_for_reason(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    reason: str = NO_LONGER_NEEDED,
) -> DataFrame:
    """For one return reason, returns per period and how many had a late delivery."""
    t = ShopTables.resolve(spark, tables)
    chosen = t.order_returns.where(F.col("return_reason") == F.lit(reason))
    pairs = with_period(_return_pairs(t, returns=chosen), campaign)
    per = pairs.groupBy("timing").agg(
        F.sum("pairs").alias("total_returned"),
        F.sum(F.when(is_late(), F.col("pairs")).otherwise(0)).alias("delayed_returns"),
    )
    return per.select(
        "timing",
        F.col("total_returned").cast("bigint"),
        F.col("delayed_returns").cast("bigint"),
        round_ratio(F.col("delayed_returns") * 100, "total_returned", 4).alias("delayed_percentage"),
    )


def _pincode_returns(t: ShopTables, campaign: Campaign) -> DataFrame:
    """Returns per period and delivery postal code, with their summed days to delivery and days late."""
    w = F.col("pairs")
    delivery = whole_days("order_timestamp", "actual_delivery_timestamp")
    delay = whole_days("expected_delivery_timestamp", "actual_delivery_timestamp")

    def build() -> DataFrame:
        return with_period(_return_pairs(t), campaign).groupBy("timing", "pincode").agg(
            F.sum(w).alias("returned_orders"),
            F.sum(delivery * w).alias("dd_sum"),
            F.sum(F.when(delivery.isNotNull(), w)).alias("dd_n"),
            F.sum(delay * w).alias("dl_sum"),
            F.sum(F.when(delay.isNotNull(), w)).alias("dl_n"),
        )

    return t.once(f"returns-by-pincode-{campaign.tag()}", build)


def top_return_pincodes_by_period(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 3,
) -> DataFrame:
    """Top delivery postal codes by returns in each period, ties kept."""
    t = ShopTables.resolve(spark, tables)
    counts = _pincode_returns(t, campaign).select("timing", "pincode", "returned_orders")
    return top_n_with_ties(counts, "returned_orders", top, by=["timing"]).select(
        "timing", "pincode", F.col("returned_orders").cast("bigint")
    )


def return_hotspot_delivery_times(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    top: int = 3,
) -> DataFrame:
    """For the top return postal codes per period: mean whole days to delivery and days late."""
    t = ShopTables.resolve(spark, tables)
    hot = top_n_with_ties(_pincode_returns(t, campaign), "returned_orders", top, by=["timing"])
    return hot.select(
        "timing",
        "pincode",
        round_ratio("dd_sum", "dd_n", 0).alias("delivery_time"),
        round_ratio("dl_sum", "dl_n", 0).alias("delay_time"),
    )


def _return_rate(df: DataFrame, *by: str) -> DataFrame:
    per = df.groupBy(*by).agg(
        F.sum("rows").alias("orders"),
        F.sum(F.when(F.col("returned"), F.col("rows")).otherwise(0)).alias("returned_orders"),
    )
    return per.select(
        *by,
        F.col("orders").cast("bigint"),
        F.col("returned_orders").cast("bigint"),
        round_ratio(F.col("returned_orders") * 100, "orders", 2).alias("return_rate_percentage"),
    )


def return_rate_by_product_type(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Share of order rows returned per product type (known products only)."""
    t = ShopTables.resolve(spark, tables)
    flagged = with_returned_flag(t.shop_orders, t.order_returns)
    per_product = flagged.groupBy("product_id", "returned").agg(count_rows("rows"))
    typed = per_product.join(t.products.select("product_id", "product_type"), "product_id")
    return _return_rate(typed, "product_type")


def return_rate_by_period(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Share of order rows returned in each period."""
    t = ShopTables.resolve(spark, tables)
    flagged = with_period(with_returned_flag(t.shop_orders, t.order_returns), campaign)
    per = flagged.groupBy("timing", "returned").agg(count_rows("rows"))
    return _return_rate(per, "timing")


def weekly_return_rate(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Share of order rows returned per Sunday-based calendar week; weeks without orders show 0 and no rate.

    Orders are counted per day before they meet the calendar, so the outer
    join is between two tables bounded by the number of days.  Comparing the
    weeks after the sale with the sale weeks shows whether returns follow the
    sale with a lag.
    """
    t = ShopTables.resolve(spark, tables)
    flagged = with_order_date(with_returned_flag(t.shop_orders, t.order_returns))
    daily = flagged.groupBy("order_date").agg(
        count_rows("n"), F.count_if(F.col("returned")).alias("r")
    )
    placed = daily_counts_on_calendar(t.calendar_days, daily, "order_date")
    weekly = placed.groupBy("week_no").agg(
        F.sum(F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("orders"),
        F.sum(F.coalesce(F.col("r"), F.lit(0))).cast("bigint").alias("returned_orders"),
    )
    return weekly.select(
        "week_no",
        "orders",
        "returned_orders",
        round_ratio(F.col("returned_orders") * 100, "orders", 2).alias("return_rate_percentage"),
    ).orderBy(F.col("week_no").asc_nulls_first())


def return_lag_by_reason(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Mean whole days from delivery to the return request, per reason."""
    t = ShopTables.resolve(spark, tables)
    filed = t.order_returns.where(F.col("returned_at").isNotNull()).select(
        "order_id", "return_reason", "returned_at"
    )
    delivered = t.shop_orders.where(F.col("actual_delivery_timestamp").isNotNull()).select(
        "order_id", "actual_delivery_timestamp"
    )
    pairs = filed.join(delivered, "order_id")
    per = pairs.groupBy("return_reason").agg(
        count_rows("returns"),
        F.sum(whole_days("actual_delivery_timestamp", "returned_at")).alias("days"),
    )
    return per.select(
        "return_reason",
        F.col("returns").cast("bigint"),
        round_ratio("days", "returns", 2).alias("avg_days_to_return"),
    )


def return_reasons_by_product_type(spark: SparkSession, tables: ShopTables | str) -> DataFrame:
    """Returns per product type and reason, with each reason's percent of the type's returns."""
    t = ShopTables.resolve(spark, tables)
    orders = t.shop_orders.join(t.products.select("product_id", "product_type"), "product_id")
    pairs = t.order_returns.select("order_id", "return_reason").join(orders.select("order_id", "product_type"), "order_id")
    counts = pairs.groupBy("product_type", "return_reason").agg(F.count("*").alias("return_orders"))
    of_type = F.sum("return_orders").over(Window.partitionBy("product_type"))
    return counts.select(
        *["product_type", "return_reason", "return_orders"],
        round_ratio(F.col("return_orders") * 100, of_type, 2).alias("percentage"),
    )


def trailing_return_rate(spark: SparkSession, tables: ShopTables | str, days: int = 7) -> DataFrame:
    """Share of the last seven days' orders that came back, per product type and day.

    A day without orders still has a row while the days before it have some,
    up to the last day of the feed.  Orders without a time or of unknown products are left out.
    """
    t = ShopTables.resolve(spark, tables)
    placed = t.shop_orders.where("order_timestamp IS NOT NULL").dropDuplicates(["order_id"])
    per_product = with_order_date(with_returned_flag(placed, t.order_returns)).groupBy("product_id", "order_date").agg(
        F.count("*").alias("orders"), F.count_if("returned").alias("returned_orders")
    )
    typed = per_product.join(t.products.select("product_id", "product_type"), "product_id")
    # each day's counts also belong to the windows of the days after it
    daily = typed.groupBy("product_type", "order_date").agg(*[F.sum(c).alias(c) for c in ("orders", "returned_orders")])
    last = typed.select(F.max("order_date")).scalar()
    windows = F.explode(F.sequence("order_date", F.least(F.date_add("order_date", days - 1), last))).alias("day")
    per_day = daily.select("product_type", windows, "orders", "returned_orders").groupBy("product_type", "day")
    sums = per_day.agg(*[F.sum(c).alias(c) for c in ("orders", "returned_orders")])
    rate = round_ratio(F.col("returned_orders") * 100, "orders", 2)
    return sums.withColumn("return_rate_percentage", rate)
