"""How sure the sale's uplift is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import sale_period
from salewatch.functions.numeric import cents, round_ratio
from salewatch.operators.pricing import priced_groups
from salewatch.plans._common import with_order_date, with_returned_flag
from salewatch.sources.tables import ShopTables
from salewatch.staging import staged


def campaign_uplift_range(
    spark: SparkSession,
    tables: ShopTables | str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    redraws: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """The sale's uplift per day over the periods around it, with the range that holds 95 % of its redraws.

    A redraw picks as many days of each period as it has, at random and with
    repeats (a bootstrap over days), and works the uplift out anew.  A wide range says that few days
    decide the figure.  Orders are read once; after that there is one row per
    day.  The picks follow from ``seed`` alone, so every run gives the same rows.
    """
    t = ShopTables.resolve(spark, tables)
    orders = t.shop_orders.where("order_timestamp IS NOT NULL").dropDuplicates(["order_id"])
    flagged = with_order_date(with_returned_flag(orders, t.order_returns))
    priced = priced_groups(flagged, t.products, by=["order_date", "returned"], how="left", attributes=())
    kept = F.when(~F.col("returned"), cents("amount"))
    daily = priced.groupBy("order_date").agg(
        F.sum("rows").alias("orders"), F.coalesce(F.sum(kept), F.lit(0)).cast("long").alias("net_sales")
    )
    period = Window.partitionBy("timing")
    days = staged(daily.withColumn("timing", sale_period("order_date", campaign)), "days").select(
        *["timing", "orders", "net_sales", F.count("*").over(period).alias("days")],
        (F.row_number().over(period.orderBy("order_date")) - 1).alias("place"),
    )

    def uplifts(rows: DataFrame, by: list[str]) -> DataFrame:
        """Per metric and other period: totals and days during the sale and in that period."""
        sums = rows.groupBy(*by, "timing").agg(F.sum("orders").alias("orders"), F.sum("net_sales").alias("net_sales"), F.first("days").alias("days"))
        long = sums.unpivot([*by, "timing", "days"], ["orders", "net_sales"], "metric", "total")
        during = long.where(F.col("timing") == campaign.during).drop("timing")
        others = long.where(F.col("timing") != campaign.during).withColumnsRenamed({"total": "other_total", "days": "other_days"})
        return others.join(during, [*by, "metric"], "left").withColumnRenamed("timing", "compared_with")

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    found = uplifts(days, []).select(
        *["metric", "compared_with"],
        round_ratio(exact("total") * exact("other_days"), exact("other_total") * exact("days"), 4, 20).alias("uplift"),
    )
    picks = days.select("timing", "days", "place", F.explode(F.sequence(F.lit(1), F.lit(redraws))).alias("redraw"))
    picked = picks.withColumn("place", F.pmod(F.xxhash64(F.lit(seed), "redraw", "timing", "place"), F.col("days")))
    redrawn = uplifts(picked.drop("days").join(days, ["timing", "place"]), ["redraw"])
    ratio = F.col("total").cast("double") * F.col("other_days") / (F.col("other_total").cast("double") * F.col("days"))
    ratio = F.when(F.col("other_total") > 0, ratio).when(F.col("total") > 0, F.lit(float("inf")))
    ends = redrawn.groupBy("metric", "compared_with").agg(
        F.percentile(ratio, F.lit(0.025)).alias("low"), F.percentile(ratio, F.lit(0.975)).alias("high")
    )
    lines = spark.createDataFrame(
        [(m, p) for m in ("orders", "net_sales") for p in (campaign.before, campaign.after)], "metric string, compared_with string"
    )
    both = lines.join(found, ["metric", "compared_with"], "left").join(ends, ["metric", "compared_with"], "left")
    defined = F.col("uplift").isNotNull()
    return both.select("metric", "compared_with", "uplift", F.when(defined, F.col("low")).alias("low"), F.when(defined, F.col("high")).alias("high"))
