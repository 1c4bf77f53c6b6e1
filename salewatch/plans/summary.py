"""Written findings and advice drawn from the campaign reports.

Each finding is computed from one report's (small) result: the period rows
are folded into one row with conditional aggregates and worded with
``format_string``.  Everything stays in Spark; the findings are unioned, so
no report result passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.plans import customers, delivery, returns, sales
from salewatch.sources.tables import ShopTables


def _at(timing: str, value: str) -> Column:
    return F.max(F.when(F.col("timing") == timing, F.col(value)))


def _row(topic: str, finding: Column, advice: Column) -> list[Column]:
    return [F.lit(topic).alias("topic"), finding.alias("finding"), advice.alias("advice")]


def _uplift(uplift: DataFrame, metric: str, topic: str, noun: str, c: Campaign) -> DataFrame:
    row = uplift.where(F.col("metric") == metric)
    finding = F.format_string(
        f"{noun} per active day: %s {c.before}, %s {c.during}, %s {c.after}; the sale ran at %sx the days before it.",
        F.col(c.before).cast("string"),
        F.col(c.during).cast("string"),
        F.col(c.after).cast("string"),
        F.col("uplift_vs_pre").cast("string"),
    )
    advice = (
        F.when(
            F.col("uplift_vs_pre") >= 2,
            F.format_string(
                "Plan stock, couriers and support for about %sx normal daily volume on sale days.",
                F.round(F.col("uplift_vs_pre"), 1).cast("string"),
            ),
        )
        .when(F.col("uplift_vs_pre") > 1, F.lit("The sale lifted volume modestly; test deeper offers."))
        .otherwise(F.lit("The sale did not lift daily volume; review the offer and its promotion."))
    )
    return row.select(*_row(topic, finding, advice))


def _new_customers(new_repeat: DataFrame, c: Campaign) -> DataFrame:
    folded = new_repeat.agg(
        _at(c.before, "new_customer").alias("b"),
        _at(c.during, "new_customer").alias("d"),
        _at(c.after, "new_customer").alias("a"),
        _at(c.during, "repeat_customer").alias("rd"),
    )
    finding = F.format_string(
        f"New customers: %d {c.before}, %d {c.during}, %d {c.after}; %d repeat customers bought during the sale.",
        F.coalesce("b", F.lit(0)),
        F.coalesce("d", F.lit(0)),
        F.coalesce("a", F.lit(0)),
        F.coalesce("rd", F.lit(0)),
    )
    advice = (
        F.when(
            F.coalesce("rd", F.lit(0)) > F.coalesce("d", F.lit(0)),
            F.lit("The sale mostly served existing customers; target first-time buyers in the next campaign."),
        ).otherwise(F.lit("The sale won new customers; follow up with them to turn them into repeat buyers."))
    )
    return folded.select(*_row("customers", finding, advice))


def _late(sla: DataFrame, c: Campaign) -> DataFrame:
    folded = sla.agg(
        _at(c.before, "late_delivery_percentage").alias("b"),
        _at(c.during, "late_delivery_percentage").alias("d"),
        _at(c.after, "late_delivery_percentage").alias("a"),
    )
    finding = F.format_string(
        f"Late deliveries: %s%% of orders {c.before}, %s%% {c.during}, %s%% {c.after}.",
        F.col("b").cast("string"),
        F.col("d").cast("string"),
        F.col("a").cast("string"),
    )
    advice = (
        F.when(F.col("d") > F.col("b"), F.lit("Delivery slipped under sale volume; book extra courier capacity ahead of the sale."))
        .when(F.col("d") >= 20, F.lit("Many orders arrive late in every period; renegotiate promises with the delivery partners."))
        .otherwise(F.lit("Delivery held up under sale volume."))
    )
    return folded.select(*_row("delivery", finding, advice))


def _returns(rates: DataFrame, c: Campaign) -> DataFrame:
    folded = rates.agg(
        _at(c.before, "return_rate_percentage").alias("b"),
        _at(c.during, "return_rate_percentage").alias("d"),
        _at(c.after, "return_rate_percentage").alias("a"),
    )
    finding = F.format_string(
        f"Returned share of orders: %s%% {c.before}, %s%% {c.during}, %s%% {c.after}.",
        F.col("b").cast("string"),
        F.col("d").cast("string"),
        F.col("a").cast("string"),
    )
    advice = (
        F.when(F.col("d") > F.col("b"), F.lit("Sale orders come back more often; check sale listings and packing."))
        .otherwise(F.lit("Sale orders are not returned more often than others."))
    )
    return folded.select(*_row("returns", finding, advice))


def _payment(shares: DataFrame, c: Campaign) -> DataFrame:
    during = shares.where(F.col("timing") == c.during)
    top = during.agg(F.max(F.struct("orders", F.coalesce("payment_method", F.lit("unknown")).alias("m"), "percentage")).alias("t"))
    finding = F.format_string(
        f"Most used payment method {c.during} the sale: %s with %s%% of orders.",
        F.col("t.m"),
        F.col("t.percentage").cast("string"),
    )
    advice = F.format_string(
        "Keep %s fast and available at peak hours; a failure there stops the largest share of checkouts.",
        F.col("t.m"),
    )
    return top.select(*_row("payment", finding, advice))


def campaign_findings_summary(
    spark: SparkSession, tables: ShopTables | str, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """topic, finding, advice: six findings on volume, sales, customers, delivery, returns and payment."""
    t = ShopTables.resolve(spark, tables)
    uplift = sales.campaign_uplift(spark, t, campaign)
    parts = [
        _uplift(uplift, "orders_per_day", "orders", "Orders", campaign),
        _uplift(uplift, "net_sales_per_day", "net_sales", "Net sales", campaign),
        _new_customers(customers.new_repeat_by_period(spark, t, campaign), campaign),
        _late(delivery.delivery_sla_by_period(spark, t, campaign), campaign),
        _returns(returns.return_rate_by_period(spark, t, campaign), campaign),
        _payment(sales.payment_share_by_period(spark, t, campaign), campaign),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
