"""Writing enriched and split order tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.jobs._paths import job_folder
from salewatch.plans.customers import order_facts
from salewatch.plans.quality import split_invalid_orders
from salewatch.sources.tables import ShopTables


def write_order_facts(
    spark: SparkSession, tables: ShopTables | str, out: str | None = None, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Write the enriched order table partitioned by order date; returns the written rows.

    ``tables`` must hold the full feed, as the customer type depends on all earlier
    orders.  The whole table is replaced.
    """
    t = ShopTables.resolve(spark, tables)
    out = out or job_folder(spark, "order_facts", t.root)
    facts = order_facts(spark, t, campaign)
    dated = facts.withColumn("order_date", F.col("order_timestamp").cast("date"))
    # days go to files of like size: small ones share a task, and a busy day is split
    dated.hint("rebalance", "order_date").write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("order_date").parquet(out)
    return spark.read.schema(dated.schema).parquet(out).select(*facts.columns)


def write_order_split(spark: SparkSession, tables: ShopTables | str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write attributable order rows to ``out/clean`` and the rest, with reasons, to ``out/quarantine``."""
    clean, quarantined = split_invalid_orders(spark, tables)
    clean.write.mode("overwrite").parquet(os.path.join(out, "clean"))
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "clean")), spark.read.parquet(os.path.join(out, "quarantine"))


def quarantine_orders(spark: SparkSession, tables: ShopTables | str, out: str | None = None) -> DataFrame:
    """Write both sides of the order feed and return the quarantined rows with their reasons."""
    t = ShopTables.resolve(spark, tables)
    _, quarantined = write_order_split(spark, t, out or job_folder(spark, "order_split", t.root))
    return quarantined.select("order_id", "customer_id", "product_id", "order_timestamp", "reasons")
