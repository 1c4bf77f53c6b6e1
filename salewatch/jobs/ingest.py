"""Incremental merges of the order feed and the return feed into keyed tables."""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salewatch.jobs._paths import job_folder
from salewatch.sources.keyed_table import KeyedTable, day_partition, range_partition
from salewatch.sources.tables import SCHEMAS, ShopTables
from salewatch.staging import shared_folder, staged, subfolders

# Return ids per stored partition; ids rise over time, so new returns land in
# the newest ranges and a merge rewrites only those.
RETURN_ID_RANGE = 1 << 20


def order_table(spark: SparkSession, root: str) -> KeyedTable:
    """Orders keyed by order_id, newest ``loaded_at`` wins, stored by order day."""
    return KeyedTable(
        spark, root, SCHEMAS["shop_orders"], "order_id", day_partition("order_timestamp"), order="loaded_at"
    )


def return_table(spark: SparkSession, root: str) -> KeyedTable:
    """Returns keyed by return_id, later batches replace earlier ones, stored by return_id range."""
    return KeyedTable(
        spark, root, SCHEMAS["order_returns"], "return_id", range_partition("return_id", RETURN_ID_RANGE)
    )


def _batches(feed: DataFrame, ts: str, after: str | None, batch_days: int) -> list[DataFrame]:
    """Rows from ``after`` on cut into spans of ``batch_days`` arrival days, oldest first.

    The feed is read once and stored by arrival day, so a batch reads its own days only.
    A feed comes in arrival order, so few of these days are spread over many files.
    """
    spark, stored = feed.sparkSession, shared_folder(feed.sparkSession, "arrivals")
    pending = feed.where(F.col(ts).isNotNull() if after is None else F.col(ts) >= F.lit(after).cast("timestamp_ntz"))
    pending.withColumn("__day", F.col(ts).cast("date")).write.partitionBy("__day").parquet(stored)
    folders = {date.fromisoformat(name.partition("=")[2]): os.path.join(stored, name) for name in subfolders(spark, stored)}
    days = sorted(folders)
    batches = []
    i = 0
    while i < len(days):
        start, last = i, days[i] + timedelta(days=batch_days)
        while i < len(days) and days[i] < last:
            i += 1
        batches.append(spark.read.schema(feed.schema).parquet(*[folders[day] for day in days[start:i]]))
    return batches


def merge_order_feed(spark: SparkSession, feed: DataFrame, table_root: str, batch_days: int = 7) -> KeyedTable:
    """Merge the order feed into the order table, ``batch_days`` arrival days per batch.

    Restarts continue from the greatest ``loaded_at`` already committed, so rows
    that arrived at that very time aren't missed; merging a row again changes nothing.
    """
    table = order_table(spark, table_root)
    commit = table.last_commit()
    batch = commit["batch"] + 1 if commit else 0
    for rows in _batches(feed, "loaded_at", commit["watermark"] if commit else None, batch_days):
        table.merge(batch, rows, "loaded_at")
        batch += 1
    return table


def incremental_order_ingest(
    spark: SparkSession, tables: ShopTables | str, table_root: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Merge the order feed batch by batch in arrival order; one row per order_id results."""
    t = ShopTables.resolve(spark, tables)
    root = table_root or job_folder(spark, "order_table", t.root)
    return merge_order_feed(spark, t.shop_orders, root, batch_days).read()


def merge_return_feed(spark: SparkSession, feed: DataFrame, table_root: str, batch_days: int = 7) -> KeyedTable:
    """Merge return requests by ``returned_at``; requests without it come last.

    Requests carry no arrival time: one filed long ago can be exported today, and a
    stored one can be corrected.  So each run merges every request that differs from what is stored.
    """
    table = return_table(spark, table_root)
    commit = table.last_commit()
    batch = commit["batch"] + 1 if commit else 0
    new = feed.select(*table.schema.names)
    if commit:
        new = staged(new.subtract(table.read()), "new-returns")  # compared once, however many batches follow
    for rows in _batches(new, "returned_at", None, batch_days):
        table.merge(batch, rows, "returned_at")
        batch += 1
    table.merge(batch, new.where(F.col("returned_at").isNull()))
    return table


def with_known_order(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Flag returns whose order_id exists in the order feed (semi-join style, no row multiplication)."""
    known = orders.select("order_id").distinct().withColumn("known_order", F.lit(True))
    return returns.join(known, "order_id", "left").select(
        "return_id",
        "order_id",
        "return_reason",
        "returned_at",
        F.coalesce(F.col("known_order"), F.lit(False)).alias("known_order"),
    )


def return_feed_merge(
    spark: SparkSession, tables: ShopTables | str, table_root: str | None = None, batch_days: int = 7
) -> DataFrame:
    """Merge return requests keyed by return_id and flag returns of unknown orders."""
    t = ShopTables.resolve(spark, tables)
    root = table_root or job_folder(spark, "return_table", t.root)
    merged = merge_return_feed(spark, t.order_returns, root, batch_days).read()
    return with_known_order(merged, t.shop_orders)


__all__ = [
    "incremental_order_ingest",
    "merge_order_feed",
    "merge_return_feed",
    "order_table",
    "return_feed_merge",
    "return_table",
    "with_known_order",
]

