"""Continuously updated campaign counters over the order and return feeds.

Every counter follows the same shape: a stateful streaming step decides what
each arriving row changes (a first sighting of an order id, an order taken
back by a return), the change log sink sums those changes per result key and
micro-batch, and ``current`` sums the log into the result.  Replays count once
and late rows still count, however late, because no watermark ever closes a
key: the state keeps every order id seen.  That state grows with the number of
ids, so new counters keep it in the RocksDB state store (``STATE_STORE_CONF``),
on local disk and in the checkpoint instead of on the JVM heap.

``start_*`` functions start a query and return its handle; ``run_to_end``
processes what the feeds hold now and stops, for scheduled runs.  A query
restarted with the same checkpoint folder continues where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.functions.columns import sale_period
from salewatch.functions.numeric import round_ratio
from salewatch.operators.delivery import is_late
from salewatch.streaming.changes import ChangeLog

# Keeps per-id state on local disk and in the checkpoint rather than on the heap; a micro-batch
# stores only what it changed.  Each state partition has its own small buffers and keeps its Bloom
# filters (10 bits an id) in memory.  With one memory limit for an executor, filters are evicted
# once there are many ids, and then every new id has to be looked up on disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.maxWriteBufferNumber": "3",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start(
    changes: DataFrame,
    log: ChangeLog,
    to_changes,
    checkpoint: str,
    trigger: dict | None,
    name: str,
    mode: str = "append",
) -> StreamingQuery:
    writer = changes.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    # a query takes these settings over when it starts; the session's own win
    conf = changes.sparkSession.conf
    added = {k: v for k, v in STATE_STORE_CONF.items() if conf.get(k, None) is None}
    try:
        for key, value in added.items():
            conf.set(key, value)
        return writer.foreachBatch(log.writer(to_changes)).start()
    finally:
        for key in added:
            conf.unset(key)


def first_sightings(orders: DataFrame) -> DataFrame:
    """Each order id the first time it arrives; replays of an id are dropped."""
    return orders.dropDuplicates(["order_id"])


# --- orders per sale period -------------------------------------------------

def orders_by_period_log(output: str) -> ChangeLog:
    return ChangeLog(
        output,
        [T.StructField("timing", T.StringType()), T.StructField("order_date", T.DateType())],
        ["orders"],
    )


def start_orders_by_period(
    orders: DataFrame,
    output: str,
    checkpoint: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count first sightings of order ids per sale period and order date."""
    rows = first_sightings(orders.select("order_id", "order_timestamp"))

    def to_changes(batch: DataFrame) -> DataFrame:
        return batch.select(
            sale_period("order_timestamp", campaign).alias("timing"),
            F.col("order_timestamp").cast("date").alias("order_date"),
            F.lit(1).alias("orders"),
        )

    return _start(rows, orders_by_period_log(output), to_changes, checkpoint, trigger, "orders_by_period")


def orders_by_period(spark: SparkSession, output: str) -> DataFrame:
    """timing, total_orders (distinct order ids), days_count (distinct order dates)."""
    per_day = orders_by_period_log(output).current(spark).where(F.col("orders") > 0)
    return per_day.groupBy("timing").agg(
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.count("order_date").cast("bigint").alias("days_count"),
    )


# --- delivered and late orders per delivery partner --------------------------

def late_by_partner_log(output: str) -> ChangeLog:
    return ChangeLog(output, [T.StructField("delivery_partner", T.StringType())], ["delivered_orders", "late_orders"])


def start_late_by_partner(orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count delivered first sightings and the late ones among them per partner."""
    delivered = orders.where(F.col("actual_delivery_timestamp").isNotNull()).select(
        "order_id", "delivery_partner", "expected_delivery_timestamp", "actual_delivery_timestamp"
    )
    rows = first_sightings(delivered)

    def to_changes(batch: DataFrame) -> DataFrame:
        return batch.select(
            "delivery_partner",
            F.lit(1).alias("delivered_orders"),
            is_late().cast("int").alias("late_orders"),
        )

    return _start(rows, late_by_partner_log(output), to_changes, checkpoint, trigger, "late_by_partner")


def late_by_partner(spark: SparkSession, output: str) -> DataFrame:
    """delivery_partner, delivered_orders, late_orders, late_rate_percentage."""
    totals = late_by_partner_log(output).current(spark).where(F.col("delivered_orders") > 0)
    return totals.select(
        "delivery_partner",
        "delivered_orders",
        "late_orders",
        round_ratio(F.col("late_orders") * 100, "delivered_orders", 2).alias("late_rate_percentage"),
    )


# --- orders per clock hour ----------------------------------------------------

def hourly_orders_log(output: str) -> ChangeLog:
    return ChangeLog(
        output,
        [T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType())],
        ["orders"],
    )


def start_hourly_orders(orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count first sightings per fixed clock hour of order time; late rows reopen their hour."""
    rows = first_sightings(
        orders.where(F.col("order_timestamp").isNotNull()).select("order_id", "order_timestamp")
    )

    def to_changes(batch: DataFrame) -> DataFrame:
        hour = F.window("order_timestamp", "1 hour")
        return batch.select(
            hour.start.alias("window_start"), hour.end.alias("window_end"), F.lit(1).alias("orders")
        )

    return _start(rows, hourly_orders_log(output), to_changes, checkpoint, trigger, "hourly_orders")


def hourly_orders(spark: SparkSession, output: str) -> DataFrame:
    """window_start, window_end, orders for every hour holding an order."""
    return hourly_orders_log(output).current(spark).where(F.col("orders") > 0)


# --- net sales with returns taking orders back ---------------------------------

_ORDER, _RETURN = 1, 2


def net_sales_log(output: str) -> ChangeLog:
    return ChangeLog(output, [T.StructField("timing", T.StringType())], ["net_orders", "cents"])


def start_net_sales_by_period(
    orders: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    output: str,
    checkpoint: str,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Net orders and sales per period; ``products`` is a fixed price lookup.

    Orders and returns are merged into one event stream and aggregated per
    order id, so the state sees both whatever order they arrive in.  Besides
    the order's period and price, the state keeps the time of the micro-batch
    that first brought the order, the one that first brought a return, and
    the latest one that touched the id (``current_timestamp()`` is the batch
    time, recorded in the offset log, so a re-run batch sees the same value).
    From these each batch tells whether the order counted before it and
    whether it counts now: it adds an order once it is seen, and takes it
    back once a return arrives; a return that came first keeps it out.
    """
    prices = products.select("product_id", (F.col("price") * 100).cast("bigint").alias("cents"))
    placed = orders.join(prices, "product_id", "left").select(
        "order_id",
        F.lit(_ORDER).alias("kind"),
        sale_period("order_timestamp", campaign).alias("timing"),
        F.coalesce(F.col("cents"), F.lit(0)).cast("bigint").alias("cents"),
    )
    taken_back = returns.select(
        "order_id",
        F.lit(_RETURN).alias("kind"),
        F.lit(None).cast("string").alias("timing"),
        F.lit(0).cast("bigint").alias("cents"),
    )
    is_order = F.col("kind") == _ORDER
    now = F.col("batch_at")
    events = placed.unionByName(taken_back).withColumn("batch_at", F.current_timestamp())
    per_order = events.groupBy("order_id").agg(
        F.max(F.when(is_order, F.col("timing"))).alias("timing"),
        F.max(F.when(is_order, F.col("cents"))).alias("cents"),
        F.min(F.when(is_order, now)).alias("ordered_at"),
        F.min(F.when(~is_order, now)).alias("returned_at"),
        F.max(now).alias("seen_at"),
    )

    def to_changes(batch: DataFrame) -> DataFrame:
        counts_now = F.col("ordered_at").isNotNull() & F.col("returned_at").isNull()
        counted_before = (F.col("ordered_at") < F.col("seen_at")) & ~F.coalesce(
            F.col("returned_at") < F.col("seen_at"), F.lit(False)
        )
        change = counts_now.cast("int") - counted_before.cast("int")
        return (
            batch.withColumn("change", change)
            .where(F.col("change") != 0)
            .select("timing", F.col("change").alias("net_orders"), (F.col("change") * F.col("cents")).alias("cents"))
        )

    return _start(per_order, net_sales_log(output), to_changes, checkpoint, trigger, "net_sales_by_period", "update")


def net_sales_by_period(spark: SparkSession, output: str) -> DataFrame:
    """timing, net_orders, total_sales (exact, decimal(22,2))."""
    totals = net_sales_log(output).current(spark).where(F.col("net_orders") > 0)
    return totals.select(
        "timing",
        "net_orders",
        (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(22,2)").alias("total_sales"),
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger={'availableNow': True}`` and raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def folders(root: str, name: str) -> tuple[str, str]:
    """The output and checkpoint folders of counter ``name`` below ``root``."""
    return os.path.join(root, name, "output"), os.path.join(root, name, "checkpoint")
