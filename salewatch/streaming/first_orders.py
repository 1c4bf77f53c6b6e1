"""Customers by the day of their first order, kept up to date as the order feed moves on.

A late row can move a customer's first order to an earlier day, which then
gains a customer that another day loses.  So every customer's earliest order
time is kept in a table.  Each micro-batch writes only the customers whose
first order it moves, under its own ``batch_id``, and looks at what earlier
batches wrote; a batch that runs again after a failure replaces its own rows.
Every ``WHOLE_EVERY`` batches the table is written as a whole, so that a batch
never has to read more than that many folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salewatch.sources.tables import SCHEMAS
from salewatch.streaming.changes import ChangeLog

#: Micro-batches from one copy of the whole table to the next.
WHOLE_EVERY = 16

_FIRSTS = T.StructType(
    [
        SCHEMAS["shop_orders"]["customer_id"],
        T.StructField("first_order", T.TimestampNTZType()),
        T.StructField("first_before", T.TimestampNTZType()),
    ]
)


class FirstOrders:
    """The stored first orders and the result below one folder."""

    def __init__(self, output: str) -> None:
        self.moved = os.path.join(output, "moved")
        self.whole = os.path.join(output, "whole")
        self.log = ChangeLog(
            os.path.join(output, "days"), [T.StructField("first_order_date", T.DateType())], ["new_customers"]
        )

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Each customer's first order as the batches before this one left it."""
        start = batch_id - batch_id % WHOLE_EVERY
        folders = [os.path.join(self.moved, f"batch_id={i}") for i in range(start, batch_id)]
        if start:
            folders.append(os.path.join(self.whole, f"batch_id={start}"))
        if not folders:
            return spark.createDataFrame([], _FIRSTS).select("customer_id", "first_order")
        stored = spark.read.schema(_FIRSTS).parquet(*folders)
        return stored.groupBy("customer_id").agg(F.min("first_order").alias("first_order"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the first orders that this batch moves, and count their customers by day."""
        spark = batch.sparkSession
        timed = batch.where("order_timestamp IS NOT NULL")
        firsts = timed.groupBy("customer_id").agg(F.min("order_timestamp").alias("first_order"))
        known = self._before(spark, batch_id).select(
            F.col("customer_id").alias("known_id"), F.col("first_order").alias("first_before")
        )
        both = firsts.join(known, F.col("customer_id").eqNullSafe(F.col("known_id")), "left")
        earlier = both.where("first_before IS NULL OR first_order < first_before")
        moved = os.path.join(self.moved, f"batch_id={batch_id}")
        earlier.select(*_FIRSTS.names).write.mode("overwrite").parquet(moved)
        self.log.writer(_per_day)(spark.read.schema(_FIRSTS).parquet(moved), batch_id)

        following = batch_id + 1
        if following % WHOLE_EVERY == 0:
            stored = self._before(spark, batch_id).unionByName(
                spark.read.schema(_FIRSTS).parquet(moved).select("customer_id", "first_order")
            )
            whole = stored.groupBy("customer_id").agg(F.min("first_order").alias("first_order"))
            whole.write.mode("overwrite").parquet(os.path.join(self.whole, f"batch_id={following}"))


def _per_day(moved: DataFrame) -> DataFrame:
    """One customer more on the day of the first order, and one less on the day where it was before."""
    gained = moved.select(F.col("first_order").cast("date").alias("first_order_date"), F.lit(1).alias("new_customers"))
    counted = moved.where("first_before IS NOT NULL")
    lost = counted.select(F.col("first_before").cast("date").alias("first_order_date"), F.lit(-1).alias("new_customers"))
    return gained.unionByName(lost)


def start_new_customers_by_day(
    orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep each customer's earliest order time and count customers by its day."""
    rows = orders.select("customer_id", "order_timestamp")
    writer = rows.writeStream.queryName("new_customers_by_day").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(FirstOrders(output).write).start()


def new_customers_by_day(spark: SparkSession, output: str) -> DataFrame:
    """first_order_date, new_customers for each day someone first ordered on."""
    return FirstOrders(output).log.current(spark).where(F.col("new_customers") > 0)
