"""Alerts for parcels that haven't arrived by their promised time.

The clock is the feed's own: the latest ``loaded_at`` seen so far.  An order
that arrives before its promise runs out has to wait, possibly for weeks, and
its alert is due when the clock passes the promise.  Waiting orders lie in a
table partitioned by promised day, so a micro-batch reads only the days that
the clock has just passed, however many orders are waiting.

Each micro-batch writes its waiting orders, alerts and clock under its own
``batch_id`` and looks only at what earlier batches wrote.  A batch that runs
again after a failure replaces its own rows, so no alert is lost or repeated.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salewatch.jobs._paths import path_exists
from salewatch.sources.tables import SCHEMAS

ALERT_COLUMNS = ["order_id", "customer_id", "delivery_partner", "pincode", "expected_delivery_timestamp"]


def _promise() -> Column:
    return F.col("expected_delivery_timestamp")


def _moment(clock: datetime | None) -> Column:
    """A clock reading as a timestamp without time zone; before the first reading, null."""
    return F.lit(clock.isoformat(sep=" ") if clock else None).cast("timestamp_ntz")


class _DayTable:
    """Orders kept by promised day and by the micro-batch that wrote them."""

    def __init__(self, root: str) -> None:
        self.root = root
        stored = [SCHEMAS["shop_orders"][c] for c in ALERT_COLUMNS]
        self.schema = T.StructType([*stored, T.StructField("due", T.DateType()), T.StructField("batch_id", T.LongType())])

    def write(self, orders: DataFrame, batch_id: int) -> None:
        keyed = orders.select(*ALERT_COLUMNS).withColumns({"due": _promise().cast("date"), "batch_id": F.lit(batch_id)})
        # rows of one day share a few files, and an earlier attempt's files of this batch are replaced
        written = keyed.repartition("due", F.pmod(F.xxhash64("order_id"), F.lit(16))).write.partitionBy("due", "batch_id")
        written.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.root)

    def before(self, spark: SparkSession, batch_id: int, days: list[date]) -> DataFrame:
        """What earlier batches wrote for these days.  Only the days' folders are listed."""
        folders = [os.path.join(self.root, f"due={day}") for day in days]
        folders = [f for f in folders if path_exists(spark, f)]
        if not folders:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).option("basePath", self.root).parquet(*folders)
        return rows.where(F.col("batch_id") < batch_id)


class OverdueAlerts:
    """The stored state and result below one folder."""

    def __init__(self, output: str) -> None:
        self.waiting = _DayTable(os.path.join(output, "waiting"))
        self.alerts = _DayTable(os.path.join(output, "alerts"))
        self.clocks = os.path.join(output, "clock")

    def _clock(self, spark: SparkSession, batch_id: int) -> datetime | None:
        """The clock as the batch before this one left it."""
        path = os.path.join(self.clocks, f"batch_id={batch_id - 1}")
        return spark.read.parquet(path).first()["clock"] if batch_id and path_exists(spark, path) else None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Move the clock on and alert for every order whose promise it passes."""
        spark = batch.sparkSession
        before = self._clock(spark, batch_id)
        latest = batch.agg(F.max("loaded_at")).first()[0]
        clock = max(filter(None, (before, latest)), default=None)

        undelivered = batch.where("actual_delivery_timestamp IS NULL").select(*ALERT_COLUMNS)
        self.waiting.write(undelivered.where(_promise() >= _moment(clock)), batch_id)

        passed = [before.date() + timedelta(days=i) for i in range((clock.date() - before.date()).days + 1)] if before else []
        waited = self.waiting.before(spark, batch_id, passed).where((_promise() >= _moment(before)) & (_promise() < _moment(clock)))
        arrived = undelivered.where(_promise() < _moment(clock))
        # an order that was overdue before this batch can be a copy of one that has had its alert
        late = arrived.where(_promise() < _moment(before)) if before else arrived.where("false")
        late_days = [row[0] for row in late.select(_promise().cast("date")).distinct().collect()]
        alerted = self.alerts.before(spark, batch_id, late_days).select("order_id")
        due = waited.select(*ALERT_COLUMNS).unionByName(arrived).join(alerted, "order_id", "left_anti")
        self.alerts.write(due.dropDuplicates(["order_id"]), batch_id)
        spark.range(1).select(_moment(clock).alias("clock")).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.clocks, f"batch_id={batch_id}")
        )


def start_overdue_alerts(
    orders: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Follow the order feed and keep the alerts below ``output`` up to date."""
    writer = orders.writeStream.queryName("overdue_alerts").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(OverdueAlerts(output).write).start()


def overdue_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Every order that has been overdue at the feed's clock so far, once each."""
    alerts = OverdueAlerts(output).alerts
    if not path_exists(spark, alerts.root):
        return spark.createDataFrame([], alerts.schema).select(*ALERT_COLUMNS)
    return spark.read.schema(alerts.schema).parquet(alerts.root).select(*ALERT_COLUMNS)
