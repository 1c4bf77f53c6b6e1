"""Time between a key's consecutive distinct timestamps, skew-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_gaps(df: DataFrame, key: str, ts: str, bucket: str = "hour") -> DataFrame:
    """Pair each distinct ``(key, ts)`` after the key's first with the previous distinct ``ts``.

    A single window partitioned by ``key`` would put a bulk buyer's whole
    history into one task.  Instead timestamps are ordered inside
    ``(key, time bucket)`` slices, and a slice's first timestamp is linked to
    the last timestamp of the key's previous non-empty slice, found in a
    window over one summary row per slice.
    Output: ``key, ts, previous``.
    """
    distinct = df.where(F.col(ts).isNotNull()).select(key, ts).distinct()
    sliced = distinct.withColumn("__slice", F.date_trunc(bucket, F.col(ts)))
    within = Window.partitionBy(key, "__slice").orderBy(ts)
    sliced = sliced.withColumn("__prev", F.lag(ts).over(within))
    summary = sliced.groupBy(key, "__slice").agg(F.max(ts).alias("__last"))
    across = Window.partitionBy(key).orderBy("__slice")
    summary = summary.withColumn("__prev_last", F.lag("__last").over(across)).drop("__last")
    linked = sliced.join(summary, [key, "__slice"])
    previous = F.coalesce(F.col("__prev"), F.col("__prev_last"))
    return linked.select(key, ts, previous.alias("previous")).where(F.col("previous").isNotNull())
