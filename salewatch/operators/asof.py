"""The next event after a point in time, without gathering a key's history in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_event(
    points: DataFrame, events: DataFrame, key: str, at: str, ts: str, name: str, slice_by: str = "day"
) -> DataFrame:
    """Add to each point the key's earliest event strictly after it, or null.

    ``points`` has ``key`` and a time ``at`` (rows where either is null get a
    null), ``events`` has ``key`` and a time ``ts`` (null times are no events).  Both are cut into time
    slices.  A window finds the next event within each slice; failing that, it
    is the first event of the key's next slice that has any, found among one
    row per slice.  So a key with very many events is spread over its slices.
    """
    moment = F.col("__moment")
    asked = points.withColumns({"__moment": F.col(at), "__event": F.lit(None).cast(events.schema[ts].dataType)})
    known = events.where(F.col(ts).isNotNull()).select(key, F.col(ts).alias("__moment"), F.col(ts).alias("__event"))
    both = asked.withColumn("__point", F.lit(True)).unionByName(
        known.withColumn("__point", F.lit(False)), allowMissingColumns=True
    )
    # dealt out before anything is summed up: a task that reads a large file would else hold most of its rows in a hash table
    sliced = both.withColumn("__slice", F.date_trunc(slice_by, moment)).repartition(key, "__slice")
    # latest first, and points ahead of events at the same moment, so that only later events come before a point
    later = Window.partitionBy(key, "__slice").orderBy(moment.desc(), F.col("__point").desc())
    within = sliced.withColumn("__next", F.min("__event").over(later.rowsBetween(Window.unboundedPreceding, -1)))
    following = Window.partitionBy(key).orderBy(F.col("__slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(key, "__slice").agg(F.min("__event").alias("__first"))
    slices = slices.select(key, "__slice", F.min("__first").over(following).alias("__after"))
    found = within.where("__point").join(slices, [key, "__slice"], "left")
    return found.select(*points.columns, F.coalesce("__next", "__after").alias(name))
