"""A Parquet table holding one row per key, upserted batch by batch.

The runtime has no table format with ``MERGE``, so each batch writes a new,
immutable folder, and a commit record (a one-row JSON file written through
Spark) lists for every partition the folders that hold its current rows.  Rows
with new keys are only added.  A partition is written anew when a stored row
changes, or when its rows are spread over ``MOST_FOLDERS`` folders.

Layout under ``root``::

    b<batch>/__kind=new/__part=<n>/      rows with new keys
    b<batch>/__kind=known/__part=<n>/    rows with stored keys; those that differ tell the partitions to write anew
    b<batch>/__kind=whole/__part=<n>/    all rows of a partition written anew
    _commits/                            one JSON row per committed batch

Readers only follow committed records, so a batch that stops half way is
invisible; rerunning it overwrites its own folders before committing.
Merging is idempotent: feeding the same rows again leaves the same rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.staging import subfolders

#: Folders that a partition's rows may be spread over before they are put together.
MOST_FOLDERS = 16

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType(), False),
        T.StructField("watermark", T.StringType(), True),
        T.StructField("rows_merged", T.LongType(), False),
        T.StructField("partitions", T.StringType(), False),
    ]
)


class KeyedTable:
    """One row per ``key``; rows are placed in integer partitions by ``partition``.

    ``partition`` maps a row to an integer that never changes for a key (for
    example the day of an immutable timestamp, or a hash bucket of the key).
    ``order`` decides which version of a key wins: the row with the greater
    value, the incoming row on ties.  With ``order=None`` incoming rows always
    replace stored ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: str,
        partition: Callable[[], Column],
        order: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self.partition = partition
        self.order = order
        self._last: dict | None = None

    # -- commit log -------------------------------------------------------
    def _commits_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def last_commit(self) -> dict | None:
        """The newest committed record, or None for an empty table."""
        if self._last is not None:
            return self._last
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = commits.orderBy(F.col("batch").desc()).limit(1).collect()
        if not newest:
            return None
        row = newest[0].asDict()
        row["partitions"] = {int(k): v for k, v in json.loads(row["partitions"]).items()}
        self._last = row
        return row

    def _commit(self, batch: int, watermark: str | None, rows: int, partitions: dict[int, list[str]]) -> None:
        values = [batch, watermark, rows, json.dumps({str(k): v for k, v in sorted(partitions.items())})]
        fields = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, _COMMIT_SCHEMA)]
        path = os.path.join(self._commits_path(), f"batch={batch:012d}")
        self.spark.range(1).coalesce(1).select(*fields).write.mode("overwrite").json(path)
        self._last = {"batch": batch, "watermark": watermark, "rows_merged": rows, "partitions": dict(partitions)}

    # -- reading ----------------------------------------------------------
    def _paths(self, partitions: dict[int, list[str]], wanted: list[int] | None = None) -> list[str]:
        keys = partitions if wanted is None else [p for p in wanted if p in partitions]
        return [os.path.join(self.root, folder, f"__part={p}") for p in keys for folder in partitions[p]]

    def read(self) -> DataFrame:
        """The table as of the last committed batch."""
        commit = self.last_commit()
        paths = self._paths(commit["partitions"]) if commit else []
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -- writing ----------------------------------------------------------
    def _latest_per_key(self, rows: DataFrame) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        rank = F.struct(F.col(self.order), F.col("__src")) if self.order else F.col("__src")
        best = rows.groupBy(self.key).agg(F.max_by(F.struct(*cols), rank).alias("__row"))
        return best.select("__row.*")

    def _told_apart(self, latest: DataFrame, old_paths: list[str]) -> DataFrame:
        """Incoming rows with ``__kind``: whether their key is ``new`` or ``known``.  Of stored rows only the keys are shuffled."""
        known = self.spark.read.schema(self.schema).parquet(*old_paths).select(F.col(self.key).alias("__key"))
        both = latest.join(known, F.col(self.key) == F.col("__key"), "left")
        return both.withColumn("__kind", F.when(F.col("__key").isNull(), "new").otherwise("known")).drop("__key")

    def _changed(self, folder: str, partitions: dict[int, list[str]]) -> set[int]:
        """The partitions in which a row of ``folder`` replaces a different one.

        Spark knows the folder's size.  It is small where a feed repeats few rows, and stored rows then stay in place.
        """
        parts = sorted(self._parts(folder))
        if not parts:
            return set()
        cols = [f.name for f in self.schema.fields]
        again = self.spark.read.schema(self.schema).parquet(os.path.join(self.root, folder))
        stored = self.spark.read.schema(self.schema).parquet(*self._paths(partitions, parts)).select(
            F.col(self.key).alias("__key"), F.struct(*cols).alias("__old")
        )
        replaces = F.col(self.order) >= F.col(f"__old.{self.order}") if self.order else F.lit(True)
        differs = replaces & ~F.struct(*cols).eqNullSafe(F.col("__old"))
        found = again.join(stored, F.col(self.key) == F.col("__key")).where(differs)
        return {row[0] for row in found.select(F.coalesce(self.partition(), F.lit(-1))).distinct().collect()}

    def _write(self, rows: DataFrame, folder: str) -> None:
        keyed = rows.withColumn("__part", F.coalesce(self.partition(), F.lit(-1)))
        by = [c for c in ("__kind", "__part") if c in keyed.columns]
        # one file or few for each partition, rather than one from every task
        keyed.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(
            os.path.join(self.root, folder)
        )

    def _parts(self, folder: str) -> set[int]:
        """The partitions that have rows in a folder."""
        return {int(name.partition("=")[2]) for name in subfolders(self.spark, os.path.join(self.root, folder))}

    def merge(self, batch: int, incoming: DataFrame, watermark_col: str | None = None) -> int:
        """Upsert ``incoming`` as batch number ``batch`` and commit; returns rows merged.

        Only partitions that ``incoming`` touches are read.  The commit records
        the greatest ``watermark_col`` merged so far.  One aggregation finds the
        touched partitions, the row count and the new watermark; only that
        per-partition summary reaches the driver.
        """
        commit = self.last_commit()
        partitions = dict(commit["partitions"]) if commit else {}
        cols = [f.name for f in self.schema.fields]
        new = incoming.select(*cols).withColumn("__src", F.lit(1))
        part = F.coalesce(self.partition(), F.lit(-1))
        mark = F.max(F.col(watermark_col)).cast("string") if watermark_col else F.lit(None).cast("string")
        stats = new.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"), mark.alias("w")).collect()
        if not stats:
            return 0
        touched = sorted(r["__part"] for r in stats)
        rows = sum(r["n"] for r in stats)
        marks = [r["w"] for r in stats if r["w"] is not None]
        watermark = max(marks) if marks else None

        latest, old_paths = self._latest_per_key(new), self._paths(partitions, touched)
        folder = f"b{batch:012d}"
        self._write(self._told_apart(latest, old_paths) if old_paths else latest.withColumn("__kind", F.lit("new")), folder)
        added, whole = self._parts(f"{folder}/__kind=new"), f"{folder}/__kind=whole"
        redone = self._changed(f"{folder}/__kind=known", partitions) | {p for p in touched if len(partitions.get(p, [])) >= MOST_FOLDERS}
        if redone:
            old = self.spark.read.schema(self.schema).parquet(*self._paths(partitions, sorted(redone)))
            both = old.withColumn("__src", F.lit(0)).unionByName(new.where(part.isin(sorted(redone))))
            self._write(self._latest_per_key(both), whole)
        for p in touched:
            if p in redone:
                partitions[p] = [whole]
            elif p in added:
                partitions[p] = [*partitions.get(p, []), f"{folder}/__kind=new"]
        previous = commit["watermark"] if commit else None
        if previous is not None and (watermark is None or previous > watermark):
            watermark = previous
        self._commit(batch, watermark, rows, partitions)
        return rows


def day_partition(ts: str) -> Callable[[], Column]:
    """Partition by the calendar day of an immutable timestamp (days since 1970-01-01)."""
    return lambda: F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date"))


def range_partition(key: str, width: int) -> Callable[[], Column]:
    """Partition by consecutive ranges of ``width`` key values.

    Keys handed out in rising order over time (return ids, order ids) make a
    batch touch only the newest ranges, so a merge rewrites a small, recent
    slice of the table instead of all of it.
    """
    return lambda: F.floor(F.col(key) / F.lit(width)).cast("int")
