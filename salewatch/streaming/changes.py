"""A stream sink that stores, per micro-batch, how a small result table changed.

Each micro-batch hands its rows to ``foreachBatch``; the sink turns them into
signed changes per result key (``+1`` order, ``-1`` retracted order, ...),
sums them within the batch and writes them to ``<root>/batch_id=<n>``.  The
current result is the sum of all changes per key.

Why this survives lost executors and restarts: the source offsets and the
operator state are checkpointed, so a batch that is re-run after a failure
sees the same rows and the same state, and it overwrites the folder of its
own batch id instead of adding to it.  Every change therefore lands exactly
once.  The changes of one batch are grouped by the result key, so what a
batch writes is bounded by the number of keys (periods, partners, days,
hours), not by the rows it read.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


class ChangeLog:
    """Summed per-key changes of a streamed result, one folder per micro-batch."""

    def __init__(self, root: str, keys: list[T.StructField], measures: list[str]) -> None:
        self.root = root
        self.keys = keys
        self.measures = measures

    @property
    def key_names(self) -> list[str]:
        return [f.name for f in self.keys]

    @property
    def schema(self) -> T.StructType:
        fields = list(self.keys) + [T.StructField(m, T.LongType(), True) for m in self.measures]
        return T.StructType(fields + [T.StructField(BATCH, T.LongType(), True)])

    def writer(self, to_changes: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing the summed changes of each batch.

        ``to_changes`` maps the batch rows to the key columns and one signed
        whole-number column per measure.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            changes = (
                to_changes(batch)
                .groupBy(*self.key_names)
                .agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])
            )
            # Bounded by the number of result keys, so one file per batch.  The sums end before their rows are
            # put together: with coalesce, one task would hold the hash tables of all partitions.
            changes.repartition(1).write.mode("overwrite").parquet(os.path.join(self.root, f"{BATCH}={batch_id}"))

        return write

    def current(self, spark: SparkSession) -> DataFrame:
        """The result as of the last committed batch: all changes summed per key."""
        if not _exists(spark, self.root):
            return spark.createDataFrame([], self.schema).drop(BATCH)
        changes = spark.read.schema(self.schema).parquet(self.root)
        return changes.groupBy(*self.key_names).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
