"""Intermediate tables kept as Parquet in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salewatch.session import checkpoint_root


#: Rows go to Python in batches of a few megabytes; whole texts would fill an executor's memory otherwise.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
#: While a step is written, Spark also deletes its shuffle files when it ends, rather than when the driver's JVM collects its plan.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", **_SMALL_BATCHES}


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the shared checkpoint folder, which every executor can reach."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def use_small_batches(spark: SparkSession) -> None:
    """Let this session hand rows to Python in small batches from now on, unless it has a limit of its own.

    For steps that return texts from Python and leave it to the caller to write them.
    """
    for name, value in _SMALL_BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The result has no lineage, so a lost executor costs no recomputation of
    earlier steps, and Spark knows its real size when it plans joins.  The
    shuffle files of the steps before it are deleted right after the write, which
    keeps a job of many steps from filling the executors' disks.
    """
    path, conf = shared_folder(df.sparkSession, purpose), df.sparkSession.conf
    before = {name: conf.get(name, None) for name in _WHILE_WRITING}
    try:
        for name, value in _WHILE_WRITING.items():
            conf.set(name, value)
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, on whatever file system holds it; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]
