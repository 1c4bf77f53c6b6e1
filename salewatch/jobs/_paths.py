"""Where jobs keep their outputs when the caller does not say, and path checks."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from salewatch.session import checkpoint_root


def job_folder(spark: SparkSession, job: str, source: str | None) -> str:
    """A folder for ``job`` run on the tables in ``source``, below the shared checkpoint folder.

    Tables held in memory have no ``source`` to tell them apart, so their jobs need a folder of their own.
    """
    if source is None:
        raise ValueError(f"name an output folder: {job} reads tables that come from no folder")
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark).removeprefix("file:"), "salewatch", job, tag)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
