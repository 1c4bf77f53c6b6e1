"""Stream readers for the order and return feeds.

A feed is a folder that the exporting system keeps adding Parquet files to,
in arrival order.  The stream reads new files as they appear, with the
declared table schema (a stream cannot infer one safely), and optionally at
most ``files_per_batch`` files per micro-batch to bound batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salewatch.sources.tables import SCHEMAS


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table``'s feed folder."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)
