"""Load the raw tables with declared schemas and write clean copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.jobs._paths import job_folder
from salewatch.sources.tables import TABLE_NAMES, read_table

_RESULT = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def load_campaign_tables(spark: SparkSession, raw_root: str, clean_root: str | None = None) -> DataFrame:
    """Read each raw table with its declared schema, drop exact repeated rows, write a clean copy.

    Reading fails on a missing column or a mismatched type.  Rows equal in
    every column (nulls equal) collapse to one; values are not trimmed or
    recased.  Each clean table is written with overwrite, so a rerun replaces
    it.  Returns one row per table with rows read and rows written, counted
    from the raw and the written files.
    """
    out = clean_root or job_folder(spark, "clean_tables", raw_root)
    parts = []
    for name in TABLE_NAMES:
        raw = read_table(spark, raw_root, name)
        target = os.path.join(out, f"{name}.parquet")
        raw.dropDuplicates().write.mode("overwrite").parquet(target)
        written = spark.read.schema(raw.schema).parquet(target)
        read_n = raw.select(F.count(F.lit(1))).scalar()
        written_n = written.select(F.count(F.lit(1))).scalar()
        parts.append(
            spark.range(1).select(
                F.lit(name).alias("table_name"),
                read_n.cast("bigint").alias("rows_read"),
                written_n.cast("bigint").alias("rows_written"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
