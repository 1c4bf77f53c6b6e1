"""Compute every campaign report for one sale window and write each to its own output.

Each sale window has a folder, and each run of it a numbered folder in there.  A run
that was stopped is taken up again: reports with Spark's ``_SUCCESS`` file are done.
A finished run is never touched; the next one computes all reports anew.  So a
failed run leaves the reports of the last finished one in place.
"""

from __future__ import annotations

import inspect
import os
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salewatch.campaign import DEFAULT_CAMPAIGN, Campaign
from salewatch.jobs._paths import job_folder, path_exists
from salewatch.plans.catalog import CAMPAIGN_REPORTS
from salewatch.sources.tables import SharedTables, ShopTables

_PROGRESS = T.StructType(
    [
        T.StructField("report_name", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def _run_folder(window: str, number: int) -> str:
    return os.path.join(window, f"run-{number:05d}")


def _first_unfinished(spark: SparkSession, window: str) -> int:
    number = 0
    while path_exists(spark, os.path.join(_run_folder(window, number), "_finished", "_SUCCESS")):
        number += 1
    return number


def finished_reports(spark: SparkSession, out: str, campaign: Campaign = DEFAULT_CAMPAIGN) -> str | None:
    """The folder with the reports of this window's last finished run, if there is one."""
    window = os.path.join(out, campaign.tag())
    number = _first_unfinished(spark, window)
    return _run_folder(window, number - 1) if number else None


@contextmanager
def bucketed_by_order(spark: SparkSession, t: ShopTables) -> Iterator[ShopTables]:
    """The tables with orders and returns stored in buckets of order ids, for as long as the block runs.

    Most reports relate orders to their returns.  Without buckets each of them shuffles all orders anew.
    """
    buckets, run = int(spark.conf.get("spark.sql.shuffle.partitions")), uuid.uuid4().hex
    names = {name: f"{name}_{run}" for name in ("shop_orders", "order_returns")}
    try:
        for name, stored in names.items():
            # no campaign report asks when a row reached the feed
            dealt = t.table(name).drop("loaded_at").repartition(buckets, "order_id")
            dealt.write.format("parquet").option("compression", "zstd").bucketBy(buckets, "order_id").saveAsTable(stored)
        yield t.replaced({name: spark.table(stored) for name, stored in names.items()})
    finally:
        for stored in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {stored}")


def _takes_campaign(report) -> bool:
    return "campaign" in inspect.signature(report).parameters


def _write_report(spark: SparkSession, t: ShopTables, folder: str, name: str, campaign: Campaign) -> int:
    target = os.path.join(folder, name)
    if not path_exists(spark, os.path.join(target, "_SUCCESS")):
        report = CAMPAIGN_REPORTS[name]
        df = report(spark, t, campaign) if _takes_campaign(report) else report(spark, t)
        df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def campaign_report_run(
    spark: SparkSession,
    tables: ShopTables | str,
    out: str | None = None,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    parallel: int = 4,
) -> DataFrame:
    """Write the campaign reports under ``out``; one result row per report with its row count.

    Sale dates and period labels come from ``campaign``.  Up to ``parallel`` reports are
    submitted at once from driver threads, so the small final stages of one report overlap
    with the scans of others.  :func:`finished_reports` tells where the outputs are.
    """
    t = ShopTables.resolve(spark, tables)
    window = os.path.join(out or job_folder(spark, "campaign_reports", t.root), campaign.tag())
    folder = _run_folder(window, _first_unfinished(spark, window))
    names = list(CAMPAIGN_REPORTS)
    with bucketed_by_order(spark, t) as stored, ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        shared = SharedTables(stored)
        counts = list(pool.map(lambda n: _write_report(spark, shared, folder, n, campaign), names))
    result = spark.createDataFrame(list(zip(names, counts)), _PROGRESS)
    result.coalesce(1).write.mode("overwrite").json(os.path.join(folder, "_finished"))
    return result
