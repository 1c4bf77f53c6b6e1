"""Jobs that write: clean-table load, incremental merges and the full report run.

Final results are compared with the jobs' reference SQL in DuckDB; restart,
replay and batching behaviour is checked by running the jobs in pieces.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.jobs import reference_sql
from salewatch.jobs.ingest import (
    _batches,
    incremental_order_ingest,
    merge_order_feed,
    merge_return_feed,
    return_feed_merge,
)
from salewatch.jobs.outputs import write_order_facts, write_order_split
from salewatch.jobs.report_run import bucketed_by_order, campaign_report_run, finished_reports
from salewatch.jobs.tables import load_campaign_tables
from salewatch.plans.catalog import CAMPAIGN_REPORTS
from salewatch.plans.customers import order_facts
from salewatch.sources.tables import SCHEMAS, SchemaMismatch, SharedTables, ShopTables, read_table

from .compare import assert_same, duck_connection, duck_rows, spark_rows


@pytest.fixture(scope="module")
def odd(tables_root):
    return os.path.join(tables_root, "odd")


@pytest.fixture(scope="module")
def duck(odd):
    return duck_connection(odd)


def _fresh():
    return tempfile.mkdtemp(prefix="salewatch-job-")


def test_load_matches_sql_and_rerun_replaces(spark, odd, duck):
    out = _fresh()
    first = spark_rows(load_campaign_tables(spark, odd, out))
    assert_same(first, duck_rows(duck, reference_sql("load_campaign_tables")), None)
    again = spark_rows(load_campaign_tables(spark, odd, out))
    assert_same(again, first, None)
    clean = spark.read.parquet(os.path.join(out, "shop_orders.parquet"))
    assert clean.count() == clean.distinct().count()


def test_load_fails_on_wrong_type(spark):
    folder = _fresh()
    schema = T.StructType([T.StructField("full_date", T.IntegerType())])
    spark.createDataFrame([(1,)], schema).write.parquet(os.path.join(folder, "calendar_days.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "calendar_days")


def test_order_ingest_matches_sql(spark, odd, duck):
    result = incremental_order_ingest(spark, odd, os.path.join(_fresh(), "orders"))
    assert_same(spark_rows(result), duck_rows(duck, reference_sql("incremental_order_ingest")), None)


def test_order_ingest_restart_replay_and_batching(spark, odd, duck):
    feed = ShopTables.resolve(spark, odd).shop_orders
    expected = duck_rows(duck, reference_sql("incremental_order_ingest"))
    root = os.path.join(_fresh(), "orders")
    # Stop after the first part of the feed, then restart on the whole feed.
    seconds = F.unix_seconds(F.col("loaded_at").cast("timestamp"))
    cut = feed.select(F.percentile_approx(seconds, 0.5)).first()[0]
    early = feed.where(seconds <= cut)
    merge_order_feed(spark, early, root, batch_days=3)
    table = merge_order_feed(spark, feed, root, batch_days=3)
    assert_same(spark_rows(table.read()), expected, None)
    newest = feed.select(F.max("loaded_at").cast("string")).first()[0]
    assert table.last_commit()["watermark"] == newest
    # Applying an early batch a second time changes nothing.
    batch = table.last_commit()["batch"] + 1
    table.merge(batch, early, "loaded_at")
    assert_same(spark_rows(table.read()), expected, None)
    # One big batch gives the same table as many small ones.
    single = merge_order_feed(spark, feed, os.path.join(_fresh(), "orders"), batch_days=10_000)
    assert_same(spark_rows(single.read()), expected, None)


def test_return_merge_matches_sql_and_replays(spark, odd, duck):
    root = os.path.join(_fresh(), "returns")
    expected = duck_rows(duck, reference_sql("return_feed_merge"))
    assert_same(spark_rows(return_feed_merge(spark, odd, root, batch_days=5)), expected, None)
    assert_same(spark_rows(return_feed_merge(spark, odd, root, batch_days=5)), expected, None)


def _at(day: int) -> datetime:
    return datetime(2024, 9, day, 12)


def test_returns_exported_late_and_corrected_returns_arrive(spark):
    schema = SCHEMAS["order_returns"]
    root = os.path.join(_fresh(), "returns")
    first = [(1, 10, "Defective", _at(5)), (2, 11, "Size Issue", _at(9))]
    merge_return_feed(spark, spark.createDataFrame(first, schema), root)
    later = [(1, 10, "Wrong Item", _at(5)), first[1], (3, 12, "Defective", _at(2)), (4, 13, None, None)]
    stored = merge_return_feed(spark, spark.createDataFrame(later, schema), root).read()
    assert sorted(map(tuple, stored.collect())) == sorted(later)


def test_orders_that_arrive_at_the_last_merged_time_are_kept(spark, odd):
    feed = ShopTables.resolve(spark, odd).shop_orders.dropDuplicates(["order_id"]).orderBy("order_id").limit(2)
    feed = spark.createDataFrame([r | {"loaded_at": _at(5)} for r in map(lambda r: r.asDict(), feed.collect())], feed.schema)
    root = os.path.join(_fresh(), "orders")
    merge_order_feed(spark, feed.limit(1), root)
    assert merge_order_feed(spark, feed, root).read().count() == 2


def _order(order_id, customer, arrived):
    return (order_id, customer, 1, _at(1), _at(4), None, "Card", None, None, arrived)


def test_each_batch_reads_only_its_own_days(spark):
    days = [5, 6, 14, 5, 25, None]
    feed = spark.createDataFrame([_order(i, i, day and _at(day)) for i, day in enumerate(days)], SCHEMAS["shop_orders"])
    root = os.path.join(_fresh(), "feed")
    feed.coalesce(1).write.parquet(root)
    batches = _batches(spark.read.parquet(root), "loaded_at", None, 7)
    assert [sorted(r.order_id for r in batch.collect()) for batch in batches] == [[0, 1, 3], [2], [4]]
    files = [file for batch in batches for file in batch.inputFiles()]
    assert len(files) == len(set(files))  # no file is read for two batches
    later = _batches(spark.read.parquet(root), "loaded_at", "2024-09-14 12:00:00", 7)
    assert [[r.order_id for r in batch.collect()] for batch in later] == [[2], [4]]


def test_order_feed_with_gaps_and_repeats(spark):
    rows = [_order(1, 7, _at(2)), _order(1, 8, _at(20)), _order(None, 9, _at(3)), _order(2, None, _at(3)), _order(2, None, _at(3))]
    unloaded = _order(3, 7, None)  # it hasn't reached the feed
    root = os.path.join(_fresh(), "orders")
    assert merge_order_feed(spark, spark.createDataFrame([unloaded], SCHEMAS["shop_orders"]), root).read().isEmpty()
    merged = merge_order_feed(spark, spark.createDataFrame([*rows, unloaded], SCHEMAS["shop_orders"]), root).read()
    assert {tuple(r) for r in merged.collect()} == {*rows[1:4]} and merged.count() == 3


def test_tables_in_memory_need_a_folder(spark, odd):
    t = ShopTables.resolve(spark, odd)
    frames = ShopTables(spark, frames={"order_returns": t.order_returns, "shop_orders": t.shop_orders})
    with pytest.raises(ValueError, match="output folder"):
        return_feed_merge(spark, frames)


def test_written_order_facts_and_split_hold_every_row(spark, odd):
    facts = order_facts(spark, odd)
    out = os.path.join(_fresh(), "facts")
    for _ in range(2):
        written = write_order_facts(spark, odd, out)
    assert_same(spark_rows(written), spark_rows(facts), None)
    clean, quarantined = write_order_split(spark, odd, _fresh())
    feed = ShopTables.resolve(spark, odd).shop_orders
    both = clean.unionByName(quarantined.select(*clean.columns))
    assert both.exceptAll(feed).isEmpty() and feed.exceptAll(both).isEmpty()


def test_report_run_resumes_and_reruns(spark, tables_root, monkeypatch):
    tables, out = os.path.join(tables_root, "sf0.001"), _fresh()
    names = ["orders_by_period", "customer_gender_share"]
    reports = {name: CAMPAIGN_REPORTS[name] for name in names}
    calls = []

    def failing(spark, tables):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return reports["customer_gender_share"](spark, tables)

    monkeypatch.setattr("salewatch.jobs.report_run.CAMPAIGN_REPORTS", reports | {"customer_gender_share": failing})
    with pytest.raises(RuntimeError):
        campaign_report_run(spark, tables, out, parallel=1)
    assert finished_reports(spark, out) is None
    rows = {r.report_name: r.rows_written for r in campaign_report_run(spark, tables, out).collect()}
    assert rows == {name: reports[name](spark, tables).count() for name in names}
    folder = finished_reports(spark, out)
    assert spark.read.parquet(os.path.join(folder, names[0])).count() == rows[names[0]]
    campaign_report_run(spark, tables, out)
    assert len(calls) == 3 and finished_reports(spark, out) != folder  # a finished run is computed anew


def test_reports_relate_orders_to_returns_without_a_shuffle(spark, odd):
    tables = ShopTables(spark, odd)
    before = {r.name for r in spark.catalog.listTables()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with bucketed_by_order(spark, tables) as stored:
            kept = stored.shop_orders.join(stored.order_returns, "order_id", "left_anti")
            assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
            assert kept.count() == tables.shop_orders.join(tables.order_returns, "order_id", "left_anti").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {r.name for r in spark.catalog.listTables()} == before


def test_reports_of_one_run_share_what_they_start_from(spark):
    products = [(1, "Shirt", "A", Decimal("10.00")), (2, "Shoe", "B", Decimal("20.50")), (3, None, None, None)]
    placed = [_at(2), _at(10), datetime(2024, 9, 10, 12, 30), datetime(2024, 9, 10, 13), None, _at(25), _at(25)]
    orders = [
        (i, i % 3, [1, 2, 3, None, 9][i % 5], at, _at(11), at and _at(12), [None, "Card"][i % 2], "P", "1000", _at(26))
        for i, at in enumerate(placed)
    ]
    rows = {
        "products": products,
        "shop_orders": [*orders, orders[1], (None, None, 1, _at(3), _at(4), None, "Card", None, None, _at(4))],
        "order_returns": [(1, 1, "Defective", _at(14)), (2, 1, "Defective", _at(15)), (3, 4, None, None), (4, 99, "Size", None)],
        "shoppers": [(0, "F", 30, "1000"), (1, None, None, None)],
        "calendar_days": [("09/10/2024",), ("no day",)],
    }
    folder = _fresh()
    for name, found in rows.items():
        spark.createDataFrame(found, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    tables = ShopTables(spark, folder)
    shared = SharedTables(tables)
    groups = [
        ["orders_by_period", "peak_hours_by_period", "payment_daily_orders_pivot", "weekly_orders"],
        ["net_sales_by_period", "net_sales_per_day_by_period", "top_products_by_period", "top_brands_by_type"],
        ["product_extremes_by_age", "product_rank_by_gender"],
        ["return_reason_share", "top_products_by_return_reason", "top_return_reasons_by_period"],
        ["top_return_pincodes_by_period", "return_hotspot_delivery_times"],
    ]
    for name in sum(groups, []):
        report = CAMPAIGN_REPORTS[name](spark, shared)
        assert_same(spark_rows(report), spark_rows(CAMPAIGN_REPORTS[name](spark, tables)), None)
        assert not [file for file in report.inputFiles() if "shop_orders" in file], name
