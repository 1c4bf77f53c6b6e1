"""Streaming counters: replays, late rows, retractions and a restart from the checkpoint.

The feed here is made up for the test: two files of order rows and two of
return rows, written one after the other, with the counter stopped and
restarted from its checkpoint between them.  Each result is compared with a
brute-force count over all rows.
"""

from __future__ import annotations

import os
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from salewatch import streaming
from salewatch.sources.tables import SCHEMAS

T0 = datetime(2024, 9, 8, 23, 30)


def _order(oid, cust, prod, ts, late_by=None, partner="Quickcart", loaded=None):
    expected = (ts or T0) + timedelta(days=3)
    actual = None if late_by is None else expected + timedelta(hours=late_by)
    return (oid, cust, prod, ts, expected, actual, "UPI", partner, "560001", loaded or (ts or T0))


FIRST = [
    _order(1, 10, 100, datetime(2024, 9, 8, 23, 59, 59, 999999), late_by=5),
    _order(2, 10, 101, datetime(2024, 9, 9, 0, 0), late_by=-2),
    _order(3, 11, 100, datetime(2024, 9, 19, 23, 59), late_by=0, partner=None),
    _order(4, 12, 999, datetime(2024, 9, 20, 1, 0)),
    _order(5, 13, None, None, late_by=1),
    _order(2, 10, 101, datetime(2024, 9, 9, 0, 0), late_by=-2),
]
SECOND = [
    _order(1, 10, 100, datetime(2024, 9, 8, 23, 59, 59, 999999), late_by=5),
    _order(6, 11, 101, datetime(2024, 9, 1, 8, 15), late_by=30, loaded=datetime(2024, 9, 25)),
    _order(7, 12, 100, datetime(2024, 9, 20, 1, 45), late_by=None),
    _order(8, 14, 101, datetime(2024, 9, 10, 12, 0), late_by=2, partner=None),
]
RETURNS_FIRST = [(1, 8, "Defective", datetime(2024, 9, 11)), (2, 999, "Other: made up", None)]
RETURNS_SECOND = [(3, 2, "Packaging", datetime(2024, 9, 14)), (4, 2, "Packaging", datetime(2024, 9, 15))]
PRICES = {100: Decimal("10.50"), 101: Decimal("0.00"), 102: None}


def _distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    return list(seen.values())


def _period(ts):
    d = ts.date() if ts else None
    if d is not None and d < date(2024, 9, 9):
        return "pre"
    if d is not None and d <= date(2024, 9, 19):
        return "during"
    return "post"


class _Feeds:
    def __init__(self, spark, root):
        self.spark = spark
        self.orders = os.path.join(root, "orders")
        self.returns = os.path.join(root, "returns")
        self.work = root

    def write(self, step):
        rows = FIRST if step == 0 else SECOND
        rets = RETURNS_FIRST if step == 0 else RETURNS_SECOND
        self.spark.createDataFrame(rows, SCHEMAS["shop_orders"]).coalesce(1).write.parquet(
            os.path.join(self.orders, f"part={step}")
        )
        self.spark.createDataFrame(rets, SCHEMAS["order_returns"]).coalesce(1).write.parquet(
            os.path.join(self.returns, f"part={step}")
        )

    def stream(self, which, table):
        return streaming.read_feed(self.spark, os.path.join(which, "part=*"), table, files_per_batch=1)


def _run_twice(spark, scratch_dir, start):
    feeds = _Feeds(spark, scratch_dir)
    out, ckpt = streaming.folders(scratch_dir, "counter")
    for step in (0, 1):
        feeds.write(step)
        streaming.run_to_end(start(feeds, out, ckpt))
    return out


CATCH_UP = {"availableNow": True}


def test_orders_by_period(spark, scratch_dir):
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_orders_by_period(
            f.stream(f.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP
        ),
    )
    got = {tuple(r) for r in streaming.orders_by_period(spark, out).collect()}
    by = defaultdict(lambda: [set(), set()])
    for r in _distinct(FIRST + SECOND):
        by[_period(r[3])][0].add(r[0])
        if r[3] is not None:
            by[_period(r[3])][1].add(r[3].date())
    assert got == {(k, len(v[0]), len(v[1])) for k, v in by.items()}


def test_late_by_partner(spark, scratch_dir):
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_late_by_partner(
            f.stream(f.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP
        ),
    )
    got = {r[0]: (r[1], r[2], r[3]) for r in streaming.late_by_partner(spark, out).collect()}
    want = defaultdict(lambda: [0, 0])
    for r in _distinct(FIRST + SECOND):
        if r[5] is not None:
            want[r[7]][0] += 1
            want[r[7]][1] += int(r[5] > r[4])
    assert set(got) == set(want)
    for partner, (delivered, late) in want.items():
        rate = (Decimal(100 * late) / delivered).quantize(Decimal("0.01"))
        assert got[partner] == (delivered, late, rate)


def test_hourly_orders(spark, scratch_dir):
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_hourly_orders(
            f.stream(f.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP
        ),
    )
    got = {(r[0], r[1]): r[2] for r in streaming.hourly_orders(spark, out).collect()}
    want = defaultdict(int)
    for r in _distinct(FIRST + SECOND):
        if r[3] is not None:
            start = r[3].replace(minute=0, second=0, microsecond=0)
            want[(start, start + timedelta(hours=1))] += 1
    assert got == dict(want)


def test_new_customers_follow_late_earlier_orders(spark, scratch_dir):
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_new_customers_by_day(
            f.stream(f.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP
        ),
    )
    got = {r[0]: r[1] for r in streaming.new_customers_by_day(spark, out).collect()}
    first = {}
    for r in FIRST + SECOND:
        if r[3] is not None:
            first[r[1]] = min(first.get(r[1], r[3]), r[3])
    want = defaultdict(int)
    for ts in first.values():
        want[ts.date()] += 1
    # Customer 11 moved from 2024-09-19 to 2024-09-01 when the late row arrived.
    assert got == dict(want)
    assert date(2024, 9, 19) not in got


def test_net_sales_retracts_returned_orders(spark, scratch_dir):
    products = spark.createDataFrame(
        [(k, "TV", "Brand", v) for k, v in PRICES.items()], SCHEMAS["products"]
    )
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_net_sales_by_period(
            f.stream(f.orders, "shop_orders"),
            f.stream(f.returns, "order_returns"),
            products,
            out,
            ckpt,
            trigger=CATCH_UP,
        ),
    )
    got = {r[0]: (r[1], r[2]) for r in streaming.net_sales_by_period(spark, out).collect()}
    returned = {r[1] for r in RETURNS_FIRST + RETURNS_SECOND}
    want = defaultdict(lambda: [0, Decimal("0.00")])
    for r in _distinct(FIRST + SECOND):
        if r[0] in returned:
            continue
        want[_period(r[3])][0] += 1
        want[_period(r[3])][1] += PRICES.get(r[2]) or Decimal("0.00")
    assert got == {k: (n, s) for k, (n, s) in want.items()}
    # Order 2 was counted in the first run and taken back by a return in the
    # second; order 8's return arrived before the order itself.
    assert got["during"][0] == 1


@pytest.mark.parametrize("batches", [1, 3])
def test_change_log_rerun_of_a_batch_replaces_it(spark, scratch_dir, batches):
    log = streaming.ChangeLog(os.path.join(scratch_dir, "log"), [T.StructField("k", T.StringType())], ["n"])
    write = log.writer(lambda b: b)
    batch = spark.createDataFrame([("a", 1), ("a", 2), ("b", -1)], "k string, n long")
    for _ in range(batches):
        write(batch, 0)
    write(spark.createDataFrame([("b", 5)], "k string, n long"), 1)
    assert {tuple(r) for r in log.current(spark).collect()} == {("a", 3), ("b", 4)}


def test_change_log_sums_in_more_than_one_task(spark, scratch_dir):
    """One task must not hold the sums of all shuffle partitions, though a batch ends in one file."""
    log = streaming.ChangeLog(os.path.join(scratch_dir, "log"), [T.StructField("k", T.LongType())], ["n"])
    batch = spark.range(40, numPartitions=2).selectExpr("id % 10 AS k", "1 AS n")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    spark.sparkContext.setJobGroup(scratch_dir, "change log")
    try:
        log.writer(lambda b: b)(batch, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    tracker = spark.sparkContext.statusTracker()
    stages = [i for job in tracker.getJobIdsForGroup(scratch_dir) for i in tracker.getJobInfo(job).stageIds]
    assert 5 in [tracker.getStageInfo(i).numTasks for i in stages]
    assert {tuple(r) for r in log.current(spark).collect()} == {(k, 4) for k in range(10)}


def test_counters_keep_their_ids_off_the_heap(spark, scratch_dir):
    feeds = _Feeds(spark, scratch_dir)
    feeds.write(0)
    out, ckpt = streaming.folders(scratch_dir, "counter")
    query = streaming.start_late_by_partner(feeds.stream(feeds.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP)
    streaming.run_to_end(query)
    assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_counters_keep_the_filters_of_their_ids_in_memory(spark, scratch_dir):
    """A stored snapshot tells the options that a state partition ran with."""
    feeds = _Feeds(spark, scratch_dir)
    feeds.write(0)
    out, ckpt = streaming.folders(scratch_dir, "counter")
    snapshots = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    spark.conf.set(snapshots, "false")
    try:
        orders = feeds.stream(feeds.orders, "shop_orders")
        streaming.run_to_end(streaming.start_late_by_partner(orders, out, ckpt, trigger=CATCH_UP))
    finally:
        spark.conf.unset(snapshots)
    with zipfile.ZipFile(os.path.join(ckpt, "state", "0", "0", "1.zip")) as stored:
        options = [stored.read(name).decode() for name in stored.namelist() if "OPTIONS" in name]
    assert options and all("cache_index_and_filter_blocks=false" in text for text in options)
    assert all("write_buffer_size=8388608" in text for text in options)


@pytest.mark.parametrize("whole_every", [2, 16])
def test_first_orders_for_many_batches(spark, scratch_dir, monkeypatch, whole_every):
    """Five batches, each run twice; customer 1 moves to earlier days again and again."""
    monkeypatch.setattr("salewatch.streaming.first_orders.WHOLE_EVERY", whole_every)
    day = lambda n: datetime(2024, 9, n, 12)
    batches = [
        [(1, day(20)), (2, day(20)), (None, day(7)), (3, None)],
        [(1, day(18)), (1, day(19)), (2, day(21))],
        [(1, day(19)), (3, day(4))],
        [(1, day(2)), (None, day(8))],
        [(1, day(3)), (2, day(2)), (4, day(2))],
    ]
    firsts = streaming.FirstOrders(scratch_dir)
    for batch_id, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "customer_id long, order_timestamp timestamp_ntz")
        firsts.write(batch, batch_id)
        firsts.write(batch, batch_id)
    got = {r[0]: r[1] for r in streaming.new_customers_by_day(spark, scratch_dir).collect()}
    assert got == {date(2024, 9, 2): 3, date(2024, 9, 4): 1, date(2024, 9, 7): 1}


def _promised(oid, promise, loaded, delivered=None):
    return (oid, oid % 7, 1, T0, promise, delivered, "UPI", None if oid % 5 == 0 else "Quickcart", "560001", loaded)


@pytest.mark.parametrize("cuts", [[12], [3, 7, 12], list(range(1, 13))])
def test_overdue_alerts_for_any_cut(spark, scratch_dir, cuts):
    """Twelve arrivals, dealt into batches in different ways; a batch that runs twice changes nothing."""
    at = lambda hours, micros=0: T0 + timedelta(hours=hours, microseconds=micros)
    feed = [
        _promised(1, at(30), at(0)),  # waits until the clock passes
        _promised(2, at(-5), at(1)),  # overdue on arrival
        _promised(3, at(900), at(1)),  # never overdue
        _promised(4, at(-9), at(2), delivered=at(-3)),
        _promised(1, at(30), at(30)),  # a copy, and the clock equals the promise
        _promised(5, at(31, 1), at(31)),
        _promised(2, at(-5), at(32)),  # copies of an order that has had its alert
        _promised(5, at(31, 1), at(33)),
        _promised(6, at(300), at(200)),
        _promised(7, at(1), at(150)),  # arrives late, after a clock that is ahead
        _promised(1, at(30), at(301)),
        _promised(8, at(301), at(301)),  # the clock doesn't pass it any more
    ]
    alerts = streaming.OverdueAlerts(scratch_dir)
    for batch_id, (start, end) in enumerate(zip([0, *cuts], cuts)):
        batch = spark.createDataFrame(feed[start:end], SCHEMAS["shop_orders"])
        alerts.write(batch, batch_id)
        alerts.write(batch, batch_id)
    found = sorted(tuple(r) for r in streaming.overdue_alerts(spark, scratch_dir).collect())
    assert found == sorted((r[0], r[1], r[7], r[8], r[4]) for r in {r[0]: r for r in feed}.values() if r[0] in (1, 2, 5, 6, 7))


def test_overdue_alerts_restart(spark, scratch_dir):
    out = _run_twice(
        spark,
        scratch_dir,
        lambda f, out, ckpt: streaming.start_overdue_alerts(f.stream(f.orders, "shop_orders"), out, ckpt, trigger=CATCH_UP),
    )
    clock = max(r[9] for r in FIRST + SECOND)
    overdue = {r[0] for r in FIRST + SECOND if r[5] is None and r[4] < clock}
    assert sorted(r["order_id"] for r in streaming.overdue_alerts(spark, out).collect()) == sorted(overdue) != []
