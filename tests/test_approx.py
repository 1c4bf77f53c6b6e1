"""Approximate reports stay within their stated error against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salewatch.operators.delivery import is_late
from salewatch.plans import approx
from salewatch.plans._common import with_period
from salewatch.campaign import DEFAULT_CAMPAIGN
from salewatch.sources.tables import ShopTables

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_by_period(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    t = ShopTables(spark, path)
    exact = {
        r.timing: r.n
        for r in with_period(t.shop_orders, DEFAULT_CAMPAIGN)
        .groupBy("timing")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    est = {r.timing: r.customers_estimate for r in approx.approx_distinct_customers_by_period(spark, path).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 1000:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.02 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_by_pincode(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    t = ShopTables(spark, path)
    exact = {r.pincode: r.n for r in t.shop_orders.groupBy("pincode").agg(F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.pincode: r.customers_estimate for r in approx.approx_distinct_customers_by_pincode(spark, path).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_percentiles_rank_error(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    t = ShopTables(spark, path)
    delivered = t.shop_orders.where(F.col("actual_delivery_timestamp").isNotNull())
    hours = (
        F.timestamp_diff("MICROSECOND", F.col("expected_delivery_timestamp"), F.col("actual_delivery_timestamp"))
        / 3.6e9
    )
    delays: dict = {}
    for r in delivered.select("delivery_partner", hours.alias("h")).collect():
        delays.setdefault(r.delivery_partner, []).append(r.h)
    got = {r.delivery_partner: r for r in approx.approx_delay_percentiles(spark, path).collect()}
    assert set(got) == set(delays)
    for partner, values in delays.items():
        values.sort()
        n = len(values)
        row = got[partner]
        assert row.delivered_orders == n
        for q, v in ((0.5, row.p50_delay_hours), (0.9, row.p90_delay_hours), (0.99, row.p99_delay_hours)):
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_late_pincodes_bounds(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    t = ShopTables(spark, path)
    counts = {r.pincode: r.n for r in t.shop_orders.where(is_late()).groupBy("pincode").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.pincode: r.late_orders_estimate for r in approx.approx_top_late_pincodes(spark, path).collect()}
    assert len(got) == min(20, len(counts))
    c20 = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * total
        assert counts[p] >= c20 - 0.002 * total
    for p, c in counts.items():
        if c > c20 + 0.002 * total:
            assert p in got
