"""Postal-code rollup and the findings summary.

The rollup is checked against a brute-force count over small tables the test
builds (with a missing code, a padded code, an invalid code and a replayed
order), and on the shared tables for the totals every level must add up to.
"""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from salewatch.plans import geography, summary
from salewatch.sources import ShopTables
from salewatch.sources.tables import SCHEMAS

from tests.conftest import data_root

T = datetime(2024, 9, 10, 10, 0)


def _order(oid, cust, prod, pin, late_hours):
    expected = T + timedelta(days=2)
    actual = None if late_hours is None else expected + timedelta(hours=late_hours)
    return (oid, cust, prod, T, expected, actual, "UPI", "Quickcart", pin, T)


def _tables(spark):
    orders = [
        _order(1, 1, 10, "560001", 3),
        _order(2, 1, 11, " 560002 ", -1),
        _order(3, 2, 10, None, 5),
        _order(4, 3, 12, "11001", None),
        _order(5, 4, 10, "110001", 0),
        _order(5, 4, 10, "110001", 0),
    ]
    shoppers = [(1, "Male", 30, "560001"), (2, "Female", 41, "400001 "), (3, "Other", 22, None)]
    products = [(10, "TV", "A", Decimal("100.00")), (11, "Bag", "B", None)]
    areas = [("560001", "Vale", "South"), ("560002", "Vale", "South"), ("400001", "Vale", "West"), ("110001", None, "North")]
    return ShopTables(
        spark,
        frames={
            "shop_orders": spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
            "shoppers": spark.createDataFrame(shoppers, SCHEMAS["shoppers"]),
            "products": spark.createDataFrame(products, SCHEMAS["products"]),
            "postal_areas": spark.createDataFrame(areas, SCHEMAS["postal_areas"]),
        },
    )


def test_rollup_on_built_rows(spark):
    got = {
        (r.level, r.region, r.city, r.pincode): (r.orders, r.sales, r.delivered_orders, r.late_orders)
        for r in geography.city_region_rollup(spark, _tables(spark)).collect()
    }
    assert got[("pincode", "South", "Vale", "560001")] == (1, Decimal("100.00"), 1, 1)
    assert got[("pincode", "South", "Vale", "560002")] == (1, Decimal("0.00"), 1, 0)
    # Order 3 has no delivery code and rolls up under the customer's home code, in another city called Vale.
    assert got[("city", "West", "Vale", None)] == (1, Decimal("100.00"), 1, 1)
    assert got[("city", "South", "Vale", None)] == (2, Decimal("100.00"), 2, 1)
    assert got[("pincode", "unknown", "unknown", "unknown")] == (1, Decimal("0.00"), 0, 0)
    # The replayed order 5 counts once; its place has a region but no city name.
    assert got[("city", "North", "unknown", None)] == got[("region", "North", None, None)] == (1, Decimal("100.00"), 1, 0)
    assert got[("all", None, None, None)] == (5, Decimal("300.00"), 4, 2)


def test_rollup_levels_add_up(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = geography.city_region_rollup(spark, root).collect()
    total = defaultdict(lambda: [0, Decimal(0), 0, 0])
    for r in rows:
        t = total[r.level]
        t[0] += r.orders
        t[1] += r.sales
        t[2] += r.delivered_orders
        t[3] += r.late_orders
    assert total["pincode"] == total["city"] == total["region"] == total["all"]
    distinct_orders = ShopTables(spark, root).shop_orders.select("order_id").distinct().count()
    assert total["all"][0] == distinct_orders


def test_findings_cover_each_topic(spark):
    root = os.path.join(data_root(), "sf0.001")
    df = summary.campaign_findings_summary(spark, root)
    assert df.columns == ["topic", "finding", "advice"]
    rows = df.collect()
    assert [r.topic for r in rows] == ["orders", "net_sales", "customers", "delivery", "returns", "payment"]
    assert all(r.finding and r.advice for r in rows)
    assert df.where(F.col("finding").contains("null")).count() == 0
