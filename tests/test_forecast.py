"""The demand forecast against the shop's own later orders and a simple guess."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from salewatch.plans.forecast import demand_forecast
from tests.conftest import data_root

FIRST = date(2024, 10, 18)


def _orders(spark, root: str) -> list[tuple]:
    """Type, day and arrival of every distinct order of a known product."""
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").where("order_timestamp IS NOT NULL").dropDuplicates(["order_id"])
    joined = orders.join(spark.read.parquet(f"{root}/products.parquet"), "product_id")
    return [tuple(r) for r in joined.selectExpr("product_type", "date(order_timestamp)", "loaded_at").collect()]


@pytest.mark.parametrize("size", ["odd", "sf0.001", "sf0.01"])
def test_forecast_beats_last_week(spark, size):
    root = os.path.join(data_root(), size)
    found = {(r["product_type"], r["order_date"]): r for r in demand_forecast(spark, root).collect()}
    orders = _orders(spark, root)
    known = Counter((t, d) for t, d, at in orders if d < FIRST and at < datetime(2024, 10, 18))
    every = Counter((t, d) for t, d, _ in orders)
    days = [FIRST + timedelta(days=i) for i in range(14)]
    assert set(found) == {(t, d) for t in {t for t, _ in known} for d in days}
    assert all(r["actual_orders"] == every[key] and r["forecast_orders"] >= 0 for key, r in found.items())
    own = sum(abs(r["forecast_orders"] - r["actual_orders"]) for r in found.values())
    guess = sum(abs(known[t, d - timedelta(days=7 if d < days[7] else 14)] - every[t, d]) for t, d in found)
    assert own <= 0.85 * guess, own / guess


def test_forecast_does_not_look_ahead(spark, tmp_path):
    """Orders that are dated or loaded later change the actual figures only."""
    root = os.path.join(data_root(), "sf0.001")
    orders = spark.read.parquet(f"{root}/shop_orders.parquet")
    known = orders.where("order_timestamp < DATE'2024-10-18' AND loaded_at < TIMESTAMP_NTZ'2024-10-18 00:00:00'")
    known.write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.read.parquet(f"{root}/products.parquet").write.parquet(f"{tmp_path}/products.parquet")
    whole, cut = ({(r[0], r[1]): r for r in demand_forecast(spark, folder).collect()} for folder in (root, str(tmp_path)))
    assert {k: pytest.approx(r["forecast_orders"]) for k, r in cut.items()} == {k: r["forecast_orders"] for k, r in whole.items()}
    assert {r["actual_orders"] for r in cut.values()} == {0} and any(r["actual_orders"] for r in whole.values())
