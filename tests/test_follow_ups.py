"""The next event after a point in time, and the range of the sale's uplift."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import numpy as np

from salewatch.operators.asof import next_event
from salewatch.plans.uplift import campaign_uplift_range
from tests.conftest import data_root


def test_next_event_is_the_earliest_later_one(spark):
    rng, start = np.random.default_rng(1), datetime(2024, 9, 1)

    def moments(n: int) -> list[tuple[int, datetime | None]]:
        # whole hours, so that many times are equal; customer 1 has most rows
        return [(max(1, int(k)), None if h == 7 else start + timedelta(hours=int(h))) for k, h in zip(rng.integers(-5, 5, n), rng.integers(0, 900, n))]

    points, events = moments(300), moments(200)
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id int, who int, at timestamp_ntz")
    known = spark.createDataFrame(events, "who int, ts timestamp_ntz")
    found = {r["id"]: r["next"] for r in next_event(asked, known, "who", "at", "ts", "next").collect()}
    assert found == {
        i: min((t for w, t in events if w == who and at and t and t > at), default=None) for i, (who, at) in enumerate(points)
    }


def test_next_event_deals_rows_out_before_summing_them_up(spark):
    """Sums over a whole file's rows would fill a task's memory, since hardly any share a customer and day."""
    points = spark.createDataFrame([(1, datetime(2024, 9, 1))], "who int, at timestamp_ntz")
    events = spark.createDataFrame([(1, datetime(2024, 9, 2))] * 2, "who int, ts timestamp_ntz")
    found = next_event(points, events, "who", "at", "ts", "next")
    assert [r["next"] for r in found.collect()] == [datetime(2024, 9, 2)]
    lines = [x.strip(" :+-") for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    sums = [i for i, line in enumerate(lines) if line.startswith("Aggregate")]
    assert sums and all("RepartitionByExpression" in lines[i + 1] for i in sums)


def test_uplift_range_holds_the_middle_of_other_redraws(spark):
    """Redraws the days again with numpy and counts how many fall outside."""
    root = os.path.join(data_root(), "sf0.001")
    found = {(r["metric"], r["compared_with"]): r for r in campaign_uplift_range(spark, root).collect()}
    again = {(r["metric"], r["compared_with"]): r for r in campaign_uplift_range(spark, root).collect()}
    assert found == again and len(found) == 4
    orders = spark.read.parquet(f"{root}/shop_orders.parquet").where("order_timestamp IS NOT NULL").dropDuplicates(["order_id"])
    daily = orders.groupBy(orders["order_timestamp"].cast("date").alias("day")).count().collect()
    period = {"pre": [], "during": [], "post": []}
    for row in daily:
        day = row["day"].isoformat()
        period["pre" if day < "2024-09-09" else "during" if day <= "2024-09-19" else "post"].append(row["count"])
    rng = np.random.default_rng(4)
    means = {p: rng.choice(n, (50_000, len(n))).mean(axis=1) for p, n in period.items()}
    for other in ("pre", "post"):
        row, uplifts = found["orders", other], means["during"] / means[other]
        assert 0.015 < (uplifts < row["low"]).mean() < 0.035
        assert 0.015 < (uplifts > row["high"]).mean() < 0.035
        assert abs(float(row["uplift"]) - np.mean(period["during"]) / np.mean(period[other])) < 1e-4


def test_uplift_without_orders_during_the_sale(spark):
    from salewatch.sources import ShopTables
    from salewatch.sources.tables import SCHEMAS

    moment = datetime(2024, 8, 5)
    frames = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("order_returns", "products")}
    frames["shop_orders"] = spark.createDataFrame([(1, 1, 1, moment, moment, None, None, None, None, moment)], SCHEMAS["shop_orders"])
    rows = campaign_uplift_range(spark, ShopTables(spark, frames=frames)).collect()
    assert len(rows) == 4 and all(r["uplift"] is r["low"] is r["high"] is None for r in rows)
