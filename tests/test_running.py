"""Running totals, ranks and scores against plain loops over rows that the test makes up."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from salewatch.operators.days import per_active_day
from salewatch.operators.running import dense_ranks, quantile_scores, running_totals


@pytest.fixture(scope="module")
def rows():
    """Half of all rows share one value, and one group holds most rows; groups and values can be missing."""
    rng = np.random.default_rng(0)
    values = [None if v > 30 else 7 if v > 14 else int(v) for v in rng.integers(0, 32, 600)]
    groups = ["big" if g > 2 else [None, "a", "b"][g] for g in rng.integers(0, 12, 600)]
    return [(i, g, v, i % 5 or None) for i, (g, v) in enumerate(zip(groups, values))]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "id long, kind string, value int, amount long").repartition(9)


def test_running_totals(table, rows):
    order = [F.col("value").desc_nulls_last(), F.col("id")]
    found = running_totals(table, order, {"total": "amount", "place": F.lit(1)}, by=["kind"]).collect()
    assert len(found) == len(rows)
    got = {r["id"]: (r["total"], r["place"]) for r in found}
    for kind in ("big", "a", "b", None):
        total = 0
        mine = sorted((r for r in rows if r[1] == kind), key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        for place, row in enumerate(mine, 1):
            total += row[3] or 0
            assert got[row[0]] == (total, place)
    assert running_totals(table.where("false"), order, {"total": "amount"}).count() == 0


def test_dense_ranks(table, rows):
    got = {r["id"]: r["rank"] for r in dense_ranks(table, "value", by=["kind"]).collect()}
    for i, kind, value, _ in rows:
        higher = {r[2] for r in rows if r[1] == kind and r[2] is not None and (value is None or r[2] > value)}
        assert got[i] == len(higher) + 1


@pytest.mark.parametrize("levels", [5, 3])
def test_quantile_scores(table, rows, levels):
    score = quantile_scores(table, ["value"], levels)["value"]
    low = lambda v: -1 if v is None else v
    for row in table.select("value", score.alias("score")).distinct().collect():
        upto = sum(low(r[2]) <= low(row["value"]) for r in rows)
        assert row["score"] == math.ceil(levels * upto / len(rows))


def test_scores_of_nothing_and_of_equal_rows(spark, table):
    for some in (table.where("false"), table.where("value IS NULL"), table.where("value = 7")):
        scored = some.select(quantile_scores(some, ["value"])["value"].alias("score")).distinct().collect()
        assert [r["score"] for r in scored] in ([], [5])


def test_per_active_day(spark):
    daily = [("a", date(2024, 9, 1), 5), ("a", date(2024, 9, 3), 6), ("b", None, 4)]
    found = per_active_day(spark.createDataFrame(daily, "k string, order_date date, n long"), ["k"], "n").collect()
    assert {tuple(r) for r in found} == {("a", 11, 2, 6), ("b", 4, 0, None)}
