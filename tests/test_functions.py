"""Column functions and operators on edge cases: nulls, ties, rounding, empty input."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.campaign import Campaign
from salewatch.functions.columns import (
    FOUR_AGE_BANDS,
    age_band,
    calendar_date,
    clean_category,
    product_name,
    sale_period,
    sunday_week,
    whole_days,
)
from salewatch.functions.numeric import millions, round_ratio
from salewatch.operators.baskets import type_pairs
from salewatch.operators.customers import first_and_later
from salewatch.operators.gaps import consecutive_gaps
from salewatch.operators.ranking import extremes, pareto_cut, top_n_with_ties
from salewatch.operators.shapes import pivot_fixed


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", dtype, True)]))


def test_null_timestamp_is_after_the_sale(spark):
    df = one_col(spark, [None, datetime(2024, 9, 8, 23, 59, 59), datetime(2024, 9, 19, 23, 59)], T.TimestampNTZType())
    assert [r[0] for r in df.select(sale_period("x")).collect()] == ["post", "pre", "during"]


def test_campaign_labels_and_dates_are_parameters(spark):
    c = Campaign(date(2024, 1, 1), date(2024, 1, 2), ("before", "in", "after"))
    df = one_col(spark, [datetime(2024, 1, 2, 5), datetime(2023, 12, 31)], T.TimestampNTZType())
    assert [r[0] for r in df.select(sale_period("x", c)).collect()] == ["in", "before"]
    with pytest.raises(ValueError):
        Campaign(date(2024, 1, 2), date(2024, 1, 1))


def test_four_age_bands(spark):
    df = one_col(spark, [55, 56, 17, None], T.IntegerType())
    got = [r[0] for r in df.select(age_band("x", FOUR_AGE_BANDS)).collect()]
    assert got == ["46-55", "55+", "55+", "55+"]


def test_product_name_null_part(spark):
    df = spark.createDataFrame([("TV", None), ("TV", "LG")], "t string, b string")
    assert [r[0] for r in df.select(product_name("t", "b")).collect()] == [None, "TV-LG"]


def test_whole_days_truncate_toward_zero(spark):
    base = datetime(2024, 1, 1, 12)
    gaps = [2, 24, 47, -2, -47]
    rows = [(base, datetime.fromtimestamp(base.timestamp() + h * 3600)) for h in gaps]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [0, 1, 1, 0, -1]


def test_calendar_text_parsing(spark):
    df = one_col(spark, ["9/9/2024", "09/09/2024", "2/30/2024", "junk", "n/a", "9/9/24", " 9/9/2024"], T.StringType())
    got = [r[0] for r in df.select(calendar_date("x")).collect()]
    assert got == [date(2024, 9, 9), date(2024, 9, 9), None, None, None, None, None]


def test_sunday_weeks(spark):
    df = one_col(spark, [date(2024, 1, 1), date(2024, 1, 7), date(2024, 9, 9), date(2024, 12, 31), None], T.DateType())
    assert [r[0] for r in df.select(sunday_week("x")).collect()] == [0, 1, 36, 52, None]


def test_clean_category(spark):
    df = one_col(spark, [" Upi ", "NETBANKING", "", "   ", None, "Kālīn Décor", "\tCOD\n"], T.StringType())
    got = [r[0] for r in df.select(clean_category("x")).collect()]
    assert got == ["upi", "netbanking", None, None, None, "kālīn décor", "cod"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(5, 2), (-1, 2), (1, 3), (2, 3), (7, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", 0)).collect()]
    assert got == [3, -1, 0, 1, None, None]


def _expected_ratio(n: int, d: int, places: int) -> Decimal:
    exact = Fraction(n, d)
    scaled = abs(exact) * 10**places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if exact < 0 else 1
    return (Decimal(sign * whole) / Decimal(10**places)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**12)), min_size=1, max_size=20
    ),
    st.sampled_from([2, 4]),
)
def test_round_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", "d", places, precision=38)).collect()]
    assert got == [_expected_ratio(n, d, places) for n, d in pairs]


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(v,) for v in [9, 9, 7, 7, 5]], "v long")
    got = sorted(r.v for r in top_n_with_ties(df, "v", 2).collect())
    assert got == [7, 7, 9, 9]


def test_extremes_tie_goes_to_greatest_label(spark):
    df = spark.createDataFrame([("g", "a", 9), ("g", "b", 9), ("g", "c", 1), ("g", "d", 1)], "g string, l string, v long")
    row = extremes(df, ["g"], "l", "v", "top", "bottom").collect()[0]
    assert (row.top, row.bottom) == ("b", "d")


def test_extremes_null_value_is_lowest(spark):
    df = spark.createDataFrame([("g", "a", 9), ("g", "b", 1), ("g", "c", None)], "g string, l string, v long")
    row = extremes(df, ["g"], "l", "v", "top", "bottom").collect()[0]
    assert (row.top, row.bottom) == ("a", "c")


def test_pareto_inclusive_limit_and_name_tiebreak(spark):
    df = spark.createDataFrame([("a", Decimal("40")), ("b", Decimal("30")), ("c", Decimal("30"))], "l string, v decimal(10,2)")
    assert sorted(r.l for r in pareto_cut(df, "l", "v").collect()) == ["a", "b"]


def test_pareto_leader_above_share_gives_nothing(spark):
    df = spark.createDataFrame([("a", Decimal("80")), ("b", Decimal("20"))], "l string, v decimal(10,2)")
    assert pareto_cut(df, "l", "v").count() == 0


def test_pivot_unlisted_value_keeps_row(spark):
    df = spark.createDataFrame([("x", "Unlisted", 3)], "k string, c string, m long")
    rows = pivot_fixed(df, ["k"], "c", ["A", "B"], "m").collect()
    assert [tuple(r) for r in rows] == [("x", None, None)]


def test_type_pairs(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["a"],), ([],)], "t array<string>")
    got = [r[0] for r in df.select(type_pairs(F.col("t"))).collect()]
    assert [[tuple(p) for p in g] if g is not None else None for g in got] == [
        [("a", "b"), ("a", "c"), ("b", "c")],
        None,
        None,
    ]


def test_first_and_later_against_row_level_tags(spark):
    # Made-up orders: customer 1 has a tie at its first instant and an untimed row.
    def t(hour):
        return datetime(2024, 1, 1, hour) if hour is not None else None

    rows = [
        (1, t(1), "a", 10), (1, t(1), "b", None), (1, t(2), "a", 5), (1, None, "b", 7),
        (2, t(3), "b", 1), (2, t(3), "b", 2), (2, t(4), "a", None), (3, None, "a", 4),
    ]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, g string, m long")
    out = {(r.k, r.g): r for r in first_and_later(df, "k", "ts", ["g"], {"m": F.col("m")}).collect()}
    assert (out[(1, "a")].new_rows, out[(1, "a")].later_rows, out[(1, "a")].new_m, out[(1, "a")].later_m) == (1, 1, 10, 5)
    assert (out[(1, "b")].new_rows, out[(1, "b")].later_rows, out[(1, "b")].untimed_rows) == (1, 0, 1)
    assert out[(1, "b")].new_m is None and out[(1, "b")].later_m is None
    assert (out[(2, "b")].new_rows, out[(2, "b")].new_m) == (2, 3)
    assert (out[(2, "a")].new_rows, out[(2, "a")].later_rows, out[(2, "a")].later_m) == (0, 1, None)
    assert (out[(3, "a")].new_rows, out[(3, "a")].later_rows, out[(3, "a")].untimed_rows) == (0, 0, 1)


def test_consecutive_gaps_match_a_plain_window(spark):
    # Made-up timestamps spread over many hourly slices, with repeats.
    base = datetime(2024, 1, 1)
    rows = [(k, datetime.fromtimestamp(base.timestamp() + ((k * 7919 + i * 104729) % 500000)))
            for k in range(3) for i in range(60)]
    rows += rows[:10] + [(5, None)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
    got = sorted((r.k, r.ts, r.previous) for r in consecutive_gaps(df, "k", "ts").collect())
    expected = []
    for k in {r[0] for r in rows}:
        stamps = sorted({ts for kk, ts in rows if kk == k and ts is not None})
        expected += [(k, b, a) for a, b in zip(stamps, stamps[1:])]
    assert got == sorted(expected)


def test_millions_rounds_once(spark):
    amounts = spark.createDataFrame([(Decimal("1004999.60"),), (Decimal("1005000.00"),)], "x decimal(22,2)")
    found = [r[0] for r in amounts.select(millions("x")).collect()]
    assert found == [Decimal("1.00"), Decimal("1.01")]
