"""The 33 campaign reports on a hand-checked eight-order shop."""

from __future__ import annotations

import pytest

from salewatch.plans.catalog import CAMPAIGN_REPORTS, ORDERED_BY

from .compare import assert_same, normalise
from .golden import EXPECTED, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def test_every_campaign_report_has_golden_rows():
    assert set(EXPECTED) == set(CAMPAIGN_REPORTS)


@pytest.mark.parametrize("report", sorted(CAMPAIGN_REPORTS))
def test_golden_rows(spark, tables, report):
    df = CAMPAIGN_REPORTS[report](spark, tables)
    actual = (df.columns, normalise(tuple(r) for r in df.collect()))
    expected = (df.columns, normalise(EXPECTED[report]))
    assert_same(actual, expected, ORDERED_BY.get(report))
