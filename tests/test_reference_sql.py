"""Every report with reference SQL returns exactly the rows DuckDB computes from that SQL.

Runs on the small dirty copy of the tables (nulls, repeated rows, repeated
keys) and on the 0.01 scale tables.
"""

from __future__ import annotations

import os

import pytest

from salewatch.plans import has_reference_sql, reference_sql
from salewatch.plans.catalog import ALL_REPORTS, ORDERED_BY

from .compare import assert_same, duck_connection, duck_rows, spark_rows

REPORTS = [name for name in ALL_REPORTS if has_reference_sql(name)]
FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def connections(tables_root):
    return {f: duck_connection(os.path.join(tables_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("report", REPORTS)
def test_matches_reference_sql(spark, tables_root, connections, folder, report):
    path = os.path.join(tables_root, folder)
    expected = duck_rows(connections[folder], reference_sql(report))
    actual = spark_rows(ALL_REPORTS[report](spark, path))
    assert_same(actual, expected, ORDERED_BY.get(report) if report != "customer_gender_share" else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gender_share_sorted_descending(spark, tables_root, folder):
    from salewatch.plans.demographics import customer_gender_share

    values = [r.percentage for r in customer_gender_share(spark, os.path.join(tables_root, folder)).collect()]
    assert values == sorted(values, reverse=True)
