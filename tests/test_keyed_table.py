"""What merges into a keyed table write: new rows are added, and only changed partitions are written anew."""

from __future__ import annotations

import os

import pytest

from salewatch.sources.keyed_table import MOST_FOLDERS, KeyedTable, range_partition


@pytest.fixture()
def table(spark, scratch_dir):
    schema = spark.createDataFrame([], "id long, version int, name string").schema
    return KeyedTable(spark, os.path.join(scratch_dir, "table"), schema, "id", range_partition("id", 10), order="version")


def merged(table, batch, rows):
    table.merge(batch, table.spark.createDataFrame(rows, table.schema))
    return sorted(tuple(r) for r in table.read().collect())


def written(table, folder):
    return table.spark.read.parquet(os.path.join(table.root, folder)).count()


def test_new_rows_are_added_and_changed_ones_replace(table):
    first = [(1, 1, "a"), (2, 1, None), (11, 1, "b")]
    assert merged(table, 0, first) == first
    # a copy, an older version and two new rows: only these are written
    assert merged(table, 1, [(1, 1, "a"), (2, 0, "old"), (3, 1, "c"), (21, 1, "d"), (3, 1, "c")]) == [
        *[(1, 1, "a"), (2, 1, None), (3, 1, "c")], *[(11, 1, "b"), (21, 1, "d")]
    ]
    assert written(table, "b000000000001/__kind=new") == 2
    # a change rewrites the rows of its own partition
    assert merged(table, 2, [(11, 2, None), (4, 1, "e")]) == [
        *[(1, 1, "a"), (2, 1, None), (3, 1, "c"), (4, 1, "e")], *[(11, 2, None), (21, 1, "d")]
    ]
    assert written(table, "b000000000002/__kind=whole") == 1
    assert merged(table, 3, [(11, 2, None), (1, 1, "a")]) == merged(table, 4, [(2, 1, None)])


def test_stored_rows_are_only_compared_with_rows_of_the_same_key(table):
    merged(table, 0, [(i, 1, "a") for i in range(8)])
    incoming = table.spark.createDataFrame([(2, 1, "a"), (9, 1, "new")], table.schema)
    told = table._told_apart(incoming, table._paths(table.last_commit()["partitions"]))
    assert {(r["id"], r["__kind"]) for r in told.collect()} == {(2, "known"), (9, "new")}
    # of the stored rows, the join reads the keys alone
    assert "ReadSchema: struct<id:bigint>" in told._jdf.queryExecution().executedPlan().toString()


def test_many_small_batches_are_put_together(table):
    for batch in range(MOST_FOLDERS + 2):
        found = merged(table, batch, [(batch % 10, 1, "x"), (100 + batch, 1, "y")])
    assert len(found) == 10 + MOST_FOLDERS + 2
    assert max(len(folders) for folders in table.last_commit()["partitions"].values()) <= MOST_FOLDERS
