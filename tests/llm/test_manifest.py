"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from salewatch.llm import manifest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree_levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 8, 9, 10, 26, 27, 28, 82, 243, 244, 731])
def test_positions_are_those_of_a_postorder_walk(leaves):
    """Walks the tree from its root and writes each node after its children."""
    levels = tree_levels([str(i) for i in range(leaves)])
    log = []

    def walk(level: int, index: int) -> None:
        if level:
            for child in range(3 * index, min(3 * index + 3, len(levels[level - 1]))):
                walk(level - 1, child)
        log.append((level, index))

    walk(len(levels) - 1, 0)
    assert manifest.levels(leaves) == len(levels) - 1
    assert [manifest.position(level, index, leaves) for level, index in log] == list(range(len(log)))


#: rows per source, one of them missing; the largest needs several rounds of blocks
SIZES = {None: 5, "a": 1, "b": 243, "c": 244, "ß": 800}


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, source, digest(str(i), str(source)), "x") for source, n in SIZES.items() for i in range(n)]
    return spark.createDataFrame(made, "id long, source string, leaf string, tree string").repartition(7)


@pytest.mark.parametrize("height", [5, 2])
def test_roots_and_proofs(rows, height):
    numbered = manifest.number_leaves(rows, "source", ["id"])
    log = manifest.append_log(numbered, "leaf", height)
    proved = manifest.proofs(numbered, log, height).join(manifest.roots(log), "tree").withColumn("folded", manifest.fold("leaf"))
    found = proved.withColumn("forged", manifest.fold(F.sha2("leaf", 256))).collect()
    assert len(found) == sum(SIZES.values())
    levels = {s: tree_levels([digest(str(i), str(s)) for i in range(n)]) for s, n in SIZES.items()}
    for row in found:
        assert row["root"] == row["folded"] == levels[row["source"]][-1][0] != row["forged"]
        at = row["id"]
        for level, before, after in zip(levels[row["source"]], row["before"], row["after"]):
            first = at - at % 3
            assert (before, after) == ("".join(level[first:at]), "".join(level[at + 1 : first + 3]))
            at //= 3


def test_value_digest_tells_nulls_and_boundaries_apart(spark):
    table = spark.createDataFrame([(1, "é", None), (1, "é", "-"), (None, "", "é")], "a long, b string, c string")
    found = [r[0] for r in table.select(manifest.value_digest(["a", "b", "c"])).collect()]
    assert found == [digest("1:1", "2:é", "-"), digest("1:1", "2:é", "1:-"), digest("-", "0:", "2:é")]


def test_repeated_rows_and_no_rows(spark, rows):
    twice = rows.where("source = 'a'").unionByName(rows.where("source = 'a'"))
    numbered = manifest.number_leaves(twice, "source", ["id"])
    leaf = digest("0", "a")
    assert [r["root"] for r in manifest.roots(manifest.append_log(numbered, "leaf")).collect()] == [digest(leaf, leaf)]
    none = manifest.number_leaves(rows.where("false"), "source", ["id"])
    log = manifest.append_log(none, "leaf")
    assert manifest.proofs(none, log).count() == manifest.roots(log).count() == 0
