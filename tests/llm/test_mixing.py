"""Source mixing against plain Python, on small sources that the test makes up."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from salewatch.llm import mixing

#: (id, text, source); the ids of a source repeat and miss, one source has only empty texts, one has no weight
ROWS = (
    [(i, "word " * (i % 40), "books") for i in range(120)]
    + [(i, f"a{i}\tb\n c", "web") for i in range(300)]
    + [(500, "x " * 9_000, None), (None, "two words", None), (None, "two words", None), (501, None, None)]
    + [(502, "", "empty"), (503, None, "empty"), (504, "not weighed", "other")]
)
WEIGHTS = {"books": 6, "web": 1, None: 1, "empty": 2}
COLUMNS = "doc_id long, text string, source string, size long, turn string, `end` int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 7, "x", 1) for row in ROWS], COLUMNS)


@pytest.fixture(scope="module")
def mixed(spark, docs):
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    return mixing.mix_sources(docs, weights, mixing.count_words("text"), ["doc_id", "turn"], block=64).collect()


def test_targets_follow_weights_up_to_their_limit(mixed):
    size = defaultdict(int)
    for _, text, source in ROWS:
        size[source] += len((text or "").split())
    total = sum(size[s] for s in WEIGHTS)
    wanted, open_sources, left = {}, set(WEIGHTS), float(total)
    while True:
        level = left / sum(WEIGHTS[s] for s in open_sources)
        full = {s for s in open_sources if level * WEIGHTS[s] > 3 * size[s]}
        if not full:
            break
        for source in full:
            wanted[source] = 3.0 * size[source]
        left, open_sources = left - sum(wanted[s] for s in full), open_sources - full
    wanted |= {s: level * WEIGHTS[s] for s in open_sources}

    taken, found = defaultdict(int), {}
    for row in mixed:
        taken[row["source"]] += row["length"]
        found[row["source"]] = row["target"]
    assert found.pop("other") is None and taken.pop("other") == 0
    assert found == pytest.approx(wanted)
    assert {s: taken[s] for s in wanted} == {s: round(t) for s, t in wanted.items()}


def test_every_document_stays_and_none_repeats_too_often(mixed):
    pieces = defaultdict(list)
    for row in mixed:
        pieces[row["source"], row["doc_no"]].append(row)
    assert len(pieces) == len(ROWS)
    for rows in pieces.values():
        uses = [0] * rows[0]["size"]
        for row in rows:
            for word in range(row["start"] or 0, (row["start"] or 0) + row["length"]):
                uses[word] += 1
        assert max(uses, default=0) <= 3
        assert max(uses, default=0) - min(uses, default=0) <= 1


def test_any_stretch_holds_the_sources_in_proportion(mixed):
    """Read in turn order, the mix never strays from its shares by more than a few blocks."""
    used = sorted((row for row in mixed if row["length"]), key=lambda row: row["turn"])
    total = sum(row["length"] for row in used)
    share = {row["source"]: row["target"] / total for row in used}
    so_far, n = defaultdict(int), 0
    for row in used:
        so_far[row["source"]] += row["length"]
        n += row["length"]
        assert all(abs(so_far[s] - n * share[s]) < 64 * 5 for s in share)


def test_reruns_agree_and_an_empty_table_gives_nothing(spark, docs, mixed):
    weights = spark.createDataFrame(list(WEIGHTS.items()), "source string, weight int")
    again = mixing.mix_sources(
        docs.repartition(5), weights, mixing.count_words("text"), ["doc_id", "turn"], block=64
    ).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(docs.where("false"), weights, F.lit(1), ["doc_id"]).count() == 0
