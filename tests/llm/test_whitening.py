"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from salewatch.llm import whitening


def scatter(rows: np.ndarray) -> np.ndarray:
    return (rows - rows.mean(axis=0)).T @ (rows - rows.mean(axis=0))


def hard_rows(kind: str) -> np.ndarray:
    rows = np.floor(np.random.default_rng(3).normal(size=(300, 12)) * 100) + 100_000
    if kind == "equal entries":
        rows[:, 3] = rows[:, 4]
    elif kind == "constant entries":
        rows[:, 2:9] = 5
    elif kind == "mostly copies":
        rows[20:] = rows[0]
    elif kind == "equal variances":
        rows = np.vstack([np.eye(12), -np.eye(12)])
    elif kind == "one row":
        rows = rows[:1]
    return rows


@pytest.mark.parametrize("kind", ["plain", "equal entries", "constant entries", "mostly copies", "equal variances", "one row"])
def test_spectra_stand_for_the_scatter(kind):
    rows = hard_rows(kind)
    parts = []
    for part in np.array_split(rows, 3):
        found = whitening.Spectrum.empty(rows.shape[1])
        for batch in np.array_split(part, 2):
            if len(batch):
                found.add(batch)
        if found.n:
            parts.append(found)
    whole = parts[0]
    for other in parts[1:]:
        whole.merge(other)
    again = whole.vectors @ np.diag(whole.values) @ whole.vectors.T
    assert whole.n == len(rows)
    assert np.allclose(again, scatter(rows), atol=1e-10 * max(1.0, np.abs(scatter(rows)).max()))
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(rows.shape[1]), atol=1e-12)


def test_whitened_coordinates(spark):
    rows = np.floor(np.random.default_rng(5).normal(size=(900, 10)) @ np.diag(range(1, 11)) * 30).astype(int) + 100_000
    table = spark.createDataFrame([(i, r.tolist(), "kept") for i, r in enumerate(rows)], "id long, x array<long>, whitened string")
    model = whitening.fit_whitening(table.repartition(40), "x", components=4)
    found = {r["id"]: r["whitened"] for r in whitening.whiten(table, "x", model).collect()}
    values, vectors = np.linalg.eigh(scatter(rows) / len(rows))
    expected = (rows - rows.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i] for i in range(len(rows))])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(np.abs(model.components @ vectors[:, ::-1][:, :4]), np.eye(4), atol=1e-10)
    assert whitening.identity_error(table, "x", model) < 1e-10
    assert model.total_variance == pytest.approx(values.sum())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0], [3.0, 2.0], [1.0, 2.0, 3.0]]
    table = spark.createDataFrame([(v,) for v in vectors], "x array<double>")
    kept = whitening.of_common_length(table.where(whitening.usable("x")), "x")
    assert sorted(r["x"] for r in kept.collect()) == [[1.0, 2.0], [3.0, 2.0]]
    assert whitening.of_common_length(table.where("false"), "x").count() == 0

    whole = spark.createDataFrame([([1, 2],), ([3, 2],)], "x array<long>")
    model = whitening.fit_whitening(whole, "x")  # only the first entry varies
    assert sorted(r["whitened"] for r in whitening.whiten(whole, "x", model).collect()) == [[-1.0], [1.0]]
    same = whole.where("x[0] = 1")
    assert [r["whitened"] for r in whitening.whiten(same, "x", whitening.fit_whitening(same, "x")).collect()] == [[]]
    assert whitening.fit_whitening(whole.where("false"), "x") is None
