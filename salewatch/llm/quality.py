"""Text quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one for each of a few
feature pairs.  Shallow regression trees learn the tables in turn, one feature
after the other, over many rounds.  A score is then a few array look-ups per
text, and every table can be read and plotted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.llm.words import split_words, text_slices

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "bang": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@\\^_~{}[]",
    "space": b" \t\n\x0b\x0c\r",
}
FEATURES = [
    "log_bytes", "word_bytes", "longest_word", "repeated_neighbour", "distinct_words", "distinct_lines", "line_words",
    "capital_words", "top_word", "high_bytes", *_CLASSES,
]


def features(text: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; all are 0 for an empty or null text."""
    words = split_words(text)
    lines = split_words(text, separators=b"\n")
    out = np.zeros((len(text), len(FEATURES)))
    kinds = np.zeros((len(_CLASSES), 256), bool)
    for i, members in enumerate(_CLASSES.values()):
        kinds[i, list(members)] = True
    capital = kinds[0][words.data[words.starts]] if len(words.starts) else np.zeros(0, bool)
    for i in range(len(text)):
        a, b = words.bounds[i], words.bounds[i + 1]
        if a == b:
            continue
        data = words.data[words.starts[a] : words.ends[b - 1]]
        counts = np.bincount(data, minlength=256)
        size, hashes = len(data), words.hashes[a:b]
        lengths = words.ends[a:b] - words.starts[a:b]
        _, times = np.unique(hashes, return_counts=True)
        rows = lines.hashes[lines.bounds[i] : lines.bounds[i + 1]]
        out[i] = [
            np.log(size), lengths.mean(), lengths.max(), (hashes[1:] == hashes[:-1]).mean() if b - a > 1 else 0,
            len(times) / (b - a), len(np.unique(rows)) / max(len(rows), 1), (b - a) / max(len(rows), 1),
            capital[a:b].mean(), times.max() / (b - a), counts[128:].sum() / size, *(counts[k].sum() / size for k in kinds),
        ]
    return out


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """A regression tree over ordered bins with up to ``leaves`` leaves: the step for each bin."""
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])

    def gain(a: int, b: int) -> np.ndarray | float:
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + smooth)

    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            inner = np.arange(a + 1, b)
            if len(inner):
                gains = gain(a, inner) + gain(inner, b) - gain(a, b)
                at = int(np.argmax(gains))
                best = max(best, (float(gains[at]), int(inner[at])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    step = np.zeros(len(gradient))
    for a, b in zip(cuts, cuts[1:]):
        step[a:b] = (g[b] - g[a]) / (w[b] - w[a] + smooth)
    return step


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables.  ``pairs`` holds ``(i, j, table)`` over coarser bins."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    @staticmethod
    def _bins(x: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(edges)]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        total = np.full(len(x), self.start)
        for table, at in zip(self.tables, self._bins(x, self.edges)):
            total += table[at]
        coarse = self._bins(x, self.pair_edges)
        for i, j, table in self.pairs:
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 200, rate: float = 0.1, bins: int = 64, pair_bins: int = 8, pairs: int = 6
) -> AdditiveModel:
    """Boost the tables of an :class:`AdditiveModel` on labels 0 and 1."""
    cut = lambda n: [np.unique(np.quantile(c, np.arange(1, n) / n)) for c in x.T]
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not len(y):
        return AdditiveModel(0.0, [np.zeros(0)] * x.shape[1], [np.zeros(1)] * x.shape[1], [np.zeros(0)] * x.shape[1])
    model.edges, model.pair_edges = cut(bins), cut(pair_bins)
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.start)
    at = model._bins(x, model.edges)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            g, w = slopes()
            step = rate * _tree(np.bincount(at[i], g, len(table)), np.bincount(at[i], w, len(table)), 3, 5.0)
            table += step
            total += step[at[i]]

    coarse = model._bins(x, model.pair_edges)
    sizes = [len(e) + 1 for e in model.pair_edges]
    g, w = slopes()
    flat = {(i, j): coarse[i] * sizes[j] + coarse[j] for i, j in combinations(range(x.shape[1]), 2)}

    def gain(key: tuple[int, int]) -> float:
        n = sizes[key[0]] * sizes[key[1]]
        return float((np.bincount(flat[key], g, n) ** 2 / (np.bincount(flat[key], w, n) + 5)).sum())

    chosen = sorted(flat, key=gain, reverse=True)[:pairs]
    grids = {key: np.zeros((sizes[key[0]], sizes[key[1]])) for key in chosen}
    for _ in range(rounds // 4):
        for (i, j), grid in grids.items():
            g, w = slopes()
            gs, ws = (np.bincount(flat[i, j], v, grid.size).reshape(grid.shape) for v in (g, w))
            # a tree of depth two: the best cut of one feature, then of the other on each side
            side = _tree(gs.sum(1), ws.sum(1), 2, 5.0)
            step = np.zeros_like(grid)
            for value in np.unique(side):
                step[side == value] = rate * _tree(gs[side == value].sum(0), ws[side == value].sum(0), 2, 5.0)
            grid += step
            total += step.ravel()[flat[i, j]]
    model.pairs = [(i, j, grid) for (i, j), grid in grids.items()]
    return model


def _map_features(docs: DataFrame, kept: list[str], model: AdditiveModel | None, name: str) -> DataFrame:
    """``kept`` columns of ``docs`` and as ``name`` the features of ``text``, or the score that ``model`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            x = features(batch.column("text"))
            new = pa.array(list(x) if model is None else model.scores(x))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), new], [*kept, name])

    rows = docs.select(*kept, *[c for c in ["text"] if c not in kept])
    new_type = T.ArrayType(T.DoubleType()) if model is None else T.DoubleType()
    return rows.mapInArrow(run, T.StructType([*(rows.schema[c] for c in kept), T.StructField(name, new_type)]))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit a model on the texts of ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_rows`` labels are used, those whose id has the smallest
    hashes; rows without an id or a label are left out.  The driver gets their features only.  Without
    any labels every score is 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("_label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # max_rows rows
    found = _map_features(rows, ["doc_id", "_label"], None, "features").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(found["features"]) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(x, found["_label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, kept: list[str] | None = None, name: str = "score") -> DataFrame:
    """``kept`` columns of ``docs`` (``doc_id`` if none are named) with the quality as ``name``, from 0 to 1 (good).

    Null and empty texts get the score of a text without words.  A kept column that is called ``name`` is replaced.
    """
    return _map_features(docs, [c for c in kept or ["doc_id"] if c != name], model, name)
