"""Whitening embeddings: principal components of a vector table, each scaled to unit variance.

The covariance is never summed up as a matrix.  Every task keeps a spectrum,
the eigenvalues and eigenvectors of the scatter of the vectors that it has
seen, and changes it by centred rank-one updates, whose new eigenvalues are
the roots of a secular equation.  Spectra of different tasks are combined in
the same way, one eigenvector after the other.  One more pass over the
vectors then projects them on the basis found and solves the small problem left there
(Rayleigh and Ritz's method), which removes the rounding errors of the updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salewatch.staging import staged

#: So many spectra are combined by one task.
FAN_IN = 16
#: Vectors handled at a time.
ROWS = 8192
_SPECTRUM = "n long, mean array<double>, values array<double>, vectors array<double>"
_TINY = np.finfo(float).eps


def _secular_roots(d: np.ndarray, z: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + rho * sum(z**2 / (d - x)) = 0`` for rising, distinct ``d``, ``z`` without zeros and ``rho > 0``.

    Each root lies above its ``d`` and below the next.  It is sought by halving,
    measured from the nearer of the two, so that differences to them stay exact.
    Returns the roots and the matrix of ``d[i] - root[j]``.
    """
    weight = rho * z**2
    gap = np.append(np.diff(d), weight.sum())
    middle = 1 + (weight[:, None] / ((d[:, None] - d[None, :]) - gap / 2)).sum(axis=0)
    # the sum rises from minus to plus infinity between two neighbours
    near_next = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    origin = np.where(near_next, np.append(d[1:], 0), d)
    apart = d[:, None] - origin[None, :]
    low, high = np.where(near_next, -gap / 2, 0.0), np.where(near_next, 0.0, np.where(middle < 0, gap, gap / 2))
    # the distance from the origin can be tiny, so its exponent is halved as well as its value
    for _ in range(120):
        size = np.sqrt(np.abs(low) * np.abs(high))
        x = np.where(size > 0, np.where(near_next, -size, size), (low + high) / 2)
        x = np.where((x > low) & (x < high), x, (low + high) / 2)
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weight[:, None] / (apart - x)).sum(axis=0) > 0
        high, low = np.where(above, x, high), np.where(above, low, x)
        if np.all(high - low <= 2 * _TINY * np.maximum(np.abs(high), np.abs(low))):
            break
    x = (low + high) / 2
    return origin + x, apart - x


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues (rising) and eigenvectors (columns) of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def rank_one(self, v: np.ndarray, rho: float = 1.0) -> None:
        """Add ``rho * outer(v, v)`` to the scatter."""
        z = self.vectors.T @ v
        scale = max(self.values[-1], rho * float(z @ z))
        if scale <= 0:
            return
        limit = 8 * _TINY * scale
        active = rho * np.abs(z) * np.sqrt(z @ z) > limit  # the others keep their eigenpairs
        picked = np.flatnonzero(active)
        # of two equal eigenvalues, a rotation leaves one without a part in the update
        for a, b in zip(picked[:-1], picked[1:]):
            if self.values[b] - self.values[a] <= limit:
                length = np.hypot(z[a], z[b])
                c, s = z[b] / length, z[a] / length
                turned = self.vectors[:, [a, b]] @ np.array([[c, s], [-s, c]])
                self.vectors[:, [a, b]], z[a], z[b] = turned, 0.0, length
                active[a] = False
        picked = np.flatnonzero(active)
        if len(picked):
            d = self.values[picked]
            roots, apart = _secular_roots(d, z[picked], rho)
            # the update that has exactly these roots, which keeps the eigenvectors at right angles
            others = d[:, None] - d[None, :] + np.eye(len(d))
            ratio = -apart / np.where(np.eye(len(d), dtype=bool), 1.0, others)
            exact = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.sign(z[picked])
            turn = exact[:, None] / apart
            turn /= np.linalg.norm(turn, axis=0)
            self.vectors[:, picked] = self.vectors[:, picked] @ turn
            self.values[picked] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, rows: np.ndarray) -> None:
        """Add vectors.  Their triangular factor has the same scatter in as many rows as there are dimensions."""
        n, mean = len(rows), rows.mean(axis=0)
        for row in np.linalg.qr(rows - mean, mode="r"):
            self.rank_one(row)
        self._shift(n, mean)

    def merge(self, other: Spectrum) -> None:
        """Add the vectors that another spectrum stands for."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.rank_one(vector, value)
        self._shift(other.n, other.mean)

    def _shift(self, n: int, mean: np.ndarray) -> None:
        """Account for the distance between the means of two groups that become one."""
        if self.n:
            self.rank_one(mean - self.mean, self.n * n / (self.n + n))
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def to_batch(self) -> pa.RecordBatch:
        columns = [[self.n], [self.mean], [self.values], [self.vectors.ravel()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["n", "mean", "values", "vectors"])


def _rows(batch: pa.RecordBatch, column: str, size: int) -> np.ndarray:
    """An array column as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS))


def spectrum(vectors: DataFrame, column: str, size: int) -> Spectrum:
    """The spectrum of all vectors, without any task or the driver holding more than ``FAN_IN`` spectra at a time."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in _slices(batches):
            found.add(_rows(batch, column, size).astype(float))
        if found.n:
            yield found.to_batch()

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for batch in batches:
            for row in batch.to_pylist():
                found.merge(_from_row(row, size))
        if found.n:
            yield found.to_batch()

    found = staged(vectors.select(column).mapInArrow(seen, _SPECTRUM), "spectra")
    left = found.count()
    while left > 1:
        left = -(-left // FAN_IN)
        # dealt in turn, so that each task gets its share
        found = staged(found.repartition(left).mapInArrow(combined, _SPECTRUM), "spectra")
        left = min(left, found.count())
    rows = found.collect()
    return _from_row(rows[0].asDict(), size) if rows else Spectrum.empty(size)


def _from_row(row: dict, size: int) -> Spectrum:
    mean, values = np.array(row["mean"]), np.array(row["values"])
    return Spectrum(row["n"], mean, values, np.array(row["vectors"]).reshape(size, size))


def _covariance(vectors: DataFrame, column: str, size: int, project) -> np.ndarray:
    """Covariance of projected vectors: each task sums up its own outer products, and Spark adds the sums by entry.

    ``project`` maps a matrix of vectors to one of projections with mean zero.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in _slices(batches):
            y = project(_rows(batch, column, size))
            n, total = n + len(y), total + y.T @ y
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel()), pa.array([n] * total.size)], names=["at", "total", "n"]
            )

    entries = vectors.select(column).mapInArrow(products, "at long, total double, n long")
    # as many rows as the matrix has entries
    found = entries.groupBy("at").agg((F.sum("total") / F.sum("n")).alias("value")).orderBy("at").toPandas()["value"].to_numpy()
    width = int(round(len(found) ** 0.5))
    return found.reshape(width, width)


@dataclass
class Whitening:
    """A fitted model: ``variances`` fall, ``components`` has one unit vector per row."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors; the mean is taken off before anything is rounded."""
        return _centred(rows, self.n, self.sums) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    whole, rest = sums // n, sums % n
    return (rows - whole) - rest / n


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))  # NaN is above infinity
    return F.coalesce(column.isNotNull() & (F.size(column) > 0) & finite, F.lit(False))


def of_common_length(vectors: DataFrame, column: str) -> DataFrame:
    """Only the vectors of the most frequent length; of two equally frequent ones, the longer."""
    lengths = vectors.groupBy(F.size(column).alias("size")).count()
    best = lengths.agg(F.max(F.struct("count", "size")).alias("best")).first()["best"]
    return vectors.where(F.size(column) == best["size"]) if best else vectors


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Fit the leading components of a table of whole-number vectors (``array<long>``) of one length.

    Entries without variance give no component, so there can be fewer than
    asked for, or none if all vectors are equal.  An empty table gives no model.
    Signs are fixed by each component's largest entry, which is positive.
    """
    entries = vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at")
    sums = {r["at"]: (r["n"], r["s"]) for r in entries.agg(F.count("*").alias("n"), F.sum("x").alias("s")).collect()}
    if not sums:
        return None
    size, n = len(sums), sums[0][0]
    total = np.array([sums[i][1] for i in range(size)], dtype=np.int64)
    basis = spectrum(vectors, column, size).vectors
    inner = _covariance(vectors, column, size, lambda rows: _centred(rows, n, total) @ basis)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-values)
    values, found = values[order], (basis @ turn)[:, order].T
    kept = min(components, int((values > size * _TINY * max(values[0], 0)).sum()))
    found = found[:kept] / np.linalg.norm(found[:kept], axis=1, keepdims=True)
    found *= np.sign(found[np.arange(kept), np.abs(found).argmax(axis=1)])[:, None]
    return Whitening(n, total, values[:kept], found, float(np.trace(inner)))


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add the whitened coordinates, one per component, as an array column; a column of that name is replaced."""
    size = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            y = model.project(_rows(batch, column, size))
            offsets = pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1])
            yield batch.append_column(name, pa.ListArray.from_arrays(offsets, pa.array(y.ravel())))

    rest = vectors.drop(name)
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(project, f"{fields}, `{name}` array<double>")


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity, at its worst entry."""
    return float(np.abs(_covariance(vectors, column, len(model.sums), model.project) - np.eye(len(model.variances))).max())
