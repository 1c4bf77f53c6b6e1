"""Word and shingle hashes of many texts at once, computed on Arrow buffers with numpy.

A word is a run of bytes other than space and ``\\x09-\\x0D``, or other than the separators asked for.  Hashes have 64
bits: a polynomial over the bytes, then a bit mixer.  Equal words have equal
hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time; it bounds the memory of the numpy work arrays.
BLOCK_BYTES = 1 << 20

BLANKS = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Powers:
    """Powers of the polynomial's base and of its inverse, as far as needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from one running sum."""
    up, down = _powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts in order.

    ``bounds[i]:bounds[i + 1]`` are those of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size`` consecutive words of one text, with text bounds as above."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        return _range_hashes(self.hashes, first, first + size), bounds


def text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and where each begins, with the end; null counts as empty."""
    text = pc.fill_null(text.cast(pa.large_string()), "")
    offsets = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
    raw = text.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(text: pa.Array, lower: bool = False, separators: bytes = BLANKS) -> Words:
    """Find and hash the words of every text.  ``lower`` folds A-Z only."""
    data, offsets = text_bytes(text)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edge] = inside[edge]
    stops[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    table = _BYTE_LOWER if lower else _BYTE
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        hashes[at:to] = _range_hashes(table[data[low : ends[to - 1]]], starts[at:to] - low, ends[at:to] - low)
        at = to
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets, side="left"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` text bytes, or one longer text.

    After each batch, Arrow gives the memory that it no longer uses back to the system, as an executor's other processes need it.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(at, to - at)
            at = to
        pa.default_memory_pool().release_unused()
