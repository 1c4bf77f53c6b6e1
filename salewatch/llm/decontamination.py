"""Search for benchmark items inside documents, edits included.

Texts are compared as word sequences, without case and punctuation; in scripts
without spaces between words, each character counts as a word.  A document
holds an item when some stretch of it is at most ``(1 - similarity) * words`` edits away
from the item, an edit being one word inserted, deleted or replaced.

A window as long as the item is embedded by a random walk (CGK): the walk reads a word at each
step and goes on to the next word or stays, as a random bit for that step and
word says.  Sequences a few edits apart give embeddings that differ in few
places, so samples of a few places find them as equal keys.  Repeated walks and
samples bring the recall to the target, and the exact edit distance decides.

The longer two sequences are, the further their walks drift apart.  Long items are therefore
searched for in pieces: at least one piece has no more than its share of the edits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.llm.spotsigs import SEPARATORS
from salewatch.llm.words import Words, mix, split_words, text_bytes, text_slices

#: Characters of scripts that don't part words, and their punctuation.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
WIDE_MARKS = r"[\x{3000}-\x{3003}\x{3008}-\x{3011}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
#: Items that are searched for in one pass over the documents; more take more passes.
BLOCK_ITEMS = 20_000
SAMPLED = 3
#: Longer items are cut into pieces of this many words at most.
PIECE_WORDS = 30


def _words(text: pa.Array) -> Words:
    """Words without case and punctuation."""
    text = pc.utf8_lower(text.cast(pa.large_string()))
    if (text_bytes(text)[0] >= 0xE0).any():  # all such characters have three bytes or more
        text = pc.replace_substring_regex(pc.replace_substring_regex(text, WIDE_MARKS, " "), UNSPACED, r" \1 ")
    return split_words(text, separators=SEPARATORS)


def _embed(words: np.ndarray, walks: int) -> np.ndarray:
    """CGK embeddings of sequences (rows) of equal length: for each walk (column) its sampled places as one key."""
    n, size = words.shape
    steps = 2 * size
    chosen = np.zeros((steps, walks), bool)
    for walk in range(walks):
        chosen[np.random.default_rng([walk, size]).choice(steps, min(SAMPLED, steps), replace=False), walk] = True
    padded = np.concatenate([words, np.zeros((n, 1), np.uint64)], axis=1)
    at, rows = np.zeros((n, walks), np.int64), np.arange(n)[:, None]
    key = np.full((n, walks), size, np.uint64)
    salts = mix(np.arange(1, walks + 1, dtype=np.uint64))
    for step in range(int(np.flatnonzero(chosen.any(1))[-1]) + 1):
        word = padded[rows, at]
        if (now := np.flatnonzero(chosen[step])).size:
            key[:, now] = mix(key[:, now] + word[:, now])
        # a multiply and shift gives a fair bit for each step, walk and word
        bit = ((word ^ salts) * np.uint64(2 * step + 0x9E3779B97F4A7C15)) >> np.uint64(63)
        at = np.minimum(at + bit.astype(np.int64), size)
    return key


def _allowed(size: int, similarity: float) -> int:
    return int((1 - similarity) * size + 1e-9)


@lru_cache(maxsize=None)
def _walks(size: int, allowed: int, recall: float) -> int:
    """Walks that find this share of random sequences of ``size`` words with ``allowed`` edits, for each kind of edit."""
    rng = np.random.default_rng(size)
    trials = math.ceil(20 / (1 - recall))
    most = 1
    for kind in ("replaced", "inserted", "deleted") if allowed else ():
        one = rng.integers(1, 1 << 62, (trials, size + allowed), np.uint64)
        new = rng.integers(1, 1 << 62, (trials, allowed), np.uint64)
        two = np.empty((trials, size), np.uint64)
        for i in range(trials):
            at = rng.choice(size, allowed, replace=False)
            if kind == "replaced":
                two[i] = one[i, :size]
                two[i, at] = new[i]
            else:
                two[i] = (np.insert(one[i], at, new[i]) if kind == "inserted" else np.delete(one[i], at))[:size]
        walks, needed = 16, 17
        while needed > walks:
            walks *= 2
            same = _embed(one[:, :size], walks) == _embed(two, walks)
            first = np.where(same.any(1), same.argmax(1), walks)
            needed = int(np.sort(first)[math.ceil(recall * trials) - 1]) + 1
        most = max(most, needed)
    return most


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(mix(words[:-1]) + words[1:])


def edits_within(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest edits between ``item`` and any stretch of ``words``, and where that stretch ends."""
    row = np.zeros(len(words) + 1, np.int64)
    places = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(new - places) + places  # insertions
    end = int(np.argmin(row))
    return int(row[end]), end


@dataclass
class Items:
    """A block of benchmark items, ready to search for."""

    ids: list[int | None]
    words: list[np.ndarray]
    similarity: float
    recall: float

    def __post_init__(self) -> None:
        self.allowed = [_allowed(len(w), self.similarity) for w in self.words]
        pieces: list[np.ndarray] = []
        self.part_of: list[tuple[int, int]] = []  # each piece's item and its first word there
        self.by_size: dict[int, list[int]] = defaultdict(list)
        self.single: dict[int, list[int]] = defaultdict(list)  # items of one word have no word pairs
        for item, words in enumerate(self.words):
            if len(words) == 1:
                self.single[int(words[0])].append(item)
                continue
            at = 0
            for piece in np.array_split(words, math.ceil(len(words) / PIECE_WORDS)):
                self.by_size[len(piece)].append(len(pieces))
                self.part_of.append((item, at))
                pieces.append(piece)
                at += len(piece)
        # the sizes of the pieces that have each word pair: sizes[first[i]:first[i + 1]] belong to pairs[i]
        sizes = np.array([len(w) for w in pieces for _ in w[1:]], np.int64)
        pairs = np.concatenate([_pairs(w) for w in pieces]) if pieces else np.zeros(0, np.uint64)
        both = np.unique(np.stack([pairs, sizes.astype(np.uint64)]), axis=1)
        self.pairs, first = np.unique(both[0], return_index=True)
        self.first, self.sizes = np.append(first, both.shape[1]), both[1].astype(np.int64)
        self.filter = np.zeros(1 << 20, bool)  # tells most other pairs at a glance
        self.filter[self.pairs & np.uint64(len(self.filter) - 1)] = True
        self.walks = {size: _walks(size, _allowed(size, self.similarity), self.recall) for size in self.by_size}
        self.keys: dict[tuple[int, int], dict[int, list[int]]] = {}
        for size, members in self.by_size.items():
            embedded = _embed(np.stack([pieces[i] for i in members]), self.walks[size])
            for walk in range(self.walks[size]):
                keys = self.keys[size, walk] = defaultdict(list)
                for i, key in zip(members, embedded[:, walk].tolist()):
                    keys[key].append(i)

    def search(self, text: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """``(text, item, edits, end)`` for each item that a text holds; ``end`` counts the text's words up to there."""
        words = _words(text)
        total = len(words.hashes)
        if self.single:
            places = np.flatnonzero(np.isin(words.hashes, np.array(list(self.single), np.uint64)))
            texts = np.searchsorted(words.bounds, places, side="right") - 1
            seen = np.unique(np.stack([texts.astype(np.uint64), words.hashes[places]]), axis=1, return_index=True)[1]
            for at, doc in zip(places[seen].tolist(), texts[seen].tolist()):
                yield from ((doc, item, 0, at + 1 - int(words.bounds[doc])) for item in self.single[int(words.hashes[at])])
        if total < 2 or not len(self.pairs):
            return
        stop = np.repeat(words.bounds[1:], np.diff(words.bounds))  # where each word's text ends
        pairs = _pairs(words.hashes)
        place = np.flatnonzero(self.filter[pairs & np.uint64(len(self.filter) - 1)] & (stop[1:] == stop[:-1]))
        which = np.minimum(np.searchsorted(self.pairs, pairs[place]), len(self.pairs) - 1)
        known = self.pairs[which] == pairs[place]
        place, which = place[known], which[known]
        counts = self.first[which + 1] - self.first[which]
        index = np.repeat(self.first[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        sizes, place = self.sizes[index], np.repeat(place, counts)
        order = np.argsort(sizes, kind="stable")
        sizes, place = sizes[order], place[order]
        padded = np.append(words.hashes, np.uint64(0))
        found: dict[tuple[int, int], set[int]] = defaultdict(set)  # where items may begin
        for size in self.by_size:
            allowed = _allowed(size, self.similarity)
            own = place[np.searchsorted(sizes, size) : np.searchsorted(sizes, size, side="right")]
            # an edit breaks two word pairs at most, so a stretch near a piece has this many of its pairs
            least = max(size - 1 - 2 * allowed, 1)
            span = size + allowed - 1  # word pairs in the longest such stretch
            low, high = own[: max(len(own) - least + 1, 0)], own[least - 1 :]
            near = (high - low < span) & (stop[low] == stop[high])
            low, high = low[near], high[near]
            if not len(low):
                continue
            begin = np.maximum(high - span + 1, words.bounds[np.searchsorted(words.bounds, low, side="right") - 1])
            reach = low - begin + 1
            starts = np.unique(np.repeat(begin - np.cumsum(reach) + reach, reach) + np.arange(reach.sum()))
            for at in range(0, len(starts), 1 << 12):
                some = starts[at : at + (1 << 12)]
                index = some[:, None] + np.arange(size)
                index[index >= stop[some][:, None]] = total
                embedded = _embed(padded[index], self.walks[size])
                for walk in range(self.walks[size]):
                    keys = self.keys[size, walk]
                    hits = np.flatnonzero(np.isin(embedded[:, walk], np.array(list(keys), np.uint64)))
                    for start, key in zip(some[hits].tolist(), embedded[hits, walk].tolist()):
                        for piece in keys[key]:
                            item, before = self.part_of[piece]
                            found[int(stop[start]), item].add(start - before)
        for (end, item), starts in found.items():
            doc = int(np.searchsorted(words.bounds, end - 1, side="right")) - 1
            begin = int(words.bounds[doc])
            size, allowed = len(self.words[item]), self.allowed[item]
            best = None
            places = sorted(starts)
            at = 0
            while at < len(places):  # neighbouring windows are checked together
                low = high = places[at]
                at += 1
                while at < len(places) and places[at] <= high + size:
                    high = places[at]
                    at += 1
                # edits before a piece and inside it both move the item's start
                low = max(low - 2 * allowed, begin)
                edits, to = edits_within(self.words[item], words.hashes[low : min(high + size + 2 * allowed, end)])
                if edits <= allowed and (best is None or edits < best[0]):
                    best = (edits, low + to - begin)
            if best:
                yield doc, item, *best


def _blocks(benchmark: DataFrame, similarity: float, recall: float) -> Iterator[Items]:
    """The benchmark in blocks of ``BLOCK_ITEMS``; the driver holds one of them at a time."""
    ids, texts = [], []

    def block() -> Items:
        words = _words(pa.array(texts, pa.large_string()))
        each = [words.hashes[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
        known = [(i, w) for i, w in zip(ids, each) if len(w)]
        return Items([i for i, _ in known], [w for _, w in known], similarity, recall)

    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        if len(ids) == BLOCK_ITEMS:
            yield block()
            ids, texts = [], []
    if ids:
        yield block()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns one row per document row and item found: ``doc_id``, ``item_id``, ``edits``
    and ``end_word`` (words of the document up to the end of the passage).
    Null and empty texts hold nothing, and items without words are nowhere.  Items of fewer than five words allow no edits
    at the default similarity.  They can also stand in a text by chance, so leave them out of ``benchmark`` if that is too strict.
    """
    schema = "doc_id long, item_id long, edits int, end_word int"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                ids = batch.column("doc_id")
                rows = [(ids[d].as_py(), items.ids[i], edits, end) for d, i, edits, end in items.search(batch.column("text"))]
                if rows:
                    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
                    names = ["doc_id", "item_id", "edits", "end_word"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        return run

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    for items in _blocks(benchmark, similarity, recall):
        found = found.unionByName(texts.mapInArrow(search(items), schema))
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept; see :func:`benchmark_matches`."""

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "text"):
                keep = np.ones(batch.num_rows, bool)
                keep[[doc for doc, *_ in items.search(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        return run

    for items in _blocks(benchmark, similarity, recall):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs
