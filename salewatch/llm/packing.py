"""Packing of tokenised documents into sequences of a fixed length.

Documents are cut into full sequences and a rest.  The lengths of all rests
form a histogram, which is small however large the corpus is.  From the longest length
down, each length goes to the open packing pattern with the fewest tokens in
which it fits; a pattern stands for as many sequences as its count says.
Each document then finds its sequence from its length and its rank among the
documents of that length.
"""

from __future__ import annotations

import bisect
import os
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salewatch.llm.staging import staged
from salewatch.llm.words import BLANKS, BLOCK_BYTES, text_bytes, text_slices

#: Words whose ids a Python worker remembers, besides those of the last texts; of more, it keeps the more common half.
REMEMBERED_WORDS = 200_000
#: Words that are tokenised in one call; each takes about a kilobyte until the call's ids are read.
WORDS_AT_ONCE = 4096
#: Documents of one length are ranked within this many hash groups.
RANK_GROUPS = 64

# kinds of bytes; a mark after a letter always begins a new token
_OTHER, _BLANK, _LETTER, _MARK = range(4)


class WordTokenizer:
    """A tokenizer that drops white space and case, applied word by word with a memory of words.

    White space ends a token here, and so does a letter before a digit or a
    punctuation mark: "Word," is "word" and ",".  A text's ids are those of its
    words in a row.  Most words of a corpus occur often, and only new ones are
    tokenised.
    """

    _kept: dict[str, "WordTokenizer"] = {}

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        # tokens like <|endoftext|> stay whole, and only in their exact spelling
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = set((string.digits + string.punctuation).encode()) - set(b"".join(self.special))
        kinds = np.full(256, _OTHER, np.uint8)
        for kind, members in ((_BLANK, BLANKS), (_LETTER, string.ascii_letters.encode()), (_MARK, marks)):
            kinds[list(members)] = kind
        self.kinds = kinds.tobytes()
        # the ids of word i are ids[bounds[i]:bounds[i + 1]]; met[i] tells how many calls of encode had it
        self.known: dict[str, int] = {}
        self.ids, self.bounds, self.met = np.zeros(0, "<u4"), np.zeros(1, np.int64), np.zeros(0, np.int32)

    @classmethod
    def at(cls, path: str) -> "WordTokenizer":
        """The tokenizer of this file; a Python worker keeps it from task to task."""
        if path not in cls._kept:
            cls._kept[path] = cls(path)
        return cls._kept[path]

    def forget(self, most: int) -> None:
        """Keep only the ``most`` words that were met most often."""
        chosen = np.sort(np.argsort(-self.met, kind="stable")[:most])
        words = list(self.known)
        self.known = {words[i]: number for number, i in enumerate(chosen.tolist())}
        self.ids, self.bounds = self.ids_of(chosen)
        self.met = self.met[chosen]

    def ids_of(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these known words in a row, and where those of each word begin, with the end."""
        starts = self.bounds[word]
        sizes = self.bounds[word + 1] - starts
        at = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - at[:-1], sizes) + np.arange(at[-1])], at

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = []
        for at in range(0, len(texts), WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(texts[at : at + WORDS_AT_ONCE], add_special_tokens=False)
            found += [np.array(x.ids, dtype="<u4") for x in some]
        return found

    def learn(self, words: list[str]) -> None:
        """Tokenise new words.  Words of letters only make one piece each, so many go in one call."""
        plain = [w for w in words if w.isalpha()]
        other = [w for w in words if not w.isalpha()]
        ids, sizes = [self.ids], []
        for at in range(0, len(plain), 64):
            group = plain[at : at + 64]
            found = self._encode([" ".join(group)])
            stops = np.flatnonzero(self.ends[found[0]]) + 1
            if len(stops) == len(group):
                sizes += np.diff(stops, prepend=0).tolist()
            else:
                found = self._encode(group)
                sizes += map(len, found)
            ids += found
        found = self._encode(other)
        sizes += map(len, found)
        self.known.update(zip(plain + other, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate(ids + found)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64))
        self.met = np.append(self.met, np.zeros(len(words), np.int32))

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts in a row, and the bounds of each text among them."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes()
        lower = raw.lower()
        if not any(token in lower for token in self.special):
            raw = lower
        kind = np.frombuffer(raw.translate(self.kinds), np.uint8)
        inside = kind != _BLANK
        begins = inside.copy()
        begins[1:] &= (kind[:-1] == _BLANK) | ((kind[:-1] == _LETTER) & (kind[1:] == _MARK))
        edge = offsets[offsets < len(kind)]
        begins[edge] = inside[edge]
        bounds = np.searchsorted(np.flatnonzero(begins), offsets)
        packed = np.frombuffer(raw, np.uint8)[inside]
        starts = np.append(np.flatnonzero(begins[inside]), len(packed))
        words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(packed))
        return words.dictionary_encode(), bounds

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words, text_bounds = self.split(pa.array(texts, pa.large_string()))
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget(REMEMBERED_WORDS // 2)
        new = [w for w in distinct if w not in self.known]
        if new:
            self.learn(new)
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.met[numbers] += 1
        ids, at = self.ids_of(numbers[words.indices.to_numpy()])
        for start, end in pairwise(at[text_bounds].tolist()):
            yield ids[start:end].tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int, end_id: int) -> DataFrame:
    """Tokenise ``docs`` and cut each document into pieces of ``size`` tokens and a rest.

    A document's ids are those of its text and then ``end_id``; a null text is
    empty.  Returns per piece ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` and ``doc_tokens``.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.at(tokenizer_path)
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, size):
                    piece = ids[start * 4 : (start + size) * 4]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    schema = ", ".join(f"{name} long" for name in names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack_histogram(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Packing patterns ``(lengths, sequences)`` that hold ``counts[length]`` pieces of each length.

    Longest lengths come first, each into the pattern with the fewest tokens in
    it that still fits, as often as pieces and sequences last.
    """
    open_patterns: dict[int, list[tuple[list[int], int]]] = defaultdict(list)  # by tokens held
    held: list[int] = []  # the keys of open_patterns in order

    def add(lengths: list[int], n: int) -> None:
        total = sum(lengths)
        if total not in open_patterns:
            bisect.insort(held, total)
        open_patterns[total].append((lengths, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not held or held[0] + length > size:
                per = max(size // length, 1)
                if left >= per:
                    add([length] * per, left // per)
                    left %= per
                if left:
                    add([length] * left, 1)
                break
            total = held[0]
            lengths, n = open_patterns[total].pop()
            if not open_patterns[total]:
                del open_patterns[total]
                held.pop(0)
            per = min((size - total) // length, left)
            used = min(n, left // per)
            if n > used:
                add(lengths, n - used)
            add(lengths + [length] * per, used)
            left -= per * used
    return [pattern for total in held for pattern in open_patterns[total]]


def _slots(patterns: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length, where its pieces lie by rank: ``times`` pieces at ``offset`` of each sequence from ``first_sequence`` on."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for lengths, n in patterns:
        offset, at = 0, 0
        while at < len(lengths):
            times = 1
            while at + times < len(lengths) and lengths[at + times] == lengths[at]:
                times += 1
            length = lengths[at]
            rows.append((length, ranks[length], sequence, offset, times))
            ranks[length] += times * n
            offset += times * length
            at += times
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "first_sequence", "offset", "times"])


def pack_pieces(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    The driver gets one count for each length and hash group, ``size * RANK_GROUPS`` at most.
    """
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_GROUPS)))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("n")).toPandas()
    sizes = sizes.sort_values(["length", "_group"]).reset_index(drop=True)
    sizes["before"] = sizes.groupby("length")["n"].cumsum() - sizes["n"]
    before = np.zeros((size + 1, RANK_GROUPS), np.int64)
    before[sizes["length"], sizes["_group"]] = sizes["before"]
    counts = {int(k): int(v) for k, v in sizes.groupby("length")["n"].sum().items()}
    slots = _slots(pack_histogram(counts, size)).sort_values(["length", "rank"])
    table = {int(k): v.to_numpy() for k, v in slots.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, group: pd.Series, within: pd.Series) -> pd.DataFrame:
        rank = within.to_numpy() + before[length, group]
        out = np.zeros((len(length), 2), np.int64)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            found = table[int(value)]
            at = found[np.searchsorted(found[:, 1], rank[rows], side="right") - 1]
            turn = rank[rows] - at[:, 1]
            out[rows, 0] = at[:, 2] + turn // at[:, 4]
            out[rows, 1] = at[:, 3] + turn % at[:, 4] * value
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    order = Window.partitionBy("length", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("_within", (F.row_number().over(order) - 1).cast("long"))
    placed = ranked.withColumn("_at", place(F.col("length"), F.col("_group"), F.col("_within")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``size`` tokens.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``.
    Sequences are numbered from 0 and filled without gaps.  ``tokenizer_path``
    defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  An
    empty table gives an empty result.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(staged(token_pieces(docs, path, size, end_id), "token-pieces"), size)
