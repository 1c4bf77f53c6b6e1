"""Removal of passages that an earlier document already has.

A passage counts when ``window`` consecutive words of it also stand in a
document with a smaller id.  Three steps find them:

1. Each window is filed under the smallest hash among its word groups of ``ANCHOR``
   words.  Neighbouring windows mostly share it, so they travel as one row, and
   equal windows always meet.
2. The rows are range-partitioned by that hash and the document id.  Each window's first
   document is found in one pass; a hash that spans partitions is settled by a
   grouped minimum instead.  This confirms the recurring passages.
3. The passages of each shard of documents go into an Aho-Corasick automaton over
   word numbers, and all documents of the shard are streamed through it to find every
   place that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.llm.staging import staged
from salewatch.llm.words import split_words, text_slices

ANCHOR = 5
LEAST = -(2**63)
CLOSED, OPEN = 0, 1

_FILED = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("at", pa.int32()), ("windows", pa.binary())])
_FOUND = pa.schema(
    [("state", pa.int32()), ("doc", pa.int64()), ("first", pa.int32()), ("count", pa.int32())]
    + [("owner", pa.int64()), ("mark", pa.int64())]
)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


def _file_windows(window: int):
    """Rows of neighbouring windows that share an anchor hash, with each window's own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes, bounds = words.windows(window)
            if not len(hashes):
                continue
            groups, group_bounds = words.windows(ANCHOR)
            counts = np.diff(bounds)
            place = np.arange(len(hashes)) - np.repeat(bounds[:-1], counts)  # within the document
            first = np.repeat(group_bounds[:-1], counts) + place
            anchor = groups[first]
            for step in range(1, window - ANCHOR + 1):
                np.minimum(anchor, groups[first + step], out=anchor)
            new = np.ones(len(hashes), bool)
            new[1:] = anchor[1:] != anchor[:-1]
            new[bounds[:-1][counts > 0]] = True
            starts = np.flatnonzero(new)
            offsets = np.append(starts, len(hashes)).astype(np.int32) * 8
            windows = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes.astype("<i8"))]
            )
            doc = np.repeat(batch.column("doc").to_numpy(zero_copy_only=False), counts)
            columns = [anchor[starts].view(np.int64), doc[starts], place[starts].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), windows], schema=_FILED)

    return run


def _find_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that an earlier document has, from rows sorted by anchor and document.

    Of an anchor that may go on in another partition, the first document's windows are also
    returned as ``OPEN``, since an earlier partition may have them.
    """

    def found(state: int, **columns: np.ndarray) -> pa.RecordBatch:
        n = len(columns["doc"])
        filled = {"state": np.full(n, state)} | columns
        arrays = [pa.array(filled.get(f.name, np.zeros(n, np.int64))).cast(f.type) for f in _FOUND]
        return pa.RecordBatch.from_arrays(arrays, schema=_FOUND)

    def settle(rows: pa.Table, is_open: bool) -> Iterator[pa.RecordBatch]:
        anchor, doc, at = (rows.column(c).to_numpy() for c in ("anchor", "doc", "at"))
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        if not is_open:  # anchors of one document only can't repeat anything
            ends = np.append(starts[1:], len(anchor))
            keep = np.repeat(doc[starts] != doc[ends - 1], ends - starts)
            if not keep.any():
                return
            rows, anchor, doc, at = rows.filter(pa.array(keep)), anchor[keep], doc[keep], at[keep]
        windows = rows.column("windows")
        sizes = pc.binary_length(windows).to_numpy() // 8
        mark = np.frombuffer(b"".join(windows.to_pylist()), "<i8")
        row = np.repeat(np.arange(len(doc)), sizes)
        place = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, first, which = np.unique(mark, return_index=True, return_inverse=True)
        owner = doc[row[first]][which]
        if is_open:
            head = np.flatnonzero(doc[row] == owner)
            columns = {"doc": doc[row[head]], "first": place[head], "mark": mark[head]}
            yield found(OPEN, count=np.ones(len(head)), **columns)
        late = np.flatnonzero(doc[row] > owner)
        if not len(late):
            return
        runs = np.flatnonzero(np.append(True, (np.diff(late) > 1) | (np.diff(row[late]) > 0)))
        begin = late[runs]
        count = np.diff(np.append(runs, len(late)))
        owners = np.maximum.reduceat(owner[late], runs)
        yield found(CLOSED, doc=doc[row[begin]], first=place[begin], count=count, owner=owners, mark=mark[begin])

    held: list[pa.RecordBatch] = []  # the last anchor's rows; a partition bounds them
    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column("anchor").to_numpy()
        changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
        if held and held[0].column("anchor")[0].as_py() != anchor[0]:
            yield from settle(pa.Table.from_batches(held), opening)
            held, opening = [], False
        if len(changes):
            yield from settle(pa.Table.from_batches([*held, batch.slice(0, changes[0])]), opening)
            held, opening = [], False
            if len(changes) > 1:
                yield from settle(pa.Table.from_batches([batch.slice(changes[0], changes[-1] - changes[0])]), False)
            batch = batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield from settle(pa.Table.from_batches(held), True)


def _cut_passages(window: int):
    """Find the passages in every document of a shard with an automaton, and drop the words they cover."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes, bounds = words.windows(window)
            hashes = hashes.view(np.int64)
            numbers = words.hashes >> np.uint64(32)  # the automaton takes symbols of 32 bits
            docs = pc.fill_null(batch.column("doc_id"), LEAST).to_pylist()
            passages: dict[tuple[int, ...], int] = {}
            for i, marks in enumerate(batch.column("passages").to_pylist()):
                for mark in marks or ():
                    at = bounds[i] + mark["first"]
                    # another row may have the same id but another text
                    if at < bounds[i + 1] and hashes[at] == mark["mark"]:
                        a = words.bounds[i] + mark["first"]
                        key = tuple(numbers[a : a + mark["count"] + window - 1].tolist())
                        passages[key] = min(mark["owner"], passages.get(key, mark["owner"]))
            automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
            known = np.zeros(1 << 20, bool)
            for key, owner in passages.items():
                automaton.add_word(key, (len(key), owner))
                known[np.array(key) & (len(known) - 1)] = True
            automaton.make_automaton()
            known = known[numbers & np.uint64(len(known) - 1)]
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = (text or "").encode().split()  # bytes split at the same blanks
                covered = np.zeros(len(own) + 1, np.int64)
                # passages lie in runs of words that all occur in passages
                edges = np.diff(np.concatenate([[0], known[words.bounds[i] : words.bounds[i + 1]], [0]]).astype(np.int8))
                for a, b in zip(np.flatnonzero(edges > 0).tolist(), np.flatnonzero(edges < 0).tolist()):
                    if b - a < window:
                        continue
                    stretch = tuple(numbers[words.bounds[i] + a : words.bounds[i] + b].tolist())
                    for end, (length, owner) in automaton.iter(stretch) if passages else ():
                        if owner < docs[i]:
                            covered[a + end + 1 - length] += 1
                            covered[a + end + 1] -= 1
                keep = np.cumsum(covered)[:-1] == 0
                kept = b" ".join(compress(own, keep.tolist())).decode()
                rows.append((batch.column("doc_id")[i].as_py(), kept, len(own), len(own) - int(keep.sum())))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run, _ddl(schema)


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Take words out of ``docs`` that ``window`` words of a document with a smaller ``doc_id`` cover.

    Words are runs of characters other than space and ``\\x09-\\x0D``.  Windows are judged
    on the input, not on what is left.  Returns ``doc_id``, ``text`` (the kept words joined by one space),
    ``n_words`` (before) and ``n_removed``.  A null text has no words; a null id
    counts as the smallest; rows with one id don't repeat each other.
    """
    rows = docs.select(F.coalesce(F.col("doc_id"), F.lit(LEAST)).cast("long").alias("doc"), "text")
    filed = rows.mapInArrow(_file_windows(window), _ddl(_FILED))
    ranged = filed.repartitionByRange("anchor", "doc").sortWithinPartitions("anchor", "doc")
    marks = staged(ranged.mapInArrow(_find_first, _ddl(_FOUND)), "passage-marks")
    still_open = marks.where(F.col("state") == OPEN).drop("owner")
    owners = still_open.groupBy("mark").agg(F.min("doc").alias("owner"), F.max("doc").alias("_last")).where("owner < _last")
    settled = still_open.join(owners, "mark").where(F.col("doc") > F.col("owner"))
    columns = ["doc", "first", "count", "owner", "mark"]
    late = marks.where(F.col("state") == CLOSED).select(*columns).unionByName(settled.select(*columns))
    passages = late.groupBy("doc").agg(F.collect_list(F.struct(*columns[1:])).alias("passages"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    own = F.coalesce(F.col("doc_id"), F.lit(LEAST)) == F.col("doc")
    run, schema = _cut_passages(window)
    return texts.join(passages, own, "left").select("doc_id", "text", "passages").mapInArrow(run, schema)
