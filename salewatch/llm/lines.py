"""Removal of lines that many documents repeat.

Line hashes are range-partitioned and sorted by hash, then by document from the
largest id down, then by position.  One streaming pass over each partition sees
the documents of a line in order, keeps the lines of the first and marks those of
all others.  A line that fills several partitions is settled from one summary per
partition.  The result is a compressed keep bitmap per document; texts aren't moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.llm.columns import unused_names
from salewatch.llm.staging import staged

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DROPPED, OPEN, SUMMARY = 0, 1, 2

_KEPT = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")
_KEPT_ARROW = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
#: Texts that are Python strings at the same time.
ROWS_AT_ONCE = 256

_FOUND = "state int, h1 long, h2 long, doc long, row_key long, position int, docs long"
_NAMES = [field.split()[0] for field in _FOUND.split(", ")]


def line_key(line: Column) -> Column:
    """A line as it is compared: blanks stripped at both ends, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc`` (the id, null as the smallest) and ``row_key`` (tells rows of one id apart)."""
    return docs.select(
        F.coalesce(F.col("doc_id"), F.lit(-(2**63))).cast("long").alias("doc"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def _scan(min_docs: int):
    """The streaming pass over one sorted partition."""

    def found(state: int, rows: dict[str, np.ndarray], docs: int = 0) -> pa.RecordBatch:
        n = len(rows["doc"])
        columns = {"state": np.full(n, state, np.int32), **rows, "docs": np.full(n, docs, np.int64)}
        return pa.RecordBatch.from_arrays([pa.array(columns[name]) for name in _NAMES], _NAMES)

    def summary(group: dict) -> pa.RecordBatch:
        h1, h2 = group["key"]
        one = {"h1": h1, "h2": h2, "doc": group["first"], "row_key": 0}
        rows = {k: np.array([v], np.int64) for k, v in one.items()} | {"position": np.zeros(1, np.int32)}
        return found(SUMMARY, rows, group["docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: dict | None = None  # the line that the last batch ended in
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in _NAMES[1:-1]}
            new_line = np.ones(batch.num_rows, bool)
            new_line[1:] = (rows["h1"][1:] != rows["h1"][:-1]) | (rows["h2"][1:] != rows["h2"][:-1])
            new_doc = new_line.copy()
            new_doc[1:] |= rows["doc"][1:] != rows["doc"][:-1]
            key = (int(rows["h1"][0]), int(rows["h2"][0]))
            if group is not None and group["key"] != key:
                if group["opening"]:
                    yield summary(group)
                group = {"key": key, "docs": 0, "first": int(rows["doc"][0]), "opening": False, "held": []}
            elif group is None:
                group = {"key": key, "docs": 0, "first": int(rows["doc"][0]), "opening": True, "held": []}
            else:
                new_doc[0] = rows["doc"][0] != group["last"]
            starts = np.flatnonzero(new_line)
            line = np.cumsum(new_line) - 1
            seen = np.cumsum(new_doc)
            # which document of its line a row is in, from 1
            rank = seen - (seen[starts] - new_doc[starts])[line]
            rank[line == 0] += group["docs"]
            docs = np.maximum.reduceat(rank, starts)
            opening = (line == 0) & group["opening"]
            many = docs[line] >= min_docs
            drop = (rank > 1) & many & ~opening
            # a line that may go on in the next batch: rows of fewer than min_docs documents wait
            held = (rank > 1) & ~many & ~opening & (line == len(starts) - 1)
            group["docs"] = int(docs[0])
            if docs[0] >= min_docs:
                for part in group["held"]:
                    yield found(DROPPED, part)
                group["held"] = []
            for state, which in ((DROPPED, drop), (OPEN, opening)):
                if which.any():
                    yield found(state, {k: v[which] for k, v in rows.items()})
            if len(starts) > 1:
                if group["opening"]:
                    yield summary(group)
                key = (int(rows["h1"][-1]), int(rows["h2"][-1]))
                first = int(rows["doc"][starts[-1]])
                group = {"key": key, "docs": int(docs[-1]), "first": first, "opening": False, "held": []}
            group["last"] = int(rows["doc"][-1])
            if held.any():
                group["held"].append({k: v[held] for k, v in rows.items()})
        if group is not None:
            for part in group["held"]:
                yield found(OPEN, part)
            yield summary(group)

    return run


@F.pandas_udf(T.BinaryType())
def _bitmap(positions: pd.Series) -> pd.Series:
    def packed(dropped: np.ndarray) -> bytes:
        keep = np.ones(int(np.max(dropped)) // 8 * 8 + 8, np.uint8)
        keep[np.asarray(dropped)] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return positions.map(packed)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines to keep, for each document that loses any.

    A line whose key (see :func:`line_key`) has at least ``min_chars`` characters
    and is in at least ``min_docs`` documents stays only in the largest ``doc_id``
    that holds it, there with all its copies.  Returns ``doc``, ``row_key``
    and ``bitmap``: zlib-compressed bits, one per line from the first, 1 for keep; lines
    beyond its end are kept.  A null text is one empty line; a null id counts as the
    smallest; rows with one id count as one document.
    """
    lines = _keys(docs).select("doc", "row_key", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
    lines = lines.withColumn("line", line_key("line")).where(F.char_length("line") >= min_chars)
    hashed = lines.select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc", "row_key", "position"
    )
    order = ["h1", "h2", F.desc("doc")]
    ranged = hashed.repartitionByRange(*order).sortWithinPartitions(*order, "row_key", "position")
    marked = staged(ranged.mapInArrow(_scan(min_docs), _FOUND), "line-marks")
    # at most two summaries per partition
    totals = marked.where(F.col("state") == SUMMARY).groupBy("h1", "h2")
    totals = totals.agg(F.sum("docs").alias("all_docs"), F.max("doc").alias("keeper"))
    settled = (
        marked.where(F.col("state") == OPEN)
        .join(F.broadcast(totals), ["h1", "h2"])
        .where((F.col("all_docs") >= min_docs) & (F.col("doc") != F.col("keeper")))
    )
    columns = ["doc", "row_key", "position"]
    dropped = marked.where(F.col("state") == DROPPED).select(*columns).unionByName(settled.select(*columns))
    return dropped.groupBy("doc", "row_key").agg(_bitmap(F.collect_list("position")).alias("bitmap"))


@F.arrow_udf(_KEPT)
def _kept_lines(text: pa.Array, bitmap: pa.Array) -> pa.Array:
    """The lines that ``bitmap`` keeps, joined again, and their counts; null where there is no bitmap."""
    parts = []
    for at in range(0, len(text), ROWS_AT_ONCE):
        rows = []
        for value, packed in zip(text[at : at + ROWS_AT_ONCE].to_pylist(), bitmap[at : at + ROWS_AT_ONCE].to_pylist()):
            if packed is None:
                rows.append(None)
                continue
            lines = value.split("\n")
            n = len(lines)
            bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:n]
            lines = [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]
            rows.append({"text": "\n".join(lines), "n_lines": n, "n_dropped": n - len(lines)})
        parts.append(pa.array(rows, _KEPT_ARROW))
    return pa.concat_arrays(parts) if parts else pa.array([], _KEPT_ARROW)


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    See :func:`keep_bitmaps` for the rule.  All rows stay; a document may end up
    with an empty text.  Columns named ``n_lines`` and ``n_dropped`` are replaced.
    """
    doc, key, bitmap, row, kept_part = unused_names(docs, "doc", "key", "bitmap", "row", "kept")
    bitmaps = keep_bitmaps(docs, min_chars, min_docs).withColumnsRenamed({"doc": doc, "row_key": key, "bitmap": bitmap})
    keyed = docs.drop("n_lines", "n_dropped").withColumn(row, F.xxhash64("doc_id", "text"))
    own = F.coalesce(F.col("doc_id"), F.lit(-(2**63))) == F.col(doc)
    joined = keyed.join(bitmaps, own & (F.col(row) == F.col(key)), "left")
    # texts that lose nothing stay out of Python
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = joined.withColumn(kept_part, _kept_lines(F.when(F.col(bitmap).isNotNull(), text), F.col(bitmap)))
    n_lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    own_columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    texts = [F.coalesce(f"{kept_part}.text", text).alias(c) if c == "text" else F.col(f"`{c}`") for c in own_columns]
    return kept.select(
        *texts,
        F.coalesce(f"{kept_part}.n_lines", n_lines.cast("long")).alias("n_lines"),
        F.coalesce(f"{kept_part}.n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
    )
