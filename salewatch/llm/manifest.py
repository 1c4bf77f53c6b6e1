"""A Merkle manifest: one digest that vouches for every row, and short proofs for single rows.

The rows of a group (such as one source) are the leaves of a tree in which
every ``FANOUT`` consecutive nodes of a level have a parent, until one is left.
The nodes are kept as a log in the order in which they get complete: a node
follows right after its last child (postorder).  So each aligned block of
leaves fills one stretch of the log, which one task can write without knowing
the rest, and where a node lies follows from how many nodes are complete
before it.  Proofs look siblings up at these positions.

A log has one row per stretch: ``tree`` (a number for each group) and its number of ``leaves``, the position of the
stretch's ``last`` node with that node's ``level`` and index, ``node``, and the digests of the whole stretch, ``nodes``, 32 bytes each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salewatch.operators.running import look_up, running_totals
from salewatch.staging import staged

FANOUT = 3
#: A block of leaves has this many levels above it, and so FANOUT ** HEIGHT leaves.
HEIGHT = 5
_DIGEST = 32
_LOG = "tree long, leaves long, last long, level int, node long, nodes binary"
_LOG_COLUMNS = [field.split()[0] for field in _LOG.split(", ")]
_LOG_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]


def value_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of several values in hexadecimal: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parent(children: list[bytes]) -> bytes:
    return hashlib.sha256("".join(c.hex() for c in children).encode()).digest()


def levels(leaves: int) -> int:
    """How many levels a tree of so many leaves has above them."""
    found = 0
    while leaves > 1:
        leaves, found = -(-leaves // FANOUT), found + 1
    return found


def position(level: int, index: int, leaves: int) -> int:
    """Where node ``index`` of ``level`` lies in the log of a tree with so many leaves.

    Before its last leaf lie all leaves to the left and every node complete by
    then; after it come that leaf's ancestors, one per level.
    """
    leaf = min((index + 1) * FANOUT**level, leaves) - 1
    at, complete = leaf + level, leaf // FANOUT
    while complete:
        at, complete = at + complete, complete // FANOUT
    return at


def _siblings(level: int, index: int, leaves: int) -> Iterator[int]:
    """Indexes of the nodes that share a parent with this one, itself included."""
    first = index - index % FANOUT
    return range(first, min(first + FANOUT, -(-leaves // FANOUT**level)))


def number_leaves(rows: DataFrame, by: str, order: Sequence[str]) -> DataFrame:
    """Add ``tree``, ``leaf_no`` (from 0 in its tree) and ``leaves`` (of its tree).

    Each value of ``by``, null included, is a tree, whose rows are ordered by ``order`` with nulls first.  A tree's number is the
    place of its first leaf among all rows, so the numbers rise with the values of ``by``.
    Columns of these names, and ``before`` and ``after``, which proofs add, are replaced.
    """
    own = {"tree", "leaf_no", "leaves", "before", "after", "_place", "_block"} - {by, *order}
    placed = running_totals(rows.drop(*own), [F.col(c).asc_nulls_first() for c in [by, *order]], {"_place": F.lit(1)})
    placed = staged(placed, "leaves")
    trees = placed.groupBy(by).agg((F.min("_place") - 1).alias("tree"), F.count("*").alias("leaves"))
    return look_up(placed, trees, [by]).withColumn("leaf_no", F.col("_place") - 1 - F.col("tree")).drop("_place")


def _build(digests: list[bytes], base: int, height: int, start: int, leaves: int) -> list[tuple[int, int, int, bytes]]:
    """Position, level, index and digest of all nodes above one aligned block of level ``base``, in log order.

    ``start`` is the index of the block's first node.  Leaves are part of their block; higher nodes are already in the log.
    """
    found = [(0, start + i, h) for i, h in enumerate(digests)] if base == 0 else []
    for level in range(base + 1, min(base + height, levels(leaves)) + 1):
        digests = [_parent(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        start //= FANOUT
        found += [(level, start + i, h) for i, h in enumerate(digests)]
    return sorted((position(level, i, leaves), level, i, h) for level, i, h in found)


def _writer(base: int, height: int) -> Callable[[pa.Table], pa.Table]:
    """Makes the log's rows of one block: a stretch with all its leaves, or single nodes above level ``base``."""

    def write(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        tree, leaves, start = (block[c][0].as_py() for c in ("tree", "leaves", "node"))
        built = _build(block["digest"].to_pylist(), base, height, start, leaves)
        runs = [built] if base == 0 else [[node] for node in built]
        rows = [(tree, leaves, *run[-1][:3], b"".join(node[3] for node in run)) for run in runs]
        return pa.table([pa.array(column, t) for column, t in zip(zip(*rows), _LOG_TYPES)], names=_LOG_COLUMNS)

    return write


def append_log(numbered: DataFrame, digest: str, height: int = HEIGHT) -> DataFrame:
    """The log of all trees, from leaves numbered by ``number_leaves`` with their ``digest`` in hexadecimal.

    Blocks of leaves first, then blocks of their tops, and so on.  A task
    holds one block at a time, so a tree of any size is spread over the cluster.
    """
    nodes = numbered.select("tree", "leaves", F.col("leaf_no").alias("node"), F.unhex(digest).alias("digest"))
    most = numbered.agg(F.max("leaves")).first()[0] or 0
    log = None
    for base in range(0, max(levels(most), 1), height):
        grouped = nodes.groupBy("tree", F.floor(F.col("node") / FANOUT**height).alias("block"))
        part = staged(grouped.applyInArrow(_writer(base, height), _LOG), "manifest")
        log = part if log is None else log.unionByName(part)
        tops = part.where((F.col("level") == base + height) & (F.col("leaves") > FANOUT ** (base + height)))
        nodes = tops.select("tree", "leaves", "node", _last_digest().alias("digest"))
    return log


def _last_digest() -> Column:
    return F.substring("nodes", -_DIGEST, _DIGEST)


def roots(log: DataFrame) -> DataFrame:
    """``tree, root``: each tree's digest, which is the last node of its log."""
    ends = log.groupBy("tree").agg(F.max_by("nodes", "last").alias("nodes"))
    return ends.select("tree", F.lower(F.hex(_last_digest())).alias("root"))


def _above(tree: int, leaves: int, block: int, height: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The siblings that a block's proofs need above it: tree, block, level, index and position."""
    node = block
    for level in range(height, levels(leaves)):
        yield from ((tree, block, level, i, position(level, i, leaves)) for i in _siblings(level, node, leaves) if i != node)
        node //= FANOUT


def _prove(leaf: int, leaves: int, digest_at) -> tuple[list[str], list[str]]:
    """The digests before and after a leaf's ancestor on each level, from the leaf itself upwards."""
    before, after = [], []
    for level in range(levels(leaves)):
        around = _siblings(level, leaf, leaves)
        before.append("".join(digest_at(level, i) for i in around if i < leaf))
        after.append("".join(digest_at(level, i) for i in around if i > leaf))
        leaf //= FANOUT
    return before, after


def proofs(numbered: DataFrame, log: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Add each leaf's proof: ``before`` and ``after`` hold, for each level upwards, its siblings' digests in hexadecimal.

    A block's leaves are met by the block's stretch of the log and by the few
    nodes above it that all their proofs share.  ``height`` is that given to ``append_log``.
    """

    def above_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for tree, leaves, block in batch.itertuples(index=False) for row in _above(tree, leaves, block, height)]
            yield pd.DataFrame(rows, columns=["tree", "block", "level", "node", "last"])

    stretches = log.where(F.col("level") <= height)
    wanted = stretches.select("tree", "leaves", "node").mapInPandas(above_blocks, "tree long, block long, level int, node long, last long")
    above = wanted.join(log.select("tree", "last", _last_digest().alias("nodes")), ["tree", "last"])
    own = stretches.withColumns({"block": F.col("node"), "own": F.lit(True)}).drop("leaves")
    parts = own.unionByName(above.withColumn("own", F.lit(False)))

    def extract(rows: pa.Table, parts: pa.Table) -> pa.Table:
        leaves = rows["leaves"][0].as_py()
        upper = {(p["level"], p["node"]): p["nodes"].hex() for p in parts.to_pylist() if not p["own"]}
        stretch = parts.filter(parts["own"])
        nodes, end = stretch["nodes"][0].as_py().hex(), stretch["last"][0].as_py() + 1

        def digest_at(level: int, index: int) -> str:
            if level >= height:
                return upper[level, index]
            at = len(nodes) - 2 * _DIGEST * (end - position(level, index, leaves))
            return nodes[at : at + 2 * _DIGEST]

        before, after = zip(*[_prove(leaf, leaves, digest_at) for leaf in rows["leaf_no"].to_pylist()])
        texts = pa.list_(pa.string())
        proved = rows.drop_columns(["_block"]).append_column("before", pa.array(before, texts))
        return proved.append_column("after", pa.array(after, texts))

    blocks = numbered.withColumn("_block", F.floor(F.col("leaf_no") / FANOUT**height)).groupBy("tree", "_block")
    added = [T.StructField(name, T.ArrayType(T.StringType())) for name in ("before", "after")]
    return blocks.cogroup(parts.groupBy("tree", "block")).applyInArrow(extract, T.StructType(numbered.schema.fields + added))


def fold(digest: Column | str, before: Column | str = "before", after: Column | str = "after") -> Column:
    """The root that a leaf's digest leads to with its proof; it equals the tree's root only for the true leaf."""
    steps = F.arrays_zip(F.col(before).alias("before"), F.col(after).alias("after"))
    leaf = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(steps, leaf, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))
