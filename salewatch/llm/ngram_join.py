"""Documents linked by the Jaccard similarity of their word shingles, found by vertical partitioning.

The order of all shingle hashes is cut into fragments.  Two sets that are
similar enough differ in fewer shingles than there are fragments, so at least one fragment
is the same in both.  Documents that share no fragment with another text drop out.  For the
others, shingles are ordered by frequency, and documents meet where they share
one of their rarest.  Overlaps are then counted in each fragment on its own and
summed per pair.

Only links between texts of different components matter for the result.  So a first
round links each document to the best of its neighbours, and the second one looks
only at pairs that are still apart.  Each set also has a bitmap that tells how many shingles two
sets differ in at least; pairs that differ in too many drop out before they leave the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salewatch.llm.components import connected_components
from salewatch.llm.staging import staged
from salewatch.llm.words import mix, split_words, text_slices

LEAST = -(2**63)
#: Set sizes that share a fragment layout lie within this ratio.
CLASS_RATIO = 1.4
#: Fragments in which the overlaps of a pair are counted.
COUNTED_FRAGMENTS = 8
#: Bits in the bitmap of a set.
BITMAP = 1024
#: Stands for a fragment of sets that are compared in any case.
SURE = 0
#: Ids that may be broadcast to select texts (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

#: Stands for the number of sets that have a shingle where one partition can't tell.
EDGE = -1

_COUNTED = ["doc", "n", "shingle", "times"]
_SETS = pa.schema([(name, pa.int64()) for name in ("doc", "doc_id", "n", "k1", "k2")])


def shingle_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z in lower case; shorter texts have one shingle."""
    words = split_words(text, lower=True)
    hashes, bounds = words.windows(size)
    sets = []
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if a < b:
            sets.append(np.unique(hashes[a:b]))
            continue
        few = words.hashes[words.bounds[i] : words.bounds[i + 1]]
        total = np.array([len(few)], np.uint64)
        for word in few:
            total = mix(total + word)
        sets.append(total if len(few) else np.zeros(0, np.uint64))
    return sets


@lru_cache
def _classes() -> np.ndarray:
    """The largest set size of each class."""
    found = [1]
    while found[-1] < 1 << 40:
        found.append(max(found[-1] + 1, int(found[-1] * CLASS_RATIO)))
    return np.array(found)


@lru_cache(maxsize=4096)
def _layout(size_class: int, percent: int) -> tuple[int, np.ndarray]:
    """For one class: how many fragments may be empty, and where fragments begin in the order of hashes."""
    largest = int(_classes()[size_class])
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if not differ:
        return 0, np.zeros(0, np.uint64)  # only equal sets can link
    n = differ + 1
    for _ in range(5):  # the smallest sets leave this many fragments empty, and rarely three deviations more
        empty = n * math.exp(-largest / CLASS_RATIO / n)
        spare = 1 + math.ceil(empty + 3 * math.sqrt(empty))
        n = differ + 1 + spare
    return spare, np.array([(i << 64) // n for i in range(n)], np.uint64)


def _fragments(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, bool]:
    """Hashes of the fragments of a set, and whether too many are empty to rely on them."""
    n = len(hashes)
    found, sure = [], False
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    low, high = np.searchsorted(_classes(), [n, n * 100 // percent]).tolist()
    for size_class in range(low, high + 1):
        spare, begins = _layout(size_class, percent)
        if len(begins):
            a = np.searchsorted(hashes, begins)
            b = np.append(a[1:], n)
            full = np.flatnonzero(a < b)
            sure |= len(begins) - len(full) > spare
            found.append(mix(running[b[full]] - running[a[full]] + mix(full.astype(np.uint64) + np.uint64(size_class << 40))))
    return np.concatenate(found) if found else np.zeros(0, np.uint64), sure


def _key(hashes: np.ndarray, salt: int = 1) -> int:
    return int(mix(hashes + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64))


def _describe(size: int):
    """The size of each text's set and two hashes that tell different sets apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            columns = [[len(x) for x in sets], [_key(x) for x in sets], [_key(x, 2) for x in sets]]
            arrays = [batch.column("doc"), batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, schema=_SETS)

    return run


def _cut(size: int, percent: int):
    """The fragments of each text's set.  A set with too many empty ones gets ``SURE`` too."""
    schema = pa.schema([("k1", pa.int64()), ("fragments", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys, fragments = [], []
            for hashes in shingle_sets(batch.column("text"), size):
                if len(hashes):
                    found, sure = _fragments(hashes, percent)
                    keys.append(_key(hashes))
                    fragments.append(np.append(found.view(np.int64), SURE) if sure else found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(fragments, schema[1].type)], schema=schema)

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a fragment with a different set, from rows sorted by fragment and set.

    The first and last fragment of a partition count as shared, as they may go on in another one.
    """
    fragment = k1 = np.zeros(0, np.int64)
    edge = True
    for batch in batches:
        # the last row so far stands for its fragment; it is met again by the next batch
        fragment = np.append(fragment[-1:], batch.column("fragment").to_numpy())
        k1 = np.append(k1[-1:], batch.column("k1").to_numpy())
        if not len(k1):
            continue
        same = (fragment[1:] == fragment[:-1]) & (k1[1:] != k1[:-1])
        hit = np.append(same, False) | np.append(False, same) | (fragment == SURE)
        # equal sets lie side by side, so the neighbours of a fragment's sets tell whether it has several
        if edge:
            hit |= fragment == fragment[0]
            edge = False
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(k1[hit]))], ["k1"])
    if len(k1):
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(k1[fragment == fragment[-1]]))], ["k1"])


def _bitmap(hashes: np.ndarray) -> np.ndarray:
    """For each of ``BITMAP`` bins, whether the set has an odd number of hashes there.

    A hash that only one of two sets has changes one bit, so the bitmaps differ in no more bits than the sets in hashes.
    """
    odd = np.bincount((hashes & np.uint64(BITMAP - 1)).astype(np.int64), minlength=BITMAP) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _segments(size: int):
    """Each chosen text's shingles, cut into ``COUNTED_FRAGMENTS`` ranges of the hash order; the first has its bitmap."""
    names = ["doc", "n", "fragment", "shingles", "bitmap"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            sets = shingle_sets(batch.column("text"), size)
            for doc, k1, hashes in zip(batch.column("doc").to_pylist(), batch.column("k1").to_pylist(), sets):
                if _key(hashes) != k1:
                    continue  # another row with the same id
                cuts = np.searchsorted(hashes, [np.uint64((i << 64) // COUNTED_FRAGMENTS) for i in range(1, COUNTED_FRAGMENTS)])
                parts = np.split(hashes.view(np.int64), cuts)
                filled = [(i, part) for i, part in enumerate(parts) if len(part)]
                bitmaps = [_bitmap(hashes), *[None] * len(filled)]
                rows += [(doc, len(hashes), i, part, bits) for (i, part), bits in zip(filled, bitmaps)]
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that are similar enough: overlaps per fragment, summed per pair."""
    one = segments.select(F.col("doc").alias("a"), F.col("n").alias("na"), "fragment", F.col("shingles").alias("sa"))
    two = segments.select(F.col("doc").alias("b"), F.col("n").alias("nb"), "fragment", F.col("shingles").alias("sb"))
    met = pairs.join(one, "a").join(two, ["b", "fragment"])
    counted = met.select("a", "b", "na", "nb", "fragment", F.size(F.array_intersect("sa", "sb")).alias("both"))
    counted = counted.distinct()  # repeated rows of a document count once
    overlap = counted.groupBy("a", "b", "na", "nb").agg(F.sum("both").alias("both"))
    return overlap.where(100 * F.col("both") >= percent * (F.col("na") + F.col("nb") - F.col("both"))).select("a", "b")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the number of rows that have their shingle, from rows sorted by shingle; those alone with it are left out.

    The first and last shingle of a partition may go on in another one; they get ``EDGE`` instead of a number.
    """
    waiting, first = None, True
    for batch in batches:
        doc, n, shingle = (batch.column(c).to_numpy() for c in ("doc", "n", "shingle"))
        if waiting:
            doc, n, shingle = (np.concatenate(pair) for pair in zip(waiting, (doc, n, shingle)))
        if not len(shingle):
            continue
        begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        times = np.diff(begins)  # the last shingle waits for its other rows
        if first and len(times):
            times[0], first = EDGE, False
        done, times = begins[-1], np.repeat(times, np.diff(begins))
        waiting = doc[done:], n[done:], shingle[done:]
        met = times != 1
        columns = [doc[:done][met], n[:done][met], shingle[:done][met], times[met]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNTED)
    if waiting:
        columns = [*waiting, np.full(len(waiting[0]), EDGE)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNTED)


def _rare_shingles(segments: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as many as one must share with any similar set, with their ``place``.

    Shingles of one set only take places but aren't returned, as they meet nothing.
    """
    rows = segments.select("doc", "n", F.explode("shingles").alias("shingle"))
    # one pass over sorted rows counts them, so they are shuffled once; ranges split a shingle that very many sets have
    parts = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number, so both uses have the same edges
    ranged = rows.repartitionByRange(parts, "shingle", "doc").sortWithinPartitions("shingle", "doc")
    counted = ranged.mapInArrow(_counted, ", ".join(f"{name} long" for name in _COUNTED))
    # two shingles of each partition at most
    edges = counted.where(F.col("times") == EDGE).groupBy("shingle").agg(F.count("*").alias("in_all"))
    whole = counted.join(F.broadcast(edges), "shingle", "left").withColumn("times", F.coalesce("in_all", "times"))
    known = whole.where("times > 1").groupBy("doc", "n").agg(
        F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("known")
    )
    # of n shingles, ceil(n * percent / 100) are in any similar set
    places = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    own = F.col("n") - F.size("known")
    rarest = known.withColumn("own", own).where(F.col("own") < places)
    picked = rarest.select("doc", "n", "own", F.posexplode(F.slice("known", F.lit(1), (places - F.col("own")).cast("int"))))
    return picked.select(F.col("col.shingle").alias("shingle"), "doc", "n", (F.col("own") + F.col("pos")).alias("place"))


def _pairs_apart(rare: DataFrame, segments: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of different ``groups`` that may be similar enough, by their rarest shingles and bitmaps."""
    placed = rare.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc"))
    # most shingles lie within one group and have no pairs to offer
    between = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    bitmaps = segments.where("bitmap IS NOT NULL").select("doc", "bitmap").dropDuplicates(["doc"])
    placed = staged(placed.join(between.select("shingle"), "shingle", "left_semi").join(bitmaps, "doc"), "shingles-between-groups")
    x, y = placed.alias("x"), placed.alias("y")
    both = F.col("x.n") + F.col("y.n")
    longest = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place"))  # what both can still share from here on
    apart = (F.col("x.doc") < F.col("y.doc")) & (F.col("x.component") != F.col("y.component"))
    enough = longest * (100 + percent) >= percent * both
    bits = [F.bit_count(F.col("x.bitmap")[i].bitwiseXOR(F.col("y.bitmap")[i])) for i in range(BITMAP // 64)]
    close = sum(bits[1:], bits[0]) * (100 + percent) <= both * (100 - percent)
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & enough & close)
    return pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Returns per row of ``docs`` its ``doc_id``, ``n_shingles`` and ``component_id``:
    the smallest id that links lead to, its own included.  Texts with fewer words have one shingle, all their
    words; texts without words are linked with nothing.  A null id counts as the smallest.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LEAST)).cast("long").alias("doc"), F.col("doc_id").cast("long"), "text")
    schema = ", ".join(f"{name} long" for name in _SETS.names)
    sets = staged(rows.mapInArrow(_describe(size), schema), "shingle-sets")
    kinds = sets.where("n > 0").groupBy("k1", "k2", "n").agg(F.min("doc").alias("first"))
    kinds = staged(kinds, "set-kinds")

    cut = rows.select("text").mapInArrow(_cut(size, percent), "k1 long, fragments array<long>")
    fragments = cut.select("k1", F.explode("fragments").alias("fragment"))
    ranged = fragments.repartitionByRange("fragment", "k1")
    shared = ranged.sortWithinPartitions("fragment", "k1").select("fragment", "k1").mapInArrow(_shared, "k1 long")
    chosen = kinds.join(shared.distinct(), "k1", "left_semi").select(F.col("first").alias("doc"), "k1")
    chosen = staged(chosen, "candidates")
    few = chosen.count() <= BROADCAST_IDS
    texts = rows.select("doc", "text").join(F.broadcast(chosen) if few else chosen, "doc")
    segments = texts.mapInArrow(_segments(size), "doc long, n long, fragment int, shingles array<long>, bitmap array<long>")
    segments = staged(segments, "segments")

    rare = staged(_rare_shingles(segments, percent), "rare-shingles")
    center = rare.groupBy("shingle").agg(F.min("doc").alias("a"))
    votes = rare.join(center, "shingle").where("a != doc").groupBy("doc", "a").agg(F.count("*").alias("votes"))
    best = votes.groupBy("doc").agg(F.max_by("a", F.struct("votes", F.bitwise_not("a"))).alias("a"))
    links = staged(_linked(best.select("a", F.col("doc").alias("b")), segments, percent), "first-links")
    groups = staged(connected_components(links), "first-groups")

    pairs = _pairs_apart(rare, segments, groups, percent)
    links = links.unionByName(_linked(pairs, segments, percent))

    labels = connected_components(links).withColumnRenamed("node", "first")
    named = kinds.select("k1", "k2", "n", "first").join(labels, "first", "left")
    named = named.select("k1", "k2", "n", F.coalesce("component", "first").alias("component"))
    found = sets.select("doc_id", "doc", "n", "k1", "k2").join(named, ["k1", "k2", "n"], "left")
    component = F.coalesce("component", "doc")
    return found.select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(component != LEAST, component).alias("component_id")
    )
