"""Mixing sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the resulting
stream is cut into blocks of equally many tokens.  The schedule is a line on which
each source holds a stretch as long as its target.  The van der Corput sequence
(numbers read backwards in binary) visits the line's slots so evenly that any
stretch of the mix, from its first turn on, holds the sources close to their
weights.  A source's slots take its blocks in turn order, starting over when
the source is used up.  The last slot is cut where the target is reached.

Only ids and sizes are shuffled; texts can be joined to the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salewatch.operators.running import look_up, running_totals
from salewatch.staging import staged

#: A source's slots are made in runs of this many, so that one task needn't make them all.
SLOT_RUN = 1 << 16


def count_words(text: Column | str) -> Column:
    """Number of words, separated by ASCII blanks and line breaks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int = 3, total: int | None = None) -> DataFrame:
    """Add to ``sources`` (``source``, ``size``, ``weight``) how much of ``total`` each gets, as ``target``.

    ``total`` is the sum of all sizes unless given.  Shares follow the
    weights, but no target exceeds ``max_repeats`` times its source's size; what
    is cut off goes to the others by weight, again up to that limit.  If all
    sources are at their limit, the targets stay below ``total``.
    """
    most = F.col("size") * F.lit(max_repeats)
    sums = sources.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if sums["size"] is None:
        return sources.withColumn("target", F.lit(None).cast("double"))
    wanted = sums["size"] if total is None else total
    # in this order sources reach their limits as the level, the amount per unit of weight, rises
    limit = sources.select(most.alias("most"), "weight", (most / F.col("weight")).alias("full_at"))
    upto = running_totals(limit.withColumns({"m": F.col("most"), "w": F.col("weight")}), ["full_at"], {"m": "m", "w": "w"})
    left = F.lit(wanted) - (F.col("m") - F.col("most"))
    level = left / (F.lit(sums["weight"]) - (F.col("w") - F.col("weight")))
    reached = upto.select("full_at", level.alias("level")).where("level <= full_at")
    found = reached.agg(F.min_by("level", "full_at")).first()[0]
    target = most.cast("double") if found is None else F.least(most.cast("double"), F.col("weight") * F.lit(float(found)))
    return sources.withColumn("target", target)


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The slots of a mix: ``turn``, ``source``, ``block``, ``epoch`` and ``upto``, in any order.

    ``sources`` has ``source``, ``size`` and a whole number ``take``.  Reading slots by ``turn``
    gives the mix.  A slot takes its block's part of the source's stream that ends at ``upto`` at the latest.
    """
    blocks = F.ceil(F.col("size") / block).cast("long")
    epochs, rest = F.floor(F.col("take") / F.col("size")), F.col("take") % F.col("size")
    counted = sources.where("take > 0").select(
        *["source", "size", blocks.alias("blocks"), epochs.alias("epochs"), rest.alias("rest")],
        (epochs * blocks + F.ceil(rest / block)).cast("long").alias("slots"),
    )
    placed = running_totals(counted.withColumn("end", F.col("slots")), [F.col("source").asc_nulls_last()], {"end": "end"})
    slots = placed.agg(F.sum("slots")).first()[0] or 0
    runs = placed.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOT_RUN))))
    first = F.col("run") * SLOT_RUN
    last = F.least(first + SLOT_RUN, F.col("slots")) - 1
    each = runs.repartition("source", "run").withColumn("at", F.explode(F.sequence(first, last)))
    point = F.col("end") - F.col("slots") + F.col("at")
    digits = max((slots - 1).bit_length(), 1)
    turn = F.conv(F.reverse(F.lpad(F.bin(point), digits, "0")), 2, 10).cast("long")
    ranked = running_totals(each.withColumn("turn", turn), ["turn"], {"nth": F.lit(1)}, by=["source"])
    epoch = F.floor((F.col("nth") - 1) / F.col("blocks"))
    return ranked.select(
        *["turn", "source", ((F.col("nth") - 1) % F.col("blocks")).alias("block"), epoch.alias("epoch")],
        F.when(epoch == F.col("epochs"), F.col("rest")).otherwise(F.col("size")).alias("upto"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    keep: Sequence[str],
    block: int = 2048,
    max_repeats: int = 3,
    total: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Mix documents so that each source's share follows its weight.

    ``docs`` has a column ``source``; ``size`` gives a document's tokens and
    ``weights`` has a positive ``weight`` for each ``source``, null included.  The
    result has one row per piece of a document in the mix: ``doc`` (a struct of
    the ``keep`` columns, which should tell documents apart), ``size``, ``source``, ``source_size``, ``target``, ``doc_no``
    (its document's number in the source's stream), ``turn`` and ``epoch``, ``start`` (tokens of the document
    before the piece) and ``length``.  Sorted by ``turn`` and ``doc_no`` it is the mix.

    A source's lengths add up to its target, rounded.  No part of a document
    is used more than ``max_repeats`` times.  Documents that the mix doesn't use keep a row of length 0: empty or
    null ones, and those whose source has no weight, which has no size or target either.  An empty table gives
    an empty mix.  Reruns agree.
    """
    rows = docs.select(F.struct(*keep).alias("doc"), "source", size.cast("long").alias("size"))
    rows = staged(rows.withColumn("order", F.xxhash64(F.lit(seed), "doc", "size")), "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"))
    sources = source_targets(staged(look_up(sizes, weights.select("source", "weight"), ["source"]), "mix-sizes"), max_repeats, total)
    sources = staged(sources.withColumn("take", F.round("target").cast("long")), "mix-sources")

    stream = running_totals(
        rows, ["order", "doc"], {"end": F.col("size"), "doc_no": F.lit(1)}, by=["source"]
    ).withColumn("begin", F.col("end") - F.col("size"))
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block)))
    pieces = stream.withColumn("block", F.explode_outer(touched)).drop("order")
    found = pieces.join(
        schedule(sources, block).withColumnsRenamed({"source": "_source", "block": "_block"}),
        F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")),
        "left",
    )
    first = F.greatest(F.col("begin"), F.col("block") * block)
    length = F.greatest(F.least("end", (F.col("block") + 1) * block, "upto") - first, F.lit(0))
    used = F.col("turn").isNotNull()
    mixed = found.select(
        *["doc", "size", "source", "doc_no", "turn", "epoch", (first - F.col("begin")).alias("start")],
        F.when(used, length).otherwise(0).alias("length"),
    )
    return look_up(mixed, sources.select("source", F.col("size").alias("source_size"), "target"), ["source"], "left")
