"""Reproducible shuffle of a table into equal shards.

Every row gets a global number, and a keyed Feistel permutation moves number
``i`` to place ``p(i)``.  Place ``p`` lies in shard ``p mod shards`` at slot
``p div shards``, so anyone who knows a row's number, the row count and the seed
can compute where it went, and shard sizes differ by one row at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salewatch.llm.columns import unused_names

#: Rows are numbered within this many hash groups, whose sizes are then summed up.
GROUPS = 4096
ROUNDS = 6
#: Steps after which a walk must have come back into range.  A walk leaves the
#: range with a chance below ``1 / sqrt(rows)`` at each step, and for up to
#: ``MAX_WALK ** 2`` rows it can't take more steps than this.
MAX_WALK = 64


def _permuted(number: Column, left: Column, right: Column, seed: int) -> Column:
    """One pass of the Feistel network over ``left * right`` numbers."""
    start = F.struct(F.floor(number / right).cast("long").alias("a"), F.pmod(number, right).alias("b"))

    def step(pair: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 1, left).otherwise(right)
        mixed = F.pmod(pair["a"] + F.pmod(F.xxhash64(pair["b"], turn, F.lit(seed)), size), size)
        return F.struct(pair["b"].alias("a"), mixed.alias("b"))

    turns = F.array(*[F.lit(i) for i in range(1, ROUNDS + 1)])
    return F.aggregate(turns, start, step, lambda pair: pair["a"] * right + pair["b"])


def place(number: Column, rows: Column, seed: int = 0) -> Column:
    """Where the row with this number (from 0) goes among ``rows`` places; a bijection."""
    left = F.ceil(F.sqrt(rows)).cast("long")
    right = F.ceil(rows / left).cast("long")
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        _permuted(number, left, right, seed),
        lambda at, _: F.when(at < rows, at).otherwise(_permuted(at, left, right, seed)),
    )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the walk did not come back")).cast("long"))


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number all rows from 0 without sorting them in one task.

    Rows are grouped by a hash of ``order`` and numbered by ``order`` within
    their group.  Rows equal in ``order`` get different numbers, in any order.
    """
    group, before, place_within = unused_names(df, "group", "before", "within")
    keyed = df.withColumn(group, F.pmod(F.xxhash64(*order), F.lit(GROUPS)))
    everything = Window.orderBy(group)
    sizes = keyed.groupBy(group).agg(F.count("*").alias("n"))
    offsets = sizes.select(group, (F.sum("n").over(everything) - F.col("n")).alias(before))
    within = F.row_number().over(Window.partitionBy(group).orderBy(*order)) - 1
    # offsets has GROUPS rows at most
    numbered = keyed.withColumn(place_within, within).join(F.broadcast(offsets), group)
    return numbered.withColumn(name, F.col(before) + F.col(place_within)).drop(group, place_within, before)


def shuffled_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to ``df``.

    ``order`` names columns that tell rows apart; nulls are fine.  An empty
    table gives an empty result.  Columns called ``shard``, ``slot`` or
    ``row_number`` are replaced.
    """
    rows = df.count()
    (position,) = unused_names(df, "place")
    at = place(F.col("row_number"), F.lit(max(rows, 1)).cast("long"), seed)
    placed = number_rows(df.drop("shard", "slot", "row_number"), order).withColumn(position, at)
    return placed.withColumns(
        {
            "shard": F.pmod(F.col(position), F.lit(shards)).cast("int"),
            "slot": F.floor(F.col(position) / shards).cast("long"),
        }
    ).drop(position)
