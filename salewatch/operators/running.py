"""Running totals and ranks over whole tables without sorting them in one task.

A window without a partition key, or with one key that holds most rows, sorts
everything in one task.  Here rows are first dealt into value ranges that
follow the order asked for.  Each range is summed up, the sums of the ranges
before it are added, and only then does a window run inside each range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salewatch.staging import staged

_RANGE = "__range"


def look_up(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join the other columns of ``other`` to ``df`` where ``keys`` are equal; null equals null."""
    renamed = other.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    match = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys])
    return df.join(renamed, match, how).drop(*[f"__key_{k}" for k in keys])


def running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: dict[str, Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running sums in the given order, over the whole table or within each ``by`` group.

    ``totals`` maps a new column to what it sums up; each sum includes its own
    row, and nulls add nothing.  Rows equal in ``order`` count one after the
    other, in any order, so give columns that tell them apart where it matters.
    The table is written once in between, which fixes the ranges.
    """
    spread = df.repartitionByRange(*by, *order).withColumn(_RANGE, F.spark_partition_id())
    ranged = staged(spread.withColumns({n: F.coalesce(_column(c), F.lit(0)) for n, c in totals.items()}), "ranges")
    # one row per range and group: ranges are as many as shuffle partitions
    sums = ranged.groupBy(_RANGE, *by).agg(*[F.sum(n).alias(f"__{n}") for n in totals])
    earlier = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        _RANGE, *by, *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}") for n in totals]
    )
    upto = Window.partitionBy(_RANGE, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = ranged.withColumns({n: F.sum(n).over(upto) for n in totals})
    return look_up(within, before, [_RANGE, *by]).select(
        *[c for c in df.columns if c not in totals], *[(F.col(n) + F.col(f"__{n}")).alias(n) for n in totals]
    )


def dense_ranks(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add the dense rank of ``value``, highest first and nulls last, within each ``by`` group.

    Only distinct values are ordered; rows then look their rank up.
    """
    levels = df.select(*by, value).distinct()
    ranked = running_totals(levels, [F.col(value).desc_nulls_last()], {name: F.lit(1)}, by)
    return look_up(df, ranked, [*by, value])


def quantile_scores(df: DataFrame, values: Sequence[str], levels: int = 5) -> dict[str, Column]:
    """Scores from 1 to ``levels`` for each of ``values``, by the share of rows that aren't higher.

    A row scores ``levels * n / N`` rounded up, where ``n`` of all ``N`` rows
    have a value no higher than its own; null is lower than any value.  So
    equal values share a score and the highest always gets ``levels``.  The
    result maps each column to an expression over ``df``: scores grow with the
    value, so the lowest value of each score is all that it needs.
    """
    rows = df.count()
    scores = {}
    for value in values:
        counts = df.groupBy(value).agg(F.count("*").alias("n"))
        upto = running_totals(counts, [F.col(value).asc_nulls_first()], {"n": "n"})
        score = F.ceil(F.col("n").cast("decimal(38,0)") * levels / F.lit(max(rows, 1))).cast("int")
        # at most one row per score
        found = upto.groupBy(score.alias("score")).agg(F.min(value).alias("from"), F.count_if(F.col(value).isNull()).alias("nulls"))
        scores[value] = _steps(F.col(value), df.schema[value].dataType, found.collect())
    return scores


def _steps(value: Column, dtype, steps: list) -> Column:
    """The score of a value, given the lowest value of each score."""
    result = F.lit(None).cast("int")
    for step in sorted(steps, key=lambda s: s["score"]):
        if step["nulls"]:
            result = F.lit(step["score"])
        if step["from"] is not None:
            result = F.when(value >= F.lit(step["from"]).cast(dtype), F.lit(step["score"])).otherwise(result)
    return result


def _column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
