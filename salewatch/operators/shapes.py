"""Pivoting a fixed list of values into columns, and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fixed(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    values: Sequence[str],
    measure: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``by`` group and one column per listed value of ``column``.

    A cell holds the group's ``measure`` for that value, or null when there is
    none; values outside the list add no column but keep their row.  The
    listed values are given up front, so Spark does not scan for them.
    """
    names = list(names or values)
    pivoted = df.groupBy(*by).pivot(column, list(values)).agg(F.max(measure))
    for value, name in zip(values, names):
        if value != name:
            pivoted = pivoted.withColumnRenamed(value, name)
    return pivoted.select(*by, *names)


def unpivot_counts(
    df: DataFrame, ids: Sequence[str], columns: dict[str, str | None], name: str, value: str
) -> DataFrame:
    """Turn count columns into rows ``(ids..., name, value)`` and drop zero counts.

    ``columns`` maps each count column to the label it gets in ``name``.
    """
    stacked = None
    for col, label in columns.items():
        part = df.select(*ids, F.lit(label).cast("string").alias(name), F.col(col).alias(value))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.where(F.col(value) > 0)
