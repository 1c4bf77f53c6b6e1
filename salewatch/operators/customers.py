"""New versus repeat customers without a window over raw orders.

A customer's first order is the earliest timestamp among its rows.  A row at
that timestamp is a *new-customer* row and a later row a *repeat* row, so one
customer can be both in the same group.  The obvious plan, a minimum over a
window partitioned by customer, sends all rows of a bulk buyer to one task.
Here the rows are first collapsed per (customer, group, timestamp), then per
(customer, group) keeping the earliest slice with ``min_by``.  Each customer's
minimum is then joined back, and Spark can split that join where one customer is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_and_later(
    rows: DataFrame,
    key: str,
    ts: str,
    by: Sequence[str],
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """Summarise each ``(key, by...)`` group against the key's first timestamp.

    The first timestamp is taken over all of ``rows``.  Output columns:
    ``key, by..., new_rows`` (rows at the first timestamp), ``later_rows``
    (rows after it), ``untimed_rows`` (null timestamp), and for each measure
    ``new_<m>`` and ``later_<m>``: its sum over those rows, null when none of
    them has a value.
    """
    measures = dict(measures or {})
    names = list(measures)
    r = rows.select(
        F.col(key),
        *[F.col(b) for b in by],
        F.col(ts).alias("__ts"),
        *[expr.alias(f"__m_{m}") for m, expr in measures.items()],
    )
    slice_aggs = [F.count(F.lit(1)).alias("__n")]
    for m in names:
        slice_aggs += [F.sum(f"__m_{m}").alias(f"__s_{m}"), F.count(f"__m_{m}").alias(f"__c_{m}")]
    slices = r.groupBy(key, *by, "__ts").agg(*slice_aggs)

    timed = F.col("__ts").isNotNull()
    earliest_fields = ["__n"] + [f"__s_{m}" for m in names] + [f"__c_{m}" for m in names]
    group_aggs = [
        F.min("__ts").alias("__mn"),
        F.min_by(F.struct(*earliest_fields), F.col("__ts")).alias("__at"),
        F.sum(F.when(timed, F.col("__n"))).alias("__n_ts"),
        F.sum(F.when(~timed, F.col("__n"))).alias("__n_null"),
    ]
    for m in names:
        group_aggs += [
            F.sum(F.when(timed, F.col(f"__s_{m}"))).alias(f"__ts_s_{m}"),
            F.sum(F.when(timed, F.col(f"__c_{m}"))).alias(f"__ts_c_{m}"),
        ]
    groups = slices.groupBy(key, *by).agg(*group_aggs)

    firsts = groups.groupBy(F.col(key).alias("__key")).agg(F.min("__mn").alias("__first"))
    groups = groups.join(firsts, F.col(key).eqNullSafe(F.col("__key")))
    at_first = F.coalesce(F.col("__mn") == F.col("__first"), F.lit(False))
    at = F.col("__at")
    new_rows = F.when(at_first, at.getField("__n")).otherwise(F.lit(0))
    timed_rows = F.coalesce(F.col("__n_ts"), F.lit(0))
    out = [
        F.col(key),
        *[F.col(b) for b in by],
        new_rows.cast("bigint").alias("new_rows"),
        (timed_rows - new_rows).cast("bigint").alias("later_rows"),
        F.coalesce(F.col("__n_null"), F.lit(0)).cast("bigint").alias("untimed_rows"),
    ]
    for m in names:
        new_sum = F.when(at_first, at.getField(f"__s_{m}"))
        new_cnt = F.when(at_first, at.getField(f"__c_{m}")).otherwise(F.lit(0))
        later_cnt = F.coalesce(F.col(f"__ts_c_{m}"), F.lit(0)) - new_cnt
        later_sum = F.when(later_cnt > 0, F.col(f"__ts_s_{m}") - F.coalesce(new_sum, F.lit(0)))
        out += [new_sum.alias(f"new_{m}"), later_sum.alias(f"later_{m}")]
    return groups.select(*out)
