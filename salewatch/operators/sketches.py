"""Approximate aggregates with stated error bounds.

Distinct counts use theta sketches, which are exact for small groups and
have a known relative error for large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, out: str, lg_nominal: int = 14) -> DataFrame:
    """Estimated distinct ``col`` per group from a theta sketch, in one pass.

    A theta sketch with ``2**lg_nominal`` nominal entries counts exactly
    until a group holds that many distinct values, and above that has a
    relative standard error of about ``1 / sqrt(2**lg_nominal)`` (0.8% at 14,
    0.4% at 16).  Sketches are built per partition and merged, so only
    bounded sketch buffers are shuffled, never the distinct values.
    """
    sketch = F.theta_sketch_agg(col, lg_nominal)
    return df.groupBy(*by).agg(F.theta_sketch_estimate(sketch).cast("bigint").alias(out))
