"""Delivery promise checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_late(
    expected: str = "expected_delivery_timestamp", actual: str = "actual_delivery_timestamp"
) -> Column:
    """Delivered strictly after the promise; null when either time is missing."""
    return F.col(actual) > F.col(expected)


def is_on_time(
    expected: str = "expected_delivery_timestamp", actual: str = "actual_delivery_timestamp"
) -> Column:
    """Delivered at or before the promise; null when either time is missing."""
    return F.col(actual) <= F.col(expected)
