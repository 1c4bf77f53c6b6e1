"""Column expressions shared by the reports (all built-in, JVM-side)."""

from salewatch.functions.columns import (
    FIVE_AGE_BANDS,
    FOUR_AGE_BANDS,
    age_band,
    calendar_date,
    clean_category,
    hours_between,
    product_name,
    sale_period,
    sunday_week,
    whole_days,
)
from salewatch.functions.numeric import (
    cents,
    int_div,
    millions,
    round_ratio,
)

__all__ = [
    "FIVE_AGE_BANDS",
    "FOUR_AGE_BANDS",
    "age_band",
    "calendar_date",
    "cents",
    "clean_category",
    "hours_between",
    "int_div",
    "millions",
    "product_name",
    "round_ratio",
    "sale_period",
    "sunday_week",
    "whole_days",
]
