"""Reusable DataFrame-to-DataFrame operators the reports are composed from."""

from salewatch.operators.baskets import basket_type_sets, distinct_list, type_pairs
from salewatch.operators.calendar import calendar_weeks, daily_counts_on_calendar
from salewatch.operators.customers import first_and_later
from salewatch.operators.delivery import is_late, is_on_time
from salewatch.operators.gaps import consecutive_gaps
from salewatch.operators.pricing import priced_groups
from salewatch.operators.ranking import extremes, pareto_cut, top_n_with_ties
from salewatch.operators.returns import exclude_returned, return_counts, with_return_counts
from salewatch.operators.shapes import pivot_fixed, unpivot_counts
from salewatch.operators.shares import share_of_total

__all__ = [
    "basket_type_sets",
    "calendar_weeks",
    "consecutive_gaps",
    "daily_counts_on_calendar",
    "distinct_list",
    "exclude_returned",
    "extremes",
    "first_and_later",
    "is_late",
    "is_on_time",
    "pareto_cut",
    "pivot_fixed",
    "priced_groups",
    "return_counts",
    "share_of_total",
    "top_n_with_ties",
    "type_pairs",
    "unpivot_counts",
    "with_return_counts",
]
