"""Column-level helpers: rounding, safe ratios, calendar arithmetic and rule tables."""

from shopstar.functions.columns import (
    alias_nulls,
    attr,
    map_values,
    month_index,
    month_start,
    months_between_months,
    quarter_start,
    ratio,
    round_even,
)

__all__ = [
    "alias_nulls",
    "attr",
    "map_values",
    "month_index",
    "month_start",
    "months_between_months",
    "quarter_start",
    "ratio",
    "round_even",
]
