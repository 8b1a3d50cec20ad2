"""Column expressions shared by the operators."""

from signalyard.functions.dates import day_bounds, on_utc_day, parse_day, utc_date
from signalyard.functions.numeric import (
    percent_half_up,
    ratio_half_even,
    safe_ratio,
)

__all__ = [
    "day_bounds",
    "on_utc_day",
    "parse_day",
    "percent_half_up",
    "ratio_half_even",
    "safe_ratio",
    "utc_date",
]
