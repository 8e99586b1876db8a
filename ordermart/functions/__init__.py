"""Column expressions: exact aggregates, roundings and calendar helpers."""

from ordermart.functions.exact import (
    count_when,
    iso_day_of_week,
    mean2,
    mean_minutes2,
    micros_between,
    minutes2,
    month_start,
    months_between_starts,
    pct2,
    pctl2,
    ratio2,
    round2,
    sum_when,
)

__all__ = [
    "count_when",
    "iso_day_of_week",
    "mean2",
    "mean_minutes2",
    "micros_between",
    "minutes2",
    "month_start",
    "months_between_starts",
    "pct2",
    "pctl2",
    "ratio2",
    "round2",
    "sum_when",
]
