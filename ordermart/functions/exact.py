"""Exact decimal aggregates and roundings shared by every report.

Money, rates and minutes are reported rounded once to two places with halves away from zero.
Spark's ``avg`` on decimals rounds to six places before the final rounding, and ``avg`` of a 0/1
flag is a double, so both can be off by 0.01. These helpers keep the arithmetic in decimals (or
integers) until the single final ``round``. ``F.round`` on a decimal rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round2(x: Column | str, dtype: str = "decimal(20,2)") -> Column:
    """Round a decimal to two places, halves away from zero, and cast to ``dtype``."""
    return F.round(_c(x), 2).cast(dtype)


def mean2(x: Column | str, dtype: str = "decimal(12,2)") -> Column:
    """Exact mean of the non-NULL values of ``x``, rounded once; NULL without values."""
    x = _c(x)
    return F.round(F.try_divide(F.sum(x), F.count(x)), 2).cast(dtype)


def ratio2(num: Column, den: Column, dtype: str = "decimal(12,2)") -> Column:
    """``num / den`` for integers, exact, rounded once to two places; NULL when ``den`` is 0."""
    return F.round(
        F.try_divide(num.cast("decimal(20,0)"), den.cast("decimal(20,0)")), 2
    ).cast(dtype)


def pct2(k: Column, n: Column, dtype: str = "decimal(5,2)") -> Column:
    """``100 * k / n`` for counts, exact, rounded once to two places; NULL when ``n`` is 0."""
    return ratio2(k * F.lit(100), n, dtype)


def pctl2(x: Column | str, p: float, dtype: str = "decimal(12,2)") -> Column:
    """Exact interpolated percentile: with h = p(n-1), v[floor h] + frac(h)(v[ceil h] - v[floor h]).

    ``percentile`` keeps one count per distinct value of the group, so its memory is bounded by
    the value domain (minutes with two decimals), not by the number of rows. It interpolates in
    doubles; for two-decimal inputs and p with at most two decimals the exact result has at most
    four decimals, so casting to six places first recovers it before the single rounding.
    """
    return F.round(F.percentile(_c(x), F.lit(p)).cast("decimal(18,6)"), 2).cast(dtype)


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0, never NULL, when there are none."""
    return F.count_if(cond)


def sum_when(cond: Column, x: Column | str) -> Column:
    """Sum of ``x`` over rows where ``cond`` is true; NULL, never 0, when there are none."""
    return F.sum(F.when(cond, _c(x)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` (zone-less timestamps), as bigint."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def div_round_half_up(num: Column, den: Column | int) -> Column:
    """Integer ``num / den`` rounded half away from zero, exactly, for integers and ``den > 0``.

    Computed as floor((2|num| + den) / (2 den)) with the remainder taken off first, so the
    decimal division is exact and no intermediate rounding can move a half-way case.
    """
    num = num.cast("decimal(38,0)")
    den = (F.lit(den) if isinstance(den, int) else den).cast("decimal(38,0)")
    a = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    d2 = (den * 2).cast("decimal(38,0)")
    q = ((a - F.pmod(a, d2)) / d2).cast("decimal(38,0)")
    return F.when(num < 0, -q).otherwise(q)


def minutes2(micros: Column) -> Column:
    """Exact minutes of a microsecond count, rounded to two places, as decimal(10,2)."""
    hundredths = div_round_half_up(micros, MICROS_PER_MINUTE // 100)
    return (hundredths / F.lit(100)).cast("decimal(10,2)")


def mean_minutes2(micros: Column, dtype: str = "decimal(12,2)") -> Column:
    """Exact mean in minutes of non-NULL microsecond counts, rounded once; NULL without values."""
    n = F.count(micros)
    total = F.sum(micros.cast("decimal(30,0)"))
    hundredths = div_round_half_up(total, n * F.lit(MICROS_PER_MINUTE // 100))
    return F.when(n > 0, (hundredths / F.lit(100)).cast(dtype))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(F.to_date(_c(ts)), "month")


def iso_day_of_week(d: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(F.to_date(_c(d))) + 1).cast("int")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (January to next January is 12)."""
    later, earlier = _c(later), _c(earlier)
    return (
        (F.year(later) * 12 + F.month(later)) - (F.year(earlier) * 12 + F.month(earlier))
    ).cast("int")
