"""Scalar column expressions shared by every trip and revenue operator.

All functions return native Spark ``Column`` expressions, so they stay inside
whole-stage codegen and never leave the JVM. Calendar values are derived from
epoch arithmetic, which makes them UTC regardless of the session time zone.
Divisions use ``try_divide`` so a zero divisor gives NULL under ANSI mode as
well as without it, and the caller's ANSI setting is never touched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Minutes from ``start`` to ``end``; each side is cut to its whole second first.

    ``unix_seconds`` drops the fraction, so 08:00:00.9 to 08:01:00.1 is 60 s, not 59.2 s.
    NULL when either side is NULL.
    """
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(60.0)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_HOUR), F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_index(d: Column | str) -> Column:
    """Months since 0000-01 for a date; consecutive months differ by one."""
    c = _col(d)
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def speed_mph(miles: Column | str, seconds: Column | str) -> Column:
    """Miles divided by hours. NULL for a zero or NULL time; NaN stays NaN."""
    return F.try_divide(_col(miles).cast("double"), _col(seconds).cast("double") / F.lit(3600.0))


def ratio_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero; NULL for a zero or NULL whole."""
    return F.round(F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * 100.0, scale)


def growth_percent(current: Column | str, previous: Column | str, scale: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded; NULL for a zero or NULL base.

    A negative base flips the sign, as the plain formula does.
    """
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.round(F.try_divide(cur - prev, prev) * 100.0, scale)


def flag_is(flag: Column | str, value: str = "Y") -> Column:
    """True only when the flag equals ``value`` exactly; 'y', ' Y' and NULL are false."""
    return F.coalesce(_col(flag) == F.lit(value), F.lit(False))


def flag_indicator(flag: Column | str, value: str = "Y") -> Column:
    """1 when the flag is exactly ``value``, else 0 (NULL included)."""
    return F.when(flag_is(flag, value), F.lit(1)).otherwise(F.lit(0))


def in_range(x: Column, low: float | None, high: float | None,
             low_inclusive: bool = True, high_inclusive: bool = False) -> Column:
    """Bounds test that is FALSE (not NULL) for NULL and for NaN at an upper bound."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((x >= low) if low_inclusive else (x > low))
    if high is not None:
        cond = cond & ((x <= high) if high_inclusive else (x < high))
    return F.coalesce(cond, F.lit(False))
