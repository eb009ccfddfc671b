"""Scalar column helpers shared by the jobs.

All helpers are built-in column expressions, so they stay inside whole-stage code
generation.  Times are instants (``TimestampType``) and the session zone is UTC; exchange
local time is the instant shifted by a fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange local time is UTC+8 all year (no daylight saving).
LOCAL_OFFSET_HOURS = 8

PRICE = "decimal(18,4)"
RATIO = "decimal(18,2)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Wall-clock time at the exchange, as a timestamp rendered in the UTC session zone."""
    return col(ts) + F.expr(f"INTERVAL {offset_hours} HOURS")


def local_date(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.to_date(local_time(ts, offset_hours))


def trade_time(ts: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Local time packed as the number yyyyMMddHHmmss."""
    return F.date_format(local_time(ts, offset_hours), "yyyyMMddHHmmss").cast("bigint")


def local_text(ts: Column | str, fmt: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    return F.date_format(local_time(ts, offset_hours), fmt)


def parse_local(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss",
                offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Parse local wall-clock text into an instant; unparseable text gives null."""
    pattern = F.lit(fmt)
    parsed = F.try_to_timestamp(col(text), pattern)
    return parsed - F.expr(f"INTERVAL {offset_hours} HOURS")


def r2(value: Column, dtype: str = RATIO) -> Column:
    """Round half-up to two places (decimal rounding is half-up in Spark)."""
    return F.round(value, 2).cast(dtype)


def ratio2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half-up to two places; null when ``den`` is zero or null."""
    return r2(F.try_divide(num, den))


def ratio2_exact(num: Column, den: Column, dtype: str = RATIO) -> Column:
    """Half-up two-place quotient that stays exact when Spark keeps few quotient digits.

    Wide decimal divisions may keep only six fractional digits, and rounding those again
    can move a value that lies just below a half-cent boundary up by one cent.  The
    candidate is checked against the exact products and lowered when it went too far
    (values here are positive levels).  Values that do not fit ``dtype`` become null.
    """
    q = F.try_divide(num, den)
    cand = F.round(q, 2).try_cast("decimal(38,2)")
    lower_edge = F.try_multiply(cand - F.lit(0.005).cast("decimal(4,3)"), den)
    fixed = (F.when((den > 0) & (num >= 0) & (lower_edge > num),
                    cand - F.lit(0.01).cast("decimal(4,2)"))
             .otherwise(cand))
    return fixed.try_cast(dtype)


def window_start(ts: Column | str, size_seconds: float, offset_seconds: float = 0) -> Column:
    """Start of the epoch-aligned, half-open window of ``size_seconds`` holding ``ts``."""
    size_us = int(round(size_seconds * 1_000_000))
    off_us = int(round(offset_seconds * 1_000_000))
    micros = F.unix_micros(col(ts))
    start = micros - F.pmod(micros - F.lit(off_us), F.lit(size_us))
    return F.timestamp_micros(start)


def add_seconds(ts: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + F.lit(int(round(seconds * 1_000_000))))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference in seconds (fractional), from microsecond instants."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_micros(col(later)) - F.unix_micros(col(earlier))
