"""Event-time window operators.

Windows are half-open ``[start, start + size)`` and aligned to the epoch (plus an optional
offset).  A window is a grouping column, so every windowed aggregate is a plain ``groupBy``
that Spark partial-aggregates before the shuffle.  Operators that keep a window's rows
(lists, evictors, triggers) group by (key, window): a group is bounded by what one key
produces in one window, never by a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.scalars import add_seconds, window_start
from tickwise.operators.ranking import global_running


def tumbling(df: DataFrame, ts: str, size_seconds: float, offset_seconds: float = 0,
             out: str = "window_start") -> DataFrame:
    """Tag each row with the start of its tumbling window."""
    return df.withColumn(out, window_start(ts, size_seconds, offset_seconds))


def sliding(df: DataFrame, ts: str, size_seconds: float, slide_seconds: float,
            out: str = "window_start") -> DataFrame:
    """One row per (row, sliding window holding it): ``size / slide`` windows per row."""
    last = window_start(ts, slide_seconds)
    n = int(round(size_seconds / slide_seconds))
    starts = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda i: F.timestamp_micros(
                             F.unix_micros(last) - i * F.lit(int(slide_seconds * 1_000_000))))
    return df.withColumn(out, F.explode(starts))


def ordered_list(value: Column, order: list[str]) -> Column:
    """Aggregate: the group's ``value`` list sorted by ``order`` columns."""
    item = F.struct(*[F.col(c) for c in order], value.alias("_v"))
    return F.transform(F.array_sort(F.collect_list(item)), lambda s: s["_v"])


def sessions(df: DataFrame, key: str, ts: str, gap_seconds: Column | float,
             tie: str) -> DataFrame:
    """Tag rows with a session start per key (gaps may differ per row).

    A row starts a new session when its time is later than every earlier row's
    ``ts + gap`` (rows exactly at that end join the session).  The running maximum of
    earlier ends is taken in blocks, so a busy key is not one task.
    """
    gap = gap_seconds if isinstance(gap_seconds, Column) else F.lit(float(gap_seconds))
    ends = df.withColumn("_end", F.timestamp_micros(
        F.unix_micros(F.col(ts)) + F.round(gap * F.lit(1_000_000)).cast("bigint")))
    prior = global_running(ends, [ts, tie], [(F.col("_end"), "max", "_prior")],
                           inclusive=False, partition=[key])
    starts = prior.withColumn("_new", F.col("_prior").isNull() | (F.col(ts) > F.col("_prior")))
    tagged = global_running(starts, [ts, tie],
                            [(F.when(F.col("_new"), F.col(ts)), "max", "session_start")],
                            partition=[key])
    return tagged.drop("_prior", "_new")


def slice_end(ts: Column, win_start: Column, size_seconds: float, every_seconds: float) -> Column:
    """The report boundary that closes the slice holding ``ts``.

    Boundaries of a window are the epoch multiples of ``every`` strictly inside it, plus
    its end; a row belongs to the first boundary later than it.
    """
    next_multiple = add_seconds(window_start(ts, every_seconds), every_seconds)
    end = add_seconds(win_start, size_seconds)
    return F.least(next_multiple, end)


def window_boundaries(win_start: Column, size_seconds: float, every_seconds: float) -> Column:
    """All report boundaries of a window, in order (an array of timestamps)."""
    every_us = int(round(every_seconds * 1_000_000))
    size_us = int(round(size_seconds * 1_000_000))
    s = F.unix_micros(win_start)
    first = s - F.pmod(s, F.lit(every_us)) + F.lit(every_us)
    last_inside = s + F.lit(size_us - 1) - F.pmod(s + F.lit(size_us - 1), F.lit(every_us))
    inside = F.when(first <= last_inside,
                    F.sequence(first, last_inside, F.lit(every_us))).otherwise(
        F.array().cast("array<bigint>"))
    return F.transform(F.array_append(inside, s + F.lit(size_us)), lambda x: F.timestamp_micros(x))
