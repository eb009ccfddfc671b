"""Joins: window and interval joins, co-groups and as-of joins.

Stream-style joins become equi-joins on the key plus a time condition.  Interval joins add a
coarse time bucket to the equi-join keys so that Spark never pairs every row of a key with
every other row of it: each row meets only the rows of its own and the neighbouring buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import window_start


def window_join(left: DataFrame, right: DataFrame, key: str, size_seconds: float,
                ts: str = "ts") -> DataFrame:
    """Inner equi-join of rows that share ``key`` and the same tumbling window.

    Returns ``window_start`` plus both sides' columns (right columns must not clash).
    """
    lw = left.withColumn("window_start", window_start(ts, size_seconds))
    rw = right.withColumn("window_start", window_start(ts, size_seconds))
    return lw.join(rw, [key, "window_start"])


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                  lo_seconds: float, hi_seconds: float, right_key: str | None = None) -> DataFrame:
    """Pairs with equal ``key`` and ``right_ts`` in ``[left_ts + lo, left_ts + hi]``.

    Both sides get a bucket of width ``hi - lo``; the right side is replicated into the
    buckets its row can reach, so the join stays an equi-join on (key, bucket) and each
    bucket compares only nearby rows.
    """
    width = max(hi_seconds - lo_seconds, 1e-3)
    width_us = int(round(width * 1_000_000))
    lo_us = int(round(lo_seconds * 1_000_000))
    hi_us = int(round(hi_seconds * 1_000_000))
    lb = F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width_us))
    l2 = left.withColumn("_bucket", lb)
    # A right row at r matches left rows in [r - hi, r - lo]: buckets of those bounds.
    r_us = F.unix_micros(F.col(right_ts))
    first = F.floor((r_us - F.lit(hi_us)) / F.lit(width_us))
    last = F.floor((r_us - F.lit(lo_us)) / F.lit(width_us))
    r2 = right.withColumn("_bucket", F.explode(F.sequence(first, last)))
    cond = ((l2[key] == r2[right_key or key]) & (l2["_bucket"] == r2["_bucket"])
            & (F.unix_micros(r2[right_ts]) >= F.unix_micros(l2[left_ts]) + F.lit(lo_us))
            & (F.unix_micros(r2[right_ts]) <= F.unix_micros(l2[left_ts]) + F.lit(hi_us)))
    return l2.join(r2, cond).drop(l2["_bucket"]).drop(r2["_bucket"])


def window_cogroup(left: DataFrame, right: DataFrame, key: str, size_seconds: float,
                   value: str, order: list[str], ts: str = "ts") -> DataFrame:
    """Both sides' values per (key, window); a side without rows gives an empty list."""
    cols = list(dict.fromkeys([key, ts, *order, value]))
    tagged = (left.select(*cols, F.lit(0).alias("_side"))
              .unionByName(right.select(*cols, F.lit(1).alias("_side"))))
    tagged = tagged.withColumn("window_start", window_start(ts, size_seconds))
    item = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))

    def side(n: int) -> Column:
        picked = F.array_sort(F.collect_list(F.when(F.col("_side") == n, item)))
        return F.transform(picked, lambda s: s["_v"])

    return (tagged.groupBy(key, "window_start")
            .agg(side(0).alias("left_values"), side(1).alias("right_values")))


def first_match(df: DataFrame, dim: DataFrame, df_key: str, dim_key: str,
                order: list[str], value: str, out: str) -> DataFrame:
    """Add ``value`` of the first matching dimension row (by ``order``); null on a miss.

    The dimension is reduced to one row per key before the join, so the join never fans
    out however many versions a key has.
    """
    first = (dim.groupBy(dim_key)
             .agg(F.min_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(out)))
    joined = df.join(first, df[df_key] == first[dim_key], "left")
    return joined.drop(first[dim_key])


def _latest_per_time(rules: DataFrame, key: str | None, ts: str, rule_cols: list[str],
                     tie: list[str]) -> DataFrame:
    """One rule row per (key, time): the one with the largest ``tie`` values."""
    keys = [key] if key else []
    order = F.struct(*[F.col(c) for c in tie]) if tie else F.lit(0)
    return (rules.groupBy(*keys, ts)
            .agg(F.max_by(F.struct(*[F.col(c) for c in rule_cols]), order).alias("_r")))


def rule_intervals(rules: DataFrame, key: str | None, ts: str, rule_cols: list[str],
                   tie: list[str]) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of each rule version (per key)."""
    latest = _latest_per_time(rules, key, ts, rule_cols, tie)
    w = (Window.partitionBy(key) if key else Window.partitionBy(F.lit(0))).orderBy(ts)
    return latest.select(*([key] if key else []), F.col(ts).alias("_valid_from"),
                         F.lead(ts).over(w).alias("_valid_to"), "_r")


def as_of_join(events: DataFrame, rules: DataFrame, event_key: str | None,
               rule_key: str | None, event_ts: str, rule_ts: str, rule_cols: list[str],
               tie: list[str], how: str = "inner") -> DataFrame:
    """Join each event to the latest rule row with ``rule_ts <= event_ts``.

    Rules become validity intervals (one per version and key; among versions at the same
    time the largest ``tie`` wins).  Each event then meets exactly one interval.  Keyed,
    the join is an equi-join on the key with a range filter.
    Without a key, intervals are spread over day buckets so the join stays an equi-join
    on the day instead of a nested loop.  The rule values arrive as the struct ``_r``.
    """
    intervals = rule_intervals(rules, rule_key, rule_ts, rule_cols, tie)
    if rule_key:
        iv = intervals
        cond = ((events[event_key] == iv[rule_key])
                & (iv["_valid_from"] <= events[event_ts])
                & (iv["_valid_to"].isNull() | (events[event_ts] < iv["_valid_to"])))
        return events.join(iv, cond, how).drop(iv[rule_key])
    day_us = 86_400_000_000
    ev = events.withColumn("_day", F.floor(F.unix_micros(F.col(event_ts)) / F.lit(day_us)))
    last_day = ev.agg(F.max("_day")).first()[0]
    if last_day is None:
        last_day = 0
    first_day = F.floor(F.unix_micros("_valid_from") / F.lit(day_us))
    end_day = F.coalesce(F.floor((F.unix_micros("_valid_to") - 1) / F.lit(day_us)),
                         F.greatest(F.lit(int(last_day)), first_day))
    spread = intervals.withColumn("_day", F.explode(F.sequence(first_day, end_day)))
    iv = spread
    cond = ((ev["_day"] == iv["_day"]) & (iv["_valid_from"] <= ev[event_ts])
            & (iv["_valid_to"].isNull() | (ev[event_ts] < iv["_valid_to"])))
    return ev.join(iv, cond, how).drop(ev["_day"]).drop(iv["_day"])
