"""Dashboard and OLAP queries over the bar, change and candle tables.

"Recent" means ``as_of - 20 days < ts <= as_of``.  Boards and rankings read the stored minute
bars, of which only the folders of recent days are opened.  Reports on one security filter
its quotes in the scan instead, in whole trading days, which keeps day-total differencing
exact.  Top-k queries rank with a total order and
never sort the full input: Spark keeps k rows per task before merging.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.scalars import LOCAL_OFFSET_HOURS, RATIO, local_date, local_text, ratio2
from tickwise.operators.ranking import global_row_number, top_k
from tickwise.plans.market import (
    daily_candles, differenced_bars, floating_shares, minute_bars,
    snapshot_bars, snapshot_changes,
)
from tickwise.sources.quotes import valid_rows
from tickwise.sources.tables import read_table

AS_OF = "2026-03-20 07:00:00"
RECENT_DAYS = 20


def _as_of(as_of: str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)


def _local_day_bounds_ms(first: dt.datetime, last: dt.datetime) -> tuple[int, int]:
    """Epoch-ms bounds of the local days from ``first`` through ``last``."""
    off = dt.timedelta(hours=LOCAL_OFFSET_HOURS)
    d0 = (first + off).date()
    d1 = (last + off).date() + dt.timedelta(days=1)
    lo = dt.datetime.combine(d0, dt.time(), dt.timezone.utc) - off
    hi = dt.datetime.combine(d1, dt.time(), dt.timezone.utc) - off
    return int(lo.timestamp() * 1000), int(hi.timestamp() * 1000)


def recent_ticks(spark: SparkSession, sf_dir: str, as_of: str, kinds: tuple[str, ...],
                 source: str | None = None, days: int = RECENT_DAYS) -> DataFrame:
    """Valid raw rows of the whole local days that overlap the recent range."""
    end = _as_of(as_of)
    lo, hi = _local_day_bounds_ms(end - dt.timedelta(days=days), end)
    raw = read_table(spark, sf_dir, "quote_ticks").where(
        (F.col("event_ms") >= lo) & (F.col("event_ms") < hi))
    if source:
        raw = raw.where(F.col("feed") == source)
    return valid_rows(raw, kinds)


def recent(df: DataFrame, as_of: str, days: int = RECENT_DAYS) -> DataFrame:
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {days} DAYS")
    return df.where((F.col("ts") > start) & (F.col("ts") <= end)
                    & F.col("trade_date").between(local_date(start), local_date(end)))


def newest_first(*cols: str) -> list[Column]:
    return [F.col(c).desc() for c in cols]


def index_board(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """Ten newest recent index minute bars per exchange, with change and change ratio."""
    bars = recent(minute_bars(spark, sf_dir, "index"), as_of)
    ranked = top_k(bars, newest_first("trade_time", "sec_code"), k, partition=["source"])
    change = F.round(F.col("close") - F.col("pre_close"), 2).cast(RATIO)
    return ranked.select(
        "source", F.col("rank").cast("int").alias("rank"), "sec_code", "sec_name",
        "trade_time", "close", "pre_close", change.alias("change"),
        ratio2(change, F.col("pre_close")).alias("change_ratio"), "vol", "amt")


def sector_board(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, k: int = 10) -> DataFrame:
    """Ten newest recent sector minute bars."""
    ranked = top_k(recent(minute_bars(spark, sf_dir, "sector"), as_of), newest_first("trade_time", "sector_code"), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sector_code", "sector_name",
                         "trade_time", "open", "high", "low", "close", "vol", "amt")


def _recent_changes(spark: SparkSession, sf_dir: str, as_of: str,
                    source: str | None = None) -> DataFrame:
    bars = _recent_stock_bars(spark, sf_dir, as_of, source)
    return snapshot_changes(bars.withColumnRenamed("close", "price"))


def change_board(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, source: str = "sse",
                 k: int = 10) -> DataFrame:
    """Ten newest recent stock price-change rows of one exchange, by time."""
    rows = _recent_changes(spark, sf_dir, as_of, source)
    ranked = top_k(rows, newest_first("trade_time", "sec_code"), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sec_code", "sec_name",
                         "trade_time", "price", "updown", "increase", "amplitude")


def big_move_counts(spark: SparkSession, sf_dir: str, as_of: str = AS_OF,
                    threshold: float = 0.07) -> DataFrame:
    """Recent price-change rows rising or falling more than the threshold, per trade time."""
    rows = _recent_changes(spark, sf_dir, as_of)
    direction = (F.when(F.col("increase") > F.lit(threshold), "up")
                 .when(F.col("increase") < F.lit(-threshold), "down"))
    return (rows.select(direction.alias("direction"), "trade_time")
            .where(F.col("direction").isNotNull())
            .groupBy("direction", "trade_time").agg(F.count(F.lit(1)).alias("n")))


def change_histogram(spark: SparkSession, sf_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recent price-change rows in six buckets of change ratio (upper edges inclusive)."""
    rows = _recent_changes(spark, sf_dir, as_of)
    inc = F.col("increase")
    bucket = (F.when(inc.isNull() | (inc <= -0.07), 1).when(inc <= -0.03, 2)
              .when(inc <= 0, 3).when(inc <= 0.03, 4).when(inc <= 0.07, 5).otherwise(6))
    return (rows.select(bucket.cast("int").alias("bucket"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))


def volume_comparison(spark: SparkSession, sf_dir: str, as_of: str = "2026-03-20",
                      source: str = "sse", days: int = 20) -> DataFrame:
    """Day volume per minute of day on ``as_of`` against the nineteen trading days before."""
    cal = read_table(spark, sf_dir, "trade_calendar")
    day = F.lit(as_of).cast("date")
    before = (cal.where(F.col("trade_date") < day).select("trade_date")
              .orderBy(F.col("trade_date").desc()).limit(days - 1))
    chosen = before.unionByName(cal.where(F.col("trade_date") == day).select("trade_date"))
    bars = minute_bars(spark, sf_dir, "stock").where(F.col("source") == source)
    picked = bars.join(chosen, "trade_date")
    label = local_text("window_start", "HH:mm")
    today = F.sum(F.when(F.col("trade_date") == day, F.col("vol_day")))
    past = F.sum(F.when(F.col("trade_date") != day, F.col("vol_day")))
    return (picked.groupBy(label.alias("label"))
            .agg(F.coalesce(today, F.lit(0)).cast("bigint").alias("today_vol"),
                 F.coalesce(past, F.lit(0)).cast("bigint").alias("past_vol")))


def _recent_stock_bars(spark: SparkSession, sf_dir: str, as_of: str,
                       source: str | None) -> DataFrame:
    bars = recent(minute_bars(spark, sf_dir, "stock"), as_of)
    return bars.where(F.col("source") == source) if source else bars


def stock_board(spark: SparkSession, sf_dir: str, as_of: str = AS_OF, source: str = "sse",
                k: int = 100) -> DataFrame:
    """Hundred newest recent stock minute bars of one exchange."""
    bars = _recent_stock_bars(spark, sf_dir, as_of, source)
    ranked = top_k(bars, newest_first("trade_time", "sec_code"), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sec_code", "sec_name",
                         "trade_time", "close", "pre_close", "vol", "amt", "vol_day")


def search_codes(spark: SparkSession, sf_dir: str, text: str = "99", as_of: str = AS_OF,
                 source: str = "sse", k: int = 10) -> DataFrame:
    """Ten recent stock bars whose code contains ``text`` literally."""
    bars = _recent_stock_bars(spark, sf_dir, as_of, source)
    hits = bars.where(F.instr(F.col("sec_code"), text) > 0)
    ranked = top_k(hits, [F.col("sec_code").asc(), F.col("trade_time").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "sec_code", "sec_name",
                         "trade_time")


def intraday_series(spark: SparkSession, sf_dir: str, code: str = "699990",
                    source: str = "sse", as_of: str = AS_OF) -> DataFrame:
    """One stock's recent minute bars with positive volume."""
    ticks = recent_ticks(spark, sf_dir, as_of, ("stock",), source).where(
        F.col("security_id") == code)
    bars = recent(differenced_bars(ticks, 60), as_of)
    return bars.where(F.col("vol") > 0).select("window_start", "trade_time", "close", "vol",
                                               "amt", "vol_day")


def kline_history(spark: SparkSession, sf_dir: str, code: str = "699990", source: str = "sse",
                  k: int = 30) -> DataFrame:
    """One stock's last thirty daily candles."""
    raw = read_table(spark, sf_dir, "quote_ticks").where(
        (F.col("feed") == source) & (F.col("security_id") == code))
    daily = daily_candles(valid_rows(raw, ("stock", "index")))
    last = top_k(daily, [F.col("trade_date").desc()], k)
    return last.select("trade_date", "open", "high", "low", "close", "pre_close", "vol", "amt",
                       "avg_price")


def latest_quote(spark: SparkSession, sf_dir: str, code: str = "699990", source: str = "sse",
                 as_of: str = AS_OF) -> DataFrame:
    """One stock's newest recent minute bar (zero or one row)."""
    ticks = recent_ticks(spark, sf_dir, as_of, ("stock",), source).where(
        F.col("security_id") == code)
    bars = recent(differenced_bars(ticks, 60), as_of)
    newest = top_k(bars, newest_first("trade_time"), 1)
    return newest.select("sec_code", "sec_name", "trade_time", "close", "pre_close", "high",
                         "low", "vol_day", "amt_day")


def company_profile(spark: SparkSession, sf_dir: str, code: str = "699990") -> DataFrame:
    """Company profile of a code per exchange, with the sectors it belongs to."""
    listings = read_table(spark, sf_dir, "listings").where(F.col("sec_code") == code)
    latest = (listings.groupBy("sec_code", "source")
              .agg(F.max_by(F.struct("sec_name", "business", "sector_name"),
                            F.struct("updated_at", "sec_name")).alias("v")))
    members = (read_table(spark, sf_dir, "sector_members").where(F.col("sec_code") == code)
               .groupBy("sec_code")
               .agg(F.array_sort(F.collect_set("sector_code")).alias("members")))
    out = latest.join(members, "sec_code", "left")
    return out.select(
        "sec_code", "source", F.trim(F.col("v.sec_name")).alias("sec_name"),
        F.trim(F.col("v.business")).alias("business"), F.col("v.sector_name").alias("sector_name"),
        F.coalesce(F.col("members"), F.array().cast("array<string>")).alias("members"))


def turnover_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stock-days ranked by the day's maximum volume over floating shares."""
    bars = minute_bars(spark, sf_dir, "stock")
    shares = floating_shares(read_table(spark, sf_dir, "sector_members"))
    days = (bars.groupBy("source", "sec_code", "trade_date")
            .agg(F.max("vol_day").alias("max_vol"))
            .join(shares, "sec_code")
            .select("source", "sec_code", "trade_date",
                    ratio2(F.col("max_vol").cast("decimal(20,0)"), F.col("nego_cap"))
                    .alias("turnover")))
    order = [F.col("turnover").desc_nulls_last(), F.col("source"), F.col("sec_code"),
             F.col("trade_date")]
    return global_row_number(days, order).select(F.col("rank").cast("int").alias("rank"), "source",
                                                 "sec_code", "trade_date", "turnover")


def daily_extremes(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Per stock and day, extremes of price and day totals; the first ten by code."""
    bars = minute_bars(spark, sf_dir, "stock")
    agg = (bars.groupBy("source", "sec_code", "trade_date")
           .agg(F.max("high").alias("max_high"), F.min("low").alias("min_low"),
                F.max("vol_day").alias("max_vol_day"), F.min("vol_day").alias("min_vol_day"),
                F.max("amt_day").alias("max_amt_day"), F.min("amt_day").alias("min_amt_day")))
    first = agg.orderBy("sec_code", "source", "trade_date").limit(k)
    return first.select("source", "sec_code", "trade_date", "max_high", "min_low", "max_vol_day",
                        "min_vol_day", "max_amt_day", "min_amt_day")


def second_bar_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-second stock bars, the input of the keyed snapshot store."""
    return snapshot_bars(valid_rows(read_table(spark, sf_dir, "quote_ticks"), ("stock",)), 5)
