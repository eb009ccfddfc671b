"""The run after the close of a trading day, and how orderly its quotes arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import local_date
from tickwise.operators.ranking import global_running
from tickwise.plans.market import daily_candles, differenced_bars
from tickwise.session import new_work_dir
from tickwise.sources.quotes import clean_ticks, quarantined_quotes
from tickwise.sources.stores import saved_by_day
from tickwise.sources.tables import read_table


def close_days(quotes: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write the tables of every trading day in ``quotes`` and return them.

    ``folder`` receives clean ticks, rejected messages, minute stock bars and daily candles, each
    with one folder per trading day.  Running a day again replaces its rows in all four.  Each
    table is built from the written one before it.
    """
    ticks = saved_by_day(clean_ticks(quotes), f"{folder}/ticks")
    event_day = local_date(F.timestamp_millis("event_ms"))
    saved_by_day(quarantined_quotes(quotes).withColumn(
        "trade_date", F.coalesce(event_day, local_date("arrival_ts"))), f"{folder}/rejects")
    bars = saved_by_day(differenced_bars(ticks.where(F.col("kind") == "stock"), 60),
                        f"{folder}/minute_bars")
    candles = saved_by_day(daily_candles(ticks.where(F.col("kind").isin("stock", "index"))),
                           f"{folder}/daily_candles")
    return ticks, bars, candles


def day_report(ticks: DataFrame, bars: DataFrame, candles: DataFrame) -> DataFrame:
    """Per exchange and day: rows written, stocks that rose or fell, totals and the top stock."""
    day = ["source", "trade_date"]
    known = F.col("pre_close") != 0

    def moved(condition):
        return F.count_if(known & condition)

    stocks = candles.where(F.col("kind") == "stock").groupBy(*day).agg(
        F.count("*").alias("stocks"),
        moved(F.col("close") > F.col("pre_close")).alias("risers"),
        moved(F.col("close") < F.col("pre_close")).alias("fallers"),
        moved(F.col("close") == F.col("pre_close")).alias("unchanged"),
        F.coalesce(F.sum("vol"), F.lit(0)).alias("vol"),
        F.coalesce(F.sum("amt"), F.lit(0)).alias("amt"),
        F.min_by("sec_code", F.struct(F.col("amt").isNull(), -F.col("amt"), "sec_code"))
        .alias("top_code"))
    n_ticks = ticks.where(F.col("kind") == "stock").groupBy(*day).agg(F.count("*").alias("ticks"))
    n_bars = bars.groupBy(*day).agg(F.count("*").alias("bars"))
    return stocks.join(n_ticks, day).join(n_bars, day).select(
        *day, "ticks", "bars", "stocks", "risers", "fallers", "unchanged", "vol", "amt", "top_code")


def market_close_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """From raw quotes to ticks, minute bars and candles, with a report of each exchange's day."""
    return day_report(*close_days(read_table(spark, sf_dir, "quote_ticks"),
                                  new_work_dir(spark, "market_close_run")))


def feed_disorder(spark: SparkSession, sf_dir: str, allowance_seconds: float = 2) -> DataFrame:
    """How far quotes arrive behind newer ones of their feed, per trading day.

    Shows how much disorder a streaming job has to allow for.  The percentile is exact: messages
    are counted per distinct delay first, and the counts are added up in order of delay.
    """
    messages = (read_table(spark, sf_dir, "quote_ticks").where(F.col("event_ms").isNotNull())
                .select("feed", "arrival_ts", "msg_offset", "event_ms").distinct())
    seen = global_running(messages, ["arrival_ts", "msg_offset"],
                          [(F.col("event_ms"), "max", "newest")], inclusive=False,
                          partition=["feed"])
    behind = F.greatest(F.coalesce(F.col("newest") - F.col("event_ms"), F.lit(0)), F.lit(0))
    delays = seen.groupBy("feed", local_date(F.timestamp_millis("event_ms")).alias("trade_date"),
                          behind.alias("behind")).agg(F.count("*").alias("n"))
    day = Window.partitionBy("feed", "trade_date")
    ranked = delays.select("*", F.sum("n").over(day.orderBy("behind")).alias("up_to"),
                           F.sum("n").over(day).alias("total"))
    late = F.col("behind") > int(allowance_seconds * 1000)
    return ranked.groupBy("feed", "trade_date").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("behind") > 0, F.col("n")).otherwise(0)).alias("disordered"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).alias("beyond_allowance"),
        F.min(F.when(100 * F.col("up_to") >= 99 * F.col("total"), F.col("behind"))).alias("p99_behind_ms"),
        F.max("behind").alias("max_behind_ms"))
