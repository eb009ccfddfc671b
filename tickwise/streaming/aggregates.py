"""Streaming forms of the windowed and counting jobs.

The batch jobs and these streaming forms share their column logic; only the source, the
watermark and the output mode differ.  Windowed results are emitted in ``append`` mode once
the watermark passes the window end (the disorder allowance); counts are kept as updating
results (``update`` or ``complete`` mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.scalars import local_date, trade_time
from tickwise.plans.activity import word_counts
from tickwise.plans.market import BAR_COLUMNS, SNAPSHOT_FIELDS, latest_key


def snapshot_bars_stream(ticks: DataFrame, size: str = "5 seconds",
                         allowance: str = "2 seconds") -> DataFrame:
    """Snapshot bars of a tick stream; a window is emitted once ``allowance`` has passed its end.

    Ticks later than the allowance are dropped by the watermark (the batch job keeps them).
    """
    bars = (ticks.withWatermark("ts", allowance)
            .groupBy("source", "sec_code", F.window("ts", size).alias("w"))
            .agg(F.max_by(F.struct(*SNAPSHOT_FIELDS), latest_key()).alias("t")))
    return bars.select(
        F.col("w.start").alias("window_start"), "source", "sec_code", "t.sec_name",
        local_date("t.ts").alias("trade_date"), "t.ts", "t.pre_close", "t.open", "t.high",
        "t.low", F.col("t.price").alias("close"), F.lit(0).cast("bigint").alias("vol"),
        F.lit(0).cast("bigint").alias("amt"), "t.vol_day", "t.amt_day",
        trade_time("t.ts").alias("trade_time")).select(*BAR_COLUMNS)


def behavior_counts_stream(clicks: DataFrame) -> DataFrame:
    """Clicks per behaviour as an updating result."""
    return clicks.groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


def word_count_stream(messages: DataFrame) -> DataFrame:
    """Word counts of a stream of account events (messages only), as an updating result."""
    texts = messages.where((F.col("kind") == "message") & F.col("detail").isNotNull())
    return word_counts(texts)


def watermarked_window_agg_stream(readings: DataFrame, size: str = "5 seconds",
                                  delay: str = "2 seconds") -> DataFrame:
    """Rack windows of a reading stream; readings behind the watermark are dropped.

    The watermark advances once per micro-batch (the largest event time seen minus the
    delay).  Spark filters late readings against the watermark of the batch before the
    current one, so a reading in the batch right after the watermark moved past its window
    is still counted; the batch job drops every reading that arrives after its window
    closed.
    """
    temps = readings.where(F.col("kind") == "temperature")
    agg = (temps.withWatermark("ts", delay)
           .groupBy("rack_id", F.window("ts", size).alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("sum_temp")))
    return agg.select("rack_id", F.col("w.start").alias("window_start"), "n", "sum_temp")


def chained_windows_stream(readings: DataFrame, size: str = "3 seconds", delay: str = "2 seconds") -> DataFrame:
    """Largest rack sum and number of racks per window: a second aggregation over the first one's windows."""
    temps = readings.where(F.col("kind") == "temperature").withWatermark("ts", delay)
    per_rack = temps.groupBy("rack_id", F.window("ts", size).alias("w")).agg(F.sum("temperature").alias("s"))
    return per_rack.groupBy(F.window("w", size).alias("w")).agg(
        F.max("s").alias("max_sum"), F.count(F.lit(1)).alias("racks")).select(
            F.col("w.start").alias("window_start"), "max_sum", "racks")


def buys_per_hour_stream(clicks: DataFrame) -> DataFrame:
    """Buys per one-hour window of a click stream, appended once each window closes.

    ``clicks`` carry an event-time watermark on ``ts`` (see ``click_stream`` with
    ``time_column="ts"``); clicks behind it may be dropped, while the batch job counts all.
    """
    buys = clicks.where(F.col("behavior") == "buy")
    hourly = buys.groupBy(F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    return hourly.select(F.col("w.start").alias("window_start"),
                         F.hour("w.start").alias("hour_of_day"), "n")
