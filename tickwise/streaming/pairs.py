"""Joins and co-groups of two live streams of rack readings.

Both sides are kept in state until the other side's watermark has passed all rows that could still
match, so a pair is found however the two streams run ahead of each other within the allowance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.sources.tables import stream_table


def reading_stream(spark: SparkSession, path: str, kind: str, allowance: str = "20 minutes",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings of one kind, once each.  Those later than ``allowance`` are dropped."""
    rows = stream_table(spark, path, "rack_readings", max_files_per_trigger).where(F.col("kind") == kind)
    return rows.withWatermark("ts", allowance).dropDuplicatesWithinWatermark(["reading_id"])


def window_pairs(temperatures: DataFrame, powers: DataFrame, size_seconds: float = 5) -> DataFrame:
    """Temperature and power readings of one rack in the same tumbling window."""
    window = F.window("ts", f"{int(size_seconds * 1_000_000)} microseconds").alias("window")
    left = temperatures.select("rack_id", window, F.col("reading_id").alias("temp_reading_id"), "temperature")
    right = powers.select("rack_id", window, F.col("reading_id").alias("power_reading_id"), "voltage")
    return left.join(right, ["rack_id", "window"]).select(
        "rack_id", F.col("window.start").alias("window_start"), "temp_reading_id", "power_reading_id",
        "temperature", "voltage")


def interval_pairs(temperatures: DataFrame, powers: DataFrame, lo_seconds: float = -5,
                   hi_seconds: float = 5) -> DataFrame:
    """Each temperature reading with the rack's power readings from ``lo`` to ``hi`` after it.

    Readings meet by rack and slice of time, so a reading is not compared with all that its
    rack has in state.  A temperature reading waits in every slice that its interval touches.
    """
    lo, hi = (round(seconds * 1_000_000) for seconds in (lo_seconds, hi_seconds))
    width = max(4 * (hi - lo), 1_000_000)
    slice_of = lambda column, shift=0: F.floor((F.unix_micros(column) + shift) / width)
    left = temperatures.select(
        "rack_id", F.col("reading_id").alias("temp_reading_id"), F.col("ts").alias("temp_ts"),
        F.explode(F.sequence(slice_of("ts", lo), slice_of("ts", max(lo, hi)))).alias("slice"))
    right = powers.select(F.col("rack_id").alias("power_rack"), F.col("reading_id").alias("power_reading_id"),
                          F.col("ts").alias("power_ts"), slice_of("ts").alias("power_slice"))
    later = lambda micros: F.col("temp_ts") + F.expr(f"INTERVAL '{micros / 1_000_000:.6f}' SECOND")
    near = (F.col("power_ts") >= later(lo)) & (F.col("power_ts") <= later(hi))
    same = (F.col("rack_id") == F.col("power_rack")) & (F.col("slice") == F.col("power_slice"))
    return left.join(right, same & near).select(
        "rack_id", "temp_reading_id", "power_reading_id", "temp_ts", "power_ts")


def window_groups(readings: DataFrame, size_seconds: float = 5, allowance: str = "20 minutes") -> DataFrame:
    """Ids of both kinds per rack and window, as a result that grows while the window is open."""
    window = F.window("ts", f"{int(size_seconds * 1_000_000)} microseconds").alias("window")

    def ids(kind: str):
        found = F.collect_set(F.when(F.col("kind") == kind, F.struct("ts", "seq", "reading_id")))
        return F.transform(F.array_sort(found), lambda reading: reading["reading_id"])

    both = readings.where(F.col("kind").isin("temperature", "power")).withWatermark("ts", allowance)
    return both.groupBy("rack_id", window).agg(
        ids("temperature").alias("temp_ids"), ids("power").alias("power_ids")).select(
            "rack_id", F.col("window.start").alias("window_start"), "temp_ids", "power_ids")
