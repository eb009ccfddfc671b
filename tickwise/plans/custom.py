"""Rack and camera jobs with their own per-row and per-window arithmetic.

Everything here is built-in column expressions.  Logic that expressions cannot state goes
through the user-function operators of :mod:`tickwise.operators.udfs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.windows import tumbling
from tickwise.plans.racks import temperatures
from tickwise.plans.traffic import parsed_passes

# Sensor calibration per rack model: (offset, scale) applied as offset + scale * reading.
# The rack model is the last digit of the rack id; unknown models pass readings through.
CALIBRATION = {0: (0.0, 1.0), 1: (-0.5, 1.01), 2: (0.3, 0.99), 3: (0.0, 1.02)}


def calibrated_temperatures(spark: SparkSession, sf_dir: str,
                            calibration: dict[int, tuple[float, float]] = CALIBRATION) -> DataFrame:
    """Temperature readings corrected by their rack model's calibration."""
    t = temperatures(spark, sf_dir).select("reading_id", "rack_id", "ts", "temperature")
    model = F.col("rack_id") % 10
    calibrated = F.col("temperature")
    for number, (offset, scale) in calibration.items():
        calibrated = F.when(model == number, F.lit(offset) + F.lit(scale) * F.col("temperature")
                            ).otherwise(calibrated)
    return t.withColumn("calibrated", F.round(calibrated, 3))


def plate_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Region and serial of every plate like 'ZZ-K8299'; other forms give no row."""
    region = F.substring_index("car_no", "-", 1)
    parts = parsed_passes(spark, sf_dir).select(
        "device_id", "pass_id", region.alias("region"),
        F.substr("car_no", F.char_length(region) + 2).alias("serial"))
    return parts.where((F.col("region") != "") & (F.col("serial") != ""))


def rack_window_mad(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Mean absolute deviation of temperature per rack and tumbling window."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    mean = F.avg("temperature").over(Window.partitionBy("rack_id", "window_start"))
    off = t.select("rack_id", "window_start", F.abs(F.col("temperature") - mean).alias("off"))
    return off.groupBy("rack_id", "window_start").agg(F.avg("off").alias("mad_temp"))


def rack_window_trend(spark: SparkSession, sf_dir: str, size_seconds: float = 10) -> DataFrame:
    """Per rack and window: first and last temperature and whether every step rose.

    A step from or to an unknown temperature did not rise.
    """
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    w = Window.partitionBy("rack_id", "window_start").orderBy("ts", "seq")
    rose = F.coalesce(F.col("temperature") > F.lag("temperature").over(w), F.row_number().over(w) == 1)
    steps = t.select("rack_id", "window_start", "ts", "seq", "temperature", rose.alias("rose"))
    order = F.struct("ts", "seq")
    return steps.groupBy("rack_id", "window_start").agg(
        F.count("*").alias("n"), F.min_by("temperature", order).alias("first_temp"),
        F.max_by("temperature", order).alias("last_temp"), F.bool_and("rose").alias("rising"))
