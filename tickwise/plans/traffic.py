"""Road-camera jobs: vehicle flow per window, plate lists, triggers and evictors.

Photo times are local UTC+8 text.  Rows whose time cannot be parsed go to a quarantine
output instead of being silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import local_date, parse_local
from tickwise.operators.windows import ordered_list, tumbling
from tickwise.sources.tables import read_table

PHOTO_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def with_instant(passes: DataFrame) -> DataFrame:
    """Add ``instant``: the UTC instant of ``photo_at`` (null when unparseable)."""
    ok = F.coalesce(F.col("photo_at").rlike(PHOTO_PATTERN), F.lit(False))
    return passes.withColumn("instant", F.when(ok, parse_local("photo_at")))


def camera_passes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passes with parsed instants, one row per pass id."""
    return with_instant(read_table(spark, sf_dir, "camera_passes").dropDuplicates(["pass_id"]))


def parsed_passes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return camera_passes(spark, sf_dir).where(F.col("instant").isNotNull())


def quarantined_passes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passes whose photo time cannot be parsed."""
    return camera_passes(spark, sf_dir).where(F.col("instant").isNull()).drop("instant")


def traffic_flow(spark: SparkSession, sf_dir: str, size_seconds: float = 1800) -> DataFrame:
    """Vehicles and passes per camera in half-hour windows of the photo instant."""
    p = tumbling(parsed_passes(spark, sf_dir), "instant", size_seconds)
    return p.groupBy("device_id", "window_start").agg(
        F.sum("num").cast("bigint").alias("vehicles"), F.count(F.lit(1)).alias("passes"))


def plate_concat(spark: SparkSession, sf_dir: str, sep: str = "#") -> DataFrame:
    """Each camera's plates per local day joined with '#', with the first pass's fields."""
    p = parsed_passes(spark, sf_dir).withColumn("local_date", local_date("instant"))
    order = F.struct("instant", "pass_id")
    g = p.groupBy("device_id", "local_date").agg(
        F.min_by(F.struct("pass_id", "photo_at"), order).alias("first"),
        ordered_list(F.col("car_no"), ["instant", "pass_id"]).alias("plates"))
    return g.select("device_id", "local_date", F.col("first.pass_id").alias("first_pass_id"),
                    F.col("first.photo_at").alias("first_photo_at"),
                    F.array_join("plates", sep).alias("plates"))


def conditional_emit(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """The window total so far at each even count, and the full total at window end."""
    p = tumbling(parsed_passes(spark, sf_dir), "instant", size_seconds)
    w = (Window.partitionBy("device_id", "window_start").orderBy("instant", "pass_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = p.select("device_id", "window_start", "pass_id", "num",
                       F.sum("num").over(w).cast("bigint").alias("total"))
    partial = running.where(F.col("num") % 2 == 0).select(
        "device_id", "window_start", F.col("pass_id").alias("at_pass_id"),
        F.lit(False).alias("is_final"), "total")
    final = p.groupBy("device_id", "window_start").agg(
        F.max_by("pass_id", F.struct("instant", "pass_id")).alias("at_pass_id"),
        F.sum("num").cast("bigint").alias("total"))
    final = final.select("device_id", "window_start", "at_pass_id",
                         F.lit(True).alias("is_final"), "total")
    return partial.unionByName(final)


def window_exclude(spark: SparkSession, sf_dir: str, size_seconds: float = 10,
                   before: int = 5, after: int = 9) -> DataFrame:
    """Drop rows of one value before emitting a window and of another after emitting it."""
    p = tumbling(parsed_passes(spark, sf_dir), "instant", size_seconds)
    g = p.groupBy("device_id", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("instant", "pass_id", "num"))).alias("rows"))
    emitted = F.filter("rows", lambda r: r["num"] != before)
    retained = F.filter(emitted, lambda r: r["num"] != after)
    return g.select("device_id", "window_start",
                    F.transform(emitted, lambda r: r["pass_id"]).alias("emitted"),
                    F.transform(retained, lambda r: r["pass_id"]).alias("retained"))
