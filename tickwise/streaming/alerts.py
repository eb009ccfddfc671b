"""One alert table for the quote stream: amplitude, price change and turnover together.

An alert depends on the quotes of the minute before it, and a late quote can change it.  Ticks
are therefore kept in slices of time, and each micro-batch works out the alerts of the slices it
touches anew from the stored ticks and replaces them.  The table depends on the quotes alone, not
on their order or on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.plans.market import amplitude_flags, change_flags, repeated_flags, turnover_flags
from tickwise.streaming.ingest import new_messages, tick_stream

# Far longer than the minute between two flags, so a slice needs only the one before it.
SLICE_SECONDS = 3600
STOCK = ["source", "sec_code"]
ALERT_SCHEMA = ("alert string, source string, sec_code string, ts timestamp, first_ts timestamp, "
                "msg_offset bigint, value decimal(18,2)")


def _slice(ts: str) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(SLICE_SECONDS * 1_000_000))


def all_alerts(ticks: DataFrame, members: DataFrame, within_seconds: float = 60) -> DataFrame:
    """Alerts of the three kinds, each with the time of the earlier flag that it follows."""
    def repeated(flags: DataFrame, name: str, value: str) -> DataFrame:
        found = repeated_flags(flags, STOCK, ["ts", "tie"], "ts", "ts", "first_ts", within_seconds, 2)
        return found.select(F.lit(name).alias("alert"), *STOCK, "ts", "first_ts", "msg_offset",
                            F.col(value).cast("decimal(18,2)").alias("value"))

    ranges = amplitude_flags(ticks).withColumnsRenamed({"window_start": "ts", "pre_close": "tie"})
    return (repeated(ranges.withColumn("msg_offset", F.lit(None).cast("bigint")), "amplitude", "amplitude")
            .unionByName(repeated(change_flags(ticks).withColumn("tie", F.col("msg_offset")),
                                  "change", "increase"))
            .unionByName(repeated(turnover_flags(ticks, members).withColumn("tie", F.col("msg_offset")),
                                  "turnover", "turnover")))


def watch_alerts(spark: SparkSession, quotes: str, members: str, folder: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Keep the alert table below ``folder`` up to date with the raw quote files of ``quotes``."""
    ticks = tick_stream(spark, quotes, None, max_files_per_trigger).where(
        F.col("kind") == "stock").withColumn("slice", _slice("ts"))

    def refresh(touched: list[int]) -> None:
        stale = sorted({later for part in touched for later in (part, part + 1)})
        needed = sorted({part - 1 for part in stale} | set(stale))
        stored = spark.read.schema(ticks.schema).parquet(f"{folder}/ticks")
        alerts = all_alerts(stored.where(F.col("slice").isin(needed)).drop("slice"),
                            spark.read.parquet(members)).withColumn("slice", _slice("ts"))
        (alerts.where(F.col("slice").isin(stale)).hint("rebalance", "slice")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice").parquet(f"{folder}/alerts"))

    return new_messages(ticks, f"{folder}/ticks", f"{folder}/checkpoint", ["msg_offset"], "slice",
                        available_now=available_now, then=refresh)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA + ", slice bigint").parquet(f"{folder}/alerts").drop("slice")
