"""Sector bars kept up to date by the quote stream, and the ranking of sectors drawn from them.

A sector's level follows from the close and floating value that its last trading day ended with.
Both are kept in a small table with one row per sector and day, beside the latest quote of each
stock and minute.  A micro-batch works out the bars of the days it touches, and of any later ones,
from there.  Usually that is the running day alone, whatever the length of the history.  Late
quotes correct the table, and neither replays nor stops change it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.functions.scalars import local_date, window_start
from tickwise.plans.market import (
    SECTOR_BAR_COLUMNS, SNAPSHOT_FIELDS, latest_key, sector_levels, shanghai_members,
)
from tickwise.sources.stores import saved_by_day
from tickwise.sources.upserts import UpsertTable
from tickwise.streaming.ingest import tick_stream

MINUTES = (
    "trade_date date, sec_code string, window_start timestamp, ts timestamp, tie bigint, "
    "pre_close decimal(18,4), open decimal(18,4), high decimal(18,4), low decimal(18,4), "
    "close decimal(18,4), vol_day bigint, amt_day bigint")
DAY_ENDS = "trade_date date, sector_code string, close decimal(18,2), cap_close decimal(30,2)"
RANKING = (
    "sector_code string, trade_date date, sector_name string, rank int, pre_close decimal(18,2), "
    "close decimal(18,2), change decimal(18,4), amt_day bigint, members bigint, risers bigint, "
    "leader_code string, leader_change decimal(18,4)")
# Small files of the minute table are merged after so many micro-batches.
COMPACT_EVERY = 50


def minute_table(folder: str) -> UpsertTable:
    """The latest quote of every Shanghai stock and minute."""
    return UpsertTable(f"{folder}/minutes", MINUTES, ("trade_date", "sec_code", "window_start"),
                       ("ts", "tie"), ("trade_date",))


def day_end_table(folder: str) -> UpsertTable:
    """What each sector's trading day ended with."""
    return UpsertTable(f"{folder}/day_ends", DAY_ENDS, ("trade_date", "sector_code"), folders=("trade_date",))


def ranking_table(folder: str) -> UpsertTable:
    return UpsertTable(f"{folder}/ranking", RANKING, ("trade_date", "sector_code"), folders=("trade_date",))


def watch_sectors(spark: SparkSession, quotes: str, members: str, folder: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep sector bars and the sector ranking below ``folder`` up to date with the quote files."""
    ticks = tick_stream(spark, quotes, None, max_files_per_trigger).where(
        (F.col("kind") == "stock") & (F.col("source") == "sse"))
    minutes, day_ends, ranking = minute_table(folder), day_end_table(folder), ranking_table(folder)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        newest = batch.withColumn("window_start", window_start("ts", 60)).groupBy(
            local_date("window_start").alias("trade_date"), "sec_code", "window_start").agg(
                F.max_by(F.struct(*SNAPSHOT_FIELDS, (-F.col("msg_offset")).alias("tie")), latest_key()).alias("t"))
        minutes.upsert(newest.select("trade_date", "sec_code", "window_start", "t.*").withColumnRenamed(
            "price", "close"), batch_id)
        first = batch.agg(F.min(local_date("ts"))).first()[0]
        if first is None:
            return
        listed = session.read.parquet(members)
        stocks = minutes.read(session).where(F.col("trade_date") >= F.lit(first))
        ends = day_ends.read(session).where((F.col("trade_date") < F.lit(first)) & (F.col("close") > 0))
        before = ends.groupBy("sector_code").agg(F.max_by(F.struct("close", "cap_close"), "trade_date").alias("end"))
        levels = sector_levels(stocks, listed, before=before.select("sector_code", "end.*"))
        bars = saved_by_day(levels.select(*SECTOR_BAR_COLUMNS, "cap_close"), f"{folder}/bars").where(
            F.col("trade_date") >= F.lit(first))
        last = last_bars(bars)
        day_ends.upsert(last, batch_id)
        ranking.upsert(ranked_sectors(last, stocks, listed), batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table in (minutes, day_ends, ranking):
                table.compact(session)

    writer = ticks.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def last_bars(bars: DataFrame) -> DataFrame:
    """The last bar of each sector and day."""
    others = [name for name in bars.columns if name not in ("sector_code", "trade_date")]
    return bars.groupBy("sector_code", "trade_date").agg(
        F.max_by(F.struct(*others), "window_start").alias("bar")).select("sector_code", "trade_date", "bar.*")


def growth(close: Column, pre_close: Column) -> Column:
    """close / pre_close - 1, half-up to four places; null without a base."""
    exact = close.cast("decimal(20,4)") / F.when(pre_close != 0, pre_close.cast("decimal(20,4)"))
    return F.round(exact - 1, 4).try_cast("decimal(18,4)")


def ranked_sectors(last: DataFrame, stocks: DataFrame, members: DataFrame) -> DataFrame:
    """Each day's sectors by their gain, with the member that gained most.

    ``last`` has the last bar of each sector and day, ``stocks`` the minute bars of the members.
    Equal gains rank by code; a missing gain comes last.
    """
    closes = stocks.groupBy("trade_date", "sec_code").agg(
        F.max_by(F.struct("pre_close", "close"), "window_start").alias("day")).select(
            "trade_date", "sec_code", "day.*")
    gain = growth(F.col("close"), F.col("pre_close"))
    of_sector = closes.withColumn("gain", gain).join(
        shanghai_members(members).select("sector_code", "sec_code"), "sec_code")
    leaders = of_sector.groupBy("sector_code", "trade_date").agg(
        F.count("*").alias("members"),
        F.count_if((F.col("pre_close") != 0) & (F.col("close") > F.col("pre_close"))).alias("risers"),
        F.min(F.when(F.col("gain").isNotNull(), F.struct((-F.col("gain")).alias("loss"), "sec_code"))).alias("leader"))
    place = Window.partitionBy("trade_date").orderBy(F.desc_nulls_last("change"), "sector_code")
    return last.withColumn("change", gain).join(leaders, ["sector_code", "trade_date"]).select(
        "sector_code", "trade_date", "sector_name", F.row_number().over(place).alias("rank"), "pre_close",
        "close", "change", "amt_day", "members", "risers", F.col("leader.sec_code").alias("leader_code"),
        (-F.col("leader.loss")).cast("decimal(18,4)").alias("leader_change"))
