"""The streaming quote pipeline: raw feed files to clean ticks, rejects and minute bars.

Three queries share one file-stream source definition and each keeps its own checkpoint,
so each resumes on its own after a stop:

* clean ticks, one row per message, appended to a table partitioned by trading day;
* rejected messages with their reason, appended to a quarantine table;
* one-minute stock bars, emitted once the disorder allowance has passed each window and
  differenced against the previous bar of the security kept in the state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources.quotes import rejection_reason
from tickwise.sources.tables import stream_table
from tickwise.streaming.ingest import (
    new_messages, run_to_end, tick_stream, write_partitioned_files,
)
from tickwise.streaming.stateful import minute_bars_stream


@dataclass
class QuotePipeline:
    ticks: StreamingQuery
    rejects: StreamingQuery
    bars: StreamingQuery

    def run_to_end(self) -> None:
        for query in (self.ticks, self.rejects, self.bars):
            run_to_end(query)


def start_landing(spark: SparkSession, raw_path: str, out_root: str, checkpoint_root: str,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the queries of clean ticks and of rejects, each message once in either table."""
    ticks = tick_stream(spark, raw_path, None, max_files_per_trigger)
    q_ticks = new_messages(ticks, f"{out_root}/ticks", f"{checkpoint_root}/ticks",
                           ["msg_offset"], "trade_date", available_now=available_now)
    raw = stream_table(spark, raw_path, "quote_ticks", max_files_per_trigger)
    rejects = (raw.withColumn("reason", rejection_reason(raw)).where(F.col("reason").isNotNull())
               .withColumn("day", F.to_date("arrival_ts")))
    q_rejects = new_messages(rejects, f"{out_root}/rejects", f"{checkpoint_root}/rejects",
                             ["msg_offset"], "day", available_now=available_now)
    return q_ticks, q_rejects


def start_quote_pipeline(spark: SparkSession, raw_path: str, out_root: str,
                         checkpoint_root: str, allowance: str = "2 seconds",
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> QuotePipeline:
    """Start the three queries; outputs go to ``out_root/{ticks,rejects,minute_bars}``."""
    q_ticks, q_rejects = start_landing(spark, raw_path, out_root, checkpoint_root,
                                       max_files_per_trigger, available_now)
    rows = tick_stream(spark, raw_path, None, max_files_per_trigger).where(
        F.col("kind") == "stock")
    bars = minute_bars_stream(rows, "1 minute", allowance)
    q_bars = write_partitioned_files(bars, f"{out_root}/minute_bars",
                                     f"{checkpoint_root}/minute_bars", "trade_date",
                                     available_now=available_now)
    return QuotePipeline(q_ticks, q_rejects, q_bars)
