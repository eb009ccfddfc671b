"""Structured Streaming forms of the ingest jobs and their sinks.

The raw topics land as Parquet files; a file-stream source with the declared schema replays
them.  Each job writes through a checkpoint location, so a stopped query resumes from its
last committed batch:

* the file sink commits each batch atomically in its ``_spark_metadata`` log, so a retried
  batch never shows twice to a reader;
* ``new_messages`` writes each batch to folders named by its batch id with overwrite, so
  replaying a batch after a restart replaces it instead of adding rows.

A replayed message repeats its row exactly.  Landing jobs therefore look for earlier copies in
the folders that a batch touches, however late it arrives, and lose no first delivery.  Window
jobs, which drop late rows anyway, may drop replays within their watermark instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwise.sources.clicks import CLICK_COLUMNS, parse_clicks
from tickwise.sources.quotes import TICK_COLUMNS, rejection_reason, to_tick
from tickwise.sources.tables import stream_table
from tickwise.sources.upserts import UpsertTable


def click_stream(spark: SparkSession, log_path: str, dedup_horizon: str | None = None,
                 max_files_per_trigger: int | None = None,
                 time_column: str = "kafka_ts") -> DataFrame:
    """Clean clicks from a stream of raw log files.

    With ``dedup_horizon`` replays are dropped within that horizon, and so are rows behind it.
    The watermark is set on ``time_column``: arrival time for landing jobs, or the event
    time ``ts`` (with the disorder allowance as horizon) for event-time windows, which
    then reuse it.
    """
    log = stream_table(spark, log_path, "behavior_log", max_files_per_trigger)
    parsed = parse_clicks(log).where(F.col("reason").isNull())
    if dedup_horizon:
        parsed = (parsed.withWatermark(time_column, dedup_horizon)
                  .dropDuplicatesWithinWatermark(["kafka_partition", "kafka_offset"]))
    return parsed.select(*CLICK_COLUMNS)


def tick_stream(spark: SparkSession, raw_path: str, dedup_horizon: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean ticks from a stream of raw quote files.

    With ``dedup_horizon`` replays are dropped within that arrival-time horizon, and so are
    rows behind it.  Jobs that keep one tick per window need none: replays are identical and
    cannot change the pick.
    """
    raw = stream_table(spark, raw_path, "quote_ticks", max_files_per_trigger)
    valid = raw.where(rejection_reason(raw).isNull())
    if dedup_horizon:
        valid = (valid.withWatermark("arrival_ts", dedup_horizon)
                 .dropDuplicatesWithinWatermark(["msg_offset"]))
    return to_tick(valid).select(*TICK_COLUMNS)


def write_partitioned_files(stream: DataFrame, path: str, checkpoint: str, partition_by: str,
                            max_records_per_file: int = 1_000_000,
                            available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files in folders of ``partition_by``, exactly once.

    Files roll at each commit (one set per micro-batch) and by size
    (``maxRecordsPerFile``).
    """
    writer = (stream.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", str(max_records_per_file))
              .partitionBy(partition_by).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def new_messages(stream: DataFrame, table_path: str, checkpoint: str, keys: list[str],
                 folder: str, max_records_per_file: int = 1_000_000,
                 available_now: bool = True,
                 enrich: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                 then: Callable[[list], None] | None = None) -> StreamingQuery:
    """Append the messages of each micro-batch that the table does not hold yet.

    ``folder`` is a column that copies of a message share; the table has one folder for each
    of its values and batch.  A batch looks for earlier copies only in the folders it touches,
    and leaves out what an earlier attempt at the same batch has written, which it replaces.

    ``enrich`` adds columns to the new messages of a batch, from tables as they stand then.
    ``then`` is called with the folders a batch has touched once it is written, and again
    when a batch is repeated.
    """
    spark = stream.sparkSession
    path = table_path.rstrip("/")
    columns = enrich(spark.createDataFrame([], stream.schema)).schema
    schema = StructType(columns.fields).add("batch_id", "long")
    spark.createDataFrame([], schema).write.mode("append").partitionBy(folder, "batch_id").parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        touched = [row[0] for row in batch.select(folder).distinct().collect()]
        earlier = batch.sparkSession.read.schema(schema).parquet(path).where(
            F.col(folder).isin(touched) & (F.col("batch_id") != batch_id)).select(*keys)
        (enrich(batch.dropDuplicates(keys).join(earlier, keys, "left_anti"))
         .withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", str(max_records_per_file))
         .partitionBy(folder, "batch_id").parquet(path))
        if then:
            then(touched)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def upserted(stream: DataFrame, table: UpsertTable, checkpoint: str, mode: str = "append",
             available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch, which has one row per key, into ``table``."""
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id) and None))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
