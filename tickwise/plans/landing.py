"""Landing jobs: streaming ingest to files, exactly-once appends and catalog tables.

Each job runs its streaming query to the end of the available input (``availableNow``)
into a fresh folder under the shared work location and returns what a reader of the
written output sees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.clickstream import with_category
from tickwise.session import join_state, new_work_dir
from tickwise.sources.quotes import clean_ticks
from tickwise.sources.tables import read_table, stream_table, table_path
from tickwise.sources.upserts import UpsertTable
from tickwise.streaming.alerts import read_alerts, watch_alerts
from tickwise.streaming.ingest import (
    click_stream, new_messages, run_to_end, upserted, write_partitioned_files,
)
from tickwise.streaming.pairs import interval_pairs, reading_stream, window_groups, window_pairs
from tickwise.streaming.pipeline import start_landing
from tickwise.streaming.rules import ruled_clicks
from tickwise.streaming.sectors import ranking_table, watch_sectors

MESSAGE = ["kafka_partition", "kafka_offset"]


def behavior_rolling_files(spark: SparkSession, sf_dir: str,
                           max_records_per_file: int = 100_000) -> DataFrame:
    """Stream clean clicks into hourly folders of arrival time and read every folder back."""
    root = new_work_dir(spark, "behavior_rolling_files")
    clicks = click_stream(spark, table_path(sf_dir, "behavior_log")).withColumn(
        "bucket", F.date_format("kafka_ts", "yyyy-MM-dd--HH"))
    run_to_end(new_messages(clicks, f"{root}/data", f"{root}/checkpoint", MESSAGE, "bucket",
                            max_records_per_file))
    back = spark.read.parquet(f"{root}/data")
    return back.select(F.col("bucket").cast("string").alias("bucket"), "kafka_partition",
                       "kafka_offset", "user_id", "behavior", "ts")


def behavior_once_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append clean clicks batch by batch; replays and retried batches add nothing."""
    root = new_work_dir(spark, "behavior_once_append")
    clicks = click_stream(spark, table_path(sf_dir, "behavior_log")).withColumn(
        "arrival_day", F.to_date("kafka_ts"))
    run_to_end(new_messages(clicks, f"{root}/table", f"{root}/checkpoint", MESSAGE, "arrival_day"))
    back = spark.read.parquet(f"{root}/table")
    return back.select("kafka_partition", "kafka_offset", "user_id", "item_id", "category_id",
                       "behavior", "ts")


def enriched_clicks(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Stream clean clicks into a table with the parent category they had on arrival.

    Every micro-batch reads the category table anew, so changes made while the stream runs are
    seen; clicks already written keep their category.  Called again with the same ``folder``,
    the stream goes on where it stopped.
    """
    root = folder or new_work_dir(spark, "enriched_clicks")
    clicks = click_stream(spark, table_path(sf_dir, "behavior_log")).withColumn(
        "arrival_day", F.to_date("kafka_ts"))
    run_to_end(new_messages(
        clicks, f"{root}/table", f"{root}/checkpoint", MESSAGE, "arrival_day",
        enrich=lambda batch: with_category(batch, read_table(spark, sf_dir, "category_dim"))))
    return spark.read.parquet(f"{root}/table").select(
        *MESSAGE, "user_id", "item_id", "category_id", "behavior", "parent_category_id",
        "category_name")


def alert_watch(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Watch the quote stream for amplitude, change and turnover alerts, kept in one table.

    Called again with the same ``folder``, the watch goes on where it stopped.
    """
    root = folder or new_work_dir(spark, "alert_watch")
    run_to_end(watch_alerts(spark, table_path(sf_dir, "quote_ticks"),
                            table_path(sf_dir, "sector_members"), root))
    return read_alerts(spark, root)


def sector_rotation(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Each day's sectors ranked by gain, with their leading stock, kept from the quote stream.

    Called again with the same ``folder``, the stream goes on where it stopped.
    """
    root = folder or new_work_dir(spark, "sector_rotation")
    run_to_end(watch_sectors(spark, table_path(sf_dir, "quote_ticks"), table_path(sf_dir, "sector_members"), root))
    return ranking_table(root).read(spark)


def _joined_live(spark: SparkSession, sf_dir: str, folder: str, join) -> DataFrame:
    """Run a join of the temperature and the power stream into a table with a folder per day."""
    source = table_path(sf_dir, "rack_readings")
    pairs = join(*(reading_stream(spark, source, kind) for kind in ("temperature", "power")))
    columns = pairs.columns
    day = F.to_date("window_start" if "window_start" in columns else "temp_ts")
    with join_state(spark):
        query = write_partitioned_files(pairs.withColumn("day", day), f"{folder}/table", f"{folder}/checkpoint", "day")
    run_to_end(query)
    return spark.read.parquet(f"{folder}/table").select(*columns)


def window_join_stream(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Temperature and power readings of one rack and window, joined from two live streams.

    Called again with the same ``folder``, the join goes on where it stopped.
    """
    return _joined_live(spark, sf_dir, folder or new_work_dir(spark, "window_join_stream"), window_pairs)


def interval_join_stream(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Each temperature reading with the rack's power readings within five seconds, from two live streams."""
    return _joined_live(spark, sf_dir, folder or new_work_dir(spark, "interval_join_stream"), interval_pairs)


def window_cogroup_stream(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Both kinds' reading ids per rack and window, kept up to date from the reading stream."""
    root = folder or new_work_dir(spark, "window_cogroup_stream")
    groups = window_groups(stream_table(spark, table_path(sf_dir, "rack_readings"), "rack_readings"))
    table = UpsertTable(f"{root}/table", groups.schema, ("rack_id", "window_start"))
    run_to_end(upserted(groups, table, f"{root}/checkpoint", "update"))
    return table.read(spark)


def versioned_rule_stream(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Each click with the category rule of its time, clicks and rules both read as streams."""
    root = folder or new_work_dir(spark, "versioned_rule_stream")
    ruled = ruled_clicks(click_stream(spark, table_path(sf_dir, "behavior_log")),
                         stream_table(spark, table_path(sf_dir, "category_dim"), "category_dim"))
    table = UpsertTable(f"{root}/table", ruled.schema, tuple(MESSAGE))
    run_to_end(upserted(ruled, table, f"{root}/checkpoint", "update"))
    return table.read(spark)


def behavior_counts_live(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Clicks per behaviour by SQL over a named view of the click stream, kept as an updating result."""
    root = folder or new_work_dir(spark, "behavior_counts_live")
    view = f"live_clicks_{uuid.uuid4().hex[:12]}"
    click_stream(spark, table_path(sf_dir, "behavior_log"), "1 hour").createOrReplaceTempView(view)
    counts = spark.sql(f"SELECT behavior, count(*) AS n FROM {view} GROUP BY behavior")
    table = UpsertTable(f"{root}/table", counts.schema, ("behavior",))
    run_to_end(upserted(counts, table, f"{root}/checkpoint", "complete"))
    spark.catalog.dropTempView(view)
    return table.read(spark)


def quote_ingest_stream(spark: SparkSession, sf_dir: str, steps: int = 8) -> DataFrame:
    """Stream the raw quotes into the tick table in steps and compare it with the batch table.

    Each step lands a part of the input, resumes both streams (clean ticks and rejects) from
    their checkpoints and stops them again.  ``state`` tells for every message whether the
    tables agree: same, lost, extra, repeated or changed.
    """
    root = new_work_dir(spark, "quote_ingest_stream")
    raw = read_table(spark, sf_dir, "quote_ticks")
    parts = raw.withColumn("step", F.monotonically_increasing_id() % steps)
    for step in range(steps):
        parts.where(F.col("step") == step).drop("step").write.mode("append").parquet(f"{root}/raw")
        for query in start_landing(spark, f"{root}/raw", root, f"{root}/checkpoints"):
            run_to_end(query)
    batch = clean_ticks(raw)
    columns = batch.columns
    streamed = spark.read.parquet(f"{root}/ticks").select(*columns).groupBy("msg_offset").agg(
        F.count("*").alias("n"), F.min(F.struct(*columns)).alias("live"))
    both = streamed.join(batch.select(F.col("msg_offset"), F.struct(*columns).alias("whole")),
                         "msg_offset", "full")
    state = (F.when(F.col("live").isNull(), "lost").when(F.col("n") > 1, "repeated")
             .when(F.col("whole").isNull(), "extra")
             .when(F.col("live").eqNullSafe(F.col("whole")), "same").otherwise("changed"))
    return both.select(F.coalesce("live", "whole").alias("tick"), state.alias("state")).select(
        "tick.*", "state")


def catalog_table_clone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save clean ticks as a catalog table, query it by name and clone its schema empty."""
    suffix = uuid.uuid4().hex[:12]
    name, clone = f"clean_ticks_{suffix}", f"clean_ticks_like_{suffix}"
    location = new_work_dir(spark, "catalog_tables")
    ticks = clean_ticks(read_table(spark, sf_dir, "quote_ticks"))
    ticks.write.format("parquet").option("path", f"{location}/{name}").saveAsTable(name)
    spark.sql(f"CREATE TABLE {clone} LIKE {name} USING parquet LOCATION '{location}/{clone}'")
    fields = spark.table(clone).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
