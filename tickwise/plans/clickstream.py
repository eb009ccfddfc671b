"""Click-stream reports over the clean click table.

Users and items are Zipf-skewed, so nothing here partitions by a single user, item or
behaviour: counts are partial-aggregated before the shuffle, first occurrences are found
with a map-side ``min`` per user, and ordered-by-arrival outputs use running aggregates in
blocks of time (see :mod:`tickwise.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import window_start
from tickwise.operators.joins import as_of_join, first_match
from tickwise.operators.ranking import global_running
from tickwise.session import new_work_dir
from tickwise.sources.clicks import CLICK_COLUMNS, clean_clicks, parse_clicks, quarantined_clicks
from tickwise.sources.stores import keyed_rows, saved_by, write_keyed_store
from tickwise.sources.tables import read_table
from tickwise.sources.upserts import UpsertTable

# Parent-category names shown on the category report; ids 1 to 8 in order.  Any other
# parent, and a click whose category has no dimension row, is reported as the last name.
CATEGORY_NAMES = {1: "服饰鞋包", 2: "家装家饰", 3: "家电", 4: "美妆", 5: "母婴", 6: "3C数码",
                  7: "运动户外", 8: "食品"}
OTHER_CATEGORY = "其他"

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]


def clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_clicks(read_table(spark, sf_dir, "behavior_log"))


def behavior_ingest(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Write the click log as a table and return its clean part: one typed row per valid message.

    The folder ``accepted=false`` is the quarantine: invalid messages with payload and reason.
    """
    accepted = F.col("reason").isNull()
    messages = parse_clicks(read_table(spark, sf_dir, "behavior_log")).dropDuplicates(
        ["kafka_partition", "kafka_offset"]).withColumns(
            {"payload": F.when(~accepted, F.col("payload")), "accepted": accepted})
    return saved_by(messages, table or new_work_dir(spark, "behavior_ingest"), "accepted").where(
        "accepted").select(*CLICK_COLUMNS)


def behavior_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clicks per behaviour value (case and spaces kept)."""
    return clicks(spark, sf_dir).groupBy("behavior").agg(F.count(F.lit(1)).alias("n"))


def user_view_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page views per user, ordered by user."""
    pv = clicks(spark, sf_dir).where(F.col("behavior") == "pv")
    return pv.groupBy("user_id").agg(F.count(F.lit(1)).alias("views")).orderBy("user_id")


def buys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clicks(spark, sf_dir).where(F.col("behavior") == "buy")


def hourly_buys(buy_rows: DataFrame) -> DataFrame:
    return (buy_rows.withColumn("window_start", window_start("ts", 3600))
            .groupBy("window_start").agg(F.count(F.lit(1)).alias("n"))
            .select("window_start", F.hour("window_start").alias("hour_of_day"), "n"))


def buys_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buys per one-hour event-time window, labelled by hour of day (days kept apart)."""
    return hourly_buys(buys(spark, sf_dir))


def buys_per_item_window(spark: SparkSession, sf_dir: str, size_seconds: float = 10) -> DataFrame:
    """Buys per item in ten-second arrival-time windows."""
    b = buys(spark, sf_dir).withColumn("window_start", window_start("kafka_ts", size_seconds))
    return b.groupBy("item_id", "window_start").agg(F.count(F.lit(1)).alias("n"))


def cumulative_users(click_rows: DataFrame, bucket_seconds: float = 600) -> DataFrame:
    """Distinct users seen before the end of each bucket that holds a click.

    Each user counts once, in the bucket of their first click (a map-side ``min`` per user).
    New users per bucket are then summed in bucket order; the bucket table has one row per
    ten minutes of history, so its running sum is small.
    """
    pairs = (click_rows.select("user_id", window_start("ts", bucket_seconds).alias("bucket"))
             .distinct())
    # Both branches start from the same distinct (user, bucket) exchange, which Spark
    # computes once and reuses.
    first = pairs.groupBy("user_id").agg(F.min("bucket").alias("bucket"))
    new_users = first.groupBy("bucket").agg(F.count(F.lit(1)).alias("new_users"))
    buckets = pairs.select("bucket").distinct()
    merged = buckets.join(new_users, "bucket", "left").fillna(0, ["new_users"])
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select("bucket", F.sum("new_users").over(w).alias("uv"))


def cumulative_uv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct users so far at each ten-minute bucket (the date is part of the label)."""
    uv = cumulative_users(clicks(spark, sf_dir))
    return uv.select(F.date_format("bucket", "yyyy-MM-dd HH:mm").alias("label"), "uv")


def approx_hourly_uv(spark: SparkSession, sf_dir: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct users per hour, within a few percent of the exact count.

    Every window gets a mergeable theta sketch of 2^``log_entries`` hashes.  Below that many
    users a sketch is exact; above, its relative error is about 0.8% at the default size.
    """
    users = clicks(spark, sf_dir).withColumn("window_start", window_start("ts", 3600))
    return users.groupBy("window_start").agg(F.theta_sketch_estimate(
        F.theta_sketch_agg("user_id", log_entries)).cast("double").alias("uv_estimate"))


def category_name(parent: Column) -> Column:
    expr = F.lit(OTHER_CATEGORY)
    for pid in sorted(CATEGORY_NAMES, reverse=True):
        expr = F.when(parent == F.lit(pid), F.lit(CATEGORY_NAMES[pid])).otherwise(expr)
    return expr


def with_category(click_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Add the parent category and its name, by the dimension row valid at arrival time."""
    dim_rows = dim.select("sub_category_id", "updated_at", "parent_category_id").distinct()
    joined = as_of_join(click_rows, dim_rows, "category_id", "sub_category_id", "kafka_ts",
                        "updated_at", ["parent_category_id"], [], how="left")
    parent = F.col("_r.parent_category_id")
    return joined.select(*click_rows.columns, parent.alias("parent_category_id"),
                         category_name(parent).alias("category_name"))


def category_buys_of(buy_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Buys per parent-category name, using the dimension row valid at arrival time."""
    return with_category(buy_rows, dim).groupBy("category_name").agg(F.count(F.lit(1)).alias("n"))


def category_buys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buys per parent category name, with the dimension as it stood at each arrival."""
    return category_buys_of(buys(spark, sf_dir), read_table(spark, sf_dir, "category_dim"))


def category_first_parent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each click with the first matching parent category (null on a miss)."""
    c = clicks(spark, sf_dir).select("kafka_partition", "kafka_offset", "category_id")
    dim = read_table(spark, sf_dir, "category_dim")
    out = first_match(c, dim, "category_id", "sub_category_id",
                      ["updated_at", "parent_category_id"], "parent_category_id",
                      "parent_category_id")
    return out.select("kafka_partition", "kafka_offset", "category_id", "parent_category_id")


def versioned_rule_join(spark: SparkSession, sf_dir: str, keyed: bool = True) -> DataFrame:
    """Each click joined to the latest category rule seen for its key by its event time."""
    c = clicks(spark, sf_dir).select("kafka_partition", "kafka_offset", "category_id", "ts")
    rules = read_table(spark, sf_dir, "category_dim").select(
        "sub_category_id", "parent_category_id", "updated_at")
    if keyed:
        joined = as_of_join(c.where(F.col("category_id").isNotNull()), rules, "category_id",
                            "sub_category_id", "ts", "updated_at",
                            ["updated_at", "parent_category_id"], ["parent_category_id"])
    else:
        joined = as_of_join(c, rules, None, None, "ts", "updated_at",
                            ["updated_at", "parent_category_id", "sub_category_id"],
                            ["sub_category_id", "parent_category_id"])
    return joined.select("kafka_partition", "kafka_offset", "category_id",
                         F.col("_r.updated_at").alias("rule_updated_at"),
                         F.col("_r.parent_category_id").alias("parent_category_id"))


def behavior_count_changelog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The per-behaviour count as a change log: retract the old count, add the new one."""
    c = clicks(spark, sf_dir).select("behavior", *ARRIVAL_ORDER)
    numbered = global_running(c, ARRIVAL_ORDER, [(F.lit(1).cast("bigint"), "sum", "k")],
                              partition=["behavior"])
    k = F.col("k")
    entries = F.array(
        F.struct((2 * k - 2).alias("seq"), F.lit(False).alias("is_add"), (k - 1).alias("cnt")),
        F.struct((2 * k - 1).alias("seq"), F.lit(True).alias("is_add"), k.alias("cnt")))
    exploded = numbered.select("behavior", F.explode(entries).alias("e"))
    return exploded.where(F.col("e.cnt") > 0).select("behavior", "e.seq", "e.is_add", "e.cnt")


def running_distinct_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running distinct users and latest event time over all clicks in arrival order.

    A click is a user's first when it is that user's smallest arrival key (found by a
    partial-aggregated ``min`` per user and joined back on the unique message key); the
    running count of first clicks is the running distinct count.
    """
    c = clicks(spark, sf_dir).select("kafka_partition", "kafka_offset", "kafka_ts", "user_id",
                                     "ts")
    firsts = (c.groupBy("user_id").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("f"))
              .select(F.col("f.kafka_partition").alias("kafka_partition"),
                      F.col("f.kafka_offset").alias("kafka_offset"),
                      F.lit(1).alias("is_first")))
    flagged = c.join(firsts, ["kafka_partition", "kafka_offset"], "left")
    out = global_running(flagged, ARRIVAL_ORDER,
                         [(F.coalesce(F.col("is_first"), F.lit(0)).cast("bigint"), "sum",
                           "users_so_far"),
                          (F.col("ts"), "max", "max_ts")])
    return out.select("kafka_partition", "kafka_offset",
                      F.col("users_so_far").cast("bigint").alias("users_so_far"), "max_ts")


def user_item_rows(buy_rows: DataFrame) -> DataFrame:
    """Latest buy per (user, item) under the row key ``user_item``."""
    row_key = F.concat_ws("_", F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    best = keyed_rows(buy_rows, row_key, [F.col(x) for x in ARRIVAL_ORDER])
    return best.select(
        "row_key",
        F.struct("user_id", "item_id", "category_id", "behavior").alias("record"), "ts")


def user_item_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Buys stored under a row key of user and item, written sorted by key and read back."""
    path = new_work_dir(spark, "user_item_store")
    write_keyed_store(user_item_rows(buys(spark, sf_dir)), path)
    return spark.read.parquet(path)


def search_documents(per_hour: DataFrame, uv: DataFrame, per_category: DataFrame) -> DataFrame:
    """Report rows shaped as (index, id, JSON document), one document per id."""
    docs = (
        per_hour.select(F.lit("buy_cnt_per_hour").alias("index_name"),
                        F.date_format("window_start", "yyyy-MM-dd HH:mm:ss").alias("doc_id"),
                        F.to_json(F.struct("hour_of_day", F.col("n").alias("buy_cnt")))
                        .alias("doc"))
        .unionByName(uv.select(F.lit("cumulative_uv").alias("index_name"),
                               F.col("label").alias("doc_id"),
                               F.to_json(F.struct(F.col("label").alias("time_str"), "uv"))
                               .alias("doc")))
        .unionByName(per_category.select(
            F.lit("top_category").alias("index_name"), F.col("category_name").alias("doc_id"),
            F.to_json(F.struct("category_name", F.col("n").alias("buy_cnt"))).alias("doc"))))
    return docs


def search_index(path: str) -> UpsertTable:
    """Search documents below ``path``: JSON lines in one folder per index, one document per id."""
    return UpsertTable(path, "index_name string, doc_id string, doc string", ("index_name", "doc_id"),
                       folders=("index_name",), file_format="json")


def search_index_docs(spark: SparkSession, sf_dir: str, index: str | None = None) -> DataFrame:
    """Click reports as JSON documents with ids, upserted into the search index.

    Run again on the same ``index``, it replaces the documents that it has and keeps the others.
    """
    b = buys(spark, sf_dir)
    dim = read_table(spark, sf_dir, "category_dim")
    uv = cumulative_users(clicks(spark, sf_dir)).select(
        F.date_format("bucket", "yyyy-MM-dd HH:mm").alias("label"), "uv")
    docs = search_documents(hourly_buys(b), uv, category_buys_of(b, dim))
    return search_index(index or new_work_dir(spark, "search_index_docs")).upsert(docs).read(spark)


def click_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Click messages that fail validation, one per message, with the reason."""
    return quarantined_clicks(read_table(spark, sf_dir, "behavior_log"))
