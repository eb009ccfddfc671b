"""Account and order activity jobs: buffers with expiry, folds, sorted fetches, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.ranking import top_k
from tickwise.sources.tables import read_table

ORDER = ["ts", "seq"]


def expiring_buffer(spark: SparkSession, sf_dir: str, after_seconds: float = 5,
                    block_seconds: float = 600) -> DataFrame:
    """Per event, how many of the account's events are buffered right after it is added.

    Every event schedules a clear of the whole buffer ``after`` seconds later, so two events
    share a buffer when the same clear was the last one before both.  An event's count thus
    depends on the events of the last 2 * ``after`` seconds only.  Accounts are cut into blocks
    of time, and each block also gets the last events of the one before.
    """
    after, block = int(after_seconds * 1_000_000), int(max(block_seconds, 4 * after_seconds) * 1_000_000)
    at = F.unix_micros("ts")
    own, next_one = F.floor(at / block), F.floor((at + 3 * after) / block)
    events = read_table(spark, sf_dir, "account_events").select(
        "event_id", "account_id", "seq", at.alias("at"), own.alias("own"),
        F.explode(F.array_distinct(F.array(own, next_one))).alias("block"))
    in_block = Window.partitionBy("account_id", "block")
    by_time = in_block.orderBy("at")
    seen = events.select(
        "*", F.max("at").over(by_time.rangeBetween(-2 * after, -after)).alias("cleared_by"),
        F.count("at").over(by_time.rangeBetween(Window.unboundedPreceding, -after)).alias("older"),
        F.row_number().over(in_block.orderBy("at", "seq")).alias("pos"))
    same_buffer = Window.partitionBy("account_id", "block", "cleared_by").orderBy("at", "seq")
    buffered = F.when(F.col("cleared_by").isNull(), F.col("pos") - F.col("older")).otherwise(
        F.row_number().over(same_buffer))
    return seen.select("event_id", "account_id", "own", "block",
                       buffered.cast("bigint").alias("buffered")).where(
        F.col("own") == F.col("block")).select("event_id", "account_id", "buffered")


def order_status_fold(spark: SparkSession, sf_dir: str, seed: str = "default") -> DataFrame:
    """Each order's statuses folded from a seed into a growing text, one row per event.

    An order has a handful of events, so the running list per order stays small.
    """
    orders = read_table(spark, sf_dir, "order_events")
    w = Window.partitionBy("order_id").orderBy("ts", "status")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return orders.select(
        "order_id", F.row_number().over(w).cast("int").alias("step"),
        F.concat_ws("-", F.lit(seed), F.array_join(F.collect_list("status").over(running), "-"))
        .alias("history"))


def earliest_orders(spark: SparkSession, sf_dir: str, limits: tuple[int, ...] = (5, 3)) -> DataFrame:
    """Order events sorted and fetched; chained limits keep the smallest."""
    orders = read_table(spark, sf_dir, "order_events")
    k = min(limits)
    first = top_k(orders, [F.col("ts"), F.col("order_id"), F.col("status"), F.col("amount")], k)
    return first.select(F.col("rank").cast("int").alias("rank"), "order_id", "user_id", "status",
                        "ts")


def split_tokens(text: str = "detail") -> F.Column:
    """Tokens of ``text`` split on the single space character, empty tokens dropped."""
    return F.filter(F.split(F.col(text), " "), lambda t: t != "")


def message_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "account_events").where(
        (F.col("kind") == "message") & F.col("detail").isNotNull())


def word_counts(texts: DataFrame, text: str = "detail") -> DataFrame:
    """Occurrences per distinct token (case and Unicode kept as written)."""
    tokens = texts.select(F.explode(split_tokens(text)).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Space-separated words of message texts with their counts."""
    return word_counts(message_texts(spark, sf_dir))
