"""Which clicks lead to revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.ranking import global_running
from tickwise.plans.clickstream import clicks
from tickwise.plans.patterns import order_outcomes
from tickwise.sources.tables import read_table


def order_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each paid order with the buyer's last click before it (null without one).

    Clicks and orders are lined up by time per user, and the latest click so far is carried
    forward.  A busy user's line is split over many tasks.
    """
    creates = read_table(spark, sf_dir, "order_events").where(F.col("status") == "create")
    first = creates.groupBy("order_id").agg(F.max_by(
        F.struct("user_id", "ts", "amount"),
        F.struct(-F.unix_micros("ts"), "amount", "user_id")).alias("first"))
    paid = order_outcomes(spark, sf_dir).where(F.col("status") == "paid").select("order_id")
    orders = first.join(paid, "order_id").select(
        F.col("first.user_id").alias("user_id"), F.col("first.ts").alias("ts"),
        F.lit(1).alias("is_order"), F.struct("order_id", "first.amount").alias("order"))
    seen = clicks(spark, sf_dir).select(
        "user_id", "ts", F.lit(0).alias("is_order"),
        F.struct("ts", "kafka_ts", "kafka_partition", "kafka_offset", "item_id", "category_id",
                 "behavior").alias("click"))
    line = seen.unionByName(orders, allowMissingColumns=True)
    credited = global_running(line, ["ts", "is_order"],
                              [(F.col("click"), "max", "last")], partition=["user_id"])
    return credited.where(F.col("is_order") == 1).select(
        "order.order_id", "user_id", F.col("ts").alias("create_ts"), "order.amount",
        "last.kafka_partition", "last.kafka_offset", "last.item_id", "last.category_id",
        "last.behavior", F.col("last.ts").alias("click_ts"))
