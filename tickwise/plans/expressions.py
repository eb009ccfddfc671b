"""Column-expression jobs: the string, time, decimal, conditional and JSON functions the
pipelines rely on, applied to the tables so each family can be checked on real rows.

All expressions are built-in Spark functions and run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.scalars import (
    PRICE, local_text, ratio2, trade_time, window_start,
)
from tickwise.sources.quotes import valid_ticks
from tickwise.sources.tables import read_table

# The click payload, every field read as text.
PAYLOAD_SCHEMA = "user_id string, item_id string, category_id string, behavior string, ts string"


def string_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing names and codes: trimming, substrings, prefixes, concatenation, splitting, LIKE."""
    listings = read_table(spark, sf_dir, "listings")
    code = F.col("sec_code")
    board = (F.when(code.startswith("68"), "star").when(code.startswith("60"), "main_sh")
             .when(code.startswith("30"), "growth").when(code.startswith("00"), "main_sz")
             .otherwise("other"))
    return listings.select(
        "sec_code", "source",
        F.trim(F.col("sec_name")).alias("sec_name"),
        F.substring(code, 1, 3).alias("code_prefix"),
        board.alias("board"),
        F.concat(F.col("source"), F.lit(":"), code).alias("display_code"),
        F.size(F.split(F.coalesce(F.col("business"), F.lit("")), "，")).alias("business_parts"),
        F.col("sec_name").like("%ST%").alias("special_treatment"))


def datetime_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tick times: epoch conversion, local formatting, packed trade time, minute bounds."""
    ticks = valid_ticks(read_table(spark, sf_dir, "quote_ticks"))
    packed = trade_time("ts")
    parsed_back = F.to_timestamp(packed.cast("string"), "yyyyMMddHHmmss") - F.expr(
        "INTERVAL 8 HOURS")
    return ticks.select(
        "msg_offset", "ts",
        F.unix_millis("ts").alias("epoch_ms"),
        local_text("ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("local_time"),
        packed.alias("trade_time"),
        F.hour(F.col("ts") + F.expr("INTERVAL 8 HOURS")).alias("local_hour"),
        window_start("ts", 60).alias("minute_start"),
        (window_start("ts", 60) + F.expr("INTERVAL 1 MINUTE")).alias("minute_end"),
        (parsed_back == F.date_trunc("second", "ts")).alias("round_trip_ok"))


def decimal_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact price arithmetic, half-up ratios, larger and smaller of two, volume parity."""
    ticks = valid_ticks(read_table(spark, sf_dir, "quote_ticks"))
    return ticks.select(
        "msg_offset",
        (F.col("price") - F.col("pre_close")).cast(PRICE).alias("updown"),
        ratio2(F.col("price") - F.col("pre_close"), F.col("pre_close")).alias("increase"),
        F.greatest("open", "price").alias("upper"),
        F.least("open", "price").alias("lower"),
        (F.col("price") * F.lit(100).cast("decimal(3,0)")).cast("decimal(20,4)").alias("price_x100"),
        (F.col("vol_day").bitwiseAND(F.lit(1)) == 0).alias("even_volume"))


def conditional_casts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Behaviour labels (simple CASE), id ranges (searched CASE), and safe number parsing."""
    log = read_table(spark, sf_dir, "behavior_log")
    user_text = F.get_json_object("payload", "$.user_id")
    behavior = F.get_json_object("payload", "$.behavior")
    label = (F.when(behavior == "pv", "view").when(behavior == "cart", "add_to_cart")
             .when(behavior == "fav", "favourite").when(behavior == "buy", "purchase")
             .otherwise("unknown"))
    user = user_text.try_cast("bigint")
    band = (F.when(user.isNull(), "invalid").when(user < 1_000_000_050, "low")
            .when(user < 1_000_000_150, "mid").otherwise("high"))
    return log.select("kafka_partition", "kafka_offset", label.alias("label"),
                      user.alias("user_id"), band.alias("user_band"),
                      F.col("kafka_partition").cast("string").alias("partition_text"))


def json_struct_functions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """JSON field reads, parsing to a struct, row to JSON, and a one-entry map."""
    log = read_table(spark, sf_dir, "behavior_log")
    parsed = F.from_json("payload", PAYLOAD_SCHEMA)
    row = F.struct(F.col("kafka_partition"), F.col("kafka_offset"),
                   F.get_json_object("payload", "$.behavior").alias("behavior"))
    return log.select(
        "kafka_partition", "kafka_offset",
        F.get_json_object("payload", "$.item_id").alias("item_text"),
        parsed["category_id"].alias("category_text"),
        F.to_json(row).alias("row_json"),
        F.create_map(F.lit("topic"), F.col("topic")).alias("headers"))
