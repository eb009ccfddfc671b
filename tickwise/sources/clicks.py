"""Click-stream ingest: raw log-topic messages to a typed click table.

A message is one (kafka_partition, kafka_offset); replayed copies repeat the row exactly
and count once.  Producer retries carry a new offset and stay.  The payload is JSON; ids
may be JSON numbers or strings of digits.  Invalid messages go to a quarantine output with
a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]
TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
DIGITS = r"^[0-9]+\z"

CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "user_id", "item_id", "category_id",
                 "behavior", "ts", "kafka_ts"]


def _number(name: str) -> Column:
    """An integer written as a JSON number or as a string of digits, else null."""
    kind, text = F.col(f"{name}_kind"), F.col(f"{name}_text")
    return F.when((kind == "BIGINT") | ((kind == "STRING") & text.rlike(DIGITS)),
                  text.try_cast("bigint"))


def _text(name: str) -> Column:
    return F.when(F.col(f"{name}_kind") == "STRING", F.col(f"{name}_text"))


def parse_clicks(log: DataFrame) -> DataFrame:
    """Parse every message; adds typed fields and ``reason`` (null when valid).

    The payload is read as the only element of a JSON array, which rejects text behind it.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    fields = ", ".join(f"{name}: variant" for name in FIELDS)
    rows = log.select("kafka_partition", "kafka_offset", "kafka_ts", "payload",
                      whole.alias("whole")).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "payload",
        F.try_variant_get("whole", "$[0]", f"struct<{fields}>").alias("click"),
        F.try_variant_get("whole", "$[1]", "variant").isNotNull().alias("is_list"))
    read = rows.select(
        "kafka_partition", "kafka_offset", "kafka_ts", "payload",
        (F.col("click").isNull() | F.col("is_list")).alias("no_object"),
        *(F.schema_of_variant(f"click.{name}").alias(f"{name}_kind") for name in FIELDS),
        *(F.try_variant_get(f"click.{name}", "$", "string").alias(f"{name}_text")
          for name in FIELDS))
    ts = _text("ts")
    parsed = read.select(
        "kafka_partition", "kafka_offset", *(_number(name).alias(name) for name in FIELDS[:3]),
        _text("behavior").alias("behavior"),
        F.when(ts.rlike(TS_PATTERN), F.try_to_timestamp(ts, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))).alias("ts"),
        "kafka_ts", "payload", "no_object",
        (F.col("category_id_kind") != "VOID").alias("has_category"))
    reason = (
        F.when(F.col("no_object"), F.lit("not a JSON object"))
        .when(F.col("user_id").isNull(), F.lit("bad user_id"))
        .when(F.col("item_id").isNull(), F.lit("bad item_id"))
        .when(F.col("has_category") & F.col("category_id").isNull(), F.lit("bad category_id"))
        .when(F.col("behavior").isNull(), F.lit("missing behavior"))
        .when(F.col("ts").isNull(), F.lit("bad ts"))
        .otherwise(F.lit(None).cast("string")))
    checked = parsed.select(F.struct(*CLICK_COLUMNS, "payload", reason.alias("reason")).alias("row"))
    # Filters on a generator's output stay above it; pushed further down, they would parse
    # the payload again for every field that they touch.
    return checked.select(F.inline(F.array("row")))


def clean_clicks(log: DataFrame) -> DataFrame:
    """One typed row per valid message (replays counted once)."""
    valid = parse_clicks(log).where(F.col("reason").isNull())
    return valid.dropDuplicates(["kafka_partition", "kafka_offset"]).select(*CLICK_COLUMNS)


def quarantined_clicks(log: DataFrame) -> DataFrame:
    """Invalid messages with the reason, one per message."""
    bad = parse_clicks(log).where(F.col("reason").isNotNull())
    return bad.dropDuplicates(["kafka_partition", "kafka_offset"]).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "payload", "reason")
