"""Rows as log-topic messages: a topic per route, a key, and a JSON value.

The frame has the columns a Kafka sink writes (``topic``, ``key``, ``value``), so it can go
to ``write.format("kafka")`` where that connector is installed; without it the messages are
written as JSON-lines files, one folder per topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, topic: Column, key: Column) -> DataFrame:
    """One message per row: the row as a JSON object under ``value``."""
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return df.select(topic.alias("topic"), key.cast("string").alias("key"), value.alias("value"))


def route_by_exchange(source: Column, sse_topic: str, other_topic: str) -> Column:
    """Shanghai rows go to one topic and all others to a second."""
    return F.when(source == "sse", F.lit(sse_topic)).otherwise(F.lit(other_topic))


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Write messages as JSON lines in one folder per topic."""
    messages.write.mode("overwrite").partitionBy("topic").json(path)
