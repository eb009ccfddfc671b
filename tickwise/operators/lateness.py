"""Watermarks and late data, computed in batch from the arrival order.

A bounded-delay watermark seen by a row is the largest event time among the rows that
arrived before it, minus the delay.  That is an exclusive running maximum over the global
arrival order, computed in blocks (per-block running max plus the small table of
earlier blocks' maxima) so no single task sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.scalars import add_seconds, window_start
from tickwise.operators.ranking import global_running


def with_watermark(df: DataFrame, ts: str, arrival_order: list[str], delay_seconds: float,
                   out: str = "watermark") -> DataFrame:
    """Add the watermark each row meets on arrival (null for the first row)."""
    prior = global_running(df, arrival_order,
                           [(F.col(ts), "max", "_prior_max")], inclusive=False)
    return prior.withColumn(out, add_seconds("_prior_max", -delay_seconds)).drop("_prior_max")


def classify_late(df: DataFrame, ts: str, arrival_order: list[str], size_seconds: float,
                  delay_seconds: float, allowed_seconds: float = 0) -> DataFrame:
    """Tag rows with ``window_start``, ``window_end``, ``watermark`` and ``lateness``.

    ``lateness`` is ``on_time`` when the row's window had not closed on arrival,
    ``late_accepted`` when it closed but is still within the allowed lateness, and
    ``late_dropped`` otherwise.
    """
    marked = with_watermark(df, ts, arrival_order, delay_seconds)
    marked = marked.withColumn("window_start", window_start(ts, size_seconds))
    marked = marked.withColumn("window_end", add_seconds("window_start", size_seconds))
    closed = F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark"))
    allowed = add_seconds("window_end", allowed_seconds) > F.col("watermark")
    return marked.withColumn(
        "lateness",
        F.when(~closed, F.lit("on_time"))
        .when(F.lit(allowed_seconds > 0) & allowed, F.lit("late_accepted"))
        .otherwise(F.lit("late_dropped")))
