"""Measures of risk over the whole quote history of each stock."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.folds import fold_rows
from tickwise.sources.quotes import valid_ticks
from tickwise.sources.tables import read_table


class Tick(NamedTuple):
    """A quote; ``price`` counts ten-thousandths, so that prices compare exactly."""

    price: int
    at: int
    offset: int


class Drawdown:
    """The deepest fall from a tick to a later one; states are (highest, lowest, peak, trough)."""

    def add(self, rows: pd.DataFrame) -> tuple[Tick, Tick, Tick, Tick]:
        price, at, offset = (rows[name].to_numpy() for name in ("price", "at", "offset"))
        tick = lambda i: Tick(int(price[i]), int(at[i]), int(offset[i]))
        highest = np.maximum.accumulate(price)
        left = price / highest
        # Doubles may not tell the deepest falls apart; whole numbers do.
        near = np.flatnonzero(left <= left.min() * (1 + 1e-14))
        low, high, deepest = price[near].astype(object), highest[near].astype(object), 0
        while len(deeper := np.flatnonzero(low * high[deepest] < low[deepest] * high)):
            deepest = deeper[0]
        trough = near[deepest]
        peak = np.argmax(price == highest[trough])
        return tick(np.argmax(price)), tick(np.argmin(price)), tick(peak), tick(trough)

    def merge(self, earlier, later):
        fall = self._deeper(self._deeper(earlier[2:], (earlier[0], later[1])), later[2:])
        return (earlier[0] if earlier[0].price >= later[0].price else later[0],
                earlier[1] if earlier[1].price <= later[1].price else later[1], *fall)

    def finish(self, state) -> tuple:
        _, _, peak, trough = state
        millionths = (2_000_000 * (peak.price - trough.price) + peak.price) // (2 * peak.price)
        return Decimal(millionths).scaleb(-6), peak.offset, peak.at, peak.price, trough.offset, trough.at

    @staticmethod
    def _deeper(first, second):
        """The deeper of two falls; of equal ones that with the earlier trough, then peak."""
        one, two = first[1].price * second[0].price, second[1].price * first[0].price
        place = lambda fall: (fall[1][1:], fall[0][1:])
        return first if one < two or one == two and place(first) <= place(second) else second


def stock_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each stock's deepest fall from a high to a later low over all its quotes, and its recovery."""
    ticks = valid_ticks(read_table(spark, sf_dir, "quote_ticks"), ("stock",)).where("price > 0").select(
        "source", "sec_code", "ts", (F.col("price") * 10_000).cast("bigint").alias("price"),
        F.unix_micros("ts").alias("at"), F.col("msg_offset").alias("offset"))
    falls = fold_rows(ticks, ["source", "sec_code"], ["ts", "offset"], Drawdown(),
                      "drawdown decimal(18,6), peak_offset bigint, peak_at bigint, peak_price bigint, "
                      "trough_offset bigint, trough_at bigint")
    behind = F.struct("at", "offset") >= F.struct("trough_at", "trough_offset")
    recovered = ticks.join(falls, ["source", "sec_code"]).where(behind & (F.col("price") >= F.col("peak_price"))).groupBy(
        "source", "sec_code").agg(F.min("ts").alias("recovered_ts"))
    return falls.join(recovered, ["source", "sec_code"], "left").select(
        "source", "sec_code", "drawdown", "peak_offset", F.timestamp_micros("peak_at").alias("peak_ts"),
        "trough_offset", F.timestamp_micros("trough_at").alias("trough_ts"), "recovered_ts")
