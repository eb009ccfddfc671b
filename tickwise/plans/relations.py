"""Which stocks move together, and which items share an audience."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.plans.market import security_daily_kline
from tickwise.plans.clickstream import clicks

STOCK = ["source", "sec_code"]


def daily_returns(candles: DataFrame) -> DataFrame:
    """Return of each candle over the stock's previous one; none where that closed at 0."""
    # Whole ten-thousandths divide without a rounding of their own, so equal returns stay equal.
    close = (F.col("close") * 10_000).cast("bigint").cast("double")
    before = F.lag(close).over(Window.partitionBy(*STOCK).orderBy("trade_date"))
    return candles.select(*STOCK, "trade_date", (F.try_divide(close, before) - 1).alias("change")).where(
        "change is not null")


def _correlations(stocks: pd.DataFrame) -> pd.DataFrame:
    """Correlations between two blocks of stocks, or within one."""
    low, high = stocks["low"].iloc[0], stocks["high"].iloc[0]
    stocks = stocks.sort_values(STOCK, ignore_index=True)
    days = np.unique(np.concatenate(stocks["days"].to_list()))
    table = np.full((len(stocks), len(days)), np.nan)
    for row, (when, changes) in enumerate(zip(stocks["days"], stocks["changes"])):
        table[row, np.searchsorted(days, when)] = changes
    block = stocks["block"].to_numpy()
    found = []
    for row in range(len(stocks)):
        # Later stocks of the other block, so that each pair comes once and in order.
        others = row + 1 + np.flatnonzero(block[row + 1:] == (high if block[row] == low else low))
        both = ~np.isnan(table[row]) & ~np.isnan(table[others])
        n = both.sum(axis=1)
        others, both, n = others[n >= 2], both[n >= 2], n[n >= 2]
        if not len(others):
            continue
        one, two = np.where(both, table[row], np.nan), np.where(both, table[others], np.nan)
        flat = (np.nanmin(one, 1) == np.nanmax(one, 1)) | (np.nanmin(two, 1) == np.nanmax(two, 1))
        one, two = one - np.nanmean(one, 1)[:, None], two - np.nanmean(two, 1)[:, None]
        spread = np.sqrt(np.nansum(one * one, 1) * np.nansum(two * two, 1))
        shared = np.nansum(one * two, 1) / np.where(flat, np.nan, spread)
        found.append(pd.DataFrame({
            "source_a": stocks["source"][row], "code_a": stocks["sec_code"][row],
            "source_b": stocks["source"].to_numpy()[others],
            "code_b": stocks["sec_code"].to_numpy()[others], "days": n,
            "correlation": np.round(np.clip(shared, -1, 1), 6) + 0.0}))
    columns = ["source_a", "code_a", "source_b", "code_b", "days", "correlation"]
    return pd.concat(found) if found else pd.DataFrame(columns=columns)


def return_correlations(candles: DataFrame, blocks: int = 16) -> DataFrame:
    """Pearson correlation of the daily returns of every two stocks with two common days or more.

    Each stock's returns form one row.  Stocks are dealt into ``blocks``, and each pair of blocks
    is one task's work, so a task holds two blocks and a stock travels ``blocks`` times, not once
    per partner and day.
    """
    stocks = daily_returns(candles).groupBy(*STOCK).agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("trade_date").alias("day"), "change"))).alias("r"))
    dealt = stocks.select(*STOCK, F.col("r.day").alias("days"), F.col("r.change").alias("changes"),
                          F.pmod(F.xxhash64(*STOCK), F.lit(blocks)).alias("block"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return met.groupBy("low", "high").applyInPandas(
        _correlations, "source_a string, code_a string, source_b string, code_b string, "
                       "days bigint, correlation double")


def stock_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How closely the daily returns of every two stocks move together."""
    return return_correlations(security_daily_kline(spark, sf_dir).where(F.col("kind") == "stock"))


def audience_neighbours(visits: DataFrame, k: int = 10, busy: int = 200) -> DataFrame:
    """For each item the ``k`` items whose audience overlaps most with its own (Jaccard).

    Users with up to ``busy`` items put every two of their items together.  Pairing the items
    of busier users would grow with the square of their clicks.  Items are instead grouped by
    their set of busy users and audience size: all members of a group score alike towards an
    item with which they share no other user, so the ``k`` + 1 smallest ids stand for the group.
    The smallest also names it, and rows carry this name, never the set: a set is told by its
    size and two 64-bit hashes.
    """
    seen = visits.select("user_id", "item_id").distinct()
    is_busy = seen.groupBy("user_id").agg((F.count("*") > busy).alias("busy"))
    tagged = seen.join(is_busy, "user_id")
    fan = F.when(F.col("busy"), F.col("user_id"))
    alike = ["size", "n_fans", "fans_1", "fans_2"]
    sets = tagged.groupBy("item_id").agg(
        F.count("*").alias("size"), F.count(fan).alias("n_fans"),
        F.bit_xor(F.when(F.col("busy"), F.xxhash64("user_id"))).alias("fans_1"),
        F.bit_xor(F.when(F.col("busy"), F.xxhash64("user_id", F.lit(1)))).alias("fans_2"))
    place = F.row_number().over(Window.partitionBy(*alike).orderBy("item_id"))
    first_of = F.min("item_id").over(Window.partitionBy(*alike))
    items = sets.where("n_fans > 0").select("item_id", "size", first_of.alias("group"), place.alias("place")).unionByName(
        sets.where("n_fans = 0").select("item_id", "size", F.lit(None).cast(sets.schema["item_id"].dataType).alias("group"),
                                        F.lit(1).alias("place")))
    other = items.select(F.col("item_id").alias("neighbour_id"), F.col("size").alias("size_2"),
                         F.col("group").alias("group_2"), "place")

    named = items.where("group = item_id").select("item_id", "size")
    fans = tagged.where("busy").join(named, "item_id").select("user_id", F.col("item_id").alias("group"))
    met = fans.join(fans.withColumnRenamed("group", "group_2"), "user_id").groupBy("group", "group_2").agg(
        F.count("*").alias("fans"))

    calm = tagged.where(~F.col("busy")).select("user_id", "item_id")
    near = (calm.join(calm.withColumnRenamed("item_id", "neighbour_id"), "user_id")
            .where(F.col("item_id") != F.col("neighbour_id"))
            .groupBy("item_id", "neighbour_id").agg(F.count("*").alias("calm")))
    exact = (near.join(items.drop("place"), "item_id").join(other.drop("place"), "neighbour_id")
             .join(met, ["group", "group_2"], "left")
             .select("item_id", "neighbour_id", "size", "size_2",
                     (F.col("calm") + F.coalesce("fans", F.lit(0))).alias("shared")))

    # The best k + 1 items lie in the best k + 1 groups.
    groups = (met.join(named.select(F.col("item_id").alias("group"), "size"), "group")
              .join(named.select(F.col("item_id").alias("group_2"), F.col("size").alias("size_2")), "group_2")
              .select("group", "size", "size_2", F.col("fans").alias("shared"), F.col("group_2").alias("neighbour_id")))
    members = other.where(F.col("place") <= k + 1).select("group_2", F.col("neighbour_id").alias("member"))
    best = _first(groups, "group", k + 1).withColumnRenamed("neighbour_id", "group_2").join(members, "group_2").select(
        "group", "size_2", "size", "shared", F.col("member").alias("neighbour_id"))
    via_busy = items.select("item_id", "group").join(_first(best, "group", k + 1), "group").where(
        F.col("item_id") != F.col("neighbour_id")).select("item_id", "neighbour_id", "size", "size_2", "shared")
    # A pair found both ways has its true count in ``exact``, or k better neighbours there.
    pairs = _first(exact, "item_id", k).unionByName(via_busy).groupBy("item_id", "neighbour_id", "size", "size_2").agg(
        F.max("shared").cast("bigint").alias("shared"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*_by_score()))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", "neighbour_id", "shared",
        (F.col("shared") / (F.col("size") + F.col("size_2") - F.col("shared"))).alias("score"))


def _first(pairs: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` best rows of each ``key``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*_by_score()))
    return pairs.withColumn("at", place).where(F.col("at") <= n).drop("at")


def _by_score() -> list:
    """Highest overlap first; fractions of whole numbers below 2^26 differ as doubles, too."""
    return [(F.col("shared") / (F.col("size") + F.col("size_2") - F.col("shared"))).desc(),
            F.col("neighbour_id")]


def item_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each item the ten items whose audience overlaps most with its own."""
    return audience_neighbours(clicks(spark, sf_dir))
