"""The quote pipeline: bars, price changes, sector indices, candles and alerts.

A quote is a snapshot, not a trade: its volume and amount are day-to-date totals and its
open/high/low are the day's so far.  A bar is therefore the latest snapshot of a window and
bar volume is a difference of day totals between consecutive bars, never a sum.

Shuffle plan.  Bars group ticks by (source, sec_code, window); ``max_by`` is a declarative
aggregate, so Spark combines map-side before the exchange and a hot security spreads over
its many windows.  Everything after the bar step works on bars (at most one per security and
window), so per-security analytic windows are bounded by bars per day, not ticks.
Dimensions (sector members, the trading calendar) are tiny and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import (
    LOCAL_OFFSET_HOURS, PRICE, RATIO, local_date, micros_between, ratio2, ratio2_exact,
    trade_time, window_start,
)
from tickwise.sources.quotes import (
    clean_ticks, quarantined_quotes, to_tick, valid_rows, valid_ticks,
)
from tickwise.session import ensure_checkpoint_dir, new_work_dir
from tickwise.sources.stores import saved_by_day
from tickwise.sources.tables import read_table, table_version
from tickwise.sources.topics import route_by_exchange, to_messages, write_topic_files
from tickwise.sources.upserts import UpsertTable

BAR_COLUMNS = ["window_start", "source", "sec_code", "sec_name", "trade_date", "ts",
               "pre_close", "open", "high", "low", "close", "vol", "amt", "vol_day",
               "amt_day", "trade_time"]

SECTOR_BAR_COLUMNS = ["window_start", "sector_code", "sector_name", "trade_date", "ts",
                      "pre_close", "open", "high", "low", "close", "vol", "amt", "vol_day",
                      "amt_day", "trade_time"]

SECTOR_BASE_LEVEL = 1000


def latest_key() -> Column:
    """Ordering that picks the latest tick; among equal times the smallest offset wins."""
    return F.struct(F.col("ts"), (-F.col("msg_offset")).alias("neg_offset"))


SNAPSHOT_FIELDS = ["sec_name", "ts", "pre_close", "open", "high", "low", "price", "vol_day",
                   "amt_day"]


RAW_SNAPSHOT_FIELDS = ["msg_offset", "md_stream_id", "symbol", "trade_volume",
                       "total_value_traded", "pre_close_px", "open_price", "high_price",
                       "low_price", "trade_price", "event_ms"]


def _is_raw(rows: DataFrame) -> bool:
    return "event_ms" in rows.columns


def _pick_raw(rows: DataFrame, name: str, group: Column) -> DataFrame:
    """The latest raw snapshot per (feed, security, ``group``), converted after the pick."""
    order = F.struct(F.col("event_ms"), (-F.col("msg_offset")).alias("neg_offset"))
    picked = (rows.groupBy(F.col("feed"), F.col("security_id"), group.alias(name))
              .agg(F.max_by(F.struct(*RAW_SNAPSHOT_FIELDS), order).alias("r")))
    return to_tick(picked.select("feed", "security_id", name, "r.*"), keep=(name,))


def latest_per_window(ticks: DataFrame, size_seconds: float,
                      keys: tuple[str, ...] = ("source", "sec_code")) -> DataFrame:
    """The latest tick of every (keys, window): one row per window holding a tick.

    ``ticks`` are clean ticks or valid raw rows (:func:`valid_rows`).  Raw rows are picked
    first and converted afterwards, so decimal casts and text trimming run once per window
    instead of once per tick.  Only the snapshot fields travel through the aggregate; the
    trading day is derived from the picked tick's time.
    """
    if _is_raw(ticks) and keys == ("source", "sec_code"):
        size_ms = int(round(size_seconds * 1000))
        wms = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
        picked = _pick_raw(ticks, "_wms", wms)
        return picked.select(F.timestamp_millis("_wms").alias("window_start"), *keys,
                             *SNAPSHOT_FIELDS, "trade_date")
    picked = (ticks.withColumn("window_start", window_start("ts", size_seconds))
              .groupBy(*keys, "window_start")
              .agg(F.max_by(F.struct(*SNAPSHOT_FIELDS), latest_key()).alias("t")))
    return picked.select("window_start", *keys, "t.*").withColumn(
        "trade_date", local_date("ts"))


def _as_bar(latest: DataFrame) -> DataFrame:
    return latest.select(
        "window_start", "source", "sec_code", "sec_name", "trade_date", "ts",
        "pre_close", "open", "high", "low", F.col("price").alias("close"),
        "vol_day", "amt_day", trade_time("ts").alias("trade_time"))


def snapshot_bars(ticks: DataFrame, size_seconds: float) -> DataFrame:
    """Bars that keep the window's latest snapshot with zero bar volume."""
    bars = _as_bar(latest_per_window(ticks, size_seconds))
    return bars.withColumn("vol", F.lit(0).cast("bigint")).withColumn(
        "amt", F.lit(0).cast("bigint")).select(*BAR_COLUMNS)


def differenced_bars(ticks: DataFrame, size_seconds: float) -> DataFrame:
    """Bars whose volume and amount are day-total differences between consecutive bars."""
    bars = _as_bar(latest_per_window(ticks, size_seconds))
    keys = ["source", "sec_code", "trade_date"]
    w = Window.partitionBy(*keys).orderBy("window_start")
    first = F.lag(F.lit(1)).over(w).isNull()
    bars = bars.select(
        "*",
        F.when(first, F.lit(0).cast("bigint"))
        .otherwise(F.col("vol_day") - F.lag("vol_day").over(w)).alias("vol"),
        F.when(first, F.lit(0).cast("bigint"))
        .otherwise(F.col("amt_day") - F.lag("amt_day").over(w)).alias("amt"))
    return bars.select(*BAR_COLUMNS)


# ---------------------------------------------------------------------------------------
# Bars per security kind
# ---------------------------------------------------------------------------------------

def _ticks(spark: SparkSession, sf_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    return valid_ticks(read_table(spark, sf_dir, "quote_ticks"), kinds)


def _rows(spark: SparkSession, sf_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    return valid_rows(read_table(spark, sf_dir, "quote_ticks"), kinds)


def stock_second_bars(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Five-second stock bars: the latest snapshot of each window, zero bar volume."""
    return snapshot_bars(_rows(spark, sf_dir, ("stock",)), size_seconds)


def index_second_bars(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Five-second index bars: the latest snapshot of each window, zero bar volume."""
    return snapshot_bars(_rows(spark, sf_dir, ("index",)), size_seconds)


def stock_minute_bars(spark: SparkSession, sf_dir: str, size_seconds: float = 60) -> DataFrame:
    """One-minute stock bars with differenced volume and amount: the shared bar table."""
    return differenced_bars(_rows(spark, sf_dir, ("stock",)), size_seconds)


def index_minute_bars(spark: SparkSession, sf_dir: str, size_seconds: float = 60) -> DataFrame:
    """One-minute index bars with differenced volume and amount."""
    return differenced_bars(_rows(spark, sf_dir, ("index",)), size_seconds)


def minute_bars(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    """The stored minute bars of all stocks, indices or sectors, one folder per trading day.

    The first reader builds the catalog table; boards, rankings, archives and sector bars
    share it.  Its name holds a mark of the exact input files, so new quotes get a new table.
    Drop the table when its files in the work folder are cleaned up.
    """
    name = f"{kind}_minute_bars_{table_version(spark, sf_dir, 'quote_ticks')}"
    if kind == "sector":
        name += f"_{table_version(spark, sf_dir, 'sector_members')}"
    if not spark.catalog.tableExists(name):
        build = {"stock": stock_minute_bars, "index": index_minute_bars, "sector": sector_minute_bars}[kind]
        (build(spark, sf_dir).hint("rebalance", "trade_date")
         .write.format("parquet").mode("ignore").partitionBy("trade_date")
         .option("path", new_work_dir(spark, name)).saveAsTable(name))
    return spark.table(name).select(*(SECTOR_BAR_COLUMNS if kind == "sector" else BAR_COLUMNS))


def price_changes(ticks: DataFrame, size_seconds: float = 60) -> DataFrame:
    """Per security and window, the latest quote's change, change ratio and amplitude."""
    return snapshot_changes(latest_per_window(ticks, size_seconds))


def snapshot_changes(latest: DataFrame) -> DataFrame:
    """Change, change ratio and amplitude of each window's latest quote."""
    updown = (F.col("price") - F.col("pre_close")).cast(PRICE)
    return latest.select(
        "window_start", "source", "sec_code", "sec_name", "trade_date", "ts", "price",
        "pre_close", updown.alias("updown"),
        ratio2(F.col("price") - F.col("pre_close"), F.col("pre_close")).alias("increase"),
        ratio2(F.col("high") - F.col("low"), F.col("pre_close")).alias("amplitude"),
        "vol_day", "amt_day", trade_time("ts").alias("trade_time"))


def stock_price_change(spark: SparkSession, sf_dir: str, size_seconds: float = 60) -> DataFrame:
    """Per stock and minute: change, change ratio and amplitude against the previous close.

    The rows are written as a table and, from there, as JSON messages to the change topic.
    """
    folder = new_work_dir(spark, "stock_price_change")
    changes = saved_by_day(price_changes(_rows(spark, sf_dir, ("stock",)), size_seconds), f"{folder}/table")
    key = F.concat_ws(":", "source", "sec_code")
    write_topic_files(to_messages(changes, F.lit("stock_price_change"), key), f"{folder}/topics")
    return changes


# ---------------------------------------------------------------------------------------
# Sector indices
# ---------------------------------------------------------------------------------------

def shanghai_members(members: DataFrame) -> DataFrame:
    """Distinct (sector, stock) pairs of Shanghai members with known floating shares."""
    pairs = (members.where((F.col("sec_abbr") == "ss") & F.col("nego_cap").isNotNull())
             .groupBy("sector_code", "sec_code")
             .agg(F.max("sector_name").alias("sector_name"),
                  F.max("nego_cap").alias("nego_cap"),
                  F.max("pre_sector_nego_cap").alias("base_cap")))
    return pairs.withColumn("base_cap", F.max("base_cap").over(Window.partitionBy("sector_code")))


def sector_levels(stock_bars: DataFrame, members: DataFrame,
                  base_level: int = SECTOR_BASE_LEVEL, before: DataFrame | None = None) -> DataFrame:
    """Sector bars priced by floating market value from member stock bars.

    ``stock_bars`` are differenced bars of Shanghai stocks.  A level is the previous close
    times the growth in floating value since then.  Both come from the latest earlier
    trading day that ended above zero, or from ``base_level`` and the members' stored sector
    value, so they form a recurrence over days.  It runs per sector over the day-end values
    (one per trading day), a short array per sector.

    ``before`` lets the bars start in the middle of the history: the ``close`` and ``cap_close``
    that each ``sector_code`` had reached by then.  Beside the bar's columns, the result has the
    floating value at its close, ``cap_close``.
    """
    mem = shanghai_members(members)
    joined = stock_bars.join(mem, "sec_code")

    def cap(c: str) -> Column:
        return F.round(F.col(c) * F.col("nego_cap"), 2)

    per_window = (joined.groupBy("sector_code", "window_start")
                  .agg(F.max("sector_name").alias("sector_name"),
                       F.max("trade_date").alias("trade_date"),
                       F.max("ts").alias("ts"),
                       F.sum(cap("open")).cast("decimal(30,2)").alias("cap_open"),
                       F.sum(cap("close")).cast("decimal(30,2)").alias("cap_close"),
                       F.max("base_cap").cast("decimal(30,2)").alias("base_cap"),
                       F.sum("vol_day").alias("vol_day"),
                       F.sum("amt_day").alias("amt_day")))

    # The per-window table feeds both the day-end recurrence and the bars; it is small
    # (sectors x windows), so it is checkpointed once instead of aggregating ticks twice.
    ensure_checkpoint_dir(per_window.sparkSession)
    per_window = per_window.checkpoint(eager=True)

    # Day-end capitalisation per sector and day, then the previous-close recurrence.
    day_end = (per_window.groupBy("sector_code", "trade_date")
               .agg(F.max_by("cap_close", "window_start").alias("cap_close"),
                    F.max("base_cap").alias("base_cap")))
    days = (day_end.groupBy("sector_code")
            .agg(F.array_sort(F.collect_list(F.struct("trade_date", "cap_close", "base_cap")))
                 .alias("days")))
    level, value = "decimal(18,2)", "decimal(30,2)"
    # The close and floating value that the next day starts from, and each day's own start.
    reached = (days.withColumns({"close": F.lit(None), "cap_close": F.lit(None)}) if before is None
               else days.join(before, "sector_code", "left"))
    start = F.struct(
        F.coalesce("close", F.lit(base_level)).cast(level).alias("close"), F.col("cap_close").cast(value).alias("cap"),
        F.array().cast(f"array<struct<trade_date:date,pre_close:{level},prior_cap:{value}>>")
        .alias("out"))

    def step(acc, d):
        prior_cap = F.coalesce(acc["cap"], d["base_cap"])
        close = _level_expr(acc["close"], d["cap_close"], prior_cap)
        entry = F.struct(d["trade_date"].alias("trade_date"), acc["close"].alias("pre_close"),
                         prior_cap.alias("prior_cap"))
        return F.struct(F.when(close > 0, close).otherwise(acc["close"]).alias("close"),
                        F.when(close > 0, d["cap_close"]).otherwise(acc["cap"]).alias("cap"),
                        F.array_append(acc["out"], entry).alias("out"))

    pre = (reached.select("sector_code", F.aggregate("days", start, step)["out"].alias("out"))
           .select("sector_code", F.explode("out").alias("d"))
           .select("sector_code", "d.*"))

    bars = per_window.join(pre, ["sector_code", "trade_date"])
    bars = bars.select(
        "window_start", "sector_code", "sector_name", "trade_date", "ts", "pre_close",
        _level_expr(F.col("pre_close"), F.col("cap_open"), F.col("prior_cap")).alias("open"),
        _level_expr(F.col("pre_close"), F.col("cap_close"), F.col("prior_cap")).alias("close"),
        "vol_day", "amt_day", "cap_close")
    w_day = Window.partitionBy("sector_code", "trade_date").orderBy("window_start")
    running = w_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.lag(F.lit(1)).over(w_day).isNull()
    return bars.select(
        "window_start", "sector_code", "sector_name", "trade_date", "ts", "pre_close", "open",
        F.max(F.greatest("open", "close")).over(running).alias("high"),
        F.min(F.least("open", "close")).over(running).alias("low"),
        "close",
        F.when(first, F.lit(0).cast("bigint"))
        .otherwise(F.col("vol_day") - F.lag("vol_day").over(w_day)).cast("bigint").alias("vol"),
        F.when(first, F.lit(0).cast("bigint"))
        .otherwise(F.col("amt_day") - F.lag("amt_day").over(w_day)).cast("bigint").alias("amt"),
        F.col("vol_day").cast("bigint").alias("vol_day"),
        F.col("amt_day").cast("bigint").alias("amt_day"),
        trade_time("ts").alias("trade_time"), "cap_close")


def _level_expr(pre_close: Column, cap: Column, prior_cap: Column) -> Column:
    """round(pre_close * cap / prior_cap, 2), half-up and exact; null when out of range."""
    num = F.try_multiply(pre_close.cast("decimal(18,2)"), cap.cast("decimal(30,2)"))
    return ratio2_exact(num, prior_cap.cast("decimal(30,2)"), "decimal(18,2)")


def sector_bars(spark: SparkSession, sf_dir: str, size_seconds: float) -> DataFrame:
    if size_seconds == 60:
        bars = minute_bars(spark, sf_dir, "stock")
    else:
        bars = stock_second_bars(spark, sf_dir, size_seconds)
    stock_bars = bars.where(F.col("source") == "sse")
    members = read_table(spark, sf_dir, "sector_members")
    return sector_levels(stock_bars, members).select(*SECTOR_BAR_COLUMNS)


def sector_minute_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-minute sector index bars from Shanghai member stocks."""
    return sector_bars(spark, sf_dir, 60)


def sector_second_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five-second sector index bars from five-second Shanghai member bars."""
    return sector_bars(spark, sf_dir, 5)


# ---------------------------------------------------------------------------------------
# Candles
# ---------------------------------------------------------------------------------------

KLINE_COLUMNS = ["k_type", "source", "sec_code", "kind", "trade_date", "sec_name", "pre_close",
                 "open", "high", "low", "close", "avg_price", "vol", "amt", "updated_at"]


def avg_price(amt: Column, vol: Column) -> Column:
    """amt / vol rounded half-up to two places; 0 when volume is 0 or null, null without amt."""
    q = ratio2(amt.cast("decimal(20,0)"), vol.cast("decimal(20,0)"))
    return F.when(vol.isNull() | (vol == 0), F.lit(0).cast(RATIO)).otherwise(q)


def daily_candles(ticks: DataFrame) -> DataFrame:
    """One candle per security and trading day from the day's latest tick."""
    if _is_raw(ticks):
        day = F.floor((F.col("event_ms") + F.lit(LOCAL_OFFSET_HOURS * 3_600_000))
                      / F.lit(86_400_000))
        day_rows = _pick_raw(ticks, "_day", day).drop("_day")
    else:
        payload = [c for c in ticks.columns if c not in ("source", "sec_code", "trade_date")]
        day_rows = (ticks.groupBy("source", "sec_code", "trade_date")
                    .agg(F.max_by(F.struct(*payload), latest_key()).alias("t"))
                    .select("source", "sec_code", "trade_date", "t.*"))
    return day_rows.select(
        F.lit("day").alias("k_type"), "source", "sec_code", "kind", "trade_date", "sec_name",
        "pre_close", "open", "high", "low", F.col("price").alias("close"),
        avg_price(F.col("amt_day"), F.col("vol_day")).alias("avg_price"),
        F.col("vol_day").alias("vol"), F.col("amt_day").alias("amt"),
        F.col("ts").alias("updated_at"))


def candle_table(path: str, candles: DataFrame, *keys: str, folders: tuple[str, ...] = ("trade_date",)) -> UpsertTable:
    """The stored table that takes ``candles`` below ``path``; of two rows, the newer quote's stays."""
    return UpsertTable(path, candles.schema, ("k_type", *keys), ("updated_at",), folders)


def security_daily_kline(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Candle table per stock and index from the day's latest valid snapshot.

    Run again on the same ``table``, it upserts its candles and leaves all others alone.
    """
    candles = daily_candles(_rows(spark, sf_dir, ("stock", "index")))
    return candle_table(table or new_work_dir(spark, "daily_candles"), candles, "source", "sec_code",
                        "trade_date").upsert(candles).read(spark)


def sector_daily_candles(sector_bars_df: DataFrame) -> DataFrame:
    last = (sector_bars_df.groupBy("sector_code", "trade_date")
            .agg(F.max_by(F.struct(*[c for c in sector_bars_df.columns
                                     if c not in ("sector_code", "trade_date")]),
                          "window_start").alias("b"))
            .select("sector_code", "trade_date", "b.*"))
    return last.select(
        F.lit("day").alias("k_type"), "sector_code", "trade_date", "sector_name", "pre_close",
        "open", "high", "low", "close",
        avg_price(F.col("amt_day"), F.col("vol_day")).alias("avg_price"),
        F.col("vol_day").alias("vol"), F.col("amt_day").alias("amt"),
        F.col("ts").alias("updated_at"))


def sector_daily_kline(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Sector candle table from each sector's last minute bar of the day."""
    candles = sector_daily_candles(minute_bars(spark, sf_dir, "sector"))
    return candle_table(table or new_work_dir(spark, "sector_candles"), candles, "sector_code",
                        "trade_date").upsert(candles).read(spark)


PERIOD_COLUMNS = ["k_type", "source", "sec_code", "period_start", "trade_date", "sec_name",
                  "pre_close", "open", "period_open", "high", "low", "close", "avg_price",
                  "vol", "amt", "updated_at"]


def period_candles(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Week and month candles from daily candles and the trading calendar.

    One pass: each day is tagged with its week and its month start and a single grouping
    builds both candle types.  ``daily`` has one row per security and day.
    """
    cal = calendar.select("trade_date", "week_first_txdate", "month_first_txdate")
    days = daily.join(cal, "trade_date")
    tagged = days.select(
        "*", F.explode(F.array(
            F.struct(F.lit("week").alias("k"), F.col("week_first_txdate").alias("p")),
            F.struct(F.lit("month").alias("k"), F.col("month_first_txdate").alias("p")))
        ).alias("period"))
    latest_fields = ["trade_date", "open", "pre_close", "close", "sec_name", "updated_at"]
    agg = (tagged.groupBy(F.col("period.k").alias("k_type"), "source", "sec_code",
                          F.col("period.p").alias("period_start"))
           .agg(F.max_by(F.struct(*latest_fields), "trade_date").alias("last"),
                F.min_by("open", "trade_date").alias("period_open"),
                F.max("high").alias("high"), F.min("low").alias("low"),
                F.sum("vol").alias("vol"), F.sum("amt").alias("amt")))
    return agg.select(
        "k_type", "source", "sec_code", "period_start", "last.trade_date", "last.sec_name",
        "last.pre_close", "last.open", "period_open", "high", "low", "last.close",
        avg_price(F.col("amt"), F.col("vol")).alias("avg_price"),
        F.col("vol").cast("bigint").alias("vol"), F.col("amt").cast("bigint").alias("amt"),
        "last.updated_at")


def period_kline(spark: SparkSession, sf_dir: str, table: str | None = None) -> DataFrame:
    """Table of week and month candles per stock and index, built from the daily candle table."""
    daily = security_daily_kline(spark, sf_dir)
    cal = read_table(spark, sf_dir, "trade_calendar")
    candles = period_candles(daily, cal).select(*PERIOD_COLUMNS)
    return period_table(table or new_work_dir(spark, "period_candles"), candles).upsert(candles).read(spark)


def period_table(path: str, candles: DataFrame) -> UpsertTable:
    return candle_table(path, candles, "source", "sec_code", "period_start", folders=("k_type", "period_start"))


def roll_period_dates(candles: DataFrame, calendar: DataFrame, as_of: str) -> DataFrame:
    """The week and month candles open on ``as_of`` (a trading day), re-dated to it."""
    day = calendar.where(F.col("trade_date") == F.lit(as_of).cast("date"))
    bounds = day.select(F.explode(F.array(
        F.struct(F.lit("week").alias("k_type"), F.col("week_first_txdate").alias("first"),
                 F.col("week_last_txdate").alias("last")),
        F.struct(F.lit("month").alias("k_type"), F.col("month_first_txdate").alias("first"),
                 F.col("month_last_txdate").alias("last")))).alias("b")).select("b.*")
    joined = candles.join(
        F.broadcast(bounds),
        (candles["k_type"] == bounds["k_type"])
        & candles["period_start"].between(bounds["first"], bounds["last"]), "left_semi")
    return joined.withColumn("trade_date", F.lit(as_of).cast("date"))


def kline_date_roll(spark: SparkSession, sf_dir: str, as_of: str = "2026-03-18") -> DataFrame:
    """Re-date the still-open week and month candles of the candle table to the trading day."""
    path = new_work_dir(spark, "period_candles")
    candles = period_kline(spark, sf_dir, path)
    rolled = roll_period_dates(candles, read_table(spark, sf_dir, "trade_calendar"), as_of)
    return period_table(path, candles).upsert(rolled).read(spark).select(
        "k_type", "source", "sec_code", "period_start", "trade_date", "close")


# ---------------------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------------------

def repeated_flags(flags: DataFrame, keys: list[str], order: list[str], time_col: str,
                   id_col: str, first_col: str, within_seconds: float, breaches: int) -> DataFrame:
    """Keep flags that follow another flag of the same key by less than ``within``.

    With ``breaches`` 1 every flag is an alert and names itself as the first.

    Flags are ordered per (key, bucket) of ten times ``within``, so a busy stock spreads over its
    buckets.  Those in the last ``within`` of a bucket also go to the next one, where a flag may
    follow them.  This reads the flags once.
    """
    if breaches <= 1:
        return flags.withColumn(first_col, F.col(id_col))
    within = max(1, int(round(within_seconds * 1_000_000)))
    width = 10 * within
    time = F.unix_micros(time_col)
    offset = F.pmod(time, F.lit(width))
    own, following = time - offset, time - offset + width
    buckets = F.when(offset >= width - within, F.array(own, following)).otherwise(F.array(own))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    seen = flags.select("*", F.explode(buckets).alias("_bucket")).select(
        "*", F.lag(time_col).over(w).alias("_prev_t"), F.lag(id_col).over(w).alias(first_col))
    return seen.where((F.col("_bucket") <= time) & (micros_between(time_col, "_prev_t") < within)).drop(
        "_bucket", "_prev_t")


def amplitude_flags(ticks: DataFrame, limit: float = 0.05, size_seconds: float = 2) -> DataFrame:
    """Windows of a stock whose day range exceeds the limit as a share of the last close."""
    wins = (ticks.withColumn("window_start", window_start("ts", size_seconds))
            .groupBy("source", "sec_code", "pre_close", "window_start")
            .agg(F.max("high").alias("hi"), F.min("low").alias("lo")))
    return (wins.select("source", "sec_code", "pre_close", "window_start",
                        ratio2(F.col("hi") - F.col("lo"), F.col("pre_close")).alias("amplitude"))
            .where(F.col("amplitude") > F.lit(limit)))


def amplitude_alerts(ticks: DataFrame, limit: float = 0.05, size_seconds: float = 2,
                     within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    out = repeated_flags(amplitude_flags(ticks, limit, size_seconds), ["source", "sec_code"], ["window_start", "pre_close"],
                         "window_start", "window_start", "first_window", within_seconds, breaches)
    return out.select("source", "sec_code", "window_start", "first_window", "pre_close",
                      "amplitude")


def _alert_table(alerts: DataFrame, name: str, time_col: str) -> DataFrame:
    return saved_by_day(alerts.withColumn("trade_date", local_date(time_col)),
                        new_work_dir(alerts.sparkSession, name)).drop("trade_date")


def amplitude_alert(spark: SparkSession, sf_dir: str, limit: float = 0.05,
                    within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    """Alert table of stocks whose two-second amplitude exceeds the limit twice within a minute."""
    alerts = amplitude_alerts(_ticks(spark, sf_dir, ("stock",)), limit=limit,
                              within_seconds=within_seconds, breaches=breaches)
    return _alert_table(alerts, "amplitude_alert", "window_start")


def change_flags(ticks: DataFrame, low: float = -0.05, high: float = 0.05) -> DataFrame:
    """Ticks whose change against the last close leaves the limits."""
    inc = ratio2(F.col("price") - F.col("pre_close"), F.col("pre_close"))
    return (ticks.select("msg_offset", "source", "sec_code", "ts", inc.alias("increase"))
            .where((F.col("increase") < F.lit(low)) | (F.col("increase") > F.lit(high)))
            .dropDuplicates(["msg_offset"]))


def change_alerts(ticks: DataFrame, low: float = -0.05, high: float = 0.05,
                  within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    out = repeated_flags(change_flags(ticks, low, high), ["source", "sec_code"], ["ts", "msg_offset"], "ts",
                         "msg_offset", "first_offset", within_seconds, breaches)
    return out.select("msg_offset", "first_offset", "source", "sec_code", "ts", "increase")


def change_alert(spark: SparkSession, sf_dir: str, low: float = -0.05, high: float = 0.05,
                 within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    """Alert table of stocks whose change ratio leaves its limits twice within a minute."""
    alerts = change_alerts(_ticks(spark, sf_dir, ("stock",)), low=low, high=high,
                           within_seconds=within_seconds, breaches=breaches)
    return _alert_table(alerts, "change_alert", "ts")


def floating_shares(members: DataFrame) -> DataFrame:
    """Floating shares per stock: the largest value among its member rows."""
    return members.groupBy("sec_code").agg(F.max("nego_cap").alias("nego_cap"))


def turnover_flags(ticks: DataFrame, members: DataFrame, limit: float = -1) -> DataFrame:
    """Ticks whose turnover exceeds the limit; by default every known turnover does."""
    shares = floating_shares(members)
    turnover = ratio2(F.col("vol_day").cast("decimal(20,0)"), F.col("nego_cap"))
    return (ticks.join(shares, "sec_code")
            .select("msg_offset", "source", "sec_code", "ts", turnover.alias("turnover"))
            .where(F.col("turnover") > F.lit(limit))
            .dropDuplicates(["msg_offset"]))


def turnover_alerts(ticks: DataFrame, members: DataFrame, limit: float = -1,
                    within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    out = repeated_flags(turnover_flags(ticks, members, limit), ["source", "sec_code"], ["ts", "msg_offset"], "ts",
                         "msg_offset", "first_offset", within_seconds, breaches)
    return out.select("msg_offset", "first_offset", "source", "sec_code", "ts", "turnover")


def turnover_alert(spark: SparkSession, sf_dir: str, limit: float = -1,
                   within_seconds: float = 60, breaches: int = 2) -> DataFrame:
    """Alert table of stocks whose turnover exceeds the limit twice within a minute."""
    alerts = turnover_alerts(_ticks(spark, sf_dir, ("stock",)),
                             read_table(spark, sf_dir, "sector_members"), limit=limit,
                             within_seconds=within_seconds, breaches=breaches)
    return _alert_table(alerts, "turnover_alert", "ts")


def quote_feed_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The clean tick table: one valid in-session snapshot per message."""
    return clean_ticks(read_table(spark, sf_dir, "quote_ticks"))


def quote_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw quote messages that fail validation, one per message, with the reason."""
    return quarantined_quotes(read_table(spark, sf_dir, "quote_ticks"))


def minute_bar_messages(spark: SparkSession, sf_dir: str, sse_topic: str = "sse_minute_bars",
                        other_topic: str = "szse_minute_bars") -> DataFrame:
    """Minute stock bars as topic messages: Shanghai bars to one topic, others to a second."""
    bars = minute_bars(spark, sf_dir, "stock")
    key = F.concat_ws(":", F.col("source"), F.col("sec_code"))
    return to_messages(bars, route_by_exchange(F.col("source"), sse_topic, other_topic), key)


def candle_table_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The daily candle table after its latest trading day is computed and upserted again.

    The table keeps one row per key, and a security without new candles keeps its own.
    """
    path = new_work_dir(spark, "daily_candles")
    last_day = security_daily_kline(spark, sf_dir, path).agg(F.max("trade_date")).first()[0]
    ticks = _ticks(spark, sf_dir, ("stock", "index")).where(F.col("trade_date") == F.lit(last_day))
    again = daily_candles(ticks)
    return candle_table(path, again, "source", "sec_code", "trade_date").upsert(again).read(spark)
