"""Quote feed ingest: raw exchange snapshots to clean ticks.

A raw row is one message of a feed topic.  Replayed messages repeat their row exactly (same
``msg_offset``).  A snapshot is kept when its key fields are present, it lies strictly inside
the trading session (local UTC+8 time), and its open, high, low and close are non-zero.

``valid_ticks`` applies the row-local rules only and keeps replay copies.  Jobs that pick
one tick per window (bars, candles) use it directly: copies are identical, so the pick is
unchanged and a full shuffle for de-duplication is saved.  ``clean_ticks`` adds the
de-duplication for jobs that emit one row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.scalars import LOCAL_OFFSET_HOURS, PRICE, local_date

# md_stream_id values that mark stocks and indices on each exchange (sse / szse).
STOCK_STREAMS = ("MD002", "010")
INDEX_STREAMS = ("MD001", "900")
KIND_STREAMS = {"stock": STOCK_STREAMS, "index": INDEX_STREAMS}

TICK_COLUMNS = ["msg_offset", "source", "sec_code", "sec_name", "kind", "ts", "trade_date",
                "pre_close", "open", "high", "low", "price", "vol_day", "amt_day"]


DAY_MS = 86_400_000


def _ms_of_local_day(event_ms: Column) -> Column:
    """Milliseconds since local midnight (UTC+8) of an epoch-millisecond time."""
    return F.pmod(event_ms + F.lit(LOCAL_OFFSET_HOURS * 3_600_000), F.lit(DAY_MS))


def _session_bounds(open_time: str, close_time: str) -> tuple[int, int]:
    oh, om = (int(x) for x in open_time.split(":"))
    ch, cm = (int(x) for x in close_time.split(":"))
    return (oh * 60 + om) * 60_000, (ch * 60 + cm) * 60_000


def is_valid(open_time: str = "09:30", close_time: str = "15:00") -> Column:
    """A plain conjunction, so the null and zero tests reach the Parquet scan as filters."""
    open_ms, close_ms = _session_bounds(open_time, close_time)
    ms = _ms_of_local_day(F.col("event_ms"))
    cond = (F.col("event_ms").isNotNull() & F.col("security_id").isNotNull()
            & F.col("md_stream_id").isNotNull() & F.col("trade_price").isNotNull())
    for c in ("open_price", "high_price", "low_price", "close_px"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != 0)
    return cond & (ms > open_ms) & (ms < close_ms)


def rejection_reason(raw: DataFrame, open_time: str = "09:30", close_time: str = "15:00") -> Column:
    """Why a raw snapshot is not a valid in-session tick; null when it is valid."""
    open_ms, close_ms = _session_bounds(open_time, close_time)
    ms = _ms_of_local_day(F.col("event_ms"))
    missing = (F.col("event_ms").isNull() | F.col("security_id").isNull()
               | F.col("md_stream_id").isNull() | F.col("trade_price").isNull())
    outside = (ms <= open_ms) | (ms >= close_ms)
    zero_or_null = F.lit(False)
    for c in ("open_price", "high_price", "low_price", "close_px"):
        zero_or_null = zero_or_null | F.col(c).isNull() | (F.col(c) == 0)
    return (F.when(missing, F.lit("missing key field"))
            .when(outside, F.lit("outside session"))
            .when(zero_or_null, F.lit("zero or null price"))
            .otherwise(F.lit(None).cast("string")))


def to_tick(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map raw feed fields onto the tick schema (no filtering); ``keep`` passes columns on."""
    ts = F.timestamp_millis(F.col("event_ms"))
    kind = (F.when(F.col("md_stream_id").isin(*STOCK_STREAMS), "stock")
            .when(F.col("md_stream_id").isin(*INDEX_STREAMS), "index")
            .otherwise("other"))
    return raw.select(
        F.col("msg_offset"),
        F.col("feed").alias("source"),
        F.col("security_id").alias("sec_code"),
        F.trim(F.col("symbol")).alias("sec_name"),
        kind.alias("kind"),
        ts.alias("ts"),
        local_date(ts).alias("trade_date"),
        F.col("pre_close_px").cast(PRICE).alias("pre_close"),
        F.col("open_price").cast(PRICE).alias("open"),
        F.col("high_price").cast(PRICE).alias("high"),
        F.col("low_price").cast(PRICE).alias("low"),
        F.col("trade_price").cast(PRICE).alias("price"),
        F.col("trade_volume").alias("vol_day"),
        F.col("total_value_traded").alias("amt_day"),
        *keep,
    )


def valid_ticks(raw: DataFrame, kinds: tuple[str, ...] | None = None,
                open_time: str = "09:30", close_time: str = "15:00") -> DataFrame:
    """Valid in-session ticks, replay copies kept (see module note)."""
    kept = raw.where(is_valid(open_time, close_time))
    if kinds:
        streams = [s for k in kinds for s in KIND_STREAMS.get(k, ())]
        other = "other" in kinds
        if not other:
            kept = kept.where(F.col("md_stream_id").isin(*streams))
    ticks = to_tick(kept)
    if kinds and "other" in kinds:
        ticks = ticks.where(F.col("kind").isin(*kinds))
    return ticks


def valid_rows(raw: DataFrame, kinds: tuple[str, ...] | None = None,
                open_time: str = "09:30", close_time: str = "15:00") -> DataFrame:
    """Valid in-session raw rows of the given kinds, still in feed fields.

    Jobs that keep one snapshot per window aggregate these and convert only the picked
    rows, so the per-tick work is the filter alone.
    """
    kept = raw.where(is_valid(open_time, close_time))
    if kinds:
        streams = [s for k in kinds for s in KIND_STREAMS.get(k, ())]
        kept = kept.where(F.col("md_stream_id").isin(*streams))
    return kept


def clean_ticks(raw: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """One valid tick per message: the clean tick table."""
    return valid_ticks(raw, kinds).dropDuplicates(["msg_offset"])


def quarantined_quotes(raw: DataFrame) -> DataFrame:
    """Rejected raw messages with the reason, one per message."""
    reason = rejection_reason(raw)
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .dropDuplicates(["msg_offset"]))
