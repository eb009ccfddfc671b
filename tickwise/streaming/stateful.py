"""Stateful streaming: minute bars whose volume is differenced across micro-batches.

The windowed snapshot aggregate emits each bar once its window closes (append mode).  A
keyed stateful processor then keeps, per security, the day totals of the last emitted bar
in the state store, so ``vol`` and ``amt`` are differences from the previous bar even when
the two bars close in different micro-batches or on either side of a restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from tickwise.plans.market import BAR_COLUMNS
from tickwise.streaming.aggregates import snapshot_bars_stream

STATE_SCHEMA = StructType([StructField("trade_date", DateType()),
                           StructField("vol_day", LongType()),
                           StructField("amt_day", LongType())])

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep state in RocksDB, which keyed processors need."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _difference(current, previous):
    if current is None or previous is None or pd.isna(current) or pd.isna(previous):
        return None
    return int(current) - int(previous)


class DayTotalDifferencer(StatefulProcessor):
    """Per security: bar volume and amount as differences of consecutive day totals."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last_totals", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bars = pd.concat(list(rows), ignore_index=True).sort_values("window_start")
        prev = self.last.get() if self.last.exists() else None
        vols, amts = [], []
        for day, vol_day, amt_day in zip(bars["trade_date"], bars["vol_day"], bars["amt_day"]):
            vol_day = None if pd.isna(vol_day) else int(vol_day)
            amt_day = None if pd.isna(amt_day) else int(amt_day)
            if prev is None or prev[0] != day:
                vols.append(0)
                amts.append(0)
            else:
                vols.append(_difference(vol_day, prev[1]))
                amts.append(_difference(amt_day, prev[2]))
            prev = (day, vol_day, amt_day)
        self.last.update(prev)
        bars["vol"] = pd.array(vols, dtype="Int64")
        bars["amt"] = pd.array(amts, dtype="Int64")
        yield bars[BAR_COLUMNS]

    def close(self) -> None:
        pass


def minute_bars_stream(ticks: DataFrame, size: str = "1 minute",
                       allowance: str = "2 seconds") -> DataFrame:
    """Differenced bars of a tick stream; needs the RocksDB state store provider."""
    use_rocksdb(ticks.sparkSession)
    bars = snapshot_bars_stream(ticks, size, allowance)
    # Differences are null when a day total is missing, so every output field is nullable.
    schema = StructType([StructField(f.name, f.dataType, True)
                         for f in bars.select(*BAR_COLUMNS).schema.fields])
    return (bars.groupBy("source", "sec_code")
            .transformWithStateInPandas(DayTotalDifferencer(), schema, "Append", "None")
            .select(*[F.col(c) for c in BAR_COLUMNS]))


ORDER_OUTPUT = StructType([
    StructField("order_id", StringType()), StructField("user_id", LongType()),
    StructField("create_ts", TimestampType()), StructField("pay_ts", TimestampType()),
    StructField("timeout_ts", TimestampType()), StructField("status", StringType())])

ORDER_STATE = StructType([StructField("create_ms", LongType()), StructField("user_id", LongType()),
                          StructField("pays_ms", ArrayType(LongType())),
                          StructField("decided", BooleanType())])


def _ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def _ts(ms: int | None):
    return None if ms is None else pd.Timestamp(ms, unit="ms")


class OrderTimeoutProcessor(StatefulProcessor):
    """Per order: paid when a payment comes within the limit, else a timeout from a timer.

    The earliest create row sets an event-time timer at ``create + within``.  All payments are
    kept until the order is decided, so one from before the creation hides no later one.  When
    the watermark passes the timer, an undecided order times out and its state is freed; a
    payment whose order has no create row by then is freed as well.
    """

    def __init__(self, within_ms: int) -> None:
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("order", ORDER_STATE)

    def _row(self, order_id, create_ms, user_id, pay_ms, status) -> pd.DataFrame:
        timeout = None if status == "paid" else create_ms + self.within_ms
        return pd.DataFrame({"order_id": [order_id], "user_id": [user_id],
                             "create_ts": [_ts(create_ms)], "pay_ts": [_ts(pay_ms)],
                             "timeout_ts": [_ts(timeout)], "status": [status]})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        create_ms, user_id, pays, decided = (
            self.state.get() if self.state.exists() else (None, None, None, False))
        if decided:
            return
        pays = set(pays or [])
        for events in rows:
            for status, ts, uid in zip(events["status"], events["ts"], events["user_id"]):
                ms = _ms(ts)
                if status == "create" and (create_ms is None or ms < create_ms):
                    create_ms, user_id = ms, int(uid)
                    self.handle.registerTimer(ms + self.within_ms)
                elif status == "pay":
                    pays.add(ms)
                    self.handle.registerTimer(ms)
        paid = None if create_ms is None else min(
            (ms for ms in pays if 0 <= ms - create_ms < self.within_ms), default=None)
        self.state.update((create_ms, user_id, sorted(pays), paid is not None))
        if paid is not None:
            yield self._row(key[0], create_ms, user_id, paid, "paid")

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        create_ms, user_id, pays, decided = self.state.get()
        now = expiredTimerInfo.getExpiryTimeInMs()
        if create_ms is None:
            pays = [ms for ms in pays if ms > now]
            if pays:
                self.state.update((None, None, pays, False))
            else:
                self.state.clear()
        elif now >= create_ms + self.within_ms:
            self.state.clear()
            if not decided:
                yield self._row(key[0], create_ms, user_id, None, "timeout")

    def close(self) -> None:
        pass


def order_timeout_stream(orders: DataFrame, within_minutes: float = 15,
                         disorder: str = "1 minute") -> DataFrame:
    """Paid or timed-out orders from a stream of order events (event-time timers)."""
    use_rocksdb(orders.sparkSession)
    events = orders.select("order_id", "user_id", "status", "ts").withWatermark("ts", disorder)
    return (events.groupBy("order_id")
            .transformWithStateInPandas(OrderTimeoutProcessor(int(within_minutes * 60_000)),
                                        ORDER_OUTPUT, "Append", "EventTime"))


ALERT_OUTPUT = StructType([
    StructField("msg_offset", LongType()), StructField("first_offset", LongType()),
    StructField("source", StringType()), StructField("sec_code", StringType()),
    StructField("ts", TimestampType()), StructField("increase", DecimalType(18, 2))])

PENDING_FLAG = StructType([StructField("ts_ms", LongType()), StructField("msg_offset", LongType()),
                           StructField("increase", DecimalType(18, 2))])
LAST_FLAG = StructType([StructField("ts_ms", LongType()), StructField("msg_offset", LongType())])


class RepeatedFlagProcessor(StatefulProcessor):
    """Per security: an alert for each flag that follows the previous flag within a bound.

    Flags reach the processor in arrival order, so they are buffered and released in
    (time, offset) order once the watermark passes them (an event-time timer per flag
    time); the last released flag is kept to pair with the next one.
    """

    def __init__(self, within_ms: int) -> None:
        self.within_ms = within_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getListState("pending", PENDING_FLAG)
        self.last = handle.getValueState("last", LAST_FLAG)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = []
        for pdf in rows:
            for ts, offset, inc in zip(pdf["ts"], pdf["msg_offset"], pdf["increase"]):
                ms = _ms(ts)
                new.append((ms, int(offset), inc))
                self.handle.registerTimer(ms)
        if new:
            self.pending.appendList(new)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        waiting = sorted(self.pending.get()) if self.pending.exists() else []
        ready = [p for p in waiting if p[0] <= watermark]
        if not ready:
            return
        remaining = [p for p in waiting if p[0] > watermark]
        if remaining:
            self.pending.put(remaining)
        else:
            self.pending.clear()
        last = self.last.get() if self.last.exists() else None
        out = []
        for ms, offset, inc in ready:
            if last is not None and ms - last[0] < self.within_ms:
                out.append((offset, last[1], key[0], key[1], _ts(ms), inc))
            last = (ms, offset)
        self.last.update(last)
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in ALERT_OUTPUT.fields])

    def close(self) -> None:
        pass


def change_alert_stream(ticks: DataFrame, low: float = -0.05, high: float = 0.05,
                        within_seconds: float = 60, disorder: str = "2 seconds") -> DataFrame:
    """Change-ratio alerts of a tick stream: flags pairing with the previous flag in time."""
    from tickwise.functions.scalars import ratio2

    use_rocksdb(ticks.sparkSession)
    inc = ratio2(F.col("price") - F.col("pre_close"), F.col("pre_close"))
    # Every stock tick, not only the flags, must move event time on to release buffered
    # flags, so the flag test sits above the watermark.  Spark pushes filter conjuncts that
    # do not use the event-time column below the watermark; the test is therefore written
    # as one conjunct over the tick time.
    flagged = (F.col("ts").isNotNull()
               & ((F.col("increase") < F.lit(low)) | (F.col("increase") > F.lit(high))))
    flags = (ticks.where(F.col("kind") == "stock")
             .select("msg_offset", "source", "sec_code", "ts", inc.alias("increase"))
             .withWatermark("ts", disorder)
             .where(F.when(F.col("ts").isNotNull(), flagged))
             .dropDuplicatesWithinWatermark(["msg_offset"]))
    return (flags.groupBy("source", "sec_code")
            .transformWithStateInPandas(RepeatedFlagProcessor(int(within_seconds * 1000)),
                                        ALERT_OUTPUT, "Append", "EventTime"))
