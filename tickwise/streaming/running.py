"""Jobs on a live stream that depend on the order of rows: running totals, a buffer that clears itself,
emissions by change.

Files and tasks may mix rows up.  The rows of a key therefore wait until the watermark has passed
them, and are then handed on in order.  What is kept between them is a few values per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickwise.streaming.stateful import use_rocksdb

TOTALS = "rack_id bigint, reading_id bigint, seq bigint, position bigint, running_max double, running_sum double"
BUFFERED = "event_id bigint, account_id bigint, buffered bigint"
EMITTED = "rack_id bigint, window_start timestamp, reading_id bigint, temps array<double>"


class InOrder(StatefulProcessor):
    """Per key: rows (at, place, id, value) wait for the watermark to pass ``at`` and go on by ``place``.

    ``kept`` is the state that :meth:`take` gets and gives back with its output rows; None clears it.
    It is cleared as well once the watermark is ``forget_ms`` past the last row.
    """

    kept = ""
    output = ""
    forget_ms: int | None = None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "at bigint, place bigint, id bigint, value double")
        self.state = handle.getValueState("kept", self.kept)

    def take(self, key: tuple, state: tuple | None, rows: list[tuple]) -> tuple[tuple | None, list[tuple]]:
        raise NotImplementedError

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            values = [None if pd.isna(value) else float(value) for value in frame["value"]]
            self.waiting.appendList(list(zip(*(frame[name].tolist() for name in ("at", "place", "id")), values)))
            self.handle.registerTimer(int(frame["at"].max()))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        waiting = list(map(tuple, self.waiting.get()))
        ready = sorted((row for row in waiting if row[0] <= watermark), key=lambda row: row[1:3])
        if not ready:
            if not waiting and self.forget_ms is not None:
                self.state.clear()
            return
        left = [row for row in waiting if row[0] > watermark]
        self.waiting.put(left) if left else self.waiting.clear()
        state, out = self.take(key, tuple(self.state.get()) if self.state.exists() else None, ready)
        self.state.clear() if state is None else self.state.update(state)
        if self.forget_ms is not None:
            self.handle.registerTimer(max(row[0] for row in ready) + self.forget_ms)
        if out:
            yield pd.DataFrame(out, columns=[part.split()[0] for part in self.output.split(", ")])

    def close(self) -> None:
        pass


def _in_order(rows: DataFrame, keys: list, at: str, place, id_column: str, value, processor: InOrder) -> DataFrame:
    """Run ``processor`` over watermarked ``rows``; copies of an id count once."""
    use_rocksdb(rows.sparkSession)
    once = rows.dropDuplicatesWithinWatermark([id_column])
    shaped = once.select(*keys, F.unix_millis(at).alias("at"), place.alias("place"), F.col(id_column).alias("id"),
                         value.cast("double").alias("value"), at)
    names = shaped.columns[:len(keys)]
    return shaped.groupBy(*names).transformWithStateInPandas(processor, processor.output, "Append", "EventTime")


class RunningTotals(InOrder):
    """Count, maximum and sum of a rack's temperatures."""

    kept = "n bigint, most double, total double"
    output = TOTALS

    def take(self, key, state, rows):
        n, most, total = state or (0, None, None)
        out = []
        for _, seq, reading_id, temperature in rows:
            n += 1
            if temperature is not None:
                most = temperature if most is None else max(most, temperature)
                total = temperature + (total or 0.0)
            out.append((key[0], reading_id, seq, n, most, total))
        return (n, most, total), out


def running_totals(readings: DataFrame, disorder: str = "1 minute") -> DataFrame:
    """Each temperature reading with its rack's count, maximum and sum so far (see ``TOTALS``).

    Every n-th reading's totals are the rows whose ``position`` is a multiple of n.  Unknown
    temperatures count, but don't change the maximum or the sum.
    """
    rows = readings.where(F.col("kind") == "temperature").withWatermark("arrival_ts", disorder)
    return _in_order(rows, ["rack_id"], "arrival_ts", F.col("seq"), "reading_id", F.col("temperature"), RunningTotals())


class ExpiringBuffer(InOrder):
    """An account's buffer, which each event schedules to be cleared some time after it.

    The times of the events that may still be buffered or clear the buffer are kept, in milliseconds.
    """

    kept = "times array<bigint>"
    output = BUFFERED

    def __init__(self, after_ms: int) -> None:
        self.after_ms = after_ms
        self.forget_ms = 2 * after_ms

    def take(self, key, state, rows):
        times, out = list(state[0]) if state else [], []
        for at, _, event_id, _ in sorted(rows, key=lambda row: row[:2]):
            times = [time for time in times if time > at - 2 * self.after_ms]
            cleared = max((time + self.after_ms for time in times if time + self.after_ms <= at), default=None)
            times.append(at)
            out.append((event_id, key[0], sum(cleared is None or time >= cleared for time in times)))
        return (times,), out


def expiring_buffer_stream(events: DataFrame, after_seconds: float = 5, disorder: str = "1 minute") -> DataFrame:
    """For each account event, how many events are buffered right after it is added (see ``BUFFERED``)."""
    rows = events.withWatermark("ts", disorder)
    return _in_order(rows, ["account_id"], "ts", F.col("seq"), "event_id", F.lit(None),
                     ExpiringBuffer(int(after_seconds * 1000)))


class DeltaEmitter(InOrder):
    """A window's baseline, and its temperatures since the start or the last emission."""

    kept = "base double, temps array<double>"
    output = EMITTED

    def __init__(self, threshold: float, purge: bool, forget_ms: int) -> None:
        self.threshold, self.purge, self.forget_ms = threshold, purge, forget_ms

    def take(self, key, state, rows):
        base, temps = (state[0], list(state[1])) if state else (None, [])
        out = []
        for _, _, reading_id, temperature in rows:
            temps.append(temperature)
            if base is None:
                base = temperature
            elif temperature is not None and temperature - base > self.threshold:
                base = temperature
                out.append((key[0], key[1], reading_id, list(temps)))
                temps = [] if self.purge else temps
        return (base, temps), out


def delta_emit_stream(readings: DataFrame, size_seconds: float = 20, threshold: float = 5, purge: bool = False,
                      disorder: str = "1 minute") -> DataFrame:
    """A window's contents whenever a reading exceeds the moving baseline (see ``EMITTED``).

    Readings go by arrival.  A window's state is freed an hour after its last reading.
    """
    rows = readings.where(F.col("kind") == "temperature").withWatermark("arrival_ts", disorder)
    start = F.window("ts", f"{int(size_seconds * 1_000_000)} microseconds")["start"].alias("window_start")
    return _in_order(rows, ["rack_id", start], "arrival_ts", F.col("seq"), "reading_id", F.col("temperature"),
                     DeltaEmitter(threshold, purge, 3_600_000))
