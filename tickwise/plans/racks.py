"""Rack sensor analytics: windowed aggregates, triggers, evictors, late data, joins.

Readings arrive out of event order; ``seq`` is the arrival order and ``ts`` the event time.
Temperature jobs read one row per reading id of kind ``temperature``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import add_seconds
from tickwise.operators import joins
from tickwise.operators.folds import running_fold
from tickwise.operators.lateness import classify_late
from tickwise.operators.ranking import global_running
from tickwise.operators.windows import (
    ordered_list, sessions, slice_end, sliding, tumbling, window_boundaries,
)
from tickwise.session import new_work_dir
from tickwise.sources.stores import saved_by
from tickwise.sources.tables import read_table


def readings_of(spark: SparkSession, sf_dir: str, kind: str) -> DataFrame:
    """Readings of one kind, one row per reading id.

    The kind filter runs before the de-duplication (copies of a reading are identical, so
    they share its kind): it reaches the Parquet scan and only that kind is shuffled.
    """
    raw = read_table(spark, sf_dir, "rack_readings").where(F.col("kind") == kind)
    return raw.dropDuplicates(["reading_id"])


def temperatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return readings_of(spark, sf_dir, "temperature")


def powers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return readings_of(spark, sf_dir, "power")


def tumbling_window_agg(spark: SparkSession, sf_dir: str, size_seconds: float = 5,
                        offset_seconds: float = 0) -> DataFrame:
    """Per rack and tumbling window, and over all racks (rack_id null): n, sum, max, min."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds, offset_seconds)
    per_rack = t.groupBy("rack_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("sum_temp"),
        F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp"))
    overall = per_rack.groupBy("window_start").agg(
        F.sum("n").alias("n"), F.sum("sum_temp").alias("sum_temp"),
        F.max("max_temp").alias("max_temp"), F.min("min_temp").alias("min_temp"))
    both = per_rack.unionByName(overall.withColumn("rack_id", F.lit(None).cast("bigint")))
    return both.select("rack_id", "window_start",
                       add_seconds("window_start", size_seconds).alias("window_end"),
                       F.col("n").cast("bigint").alias("n"), "sum_temp", "max_temp", "min_temp")


def window_rows(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Each window's bounds and all its readings, ordered by (ts, seq)."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    g = t.groupBy("rack_id", "window_start").agg(
        ordered_list(F.col("reading_id"), ["ts", "seq"]).alias("reading_ids"),
        ordered_list(F.col("temperature"), ["ts", "seq"]).alias("temps"))
    return g.select("rack_id", "window_start",
                    add_seconds("window_start", size_seconds).alias("window_end"),
                    "reading_ids", "temps")


def sliding_window_agg(spark: SparkSession, sf_dir: str, size_seconds: float = 5,
                       slide_seconds: float = 1) -> DataFrame:
    """Per rack and overlapping window: n and max temperature."""
    s = sliding(temperatures(spark, sf_dir), "ts", size_seconds, slide_seconds)
    g = s.groupBy("rack_id", "window_start").agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("temperature").alias("max_temp"))
    return g.select("rack_id", "window_start",
                    add_seconds("window_start", size_seconds).alias("window_end"), "n",
                    "max_temp")


def session_windows(spark: SparkSession, sf_dir: str, gap_seconds: float = 2,
                    per_row: bool = False) -> DataFrame:
    """Sessions of a rack's readings separated by gaps longer than the gap.

    With ``per_row`` a reading's gap is a tenth of its temperature in seconds, to the
    millisecond; an unknown or negative temperature gives no gap.
    """
    t = temperatures(spark, sf_dir)
    own_gap = F.greatest(F.coalesce(F.round(F.col("temperature") / 10, 3), F.lit(0.0)), F.lit(0.0))
    gap = own_gap if per_row else gap_seconds
    tagged = sessions(t, "rack_id", "ts", gap, "reading_id")
    return tagged.groupBy("rack_id", "session_start").agg(
        F.max("_end").alias("session_end"), F.count(F.lit(1)).alias("n"),
        F.max("temperature").alias("max_temp"))


def count_window(spark: SparkSession, sf_dir: str, n: int = 2) -> DataFrame:
    """At every n-th reading of a rack (arrival order), the sum of all its readings so far."""
    t = temperatures(spark, sf_dir)
    numbered = global_running(t, ["seq"],
                              [(F.col("temperature"), "sum", "sum_temp"),
                               (F.lit(1).cast("bigint"), "sum", "position")],
                              partition=["rack_id"])
    hits = numbered.where(F.col("position") % n == 0)
    return hits.select("rack_id", F.col("position").cast("bigint").alias("position"),
                       "reading_id", "sum_temp")


def chained_windows(spark: SparkSession, sf_dir: str, size_seconds: float = 3) -> DataFrame:
    """Sum per rack and window, then the largest rack sum and rack count per window."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    per_rack = t.groupBy("rack_id", "window_start").agg(F.sum("temperature").alias("s"))
    return per_rack.groupBy("window_start").agg(F.max("s").alias("max_sum"),
                                                F.count(F.lit(1)).alias("racks"))


def arrival_time_window(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Readings per rack in windows of arrival time."""
    t = tumbling(temperatures(spark, sf_dir), "arrival_ts", size_seconds)
    return t.groupBy("rack_id", "window_start").agg(F.count(F.lit(1)).alias("n"),
                                                    F.sum("temperature").alias("sum_temp"))


def early_window_results(spark: SparkSession, sf_dir: str, size_seconds: float = 300,
                         every_seconds: float = 120) -> DataFrame:
    """Cumulative partial results at regular boundaries inside each window, then the final."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    t = t.withColumn("boundary", slice_end(F.col("ts"), F.col("window_start"), size_seconds,
                                           every_seconds))
    slices = t.groupBy("rack_id", "window_start", "boundary").agg(
        F.count(F.lit(1)).alias("sn"), F.sum("temperature").alias("ss"))
    wins = slices.select("rack_id", "window_start").distinct()
    grid = wins.select("rack_id", "window_start", F.explode(
        window_boundaries(F.col("window_start"), size_seconds, every_seconds)).alias("boundary"))
    filled = grid.join(slices, ["rack_id", "window_start", "boundary"], "left")
    w = (Window.partitionBy("rack_id", "window_start").orderBy("boundary")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = filled.select("rack_id", "window_start", "boundary",
                        F.sum(F.coalesce("sn", F.lit(0))).over(w).alias("n"),
                        F.sum("ss").over(w).alias("sum_temp"))
    end = add_seconds("window_start", size_seconds)
    return cum.where(F.col("n") > 0).select(
        "rack_id", "window_start", "boundary", (F.col("boundary") == end).alias("is_final"),
        F.col("n").cast("bigint").alias("n"), "sum_temp")


def periodic_increments(spark: SparkSession, sf_dir: str, size_seconds: float = 10,
                        every_seconds: float = 3) -> DataFrame:
    """Within arrival-time windows, each report covers only readings since the last one."""
    t = tumbling(temperatures(spark, sf_dir), "arrival_ts", size_seconds)
    t = t.withColumn("boundary", slice_end(F.col("arrival_ts"), F.col("window_start"),
                                           size_seconds, every_seconds))
    return t.groupBy("window_start", "boundary").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("temperature").alias("sum_temp"))


def _delta_emissions(temps: DataFrame, threshold: float, purge: bool) -> DataFrame:
    """Emissions of a per-window list sorted by arrival: baseline moves to each emitter."""
    start = F.struct(F.lit(None).cast("double").alias("base"), F.lit(0).alias("i"),
                     F.array().cast("array<int>").alias("hits"))

    def step(acc, x):
        i = acc["i"] + 1
        base = acc["base"]
        fires = base.isNotNull() & ((x["t"] - base) > F.lit(threshold))
        new_base = F.when(base.isNull() | fires, x["t"]).otherwise(base)
        hits = F.when(fires, F.array_append(acc["hits"], i)).otherwise(acc["hits"])
        return F.struct(new_base.alias("base"), i.alias("i"), hits.alias("hits"))

    found = temps.withColumn("hits", F.aggregate("items", start, step)["hits"])
    emitted = found.select("*", F.posexplode("hits").alias("k", "at"))
    prev = F.when(F.col("k") == 0, F.lit(0)).otherwise(F.col("hits")[F.col("k") - 1])
    first = (prev + 1) if purge else F.lit(1)
    return emitted.select(
        "rack_id", "window_start",
        F.col("items")[F.col("at") - 1]["id"].alias("reading_id"),
        F.transform(F.slice("items", first, F.col("at") - first + 1), lambda s: s["t"])
        .alias("temps"))


def delta_emit(spark: SparkSession, sf_dir: str, size_seconds: float = 20,
               threshold: float = 5, purge: bool = False) -> DataFrame:
    """Emit a window's contents when a reading exceeds the moving baseline by the threshold."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    lists = t.groupBy("rack_id", "window_start").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.col("reading_id").alias("id"),
                                             F.col("temperature").alias("t")))).alias("items"))
    return _delta_emissions(lists, threshold, purge)


def window_last_n(spark: SparkSession, sf_dir: str, size_seconds: float = 10,
                  n: int = 4) -> DataFrame:
    """The last n readings of each rack window by arrival, in arrival order."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    g = t.groupBy("rack_id", "window_start").agg(
        ordered_list(F.col("reading_id"), ["seq"]).alias("ids"))
    return g.select("rack_id", "window_start",
                    F.when(F.size("ids") > n, F.slice("ids", -n, n)).otherwise(F.col("ids"))
                    .alias("reading_ids"))


def window_recent(spark: SparkSession, sf_dir: str, size_seconds: float = 10,
                  keep_seconds: float = 5) -> DataFrame:
    """Readings of each rack window within ``keep`` of its newest reading."""
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    g = t.groupBy("rack_id", "window_start").agg(
        F.max("ts").alias("m"),
        F.array_sort(F.collect_list(F.struct("ts", "seq", "reading_id"))).alias("items"))
    cut = add_seconds("m", -keep_seconds)
    kept = F.filter("items", lambda s: s["ts"] > cut)
    return g.select("rack_id", "window_start",
                    F.transform(kept, lambda s: s["reading_id"]).alias("reading_ids"))


def window_near_last(spark: SparkSession, sf_dir: str, size_seconds: float = 10,
                     threshold: float = 4) -> DataFrame:
    """Drop window readings at least ``threshold`` below the window's last reading.

    Readings stay when their temperature or that of the last reading is unknown.
    """
    t = tumbling(temperatures(spark, sf_dir), "ts", size_seconds)
    g = t.groupBy("rack_id", "window_start").agg(
        F.max_by("temperature", "seq").alias("last_t"),
        F.array_sort(F.collect_list(F.struct("seq", "reading_id", "temperature"))).alias("items"))
    far_below = lambda s: F.coalesce(F.col("last_t") - s["temperature"] >= threshold, F.lit(False))
    kept = F.filter("items", lambda s: ~far_below(s))
    return g.select("rack_id", "window_start",
                    F.transform(kept, lambda s: s["reading_id"]).alias("reading_ids"))


ARRIVAL = ["seq"]


def watermarked_window_agg(spark: SparkSession, sf_dir: str, size_seconds: float = 5,
                           delay_seconds: float = 2) -> DataFrame:
    """Rack windows aggregated after dropping readings that arrive after their window closed."""
    c = classify_late(temperatures(spark, sf_dir), "ts", ARRIVAL, size_seconds, delay_seconds)
    on_time = c.where(F.col("lateness") == "on_time")
    return on_time.groupBy("rack_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("sum_temp"))


def late_rows(spark: SparkSession, sf_dir: str, size_seconds: float = 3,
              delay_seconds: float = 0) -> DataFrame:
    """Readings that arrived after their window closed, with the watermark they met."""
    c = classify_late(temperatures(spark, sf_dir), "ts", ARRIVAL, size_seconds, delay_seconds)
    late = c.where(F.col("lateness") != "on_time")
    return late.select("reading_id", "rack_id", "ts", "window_end", "watermark")


def late_revisions(spark: SparkSession, sf_dir: str, size_seconds: float = 5,
                   delay_seconds: float = 2, allowed_seconds: float = 2) -> DataFrame:
    """Each window's first emission and one re-emission per accepted late reading.

    Watermarks only rise along the arrival order, so a window's on-time readings all arrive
    before its accepted late ones: emission k holds the on-time readings plus the first
    k - 1 accepted late ones (k - 1 when the window had no on-time reading).
    """
    c = classify_late(temperatures(spark, sf_dir), "ts", ARRIVAL, size_seconds, delay_seconds,
                      allowed_seconds)
    kept = c.where(F.col("lateness") != "late_dropped")
    g = kept.groupBy("window_start").agg(
        F.array_sort(F.collect_list(F.struct("seq", F.col("temperature").alias("t"))))
        .alias("items"),
        F.sum((F.col("lateness") == "on_time").cast("int")).alias("n_on"))
    g = g.withColumn("n_all", F.size("items"))
    first_len = F.when(F.col("n_on") > 0, F.col("n_on")).otherwise(F.lit(1))
    g = g.withColumn("first_len", first_len)
    em = g.select("window_start", "items", "first_len", F.explode(
        F.sequence(F.col("first_len"), F.col("n_all"))).alias("len"))
    return em.select(
        "window_start",
        (F.col("len") - F.col("first_len") + 1).cast("int").alias("emission"),
        (F.col("len") > F.col("first_len")).alias("is_revision"),
        F.transform(F.slice("items", 1, F.col("len")), lambda s: s["t"]).alias("temps"))


def recent_history(spark: SparkSession, sf_dir: str, ttl_seconds: float = 10,
                   block_seconds: float = 600) -> DataFrame:
    """Per reading, the rack's readings still alive under a time-to-live from arrival.

    Racks are cut into blocks of arrival time, and each block also gets the readings of the
    block before that may still be alive in it, so a busy rack is spread over tasks.  ``seq``
    numbers arrivals, so it only decides between readings that arrived at the same moment.
    """
    ttl, block = int(ttl_seconds * 1_000_000), int(max(block_seconds, 4 * ttl_seconds) * 1_000_000)
    at = F.unix_micros("arrival_ts")
    own, next_one = F.floor(at / block), F.floor((at + ttl) / block)
    t = temperatures(spark, sf_dir).select(
        "reading_id", "rack_id", "temperature", "seq", at.alias("at"), own.alias("own"),
        F.explode(F.array_distinct(F.array(own, next_one))).alias("block"))
    before = Window.partitionBy("rack_id", "block").orderBy("at").rangeBetween(1 - ttl, -1)
    same_time = Window.partitionBy("rack_id", "block", "at").orderBy("seq")
    return t.select(
        "reading_id", "rack_id", "own", "block",
        (F.count("at").over(before) + F.count("at").over(same_time)).alias("n_alive"),
        F.greatest(F.max("temperature").over(before), F.max("temperature").over(same_time)).alias("max_temp"),
    ).where(F.col("own") == F.col("block")).select("reading_id", "rack_id", "n_alive", "max_temp")


def running_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each reading with its rack's running max and running sum in arrival order."""
    t = temperatures(spark, sf_dir)
    out = global_running(t, ["seq"],
                         [(F.col("temperature"), "max", "running_max"),
                          (F.col("temperature"), "sum", "running_sum")],
                         partition=["rack_id"])
    return out.select("reading_id", "rack_id", "seq", "running_max", "running_sum")


class DecayingPeak:
    """Peak temperature that decays by 10% per reading unless a hotter one arrives.

    A stretch of readings is summed up by how far it lets an earlier peak decay, and by its own peak.
    """

    def add(self, rows: pd.DataFrame) -> tuple[float, float | None]:
        return 0.9 ** int(rows["temperature"].notna().sum()), self.running(None, rows)[-1]

    def merge(self, earlier, later):
        peaks = [peak for peak in (earlier[1] and earlier[1] * later[0], later[1]) if peak is not None]
        return earlier[0] * later[0], max(peaks, default=None)

    def running(self, before, rows: pd.DataFrame) -> list[float | None]:
        peak, peaks = before and before[1], []
        for temperature in rows["temperature"].tolist():
            if temperature is not None and temperature == temperature:
                peak = temperature if peak is None else max(peak * 0.9, temperature)
            peaks.append(peak)
        return peaks


def running_reduce_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A rack's decaying peak temperature after every reading (a user-supplied fold)."""
    t = temperatures(spark, sf_dir).select("reading_id", "rack_id", "seq", "temperature")
    return running_fold(t, ["rack_id"], ["seq"], DecayingPeak(), "decayed_peak").select(
        "reading_id", "rack_id", "seq", "decayed_peak")


def window_join(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Temperature and power readings of the same rack in the same tumbling window."""
    t = temperatures(spark, sf_dir).select("rack_id", F.col("reading_id").alias("temp_reading_id"),
                                           "temperature", "ts")
    p = powers(spark, sf_dir).select("rack_id", F.col("reading_id").alias("power_reading_id"),
                                     "voltage", F.col("ts").alias("p_ts"))
    tw = tumbling(t, "ts", size_seconds)
    pw = tumbling(p, "p_ts", size_seconds)
    joined = tw.join(pw, ["rack_id", "window_start"])
    return joined.select("rack_id", "window_start", "temp_reading_id", "power_reading_id",
                         "temperature", "voltage")


def interval_join(spark: SparkSession, sf_dir: str, lo_seconds: float = -5,
                  hi_seconds: float = 5) -> DataFrame:
    """Each temperature reading with the rack's power readings within [lo, hi] of it."""
    t = temperatures(spark, sf_dir).select("rack_id", F.col("reading_id").alias("temp_reading_id"),
                                           F.col("ts").alias("temp_ts"))
    p = powers(spark, sf_dir).select("rack_id", F.col("reading_id").alias("power_reading_id"),
                                     F.col("ts").alias("power_ts"))
    j = joins.interval_join(t, p, "rack_id", "temp_ts", "power_ts", lo_seconds, hi_seconds)
    return j.select(t["rack_id"], "temp_reading_id", "power_reading_id", "temp_ts", "power_ts")


def window_cogroup(spark: SparkSession, sf_dir: str, size_seconds: float = 5) -> DataFrame:
    """Both kinds' reading ids per rack and tumbling window; one side may be empty."""
    t = temperatures(spark, sf_dir)
    p = powers(spark, sf_dir)
    g = joins.window_cogroup(t, p, "rack_id", size_seconds, "reading_id", ["ts", "seq"])
    return g.select("rack_id", "window_start", F.col("left_values").alias("temp_ids"),
                    F.col("right_values").alias("power_ids"))


def hot_reading_split(spark: SparkSession, sf_dir: str, limit: float = 100) -> DataFrame:
    """Temperature readings tagged hot or normal, each branch written to its own output."""
    t = temperatures(spark, sf_dir)
    branch = F.when(F.col("temperature") >= limit, "hot").otherwise("normal")
    return saved_by(t.select("reading_id", "rack_id", "temperature", branch.alias("branch")),
                    new_work_dir(spark, "hot_reading_split"), "branch")


def select_branch(tagged: DataFrame, branch: str) -> DataFrame:
    return tagged.where(F.col("branch") == branch)


def reading_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature and power readings merged into one stream, repeated rows kept.

    Both inputs live in one table here, so the merge is one scan that keeps either kind;
    for inputs from separate sources, :func:`merge_streams` unions them by name.
    """
    raw = read_table(spark, sf_dir, "rack_readings")
    cols = ["reading_id", "rack_id", "kind", "temperature", "voltage", "ts"]
    return raw.where(F.col("kind").isin("temperature", "power")).select(*cols)


def merge_streams(*inputs: DataFrame) -> DataFrame:
    """Same-shaped inputs merged, duplicates kept (a union by column name)."""
    out = inputs[0]
    for df in inputs[1:]:
        out = out.unionByName(df)
    return out


def reading_connect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature and power readings of different shape mapped into one measure stream.

    Each kind goes through its own mapping (temperature to its value, power to its
    voltage); both come from one scan of the shared table.
    """
    raw = read_table(spark, sf_dir, "rack_readings").where(
        F.col("kind").isin("temperature", "power"))
    is_temp = F.col("kind") == "temperature"
    return raw.select(
        "reading_id", "rack_id",
        F.when(is_temp, F.lit("temperature")).otherwise(F.lit("voltage")).alias("measure"),
        F.when(is_temp, F.col("temperature")).otherwise(F.col("voltage")).alias("value"),
        "ts")
