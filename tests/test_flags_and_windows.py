"""Repeated flags against a plain loop; calibration, plates and window statistics by hand."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from tables import append_rows, at, reading, rel, write_tables
from tickwise.operators import udfs
from tickwise.plans import custom, market, racks
from tickwise.plans.market import repeated_flags


@pytest.mark.parametrize("breaches", [1, 2])
def test_repeated_flags_match_a_loop(spark, breaches):
    rnd = random.Random(4)
    # One stock has most flags; ties, gaps of exactly a minute and bucket edges all occur.
    rows = [(rnd.choice(["a", "a", "a", "b"]), at(rnd.choice([0, 10, 49, 50, 60]) + 60 * rnd.randint(0, 40)), i)
            for i in range(90)]
    flags = spark.createDataFrame(rows, "code string, ts timestamp, id long")
    found = repeated_flags(flags, ["code"], ["ts", "id"], "ts", "id", "first", 60, breaches)
    expected = set()
    for _, group in groupby(sorted(rows), key=lambda r: r[0]):
        group = list(group)
        if breaches == 1:
            expected |= {(i, i) for _, _, i in group}
        else:
            expected |= {(later[2], early[2]) for early, later in zip(group, group[1:])
                         if (later[1] - early[1]).total_seconds() < 60}
    assert expected
    assert sorted((r.id, r.first) for r in found.collect()) == sorted(expected)


def test_repeated_flags_read_their_input_once(spark):
    # Seconds around the edge between two ten-minute buckets,
    # flags without a time, and flags without a code, which follow each other too.
    edge = -at(0).timestamp() % 600
    rows = [("a", at(edge - 60), 1), ("a", at(edge - 1), 2), ("a", at(edge), 3), ("a", at(edge + 60), 4),
            ("a", None, 5), ("a", None, 6), (None, at(edge - 30), 7), (None, at(edge + 29), 8)]
    flags = spark.createDataFrame(rows, "code string, ts timestamp, id long")
    found = repeated_flags(flags, ["code"], ["ts", "id"], "ts", "id", "first", 60, 2)
    assert found.columns == ["code", "ts", "id", "first"]
    assert sorted((r.id, r.first) for r in found.collect()) == [(2, 1), (3, 2), (8, 7)]
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


@pytest.fixture()
def rack_folder(spark, tmp_path):
    rows = [reading(1, 11, 10.0, 0, 1), reading(2, 11, 12.0, 1, 2), reading(3, 11, 17.0, 2, 3),
            reading(4, 12, 5.0, 0, 4), reading(5, 12, 5.0, 1, 5), reading(6, 13, None, 0, 6),
            reading(7, 19, 8.0, 0, 7), reading(7, 19, 8.0, 0, 7)]
    return write_tables(spark, str(tmp_path), rack_readings=rows)


def test_calibration_follows_the_rack_model(spark, rack_folder):
    got = {r.reading_id: r.calibrated for r in custom.calibrated_temperatures(spark, rack_folder).collect()}
    assert got == {1: 9.6, 2: 11.62, 3: 16.67, 4: 5.25, 5: 5.25, 6: None, 7: 8.0}


def test_window_statistics(spark, rack_folder):
    mad = {r.rack_id: r.mad_temp for r in custom.rack_window_mad(spark, rack_folder, 10).collect()}
    assert mad[11] == pytest.approx(8 / 3) and mad[12] == 0 and mad[13] is None and mad[19] == 0
    trend = {r.rack_id: (r.n, r.first_temp, r.last_temp, r.rising)
             for r in custom.rack_window_trend(spark, rack_folder).collect()}
    assert trend == {11: (3, 10.0, 17.0, True), 12: (2, 5.0, 5.0, False), 13: (1, None, None, True),
                     19: (1, 8.0, 8.0, True)}


def test_own_session_gaps_are_whole_milliseconds(spark, tmp_path):
    # Gaps of 4.35 s, none (unknown), none (negative).
    rows = [reading(1, 1, 43.5, 0, 1), reading(2, 1, None, 4.35, 2), reading(3, 1, -20.0, 4.36, 3)]
    folder = write_tables(spark, str(tmp_path), rack_readings=rows)
    got = racks.session_windows(spark, folder, per_row=True).orderBy("session_start").collect()
    assert [(rel(r.session_start), rel(r.session_end), r.n) for r in got] == [
        (0, pytest.approx(4.35), 2), (pytest.approx(4.36), pytest.approx(4.36), 1)]


def test_plates_split_at_the_first_dash(spark, tmp_path):
    plates = ["ZZ-K8299", "ZZ-K-1", "-K1", "ZZ-", "ZZ", None]
    rows = [{"pass_id": i, "device_id": "d", "car_no": p, "photo_at": "2026-03-02 10:00:00", "num": 1}
            for i, p in enumerate(plates)]
    folder = write_tables(spark, str(tmp_path), camera_passes=rows)
    got = custom.plate_parts(spark, folder).select("pass_id", "region", "serial").collect()
    assert {tuple(r) for r in got} == {(0, "ZZ", "K8299"), (1, "ZZ", "K-1")}


def test_new_quotes_get_new_minute_bars(spark, tmp_path):
    def quote(offset, minute):
        prices = dict.fromkeys(["pre_close_px", "open_price", "high_price", "low_price",
                                "trade_price", "close_px"], 10.0)
        return {"msg_offset": offset, "feed": "sse", "arrival_ts": at(0), "md_stream_id": "MD002",
                "security_id": "600001", "symbol": "A", "trade_volume": 100 * offset,
                "total_value_traded": 1000 * offset, "event_ms": 1772416800000 + 60_000 * minute} | prices

    folder = write_tables(spark, str(tmp_path), quote_ticks=[quote(1, 0), quote(2, 1)])
    bars = market.minute_bars(spark, folder, "stock")
    assert sorted(r.vol for r in bars.collect()) == [0, 100]
    append_rows(spark, f"{folder}/quote_ticks.parquet", "quote_ticks", [quote(4, 2)])
    assert sorted(r.vol for r in market.minute_bars(spark, folder, "stock").collect()) == [0, 100, 200]


def test_user_functions_run_per_batch_row_and_window(spark):
    rows = spark.createDataFrame([(1, at(0), 2.0), (1, at(1), 4.0), (2, at(0), 5.0)],
                                 "k long, ts timestamp, v double")
    doubled = udfs.map_with_setup(rows, "out", ["v"], lambda: 2, lambda factor, batch: batch["v"] * factor,
                                  "double")
    assert sorted(r.out for r in doubled.collect()) == [4.0, 8.0, 10.0]

    class Repeat:
        def eval(self, n: int):
            for i in range(n):
                yield (i,)

    repeated = udfs.flat_map_udtf(rows, Repeat, "i int", ["k"], ["k"])
    assert sorted(tuple(r) for r in repeated.collect()) == [(1, 0), (1, 0), (2, 0), (2, 1)]
    spread = udfs.window_udaf(rows, ["k"], "ts", 10, "v", lambda v: v.max() - v.min(), "spread")
    assert {(r.k, r.spread) for r in spread.collect()} == {(1, 2.0), (2, 0.0)}
    sizes = udfs.window_apply(rows, ["k"], "ts", 10, lambda g: {"k": g["k"].iloc[0], "n": len(g)},
                              "k long, n long")
    assert {tuple(r) for r in sizes.collect()} == {(1, 2), (2, 1)}


def test_recent_history_matches_a_loop(spark, tmp_path):
    draw, arrival, rows = random.Random(3), 0.0, []
    for i in range(300):
        arrival += draw.choice([0, 0, 0.5, 1, 2, 5, 10])
        rows.append(reading(i, draw.choice([1, 1, 1, 2]), draw.choice([None, -3.5, 20.0, 41.0 + i]), 0, i,
                            arrival=arrival))
    wanted = {}
    for row in rows:
        alive = [r["temperature"] for r in rows[:row["seq"] + 1] if r["rack_id"] == row["rack_id"]
                 and (row["arrival_ts"] - r["arrival_ts"]).total_seconds() < 10]
        wanted[row["reading_id"]] = len(alive), max((t for t in alive if t is not None), default=None)
    folder = write_tables(spark, str(tmp_path), rack_readings=[*rows, rows[7]])
    got = racks.recent_history(spark, folder, block_seconds=40).collect()
    assert {r.reading_id: (r.n_alive, r.max_temp) for r in got} == wanted and len(got) == len(rows)
