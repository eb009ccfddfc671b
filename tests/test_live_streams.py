"""Joins and running totals of live streams, cut into steps with stops, equal the batch results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tables import append_rows, event, reading, write_tables
from tickwise.plans import activity, clickstream, landing, racks
from tickwise.sources.files import load_new_quote_files, read_quote_files
from tickwise.sources.tables import stream_table, table_path
from tickwise.streaming.aggregates import chained_windows_stream
from tickwise.streaming.ingest import run_to_end
from tickwise.streaming.pairs import interval_pairs
from tickwise.streaming.rules import ruled_clicks
from tickwise.streaming.running import delta_emit_stream, expiring_buffer_stream, running_totals


def _in_steps(spark, folder, tmp_path, job, tables, part, steps=3):
    """Land the tables in steps and run ``job`` after each; gives its last result."""
    for step in range(steps):
        for name in tables:
            rows = spark.read.parquet(table_path(folder, name))
            rows.where(part(rows, steps) == step).coalesce(1).write.mode("append").parquet(f"file://{tmp_path}/{name}.parquet")
        result = job(spark, f"file://{tmp_path}", f"file://{tmp_path}/out")
    return result


def _by_arrival(rows, steps):
    first, last = rows.agg(F.min("seq"), F.max("seq")).first()
    return F.floor((F.col("seq") - first) * steps / (last - first + 1))


def _at_random(rows, steps):
    return F.pmod(F.xxhash64(*rows.columns), F.lit(steps))


def _dense_readings():
    """Made-up readings of five racks, one every second or so, some late and some twice."""
    draw = random.Random(4)
    rows = []
    for i in range(900):
        late = draw.choice([0] * 9 + [300])
        kind = draw.choice(["temperature", "power"])
        rows.append(reading(i, draw.choice([1, 1, 1, 2, 3, 4, 5]), draw.choice([None, 20.0 + i % 7]), i + draw.random() - late, i,
                            kind, arrival=i, voltage=220.0))
    return rows + draw.sample(rows, 40)


@pytest.mark.parametrize("live, batch", [
    (landing.window_join_stream, racks.window_join), (landing.interval_join_stream, racks.interval_join),
    (landing.window_cogroup_stream, racks.window_cogroup)])
def test_two_live_streams_give_the_batch_pairs(spark, tmp_path, live, batch):
    folder = write_tables(spark, str(tmp_path), rack_readings=_dense_readings())
    found = _in_steps(spark, folder, tmp_path, live, ["rack_readings"], _by_arrival)
    wanted = batch(spark, folder)
    assert found.columns == wanted.columns and found.count() > 200
    assert spark_rows(found) == spark_rows(wanted)


@pytest.mark.parametrize("bounds", [(-5, 5), (0, 0), (-0.5, 2.25), (3, 90), (1, -1)])
def test_readings_meet_in_slices_of_any_interval(spark, tmp_path, bounds):
    folder = write_tables(spark, str(tmp_path), rack_readings=_dense_readings())
    rows = spark.read.parquet(table_path(folder, "rack_readings")).dropDuplicates(["reading_id"])
    found = interval_pairs(rows.where("kind = 'temperature'"), rows.where("kind = 'power'"), *bounds)
    assert spark_rows(found) == spark_rows(racks.interval_join(spark, folder, *bounds))


def test_join_state_has_a_few_partitions_per_core(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), rack_readings=_dense_readings()[:90])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        landing.interval_join_stream(spark, folder, f"file://{tmp_path}/out")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [path for path in (tmp_path / "out/checkpoint/state/0").iterdir() if path.name.isdigit()]
    assert 0 < len(partitions) <= 2 * spark.sparkContext.defaultParallelism
    assert len(list((tmp_path / "out/checkpoint/commits").glob("[0-9]*"))) == 1


def test_rules_and_clicks_may_arrive_in_any_order(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr("tickwise.streaming.rules.SPREAD", 2)
    monkeypatch.setattr(landing, "ruled_clicks", lambda clicks, rules: ruled_clicks(clicks, rules, "90 days", "900 days"))
    found = _in_steps(spark, sf001, tmp_path, landing.versioned_rule_stream, ["behavior_log", "category_dim"], _at_random)
    wanted = clickstream.versioned_rule_join(spark, sf001)
    assert found.columns == wanted.columns
    assert spark_rows(found) == spark_rows(wanted)


def _live_in_order(spark, tmp_path, table, rows, last, live):
    """Land ``rows`` in three steps, then one far later row, with a stop after each; gives the output."""
    source, out = f"file://{tmp_path}/in", f"file://{tmp_path}/out"
    part = _by_arrival(rows, 3)
    for step in range(4):
        if step < 3:
            rows.where(part == step).repartition(2, rows.columns[0]).write.mode("append").parquet(source)
        else:
            append_rows(spark, source, table, [last])
        run_to_end(live(stream_table(spark, source, table)).writeStream.format("parquet").option("path", out).option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start())
    return spark.read.parquet(out)


LAST_READING = reading(-1, -1, 1.0, 10 ** 9, 10 ** 9)


def test_running_totals_go_on_after_a_stop(spark, sf001, tmp_path):
    rows = spark.read.parquet(table_path(sf001, "rack_readings")).where("rack_id % 3 = 0")
    found = _live_in_order(spark, tmp_path, "rack_readings", rows, LAST_READING, running_totals)
    most = racks.running_max(spark, sf001).where("rack_id % 3 = 0")
    assert spark_rows(found.select(*most.columns)) == spark_rows(most)
    second = racks.count_window(spark, sf001).where("rack_id % 3 = 0")
    assert spark_rows(found.where("position % 2 = 0").select(
        "rack_id", "position", "reading_id", F.col("running_sum").alias("sum_temp"))) == spark_rows(second)


@pytest.mark.parametrize("purge", [False, True])
def test_emissions_by_change_equal_those_of_whole_windows(spark, tmp_path, purge):
    folder = write_tables(spark, str(tmp_path), rack_readings=_dense_readings())
    rows = spark.read.parquet(table_path(folder, "rack_readings"))
    found = _live_in_order(spark, tmp_path, "rack_readings", rows, LAST_READING,
                           lambda readings: delta_emit_stream(readings, threshold=1, purge=purge))
    assert found.count() > 20
    assert spark_rows(found) == spark_rows(racks.delta_emit(spark, folder, threshold=1, purge=purge))


def test_the_buffer_clears_itself_across_stops(spark, tmp_path):
    draw = random.Random(6)
    rows = [event(i, draw.choice([1, 1, 2, 3]), "login", i // 2 + draw.choice([0, 0, 3]), i) for i in range(600)]
    folder = write_tables(spark, str(tmp_path), account_events=rows)
    found = _live_in_order(spark, tmp_path, "account_events", spark.read.parquet(table_path(folder, "account_events")),
                           event(-1, -1, "login", 10 ** 7, 10 ** 7), expiring_buffer_stream)
    wanted = activity.expiring_buffer(spark, folder)
    assert spark_rows(found.select(*wanted.columns)) == spark_rows(wanted)


def test_chained_windows_equal_the_batch_on_closed_windows(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), rack_readings=_dense_readings())
    rows = spark.read.parquet(table_path(folder, "rack_readings")).dropDuplicates(["reading_id"])
    found = _live_in_order(spark, tmp_path, "rack_readings", rows, reading(-1, -1, 1.0, 10 ** 6, 10 ** 6),
                           lambda readings: chained_windows_stream(readings, delay="20 minutes"))
    assert spark_rows(found) == spark_rows(racks.chained_windows(spark, folder))


def test_sql_over_a_view_of_the_stream_gives_the_batch_counts(spark, sf001):
    assert spark_rows(landing.behavior_counts_live(spark, sf001)) == spark_rows(clickstream.behavior_counts(spark, sf001))


def test_new_quote_files_are_loaded_once(spark, tmp_path):
    # Made-up snapshot files: two of an open market, one of a closed one.
    header = lambda state: f"HEADER|1.0|x||||||{state}\n"
    line = " MD002 |600000| ABC |100|x|1.5|||| 2.5|2.5"
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.txt").write_text(header(" T01 ") + line + "\nshort|line\n" + line)
    (folder / "b.txt").write_text(header("E01") + line + "\n")
    load = lambda: load_new_quote_files(spark, f"file://{folder}", f"file://{tmp_path}/table")
    rows, short = load()
    assert rows.count() == 2 and short.count() == 1
    (folder / "c.txt").write_text(header("T01") + line + "\r\n")
    rows, short = load()
    values = ("MD002", "600000", "ABC", 100, None, 1.5, None, None, None, 2.5, 2.5)
    assert sorted(map(tuple, rows.collect())) == [(name, n, *values) for name, n in [("a.txt", 1), ("a.txt", 3), ("c.txt", 1)]]
    assert spark_rows(rows) == spark_rows(read_quote_files(spark, f"file://{folder}")[0])
