"""Streaming forms agree with the batch jobs; replayed and restarted streams add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tables import append_rows, at, write_tables
from tickwise.plans import activity, clickstream, landing, market
from tickwise.sources.clicks import clean_clicks
from tickwise.sources.quotes import clean_ticks
from tickwise.sources.tables import stream_table, table_path
from tickwise.streaming.aggregates import (
    behavior_counts_stream, snapshot_bars_stream, word_count_stream,
)
from tickwise.streaming.ingest import (
    click_stream, new_messages, run_to_end, tick_stream,
)


def _to_memory(stream, name, mode):
    query = (stream.writeStream.format("memory").queryName(name).outputMode(mode)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return query


def test_click_counts_stream_equals_batch(spark, sf001):
    clicks = click_stream(spark, table_path(sf001, "behavior_log"), "1 hour")
    _to_memory(behavior_counts_stream(clicks), "behavior_counts_live", "complete")
    live = spark.table("behavior_counts_live")
    assert spark_rows(live) == spark_rows(clickstream.behavior_counts(spark, sf001))


def test_word_count_stream_equals_batch(spark, sf001):
    events = stream_table(spark, table_path(sf001, "account_events"), "account_events")
    _to_memory(word_count_stream(events), "word_count_live", "complete")
    assert spark_rows(spark.table("word_count_live")) == spark_rows(
        activity.word_count(spark, sf001))


def _tick(offset, ms, price, vol):
    # Made-up snapshots of one stock during the morning session.
    return {"msg_offset": offset, "feed": "sse", "arrival_ts": at(0), "md_stream_id": "MD002",
            "security_id": "600000", "symbol": " ABC ", "trade_volume": vol,
            "total_value_traded": vol * 10, "pre_close_px": 10.0, "open_price": 10.0,
            "high_price": 11.0, "low_price": 9.0, "trade_price": price, "close_px": price,
            "trading_phase_code": "T01", "event_ms": ms}


def test_snapshot_bars_stream_matches_batch_on_closed_windows(spark, tmp_path):
    start = 1769995800000 + 60_000          # 2026-02-02 09:31 local time
    rows = [_tick(i, start + i * 1300, 10.0 + i / 100, 100 * (i + 1)) for i in range(40)]
    rows.append(_tick(7, start + 7 * 1300, 10.07, 800))      # a replayed message
    folder = write_tables(spark, str(tmp_path), quote_ticks=rows)
    src = table_path(folder, "quote_ticks")
    # A later file moves the watermark past every window of the first one.
    append_rows(spark, src, "quote_ticks", [_tick(99, start + 3_600_000, 12.0, 9_999)])
    ticks = tick_stream(spark, src, dedup_horizon=None, max_files_per_trigger=1)
    _to_memory(snapshot_bars_stream(ticks), "bars_live", "append")
    live = spark.table("bars_live")
    batch = market.stock_second_bars(spark, folder).where(
        F.col("window_start") < F.timestamp_millis(F.lit(start + 3_000_000)))
    assert live.count() > 0
    assert spark_rows(live) == spark_rows(batch)


@pytest.mark.parametrize("table, keys, day", [
    ("behavior_log", ["kafka_partition", "kafka_offset"], "kafka_ts"), ("quote_ticks", ["msg_offset"], "arrival_ts")])
def test_landing_loses_no_message_out_of_order(spark, sf001, tmp_path, table, keys, day):
    """Files far out of arrival order, with replays in several of them and a stop in between."""
    rows = spark.read.parquet(table_path(sf001, table)).limit(4000)
    mixed = rows.unionByName(rows.where(F.col(keys[-1]) % 5 == 0))
    src, out, ckpt = (f"{tmp_path}/{name}" for name in ("src", "out", "ckpt"))
    parts = mixed.repartition(8, F.rand(1)).withColumn("part", F.spark_partition_id()).persist()

    def land(first, last):
        for part in range(first, last):
            parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(src)
        if table == "behavior_log":
            stream = click_stream(spark, src, max_files_per_trigger=1)
        else:
            stream = tick_stream(spark, src, max_files_per_trigger=1)
        folder = F.to_date(day if day in stream.columns else "ts")
        run_to_end(new_messages(stream.withColumn("day", folder), out, ckpt, keys, "day"))

    land(0, 5)
    land(5, 8)
    land(8, 8)
    clean = clean_clicks(rows) if table == "behavior_log" else clean_ticks(rows)
    landed = spark.read.parquet(out).select(*clean.columns)
    parts.unpersist()
    assert landed.count() > 1000 and spark_rows(landed) == spark_rows(clean)


def test_minute_bars_stream_differences_across_batches(spark, tmp_path):
    start = 1769995800000 + 60_000
    rows = [_tick(i, start + i * 7000, 10.0 + i / 100, 100 * (i + 1)) for i in range(30)]
    folder = write_tables(spark, str(tmp_path), quote_ticks=rows[:15])
    src = table_path(folder, "quote_ticks")
    append_rows(spark, src, "quote_ticks", rows[15:])
    append_rows(spark, src, "quote_ticks", [_tick(99, start + 3_600_000, 12.0, 9_999)])
    from tickwise.streaming.stateful import minute_bars_stream
    ticks = tick_stream(spark, src, dedup_horizon=None, max_files_per_trigger=1)
    _to_memory(minute_bars_stream(ticks), "minute_bars_live", "append")
    live = spark.table("minute_bars_live")
    batch = market.stock_minute_bars(spark, folder).where(
        F.col("window_start") < F.timestamp_millis(F.lit(start + 3_000_000)))
    assert live.count() == batch.count() > 3
    assert spark_rows(live) == spark_rows(batch)


def test_minute_bars_stream_resumes_state_after_restart(spark, tmp_path):
    from tickwise.streaming.ingest import write_partitioned_files
    from tickwise.streaming.stateful import minute_bars_stream
    start = 1769995800000 + 60_000
    rows = [_tick(i, start + i * 7000, 10.0 + i / 100, 100 * (i + 1)) for i in range(30)]
    folder = write_tables(spark, str(tmp_path), quote_ticks=rows[:15])
    src = table_path(folder, "quote_ticks")
    out, ckpt = f"{tmp_path}/bars", f"{tmp_path}/ckpt"

    def run():
        ticks = tick_stream(spark, src, dedup_horizon=None, max_files_per_trigger=1)
        bars = minute_bars_stream(ticks).withColumn("day", F.col("trade_date").cast("string"))
        run_to_end(write_partitioned_files(bars, out, ckpt, "day"))

    run()
    # The stream stops; more ticks land, then a later file closes their windows.
    append_rows(spark, src, "quote_ticks", rows[15:])
    append_rows(spark, src, "quote_ticks", [_tick(99, start + 3_600_000, 12.0, 9_999)])
    run()
    live = spark.read.parquet(out).drop("day")
    batch = market.stock_minute_bars(spark, folder).where(
        F.col("window_start") < F.timestamp_millis(F.lit(start + 3_000_000)))
    assert spark_rows(live.select(*batch.columns)) == spark_rows(batch)


def _order(oid, user, status, seconds):
    # Made-up order events.
    return {"order_id": oid, "user_id": user, "status": status, "amount": 9.5, "ts": at(seconds)}


def test_order_timeout_stream_equals_batch(spark, tmp_path):
    rows = [_order("o1", 1, "create", 0), _order("o1", 1, "pay", 300),        # paid
            _order("o2", 2, "create", 10), _order("o2", 2, "pay", 910),       # exactly 15 min
            _order("o3", 3, "create", 20),                                    # never paid
            _order("o4", 4, "pay", 30),                                       # no creation
            _order("o5", 5, "pay", 40), _order("o5", 5, "create", 35),        # pay listed first
            _order("o6", 6, "pay", 45), _order("o6", 6, "create", 50),        # pay before creation
            _order("o6", 6, "pay", 70),                                       # and a valid one
            _order("o1", 1, "create", 0)]                                     # a repeated row
    folder = write_tables(spark, str(tmp_path), order_events=rows)
    src = table_path(folder, "order_events")
    append_rows(spark, src, "order_events", [_order("late", 9, "create", 7200)])  # moves time on
    from tickwise.plans import patterns
    from tickwise.streaming.stateful import order_timeout_stream
    events = stream_table(spark, src, "order_events", max_files_per_trigger=1)
    _to_memory(order_timeout_stream(events), "orders_live", "append")
    live = spark.table("orders_live").where(F.col("order_id") != "late")
    batch = patterns.order_timeout(spark, folder).where(F.col("order_id") != "late")
    assert spark_rows(live) == spark_rows(batch)


def test_watermarked_stream_drops_the_same_late_reading(spark, tmp_path):
    from tables import reading
    from tickwise.plans import racks
    from tickwise.streaming.aggregates import watermarked_window_agg_stream
    first = [reading(i, 1 + i % 2, 20.0 + i, 10 + i, i) for i in range(20)]
    second = [reading(101, 2, 50.0, 31, 101), reading(102, 1, 51.0, 32, 102)]
    # Spark drops a reading once it is late against the watermark of two batches before,
    # so the clearly late reading comes a batch after the watermark moved past its window.
    third = [reading(100, 1, 99.0, 12, 100)]
    closing = [reading(200, 3, 1.0, 500, 200)]
    folder = write_tables(spark, str(tmp_path), rack_readings=first)
    src = table_path(folder, "rack_readings")
    for rows in (second, third, closing):
        append_rows(spark, src, "rack_readings", rows)
    events = stream_table(spark, src, "rack_readings", max_files_per_trigger=1)
    _to_memory(watermarked_window_agg_stream(events), "wm_live", "append")
    live = spark.table("wm_live")
    batch = racks.watermarked_window_agg(spark, folder).where(F.col("rack_id") != 3)
    assert spark_rows(live) == spark_rows(batch)


def test_quote_pipeline_matches_batch_jobs(spark, data_root, tmp_path):
    from tickwise.streaming.pipeline import start_quote_pipeline
    folder = f"{data_root}/sf0.001"
    src = table_path(folder, "quote_ticks")
    out, ckpt = f"{tmp_path}/out", f"{tmp_path}/ckpt"
    start_quote_pipeline(spark, src, out, ckpt).run_to_end()
    ticks = spark.read.parquet(f"{out}/ticks")
    batch_ticks = market.quote_feed_ingest(spark, folder)
    assert spark_rows(ticks.select(*batch_ticks.columns)) == spark_rows(batch_ticks)
    assert spark.read.parquet(f"{out}/rejects").count() == market.quote_rejects(spark, folder).count()
    bars = spark.read.parquet(f"{out}/minute_bars")
    batch_bars = market.stock_minute_bars(spark, folder)
    # One input file is one micro-batch: every closed window is emitted exactly once and
    # equals the batch bar; only windows of the last allowance stay open.
    got = spark_rows(bars.select(*batch_bars.columns))
    assert got and not got - spark_rows(batch_bars)
    assert batch_bars.count() - len(got) <= 2
    # A restart with no new input adds nothing.
    start_quote_pipeline(spark, src, out, ckpt).run_to_end()
    assert spark.read.parquet(f"{out}/ticks").count() == batch_ticks.count()


def test_buys_per_hour_stream_equals_batch_for_ordered_clicks(spark, tmp_path):
    from tickwise.streaming.aggregates import buys_per_hour_stream

    def click(offset, minute, behavior):
        # Made-up click messages, in event-time order.
        payload = ('{"user_id": "7", "item_id": "1", "category_id": "2", '
                   '"behavior": "%s", "ts": "2026-02-02T%02d:%02d:00Z"}'
                   % (behavior, minute // 60, minute % 60))
        return {"kafka_partition": 0, "kafka_offset": offset, "kafka_ts": at(minute * 60),
                "topic": "t", "payload": payload}

    rows = [click(i, i * 7, "buy" if i % 3 else "pv") for i in range(40)]
    folder = write_tables(spark, str(tmp_path), behavior_log=rows)
    src = table_path(folder, "behavior_log")
    append_rows(spark, src, "behavior_log", [click(99, 23 * 60, "pv")])   # closes the hours
    stream = click_stream(spark, src, "5 seconds", max_files_per_trigger=1, time_column="ts")
    _to_memory(buys_per_hour_stream(stream), "hourly_live", "append")
    assert spark_rows(spark.table("hourly_live")) == spark_rows(
        clickstream.buys_per_hour(spark, folder))


def test_change_alert_stream_equals_batch(spark, tmp_path):
    from tickwise.streaming.stateful import change_alert_stream
    start = 1769995800000 + 60_000
    prices = [10.0, 10.7, 10.8, 10.1, 9.3, 9.4, 10.6, 10.0, 10.9, 10.9]
    rows = [_tick(i, start + i * 20_000, p, 100 * (i + 1)) for i, p in enumerate(prices)]
    rows[3], rows[4] = rows[4], rows[3]          # a row listed out of event order
    folder = write_tables(spark, str(tmp_path), quote_ticks=rows[:6])
    src = table_path(folder, "quote_ticks")
    append_rows(spark, src, "quote_ticks", rows[6:])
    # Later files move the watermark on; timers fire in the batch after it passes them.
    append_rows(spark, src, "quote_ticks", [_tick(98, start + 3_600_000, 10.0, 9_998)])
    append_rows(spark, src, "quote_ticks", [_tick(99, start + 7_200_000, 10.0, 9_999)])
    ticks = tick_stream(spark, src, dedup_horizon=None, max_files_per_trigger=1)
    _to_memory(change_alert_stream(ticks), "alerts_live", "append")
    live = spark.table("alerts_live")
    batch = market.change_alert(spark, folder)
    assert batch.count() > 0
    assert spark_rows(live) == spark_rows(batch)


def test_stepwise_tick_ingest_agrees_with_batch(spark, sf001, tmp_path):
    rows = spark.read.parquet(table_path(sf001, "quote_ticks")).limit(1500)
    rows.unionByName(rows.limit(300)).repartition(4, F.rand(2)).write.parquet(table_path(str(tmp_path), "quote_ticks"))
    states = landing.quote_ingest_stream(spark, str(tmp_path), steps=3).groupBy("state").count().collect()
    assert [(row["state"], row["count"] > 100) for row in states] == [("same", True)]


def test_alert_watch_equals_the_batch_alerts_however_quotes_arrive(spark, data_root, tmp_path):
    quotes = spark.read.parquet(table_path(f"{data_root}/sf0.001", "quote_ticks"))
    members = spark.read.parquet(table_path(f"{data_root}/sf0.001", "sector_members"))
    folder, work = f"{tmp_path}/tables", f"{tmp_path}/work"
    members.write.parquet(table_path(folder, "sector_members"))
    # Two deliveries, out of order, the second with replays of the first.
    for part in (quotes.where("msg_offset % 3 = 0"), quotes.where("msg_offset % 6 != 0")):
        part.write.mode("append").parquet(table_path(folder, "quote_ticks"))
        live = landing.alert_watch(spark, folder, work)
    batch = {"amplitude": market.amplitude_alert(spark, folder).selectExpr(
                 "source", "sec_code", "window_start", "first_window", "cast(null as bigint)", "amplitude")}
    ticks = market.quote_feed_ingest(spark, folder).selectExpr("msg_offset first_offset", "ts first_ts")
    for name, value in (("change", "increase"), ("turnover", "turnover")):
        batch[name] = getattr(market, f"{name}_alert")(spark, folder).join(ticks, "first_offset").select(
            "source", "sec_code", "ts", "first_ts", "msg_offset", value)
    for name, rows in batch.items():
        expected = spark_rows(rows)
        assert expected or name != "turnover"
        assert spark_rows(live.where(F.col("alert") == name).drop("alert")) == expected


def test_clicks_take_the_category_of_their_arrival(spark, tmp_path):
    def click(offset, minute, category):
        # Made-up click messages.
        payload = '{"user_id": 7, "item_id": 1, "category_id": %s, "behavior": "pv", "ts": "2026-02-02T00:00:00Z"}'
        return {"kafka_partition": 0, "kafka_offset": offset, "kafka_ts": at(minute * 60), "topic": "t",
                "payload": payload % category}

    def category(parent, minute):
        return {"sub_category_id": 5, "parent_category_id": parent, "updated_at": at(minute * 60)}

    folder = write_tables(spark, str(tmp_path), category_dim=[category(1, 10)],
                          behavior_log=[click(0, 9, 5), click(1, 10, 5), click(2, 11, "null")])
    landing.enriched_clicks(spark, folder, f"{tmp_path}/work")
    append_rows(spark, table_path(folder, "category_dim"), "category_dim", [category(9, 20), category(3, 10.5)])
    append_rows(spark, table_path(folder, "behavior_log"), "behavior_log",
                [click(1, 10, 5), click(3, 19, 5), click(4, 20, 5), click(5, 30, 6)])
    rows = landing.enriched_clicks(spark, folder, f"{tmp_path}/work").collect()
    assert {r.kafka_offset: (r.parent_category_id, r.category_name) for r in rows} == {
        0: (None, "其他"), 1: (1, "服饰鞋包"), 2: (None, "其他"), 3: (3, "家电"),
        4: (9, "其他"), 5: (None, "其他")}
    assert len(rows) == 6
