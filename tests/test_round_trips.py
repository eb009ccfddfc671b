"""Jobs without a reference statement: exact round trips, partitions of the input,
brute-force folds and the accuracy bound of the approximate count."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tickwise.plans import activity, clickstream, landing, market, racks, traffic
from tickwise.sources.files import line_tokens, numbered_lines, write_ordered_lines
from tickwise.sources.tables import read_table


def test_approx_hourly_uv_within_five_percent(spark, sf001):
    approx = {r.window_start: r.uv_estimate
              for r in clickstream.approx_hourly_uv(spark, sf001).collect()}
    exact = (clickstream.behavior_ingest(spark, sf001)
             .groupBy(F.date_trunc("hour", "ts").alias("h"))
             .agg(F.countDistinct("user_id").alias("n")).collect())
    assert len(approx) == len(exact)
    for r in exact:
        assert abs(approx[r.h] - r.n) <= 0.05 * r.n and approx[r.h] >= 1


def test_search_documents_parse_back_to_reports(spark, sf001):
    docs = clickstream.search_index_docs(spark, sf001).collect()
    hourly = {r.window_start.strftime("%Y-%m-%d %H:%M:%S"): (r.hour_of_day, r.n)
              for r in clickstream.buys_per_hour(spark, sf001).collect()}
    cats = {r.category_name: r.n for r in clickstream.category_buys(spark, sf001).collect()}
    uv = {r.label: r.uv for r in clickstream.cumulative_uv(spark, sf001).collect()}
    seen = defaultdict(dict)
    for d in docs:
        seen[d.index_name][d.doc_id] = json.loads(d.doc)
    assert {k: (v["hour_of_day"], v["buy_cnt"]) for k, v in seen["buy_cnt_per_hour"].items()} == hourly
    assert {k: v["buy_cnt"] for k, v in seen["top_category"].items()} == cats
    assert {k: v["uv"] for k, v in seen["cumulative_uv"].items()} == uv


def test_the_user_item_store_keeps_the_latest_buy(spark, sf001):
    latest = {}
    for click in sorted(clickstream.clicks(spark, sf001).where("behavior = 'buy'").collect(),
                        key=lambda row: (row["kafka_ts"], row["kafka_partition"], row["kafka_offset"])):
        latest[f"{click['user_id']}_{click['item_id']}"] = (
            (click["user_id"], click["item_id"], click["category_id"], click["behavior"]), click["ts"])
    found = clickstream.user_item_store(spark, sf001).collect()
    assert {row["row_key"]: (tuple(row["record"]), row["ts"]) for row in found} == latest and len(found) == len(latest)


def test_landings_hold_each_message_once(spark, sf001):
    keys = spark_rows(clickstream.behavior_ingest(spark, sf001).select(
        "kafka_partition", "kafka_offset"))
    for job in (landing.behavior_rolling_files, landing.behavior_once_append):
        assert spark_rows(job(spark, sf001).select("kafka_partition", "kafka_offset")) == keys


def test_rejects_and_clean_rows_partition_the_messages(spark, sf001):
    quotes = read_table(spark, sf001, "quote_ticks").select("msg_offset").distinct().count()
    assert (market.quote_rejects(spark, sf001).count()
            + market.quote_feed_ingest(spark, sf001).count()) == quotes
    log = read_table(spark, sf001, "behavior_log").select(
        "kafka_partition", "kafka_offset").distinct().count()
    assert (clickstream.click_rejects(spark, sf001).count()
            + clickstream.behavior_ingest(spark, sf001).count()) == log
    passes = read_table(spark, sf001, "camera_passes").select("pass_id").distinct().count()
    assert (traffic.quarantined_passes(spark, sf001).count()
            + traffic.parsed_passes(spark, sf001).count()) == passes


def test_catalog_clone_has_the_clean_tick_schema(spark, sf001):
    cols = [(r.column_name, r.data_type) for r in
            landing.catalog_table_clone(spark, sf001).orderBy("position").collect()]
    ticks = market.quote_feed_ingest(spark, sf001)
    assert cols == [(f.name, f.dataType.simpleString()) for f in ticks.schema.fields]


def test_decaying_peak_matches_a_plain_fold(spark, sf001):
    got = {r.reading_id: r.decayed_peak
           for r in racks.running_reduce_custom(spark, sf001).collect()}
    rows = racks.temperatures(spark, sf001).select("reading_id", "rack_id", "seq",
                                                   "temperature").collect()
    by_rack = defaultdict(list)
    for r in rows:
        by_rack[r.rack_id].append(r)
    for rs in by_rack.values():
        acc = None
        for r in sorted(rs, key=lambda x: x.seq):
            if r.temperature is not None:
                acc = r.temperature if acc is None else max(acc * 0.9, r.temperature)
            assert got[r.reading_id] == pytest.approx(acc)


def test_message_tokens_match_direct_split(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tokens-")
    msgs = activity.message_texts(spark, sf001)
    write_ordered_lines(msgs, "detail", ["event_id"], f"{folder}/in")
    tokens = line_tokens(numbered_lines(spark, f"{folder}/in")).collect()
    texts = [r.detail for r in msgs.orderBy("event_id").collect()]
    expected = [(i + 1, j + 1, t) for i, line in enumerate(texts)
                for j, t in enumerate([x for x in line.split(" ") if x])]
    assert sorted((r.line_no, r.pos, r.token) for r in tokens) == expected


def test_candle_rerun_keeps_one_row_per_key(spark, sf001):
    rerun = market.candle_table_rerun(spark, sf001)
    assert spark_rows(rerun) == spark_rows(market.security_daily_kline(spark, sf001))


def test_bar_messages_route_by_exchange(spark, sf001):
    msgs = market.minute_bar_messages(spark, sf001)
    assert msgs.count() == market.stock_minute_bars(spark, sf001).count()
    wrong = msgs.where(F.get_json_object("value", "$.source") == "sse").where(
        F.col("topic") != "sse_minute_bars").count()
    assert wrong == 0
