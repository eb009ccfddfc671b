"""Scalar-function jobs on a few made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tables import at, write_tables
from tickwise.plans import clickstream, expressions

DAY = dt.date(2026, 2, 2)
# 2026-02-02 01:31:05.250 UTC, which is 09:31:05.250 at the exchange.
MS = 1769995865250


def _tick(offset, price, pre_close, opened, volume):
    return {"msg_offset": offset, "feed": "sse", "arrival_ts": at(0), "md_stream_id": "MD002", "security_id": "600000",
            "symbol": "ABC", "trade_volume": volume, "total_value_traded": 1, "pre_close_px": pre_close,
            "open_price": opened, "high_price": 11.0, "low_price": 9.0, "trade_price": price, "close_px": price,
            "trading_phase_code": "T01", "event_ms": MS}


def _click(offset, payload):
    return {"kafka_partition": 1, "kafka_offset": offset, "kafka_ts": at(0), "topic": "clicks", "payload": payload}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    listing = {"source": "sse", "sec_type": "stock", "list_date": DAY, "updated_at": at(0), "sector_name": None}
    return write_tables(
        spark, str(tmp_path_factory.mktemp("expressions")),
        listings=[{**listing, "sec_code": "688001", "sec_name": " *ST Abc ", "business": "a，b，c"},
                  {**listing, "sec_code": "300750", "sec_name": "Xyz", "business": None}],
        quote_ticks=[_tick(1, 10.05, 10.0, 10.2, 3), _tick(2, 9.98, 0.0, 9.5, None), _tick(3, 10.0, None, 9.5, 4)],
        behavior_log=[
            _click(1, '{"user_id": "1000000049", "item_id": 7, "category_id": "3", "behavior": "pv", "ts": "2026-02-02T01:02:03Z"}'),
            _click(2, '{"user_id": "x", "behavior": "PV"}'), _click(3, '{"broken'),
            _click(4, '{"user_id": 1000000150, "item_id": "8", "behavior": "buy", "ts": "2026-02-02T01:02:03Z"}')])


def test_strings(spark, folder):
    assert sorted(map(tuple, expressions.string_functions(spark, folder).collect())) == [
        ("300750", "sse", "Xyz", "300", "growth", "sse:300750", 1, False),
        ("688001", "sse", "*ST Abc", "688", "star", "sse:688001", 3, True)]


def test_times(spark, folder):
    row = expressions.datetime_functions(spark, folder).where("msg_offset = 1").selectExpr(
        "epoch_ms", "local_time", "trade_time", "local_hour", "unix_seconds(minute_start)", "unix_seconds(minute_end)",
        "round_trip_ok").first()
    assert tuple(row) == (MS, "2026-02-02 09:31:05.250", 20260202093105, 9, 1769995860, 1769995920, True)


def test_decimals(spark, folder):
    d = lambda text: None if text is None else Decimal(text)
    rows = {row["msg_offset"]: tuple(row)[1:] for row in expressions.decimal_functions(spark, folder).collect()}
    # 0.05 / 10 = 0.005 rounds up; a zero or missing base gives no ratio.
    assert rows == {1: (d("0.05"), d("0.01"), d("10.2"), d("10.05"), d("1005"), False),
                    2: (d("9.98"), None, d("9.98"), d("9.5"), d("998"), None),
                    3: (None, None, d("10"), d("9.5"), d("1000"), True)}


def test_conditions_and_casts(spark, folder):
    rows = expressions.conditional_casts(spark, folder).orderBy("kafka_offset").collect()
    assert [tuple(row)[2:] for row in rows] == [
        ("view", 1000000049, "low", "1"), ("unknown", None, "invalid", "1"), ("unknown", None, "invalid", "1"),
        ("purchase", 1000000150, "high", "1")]


def test_json(spark, folder):
    rows = expressions.json_struct_functions(spark, folder).orderBy("kafka_offset").collect()
    assert [(row["item_text"], row["category_text"], row["headers"]) for row in rows] == [
        ("7", "3", {"topic": "clicks"}), (None, None, {"topic": "clicks"}), (None, None, {"topic": "clicks"}),
        ("8", None, {"topic": "clicks"})]
    assert rows[0]["row_json"] == '{"kafka_partition":1,"kafka_offset":1,"behavior":"pv"}'


def test_invalid_clicks_are_kept_in_quarantine(spark, folder, tmp_path):
    clean = clickstream.behavior_ingest(spark, folder, f"file://{tmp_path}/clicks")
    assert sorted(row["kafka_offset"] for row in clean.collect()) == [1, 4]
    kept = spark.read.parquet(f"file://{tmp_path}/clicks").where("not accepted").orderBy("kafka_offset").collect()
    assert [(row["payload"], row["reason"]) for row in kept] == [
        ('{"user_id": "x", "behavior": "PV"}', "bad user_id"), ('{"broken', "not a JSON object")]
