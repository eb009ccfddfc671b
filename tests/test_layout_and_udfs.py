"""Layout, topic routing and user-function jobs against direct computations."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickwise.operators.layout import redistribute
from tickwise.plans import custom
from tickwise.plans.racks import temperatures
from tickwise.sources.topics import route_by_exchange, to_messages


def test_redistribute_keeps_rows(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    for out in (redistribute(df, 5, by=["k"]), redistribute(df, 5, by=["k"], ordered=True),
                redistribute(df, 5), redistribute(df, 5, expr=F.col("id") * 3)):
        assert out.rdd.getNumPartitions() <= 5
        assert sorted(r.id for r in out.collect()) == list(range(1000))


def test_topic_routing(spark):
    df = spark.createDataFrame([("sse", "1"), ("szse", "2"), (None, "3")], "source string, code string")
    msgs = to_messages(df, route_by_exchange(F.col("source"), "a", "b"), F.col("code")).collect()
    assert [(m.topic, m.key) for m in msgs] == [("a", "1"), ("b", "2"), ("b", "3")]
    assert msgs[0].value == '{"source":"sse","code":"1"}'


def test_user_aggregate_and_window_function_match_pandas(spark, sf001):
    t = temperatures(spark, sf001).toPandas()
    t["ws"] = t["ts"].dt.floor("5s")
    mad = {(r.rack_id, r.window_start): r.mad_temp
           for r in custom.rack_window_mad(spark, sf001).collect()}
    for (rack, ws), g in t.groupby(["rack_id", "ws"]):
        v = g["temperature"]
        assert abs(mad[(rack, ws.to_pydatetime())] - (v - v.mean()).abs().mean()) < 1e-9
    trend = custom.rack_window_trend(spark, sf001).collect()
    assert sum(r.n for r in trend) == len(t)


def test_plate_parts_skip_malformed(spark, sf001):
    parts = custom.plate_parts(spark, sf001).collect()
    assert parts and all(p.region and p.serial for p in parts)
