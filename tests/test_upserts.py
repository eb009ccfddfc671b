"""Upserts by key into stored tables: all other keys stay as they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from tickwise.plans import clickstream, market
from tickwise.sources.upserts import UpsertTable

ROW = "day string, k int, v string, t int"


@pytest.mark.parametrize("compact", [False, True])
def test_the_latest_row_of_each_key_stays(spark, tmp_path, compact):
    frame = lambda *rows: spark.createDataFrame(rows, ROW)
    table = UpsertTable(f"file://{tmp_path}/t", frame().schema, ("day", "k"), ("t",), ("day",))
    assert table.read(spark).count() == 0
    table.upsert(frame(("a", 1, "one", 1), ("a", 2, None, 1), ("b", 1, "b", 5)))
    changes = frame(("a", 1, "one again", 2), ("b", 1, "too old", 4), ("c", 1, "new", 1), ("a", 2, "tie", 1))
    wanted = {("a", 1, "one again", 2), ("a", 2, "tie", 1), ("b", 1, "b", 5), ("c", 1, "new", 1)}
    table.upsert(changes)
    for _ in range(2):
        if compact:
            table.compact(spark)
        assert table.read(spark).columns == ["day", "k", "v", "t"]
        assert sorted(map(tuple, table.read(spark).collect())) == sorted(wanted)
        table.upsert(changes, change=1)
    table.upsert(frame(("a", 1, "last", 3)))
    assert sorted(map(tuple, table.read(spark).collect())) == sorted(wanted - {("a", 1, "one again", 2)} | {("a", 1, "last", 3)})


def test_a_new_candle_of_one_stock_leaves_the_others_of_the_day(spark, sf001, tmp_path):
    path = f"file://{tmp_path}/candles"
    before = market.security_daily_kline(spark, sf001, path)
    changed = before.orderBy("trade_date", "sec_code").limit(1).withColumn("close", F.lit(1)).withColumn(
        "updated_at", F.expr("updated_at + interval 1 second"))
    one = changed.first()
    table = market.candle_table(path, before, "source", "sec_code", "trade_date")
    after = table.upsert(changed).read(spark)
    assert after.count() == before.count()
    assert sum((spark_rows(after) - spark_rows(before)).values()) == 1
    assert after.where((F.col("sec_code") == one["sec_code"]) & (F.col("source") == one["source"])
                       & (F.col("trade_date") == one["trade_date"])).first()["close"] == 1


def test_search_documents_are_replaced_by_id(spark, sf001, tmp_path):
    path = f"file://{tmp_path}/index"
    stored = clickstream.search_index(path)
    stored.upsert(spark.createDataFrame([("top_category", "no such category", "{}"), ("other", "1", "{}")],
                                        "index_name string, doc_id string, doc string"))
    docs = clickstream.search_index_docs(spark, sf001, path)
    fresh = clickstream.search_index_docs(spark, sf001)
    assert spark_rows(docs) - spark_rows(fresh) == {("top_category", "no such category", "{}"): 1, ("other", "1", "{}"): 1}
    assert docs.count() == fresh.count() + 2
