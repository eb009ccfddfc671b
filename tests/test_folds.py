"""Ordered folds over blocks against plain loops, one key holding most of the rows."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from helpers import spark_rows
from tickwise.operators import ranking
from tickwise.operators.folds import fold_rows, running_fold
from tickwise.plans import risk
from tickwise.plans.racks import DecayingPeak
from tickwise.sources.quotes import clean_ticks
from tickwise.sources.tables import read_table


def _plain_drawdown(ticks):
    """(fall, peak, trough, recovery) of ticks (price, ts, offset) in order."""
    highest, best = ticks[0], (Fraction(1), ticks[0], ticks[0])
    for tick in ticks:
        highest = tick if tick[0] > highest[0] else highest
        best = min(best, (Fraction(tick[0]) / Fraction(highest[0]), highest, tick), key=lambda fall: fall[0])
    left, peak, trough = best
    after = [tick[1] for tick in ticks if tick[1:] >= trough[1:] and tick[0] >= peak[0]]
    return 1 - left, peak, trough, min(after, default=None)


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_drawdowns_match_a_plain_loop(spark, sf001, batch_rows):
    by_stock = defaultdict(set)
    for row in clean_ticks(read_table(spark, sf001, "quote_ticks")).where("kind = 'stock' and price > 0").collect():
        by_stock[row["source"], row["sec_code"]].add((row["ts"], row["msg_offset"], row["price"]))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    found = {(r["source"], r["sec_code"]): r for r in risk.stock_drawdown(spark, sf001).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found.keys() == by_stock.keys() and len(found) > 5
    for stock, ticks in by_stock.items():
        row = found[stock]
        fall, peak, trough, recovered = _plain_drawdown([(price, ts, offset) for ts, offset, price in sorted(ticks)])
        assert abs(Fraction(row["drawdown"]) - fall) <= Fraction(1, 2_000_000)
        assert (row["peak_offset"], row["peak_ts"], row["trough_offset"], row["trough_ts"], row["recovered_ts"]) == (
            peak[2], peak[1], trough[2], trough[1], recovered)


def test_a_running_fold_crosses_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_VALUES", 10)
    draw = random.Random(2)
    big = 1 << 60
    rows = [(draw.choice([1, 1, 1, 1, 2]), seq, draw.choice([None, draw.random() * 40]), big + seq) for seq in range(300)]
    frame = spark.createDataFrame(rows, "rack int, seq long, temperature double, reading long")
    wanted, peaks = [], {}
    for rack, seq, temperature, reading in rows:
        if temperature is not None:
            peaks[rack] = max(peaks.get(rack, temperature) * 0.9, temperature) if rack in peaks else temperature
        wanted.append((rack, seq, temperature, reading, peaks.get(rack)))
    found = running_fold(frame, ["rack"], ["seq"], DecayingPeak(), "peak")
    assert spark_rows(found) == spark_rows(spark.createDataFrame(wanted, found.schema))
    assert running_fold(frame.limit(0), ["rack"], ["seq"], DecayingPeak(), "peak").count() == 0
    assert fold_rows(frame.limit(0), ["rack"], ["seq"], DecayingPeak(), "peak double").count() == 0
