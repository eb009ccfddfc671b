"""Block-wise operators agree with straightforward per-key loops on random inputs.

Inputs are small but use few keys and many blocks, so keys span several blocks and the
block-edge paths are exercised; ties, nulls and repeated values are included.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tables import at, event, reading, rel, write_tables
from tickwise.operators import ranking
from tickwise.operators.ranking import global_row_number, global_running
from tickwise.operators.sequences import following
from tickwise.plans import activity, patterns, racks


@pytest.fixture()
def many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_SECONDS", 7)
    monkeypatch.setattr(ranking, "BLOCK_VALUES", 6)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _keyed_rows(n=300, keys=3, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = rnd.choice(range(keys)) if rnd.random() < 0.7 else 0   # key 0 is hot
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 20))
        rows.append((k, rnd.randint(0, 40), i, v))                   # ts ties are common
    return rows


def test_following_and_running_match_loops(spark, many_blocks):
    rows = _keyed_rows()
    df = spark.createDataFrame(rows, "k long, t long, s long, v double")
    nb = following(df, "k", ["t", "s"], ["s", "v"], 3, out="nx")
    prev = following(df, "k", ["t", "s"], ["s"], 2, reverse=True, out="pv")
    run = global_running(df, ["t", "s"], [(F.col("v"), "max", "mx"),
                                                         (F.col("v"), "sum", "sm")],
                         partition=["k"])
    num = global_row_number(df, [F.col("t"), F.col("s")], out="rn", partition=["k"])
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        by_key[r[0]].append(r)
    exp_next, exp_prev, exp_run, exp_rn = {}, {}, {}, {}
    for k, rs in by_key.items():
        mx, sm = None, None
        for i, r in enumerate(rs):
            exp_next[r[2]] = [(x[2], x[3]) for x in rs[i + 1:i + 4]]
            exp_prev[r[2]] = [x[2] for x in reversed(rs[max(0, i - 2):i])]
            if r[3] is not None:
                mx = r[3] if mx is None else max(mx, r[3])
                sm = r[3] if sm is None else sm + r[3]
            exp_run[r[2]] = (mx, sm)
            exp_rn[r[2]] = i + 1
    assert {r.s: [(x.s, x.v) for x in r.nx] for r in nb.collect()} == exp_next
    assert {r.s: [x.s for x in r.pv] for r in prev.collect()} == exp_prev
    got = {r.s: (r.mx, r.sm) for r in run.collect()}
    assert got.keys() == exp_run.keys()
    for s, (mx, sm) in exp_run.items():
        assert got[s][0] == mx
        assert (got[s][1] is None and sm is None) or got[s][1] == pytest.approx(sm)
    assert {r.s: r.rn for r in num.collect()} == exp_rn


def test_sessions_match_loop(spark, scratch_folder, many_blocks):
    rnd = random.Random(3)
    rows = [reading(i, rnd.choice([1, 1, 2]), float(rnd.randint(5, 40)),
                    rnd.randint(0, 120) + rnd.choice([0, 0.5]), i) for i in range(150)]
    folder = write_tables(spark, scratch_folder, rack_readings=rows)
    for per_row in (False, True):
        out = racks.session_windows(spark, folder, 2, per_row=per_row).collect()
        got = sorted((r.rack_id, round(rel(r.session_start), 3), round(rel(r.session_end), 3),
                      r.n) for r in out)
        expected = []
        for rack in (1, 2):
            rs = sorted((rel(x["ts"]), x["reading_id"], x["temperature"]) for x in rows
                        if x["rack_id"] == rack)
            cur = None
            for t, _, temp in rs:
                gap = temp / 10 if per_row else 2
                if cur is None or t > cur[1]:
                    if cur:
                        expected.append((rack, round(cur[0], 3), round(cur[1], 3), cur[2]))
                    cur = [t, t + gap, 0]
                cur[1] = max(cur[1], t + gap)
                cur[2] += 1
            expected.append((rack, round(cur[0], 3), round(cur[1], 3), cur[2]))
        assert got == sorted(expected)


def test_watermark_and_late_rows_match_loop(spark, scratch_folder, many_blocks):
    rnd = random.Random(5)
    rows = []
    for i in range(200):
        ts = i * 0.7 - (rnd.choice([0, 0, 0, 4, 9]) if rnd.random() < 0.3 else 0)
        rows.append(reading(i, rnd.choice([1, 2]), float(rnd.randint(1, 9)), max(ts, 0), i))
    folder = write_tables(spark, scratch_folder, rack_readings=rows)
    late = {r.reading_id for r in racks.late_rows(spark, folder, 3, 0).collect()}
    agg = {(r.rack_id, rel(r.window_start)): (r.n, r.sum_temp)
           for r in racks.watermarked_window_agg(spark, folder, 5, 2).collect()}
    top, exp_late = None, set()
    top2, exp_agg = None, defaultdict(lambda: [0, 0.0])
    for r in rows:
        t = rel(r["ts"])
        start3 = ((t + 1587314570) // 3) * 3 - 1587314570
        if top is not None and start3 + 3 <= top:
            exp_late.add(r["reading_id"])
        start5 = ((t + 1587314570) // 5) * 5 - 1587314570
        if not (top2 is not None and start5 + 5 <= top2 - 2):
            exp_agg[(r["rack_id"], start5)][0] += 1
            exp_agg[(r["rack_id"], start5)][1] += r["temperature"]
        top = t if top is None else max(top, t)
        top2 = top
    assert late == exp_late
    assert agg == {k: (v[0], pytest.approx(v[1])) for k, v in exp_agg.items()}


def test_expiring_buffer_matches_definition(spark, scratch_folder, many_blocks):
    rnd = random.Random(7)
    rows = [event(i, rnd.choice([1, 1, 2]), "search", rnd.randint(0, 60), i, detail="q")
            for i in range(120)]
    folder = write_tables(spark, scratch_folder, account_events=rows)
    got = {r.event_id: r.buffered
           for r in activity.expiring_buffer(spark, folder, block_seconds=20).collect()}
    for e in rows:
        same = [d for d in rows if d["account_id"] == e["account_id"]]
        clears = [rel(d["ts"]) + 5 for d in same]
        te = rel(e["ts"])
        n = sum(1 for d in same
                if (rel(d["ts"]), d["seq"]) <= (te, e["seq"])
                and not any(rel(d["ts"]) < c <= te for c in clears))
        assert got[e["event_id"]] == n


def test_frequent_trading_matches_enumeration(spark, scratch_folder, many_blocks):
    rnd = random.Random(11)
    rows = [event(i, rnd.choice([1, 1, 2]), "trade", rnd.randint(0, 30) * 3600, i,
                  amount=None if rnd.random() < 0.1 else float(rnd.randint(1, 9)))
            for i in range(60)]
    folder = write_tables(spark, scratch_folder, account_events=rows)
    got = sorted((r.account_id, r.first_event_id, r.n_trades, r.last_event_id,
                  r.total_amount) for r in patterns.frequent_trading(spark, folder).collect())
    expected = []
    for acc in (1, 2):
        ts = sorted((x for x in rows if x["account_id"] == acc),
                    key=lambda x: (x["ts"], x["seq"]))
        for i in range(len(ts)):
            for j in range(i + 4, len(ts)):
                if (ts[j]["ts"] - ts[i]["ts"]).total_seconds() < 24 * 3600:
                    vals = [x["amount"] for x in ts[i:j + 1] if x["amount"] is not None]
                    expected.append((acc, ts[i]["event_id"], j - i + 1, ts[j]["event_id"],
                                     sum(vals) if vals else None))
    assert got == sorted(expected)


def test_running_distinct_users_matches_loop(spark, scratch_folder, many_blocks):
    rnd = random.Random(13)
    rows = []
    for i in range(150):
        user = rnd.choice([1, 1, 1, 2, 3, 4, 5])
        payload = ('{"user_id": "%d", "item_id": "9", "category_id": "1", "behavior": "pv", '
                   '"ts": "2026-02-02T01:%02d:00Z"}' % (user, rnd.randint(0, 59)))
        rows.append({"kafka_partition": i % 3, "kafka_offset": i // 3,
                     "kafka_ts": at(rnd.randint(0, 50)), "topic": "t", "payload": payload})
    folder = write_tables(spark, scratch_folder, behavior_log=rows)
    from tickwise.plans import clickstream
    got = {(r.kafka_partition, r.kafka_offset): r.users_so_far
           for r in clickstream.running_distinct_users(spark, folder).collect()}
    seen = set()
    for r in sorted(rows, key=lambda r: (r["kafka_ts"], r["kafka_partition"], r["kafka_offset"])):
        seen.add(r["payload"].split('"')[3])
        assert got[(r["kafka_partition"], r["kafka_offset"])] == len(seen)


@pytest.fixture()
def scratch_folder(tmp_path):
    return str(tmp_path)
