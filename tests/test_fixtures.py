"""Small recorded cases: late data, delta triggers, loops, flagged-message runs."""

from __future__ import annotations

import pytest

from tables import at, event, reading, rel, write_tables
from tickwise.plans import dashboards, patterns, racks
from tickwise.sources.clicks import parse_clicks


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def _arrivals(values_at):
    """Readings of one rack in the listed arrival order: (value, event second)."""
    return [reading(i, 1, float(v), s, i, arrival=100 + i) for i, (v, s) in enumerate(values_at)]


def test_late_revisions_delay_zero(spark, scratch):
    rows = _arrivals([(2, 4), (3, 6), (5, 5), (9, 2), (13, 7), (15, 12), (20, 11)])
    folder = write_tables(spark, scratch, rack_readings=rows)
    out = racks.late_revisions(spark, folder, delay_seconds=0).collect()
    got = sorted((rel(r.window_start), r.emission, r.temps) for r in out)
    assert got == [(0, 1, [2.0]), (0, 2, [2.0, 9.0]), (5, 1, [3.0, 5.0, 13.0]),
                   (10, 1, [15.0, 20.0])]


def test_late_revisions_delay_two(spark, scratch):
    rows = _arrivals([(2, 4), (3, 6), (5, 5), (9, 2), (13, 7), (15, 12), (20, 11)])
    folder = write_tables(spark, scratch, rack_readings=rows)
    out = racks.late_revisions(spark, folder, delay_seconds=2).collect()
    got = sorted((rel(r.window_start), r.emission, r.temps) for r in out)
    assert got == [(0, 1, [2.0, 9.0]), (5, 1, [3.0, 5.0, 13.0]), (10, 1, [15.0, 20.0])]


def test_late_rows_three_second_windows(spark, scratch):
    # k1:6@1 k2:2@4 k4:8@3 k3:3@6 k2:5@5 k1:9@2 k3:13@7 k1:15@12 k2:1@9 k4:20@11
    seq = [(1, 6, 1), (2, 2, 4), (4, 8, 3), (3, 3, 6), (2, 5, 5), (1, 9, 2), (3, 13, 7),
           (1, 15, 12), (2, 1, 9), (4, 20, 11)]
    rows = [reading(i, k, float(v), s, i) for i, (k, v, s) in enumerate(seq)]
    folder = write_tables(spark, scratch, rack_readings=rows)
    late = racks.late_rows(spark, folder).collect()
    assert sorted((r.rack_id, int(dict((x["reading_id"], x["temperature"]) for x in rows)
                                      [r.reading_id])) for r in late) == [(1, 9), (2, 1), (4, 8)]


@pytest.mark.parametrize("purge,expected", [
    (True, [[2.0, 3.0, 5.0, 9.0], [13.0, 15.0]]),
    (False, [[2.0, 3.0, 5.0, 9.0], [2.0, 3.0, 5.0, 9.0, 13.0, 15.0]]),
])
def test_delta_emit(spark, scratch, purge, expected):
    rows = [reading(i, 1, float(v), 1 + i, i) for i, v in enumerate([2, 3, 5, 9, 13, 15])]
    folder = write_tables(spark, scratch, rack_readings=rows)
    out = racks.delta_emit(spark, folder, purge=purge).collect()
    assert sorted(r.temps for r in out) == sorted(expected)


def _letters(spark, scratch, letters):
    kinds = {"c": ("login", "success"), "a": ("search", None), "b": ("trade", None),
             "d": ("message", None)}
    rows = [event(i, 7, kinds[ch][0], i, i, status=kinds[ch][1], detail="x")
            for i, ch in enumerate(letters)]
    return write_tables(spark, scratch, account_events=rows)


def test_loop_strict_and_relaxed(spark, scratch):
    folder = _letters(spark, scratch, "cdaaadab")
    strict = patterns.login_search_trade_loop(spark, folder, "strict").collect()
    relaxed = patterns.login_search_trade_loop(spark, folder, "relaxed").collect()
    assert sorted(r.loop_event_ids for r in strict) == [[2], [2, 3], [2, 3, 4]]
    assert sorted(r.loop_event_ids for r in relaxed) == [[2], [2, 3], [2, 3, 4], [2, 3, 4, 6]]
    assert {r.end_event_id for r in strict + relaxed} == {7}


def test_loop_subsets_count(spark, scratch):
    folder = _letters(spark, scratch, "cdaaadab")
    assert [r.log2_matches for r in patterns.login_search_trade_subsets(spark, folder).collect()] == [3]


def test_loop_subsets_of_many_searches(spark, scratch):
    folder = _letters(spark, scratch, "c" + "a" * 139 + "b" + "a")
    assert [r.log2_matches for r in patterns.login_search_trade_subsets(spark, folder).collect()] == [138]


def test_runs_of_trades_add_up_their_own_amounts(spark, scratch):
    amounts = [float("inf"), 0.1, 0.2, None, 0.3, 0.4, 0.5]
    rows = [event(i, 3, "trade", i, i, amount=amount) for i, amount in enumerate(amounts)]
    out = patterns.frequent_trading(spark, write_tables(spark, scratch, account_events=rows)).collect()
    totals = {(r.first_event_id, r.n_trades): r.total_amount for r in out}
    assert sorted(totals) == [(0, 5), (0, 6), (0, 7), (1, 5), (1, 6), (2, 5)]
    assert totals[0, 5] == float("inf") and totals[1, 5] == 0.1 + 0.2 + 0.3 + 0.4


@pytest.mark.parametrize("payload, valid", [
    ('{"user_id": "1", "item_id": 2, "behavior": " PV", "ts": "2026-02-02T01:00:00Z"}', True),
    ('{"user_id": -17, "item_id": "2", "category_id": null, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}', True),
    ('{"user_id": "1", "item_id": 2, "behavior": 5, "ts": "2026-02-02T01:00:00Z"}', False),
    ('{"user_id": "1", "item_id": 2, "behavior": {"a": 1}, "ts": "2026-02-02T01:00:00Z"}', False),
    ('{"user_id": "1", "item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"} x', False),
    ('{"user_id": "1", "item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}, {}', False),
    ('{"user_id": "-17", "item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}', False),
    ('{"user_id": "1\\n", "item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}', False),
    ('{"user_id": 1.5, "item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}', False),
    ('{"item_id": 2, "behavior": "pv", "ts": "2026-02-02T01:00:00Z"}', False),
    ('"text"', False), ("[]", False), ("", False), (None, False)])
def test_click_payloads(spark, payload, valid):
    """Payloads made up for this test."""
    log = spark.createDataFrame([(0, 1, at(0), payload)],
                                "kafka_partition int, kafka_offset long, kafka_ts timestamp, payload string")
    assert (parse_clicks(log).first().reason is None) == valid


def test_volume_comparison_on_a_day_without_trading(spark, sf001):
    """On a Saturday there is no volume of the day, and the past has nineteen days, not twenty."""
    saturday = dashboards.volume_comparison(spark, sf001, as_of="2026-03-14")
    friday = dashboards.volume_comparison(spark, sf001, as_of="2026-03-13", days=19)
    total = lambda frame: frame.selectExpr("sum(today_vol)", "sum(past_vol)").first()
    assert total(saturday)[0] == 0 and total(saturday)[1] == sum(total(friday)) > 0


def test_abusive_messages_overlap(spark, scratch):
    rows = [event(i, 3, "message", i, i, detail="TMD") for i in range(7)]
    rows.append(event(99, 3, "message", 3.5, 99, detail="ok"))
    folder = write_tables(spark, scratch, account_events=rows)
    out = patterns.abusive_messages(spark, folder).collect()
    assert sorted(r.event_ids for r in out) == [[0, 1, 2, 3, 4], [1, 2, 3, 4, 5],
                                                [2, 3, 4, 5, 6]]


def test_readings_near_the_last_one_stay_when_a_temperature_is_unknown(spark, tmp_path):
    rows = [reading(1, 1, 20.0, 4, 1), reading(2, 1, None, 5, 2), reading(3, 1, 26.0, 6, 3),
            reading(4, 2, 20.0, 4, 4), reading(5, 2, None, 6, 5)]
    kept = racks.window_near_last(spark, write_tables(spark, str(tmp_path), rack_readings=rows))
    assert {r["rack_id"]: r["reading_ids"] for r in kept.collect()} == {1: [2, 3], 2: [4, 5]}
