"""Items with a shared audience and stocks that move together, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from tickwise.plans.relations import audience_neighbours, return_correlations


@pytest.mark.parametrize("busy", [0, 4, 1000])
def test_neighbours_match_all_pairs_for_any_bound_of_busy_users(spark, busy):
    rnd = random.Random(17)
    # User 1 has seen nearly every item; many items were seen by that user alone.
    visits = [(1, item) for item in range(40)] + [(1, 3)] + [
        (rnd.choice([2, 2, 2, 3, 3, 4, 5, 6]), rnd.randint(0, 45)) for _ in range(50)]
    got = {(r.item_id, r["rank"]): (r.neighbour_id, r.shared, r.score) for r in audience_neighbours(
        spark.createDataFrame(visits, "user_id long, item_id long"), 3, busy).collect()}
    audience = defaultdict(set)
    for user, item in visits:
        audience[item].add(user)
    expected = {}
    for item, users in audience.items():
        scored = sorted((-Fraction(len(users & others), len(users | others)), other)
                        for other, others in audience.items() if other != item and users & others)
        for rank, (score, other) in enumerate(scored[:3], 1):
            expected[item, rank] = (other, len(users & audience[other]), pytest.approx(float(-score)))
    assert got == expected


def test_no_row_carries_an_audience(spark, capsys):
    """An item's audience may be too large for one row."""
    visits = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "user_id long, item_id long")
    audience_neighbours(visits, 3, 1).explain("extended")
    plan = capsys.readouterr().out
    assert "Join" in plan and "collect_list" not in plan and "collect_set" not in plan


@pytest.mark.parametrize("blocks", [1, 3])
def test_correlations_match_a_loop_over_pairs(spark, blocks):
    rnd = random.Random(19)
    rows = []
    for code in range(7):
        for day in range(12):
            if rnd.random() < 0.75:
                close = 0 if rnd.random() < 0.05 else 5 if code == 3 else rnd.randint(900, 1100) / 100
                rows.append(("sse" if code % 2 else "szse", f"{code:06}", dt.date(2026, 2, 1 + day),
                             Decimal(str(close))))
    rows.append(("sse", "900000", dt.date(2026, 2, 1), Decimal(3)))      # no return at all
    found = return_correlations(spark.createDataFrame(
        rows, "source string, sec_code string, trade_date date, close decimal(18,4)"), blocks).collect()
    returns = defaultdict(dict)
    last = {}
    for source, code, day, close in sorted(rows):
        if last.get((source, code)):
            returns[source, code][day] = float(close / last[source, code] - 1)
        last[source, code] = close
    expected = {}
    for one in returns:
        for two in returns:
            days = returns[one].keys() & returns[two].keys()
            if one < two and len(days) >= 2:
                x, y = [returns[one][d] for d in days], [returns[two][d] for d in days]
                mx, my = sum(x) / len(x), sum(y) / len(y)
                value = None
                if len(set(x)) > 1 and len(set(y)) > 1:
                    value = sum((a - mx) * (b - my) for a, b in zip(x, y)) / (
                        sum((a - mx) ** 2 for a in x) * sum((b - my) ** 2 for b in y)) ** 0.5
                    value = pytest.approx(value, abs=2e-6)
                expected[(*one, *two)] = (len(days), value)
    assert None in [value for _, value in expected.values()]
    assert len(found) == len(expected)
    assert {(r.source_a, r.code_a, r.source_b, r.code_b): (r.days, r.correlation) for r in found} == expected
