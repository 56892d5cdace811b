"""Plan histories as known, survival, routes, levels and active customers against plain loops and hand-worked values.

All events and lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from orderlens.plans import histories, journeys, levels, recurring, waits
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.sinks import append_missing
from orderlens.sources.tables import Tables
from orderlens.streaming import feeds

T = dt.datetime
PLANS = ["trial", "Basic Monthly ", "pro monthly", "pro annual", "churn"]


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["plan_changes"])


@pytest.fixture(scope="module")
def late_changes():
    """Events that often arrive late, share start times or arrive at one moment; some are sent twice."""
    rng = random.Random(3)
    rows, seq = [], 0
    for customer in range(60):
        day = 0
        for _ in range(rng.randint(1, 7)):
            seq += 1
            day += rng.choice([0, 1, 3, 40])
            start = T(2024, 1, 1) + dt.timedelta(days=day)
            rows.append((customer, start, seq, rng.choice(PLANS), start + dt.timedelta(days=rng.choice([0, 0, 1, 4, 30]))))
    return rows + rng.sample(rows, 20)


def test_history_as_known_equals_a_replay(spark, late_changes):
    found = [r.asDict() for r in histories.plan_history_as_known(changes(spark, late_changes)).collect()]
    assert len({(r["seq"], r["known_from"]) for r in found}) == len(found)
    for moment in sorted({r[4] for r in late_changes})[::9]:
        then = [r for r in late_changes if r[4] <= moment]
        want = {(r["seq"], r["plan_name"], r["start_time"], r["end_time"]) for r in journeys.plan_tenure(changes(spark, then)).collect()}
        assert {(r["seq"], r["plan_name"], r["start_time"], r["end_time"]) for r in found
                if r["known_from"] <= moment and (r["known_to"] is None or r["known_to"] > moment)} == want
    ends = sorted((r["seq"], r["known_from"], r["end_time"] or T(1, 1, 1)) for r in found)
    assert all(a[0] != b[0] or a[2] != b[2] for a, b in zip(ends, ends[1:]))


def test_survival_by_hand(spark):
    day = lambda n: T(2024, 1, 1) + dt.timedelta(days=n)
    plans = {1: [("pro monthly", 0), ("churn", 10)], 2: [("trial", 0), ("pro monthly", 5), ("pro annual", 9), ("churn", 25)],
             3: [("pro monthly", 10)], 4: [("pro monthly", 25)], 5: [("trial", 0), ("churn", 7)], 6: [("trial", 30)]}
    rows = [(c, day(d), 10 * c + i, p, day(d)) for c, own in plans.items() for i, (p, d) in enumerate(own)]
    # After 10 days one of three leaves, the fourth was seen for 5 days only; after 20 days one of two.
    got = sorted(map(tuple, histories.subscriber_survival(changes(spark, rows)).collect()))
    assert [r[:4] for r in got] == [("pro monthly", 10, 3, 1), ("pro monthly", 20, 2, 1)]
    assert math.isclose(got[0][4], 2 / 3) and math.isclose(got[1][4], 1 / 3)
    assert histories.subscriber_survival(changes(spark, [])).count() == 0


def test_routes_equal_all_subsequences(spark, late_changes):
    paths = {}
    for customer, _, _, plan, _ in sorted(set(late_changes), key=lambda r: (r[0], r[1], r[2])):
        paths.setdefault(customer, []).append(plan.strip().lower())
    followers = {}
    for customer, path in paths.items():
        for size in range(1, 6):
            for route in set(itertools.combinations(path, size)):
                if len(set(route)) == size:
                    followers[route] = followers.get(route, 0) + 1
    want = {" > ".join(r): (n, n / followers[r[:-1]]) for r, n in followers.items() if len(r) > 1 and n >= 0.05 * len(paths)}
    got = {r["pattern"]: (r["customers"], r["share"]) for r in histories.journey_patterns(changes(spark, late_changes), 0.05).collect()}
    assert got == want and len(want) > 20
    assert histories.journey_patterns(changes(spark, [])).count() == 0


def cheapest(demand, least, cost):
    """All ways to cut the series, by cost, number of periods and starts."""
    days = len(demand)
    price = cost * np.mean(np.diff(demand) ** 2) / 2 * np.log(days)
    ways = []
    for count in range(days // least):
        for cuts in itertools.combinations(range(least, days), count):
            edges = [0, *cuts, days]
            if all(b - a >= least for a, b in zip(edges, edges[1:])):
                total = sum(((demand[a:b] - demand[a:b].mean()) ** 2).sum() + price for a, b in zip(edges, edges[1:]))
                ways.append((round(total, 6), len(edges), edges))
    edges = min(ways)[2]
    return [(a, b - 1) for a, b in zip(edges, edges[1:])]


@pytest.mark.parametrize("seed", range(12))
def test_periods_equal_all_cuts(seed):
    rng = np.random.default_rng(seed)
    demand = np.concatenate([rng.poisson(m, rng.integers(3, 7)) for m in (4, 12, 4)])
    assert levels.steady_periods(demand, 3, 1) == cheapest(demand, 3, 1)


def line(order, customer, pizza, day, hour=12):
    time = T(2024, 1, 1, hour) + dt.timedelta(days=day)
    return (order, customer, pizza, None, None, time, time)


def test_level_shifts_are_found(spark):
    rows = [line(1000 * day + i, i, 1, day) for day in range(40) for i in range((3 if day < 20 else 9) + day % 2)]
    kinds = spark.createDataFrame([(1, "one"), (2, "never sold")], SCHEMAS["pizza_kinds"])
    got = sorted(map(tuple, levels.demand_change_points(spark.createDataFrame(rows, SCHEMAS["pizza_lines"]), kinds).collect()))
    first, change, last = dt.date(2024, 1, 1), dt.date(2024, 1, 21), dt.date(2024, 2, 9)
    assert got == [(1, "one", first, change - dt.timedelta(days=1), 3.5), (1, "one", change, last, 9.5), (2, "never sold", first, last, 0.0)]
    assert levels.demand_change_points(spark.createDataFrame([], SCHEMAS["pizza_lines"]), kinds).count() == 0


def test_active_customers_stay_near_the_exact_count(spark, tmp_path):
    rng = random.Random(5)
    rows = [line(i, rng.randint(1, 3000), 1, rng.choice([*range(50), 100])) for i in range(20_000)]
    folder, root = str(tmp_path / "feed"), str(tmp_path / "state")
    for part in range(2):
        spark.createDataFrame(rows[part::2], SCHEMAS["pizza_lines"]).write.parquet(f"{folder}/pizza_lines-{part}.parquet")
        got = {r[0]: r[1] for r in feeds.rolling_active_customers(spark, Tables(spark, folder).stream("pizza_lines"), root).collect()}
        assert Tables(spark, folder).pizza_lines.count() == 10_000 * (part + 1)
    first = dt.date(2024, 1, 1)
    assert sorted(got) == [first + dt.timedelta(days=d) for d in range(101)]
    for day in range(101):
        exact = len({r[1] for r in rows if 0 <= day - (r[5].date() - first).days < 28})
        assert abs(got[first + dt.timedelta(days=day)] - exact) <= 0.05 * exact


def test_a_rerun_bills_nothing_twice(spark, tmp_path):
    prices = spark.createDataFrame([("pro monthly", Decimal("20.00"), 1), ("pro annual", Decimal("15.00"), 12), ("trial", Decimal("0.00"), None)], SCHEMAS["plan_prices"])
    start = T(2024, 1, 31, 9)
    rows = [(1, start, 1, "pro monthly", start), (2, T(2024, 4, 30, 9), 2, "trial", start)]
    due = recurring.subscription_invoices(changes(spark, rows), prices)
    path = str(tmp_path / "invoices")
    for _ in range(2):
        got = append_missing(due, path, ["seq", "bill_number"])
        assert sorted(r["due_time"] for r in got.collect()) == [T(2024, 1, 31, 9), T(2024, 2, 29, 9), T(2024, 3, 31, 9), T(2024, 4, 30, 9)]
    rows += [(2, T(2024, 6, 1), 3, "pro annual", start)]
    got = append_missing(recurring.subscription_invoices(changes(spark, rows), prices), path, ["seq", "bill_number"])
    assert sorted((r["seq"], r["bill_number"], r["amount"]) for r in got.collect()) == [*((1, n, 20) for n in range(1, 6)), (3, 1, 180)]


def test_expected_waits_beat_plain_means(spark):
    """Made-up runners differ by a few minutes; most have few orders, and large orders take longer."""
    rng = np.random.default_rng(8)
    lines, deliveries, order = [], [], 0
    for runner in range(500):
        own = rng.normal(0, 2)
        for _ in range(rng.integers(1, 12)):
            order += 1
            size = int(rng.integers(1, 4))
            wait = int(max(0, 20 + 8 * size + own + rng.normal(0, 6)))
            lines += [line(order, 1, 1, 0)] * size
            deliveries.append((order, runner, T(2024, 1, 1, 12) + dt.timedelta(minutes=wait), None, None, None))
    found = waits.runner_wait_ranking(spark.createDataFrame(lines, SCHEMAS["pizza_lines"]), spark.createDataFrame(deliveries, SCHEMAS["deliveries"]))
    errors = found.errors.first()
    assert errors["expected_error"] < errors["plain_error"]
    rows = sorted(found.ranking.collect(), key=lambda r: r["place"])
    assert [r["place"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["expected_excess"] <= b["expected_excess"] for a, b in zip(rows, rows[1:]))
    for r in rows:
        plain = r["avg_wait"] - r["usual_wait"]
        assert min(0, plain) - 1e-9 <= r["expected_excess"] <= max(0, plain) + 1e-9
