"""Approximate aggregates within their error bounds, models on held-out data,
and the churn solver against a brute-force iteration."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.clock import calendar_date
from orderlens.plans import journeys, models
from orderlens.plans.feed import picked_up_orders
from orderlens.sources.tables import Tables


def test_daily_customer_estimates(spark, sf_dir):
    lines = Tables(spark, sf_dir).pizza_lines
    exact = {r[0]: (r[1], r[2]) for r in lines.groupBy(calendar_date("order_time")).agg(
        F.count_distinct("customer_id"), F.count_distinct("order_id")).collect()}
    got = jobs.approx_daily_customers(spark, sf_dir).collect()
    assert len(got) == len(exact)
    errors = []
    for r in got:
        customers, orders = exact[r["order_date"]]
        assert r["orders"] == orders
        errors.append(abs(r["customers_estimate"] - customers) / customers)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _rank_ok(values, estimate, q, slack):
    ordered = sorted(values)
    target = q * len(ordered)
    ranks = [i for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and min(abs(i - target) for i in ranks) <= slack + 1


def test_wait_quantiles_are_observed_near_their_ranks(spark, sf_dir):
    t = Tables(spark, sf_dir)
    waits = picked_up_orders(t.pizza_lines, t.deliveries).groupBy("runner_id").agg(
        F.collect_list("wait").alias("w"))
    exact = {r[0]: r[1] for r in waits.collect()}
    for r in jobs.approx_wait_quantiles(spark, sf_dir).collect():
        values = exact[r["runner_id"]]
        assert r["orders"] == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        assert _rank_ok(values, r["median_wait"], 0.5, slack)
        assert _rank_ok(values, r["p90_wait"], 0.9, slack)


def test_spend_deciles(spark, sf_dir):
    spend = [r[0] for r in jobs.customer_spend(spark, sf_dir).select("total_amount").collect()]
    got = jobs.approx_spend_deciles(spark, sf_dir).orderBy("decile").collect()
    assert [r["decile"] for r in got] == list(range(1, 10))
    for r in got:
        assert r["customers"] == len(spend)
        assert _rank_ok(spend, r["spend"], r["decile"] / 10, math.ceil(0.01 * len(spend)))


def test_duration_model_beats_the_mean(spark, sf_dir):
    fitted = models.duration_model(Tables(spark, sf_dir).deliveries)
    m = fitted.metrics.first()
    assert m["heldout_mae"] <= 4.0
    assert m["heldout_mae"] <= 0.9 * m["baseline_mae"]
    preds = fitted.predictions
    with_distance = Tables(spark, sf_dir).deliveries.where(F.col("distance").isNotNull()).count()
    assert preds.count() == with_distance
    assert preds.where(F.col("predicted_minutes") < 0).count() == 0


def test_churn_model_ranks_better_than_chance(spark, sf_dir):
    fitted = models.churn_model(Tables(spark, sf_dir).plan_changes)
    assert fitted.metrics.first()["heldout_auc"] > 0.55
    probs = fitted.predictions.select(F.min("churn_probability"), F.max("churn_probability"))
    low, high = probs.first()
    assert 0.0 <= low <= high <= 1.0


def test_segments_cover_every_priced_customer(spark, sf_dir):
    fitted = models.customer_segments(Tables(spark, sf_dir).diner_purchases,
                                      Tables(spark, sf_dir).dishes)
    segments = fitted.predictions
    assert segments.count() == jobs.customer_spend(spark, sf_dir).count()
    assert {r[0] for r in segments.select("segment").distinct().collect()} <= set(range(4))


def brute_force_churn(transitions: pd.DataFrame, steps: int = 5000) -> dict[str, float]:
    events = transitions.groupby("plan_name")["n"].sum()
    value = {p: 0.0 for p in events.index}
    value["churn"] = 1.0
    for _ in range(steps):
        new = {"churn": 1.0}
        for p in events.index:
            if p == "churn":
                new[p] = 1.0
                continue
            rows = transitions[transitions.plan_name == p]
            new[p] = sum(r.n / events[p] * (value.get(r.next_plan, 0.0) if r.next_plan else 0.0)
                         for r in rows.itertuples())
        value = new
    return {p: v for p, v in value.items() if p != "churn"}


def test_churn_solver_matches_iteration():
    rng = np.random.default_rng(3)
    plans = ["trial", "basic monthly", "pro monthly", "pro annual", "churn"]
    rows = [(p, q, int(rng.integers(1, 20))) for p in plans[:-1] for q in plans[1:] + [None]
            if p != q]
    transitions = pd.DataFrame(rows, columns=["plan_name", "next_plan", "n"])
    solved = journeys.solve_absorption(transitions).set_index("plan_name")["churn_probability"]
    expected = brute_force_churn(transitions)
    for plan, value in expected.items():
        assert solved[plan] == pytest.approx(value, abs=1e-9)


def test_repeat_order_gap_against_exact_gaps(spark, odd_dir):
    lines = Tables(spark, odd_dir).pizza_lines
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("t"))
    times = orders.select("customer_id", "t").distinct().toPandas().sort_values(["customer_id", "t"])
    times["gap"] = times.groupby("customer_id")["t"].diff().dt.total_seconds() // 1 / 86400.0
    exact = {c: g["gap"].dropna().tolist() for c, g in times.groupby("customer_id")}
    counts = orders.groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    for r in jobs.repeat_order_gap(spark, odd_dir).collect():
        gaps = exact[r["customer_id"]]
        assert r["orders"] == counts[r["customer_id"]]
        if not gaps:
            assert r["median_gap_days"] is None
            continue
        assert r["mean_gap_days"] == pytest.approx(sum(gaps) / len(gaps))
        assert _rank_ok(gaps, r["median_gap_days"], 0.5, max(1, math.ceil(0.01 * len(gaps))))


def test_churn_probability_over_many_plans():
    names = [f"plan {i}" for i in range(1200)]
    rows = [(a, b, 1) for a, b in zip(names, names[1:])] + [(names[-1], "churn", 1), (names[-1], None, 3)]
    solved = journeys.solve_absorption(pd.DataFrame(rows, columns=["plan_name", "next_plan", "n"]))
    assert len(solved) == 1200 and np.allclose(solved["churn_probability"], 0.25)


def test_churn_probability_when_churn_and_last_events_are_rare():
    rows = [("a", "b", 10**9), ("b", "a", 10**9), ("b", "c", 5), ("c", "a", 4), ("c", "churn", 1), ("a", None, 3), ("d", "d", 7), ("d", "a", 1)]
    solved = journeys.solve_absorption(pd.DataFrame(rows, columns=["plan_name", "next_plan", "n"])).set_index("plan_name")["churn_probability"]
    assert solved[["a", "b", "d"]].to_numpy() == pytest.approx([0.25] * 3, abs=1e-6)
    assert solved["c"] == pytest.approx(0.2 + 0.8 * 0.25, abs=1e-6)
