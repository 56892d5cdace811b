"""Recurring revenue, points accounts, baskets, fleet peaks and demand, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans import delivery, demand, recurring
from orderlens.sources.schemas import SCHEMAS
from tests.conftest import data_root
from tests.fixtures import PRICES, write_dataset

D, T = dt.date, dt.datetime


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_dataset(spark, str(tmp_path_factory.mktemp("growth")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_points_statement(spark, base):
    assert rows(jobs.loyalty_points_statement(spark, base)) == [
        (1, D(2021, 1, 8), 10, 100, 100), (1, D(2021, 1, 10), 6, 120, 220), (1, D(2021, 1, 17), 4, 80, 300),
        (1, D(2021, 1, 18), 6, 60, 360), (1, D(2021, 2, 2), 10, 200, 560), (2, D(2021, 1, 6), 10, 200, 200)]


def test_dishes_bought_together(spark, base):
    [(a, name, b, other, baskets, lift)] = rows(jobs.dishes_bought_together(spark, base))
    assert (a, name, b, other, baskets) == (2, "soup", 3, "rice", 1)
    assert lift == pytest.approx(1 * 7 / (3 * 3))


def test_recurring_revenue(spark):
    events = [(1, T(2024, 1, 5), 1, "trial"), (1, T(2024, 1, 12), 2, " Basic Monthly"), (1, T(2024, 4, 1), 3, "pro monthly"),
              (2, T(2024, 2, 1), 4, "pro monthly"), (2, T(2024, 4, 30, 23), 5, "churn"), (3, T(2024, 2, 2), 6, "trial")]
    changes = spark.createDataFrame([e + (e[1],) for e in events + events[:2]], SCHEMAS["plan_changes"])
    prices = spark.createDataFrame(PRICES, SCHEMAS["plan_prices"])
    basic, pro, none = Decimal("9.90"), Decimal("19.90"), Decimal(0)
    months = [D(2024, m, 1) for m in range(1, 5)]
    assert rows(recurring.plan_revenue_by_month(changes, prices)) == sorted(
        [(m, "basic monthly", 1, basic) for m in months[:3]] + [(m, "pro monthly", 1, pro) for m in months[1:]]
        + [(m, "trial", 1, none) for m in months[1:]])
    assert rows(recurring.recurring_revenue_movements(changes, prices)) == [
        (months[0], none, basic, none, none, none, basic), (months[1], basic, pro, none, none, none, basic + pro),
        (months[2], basic + pro, none, none, none, none, basic + pro), (months[3], basic + pro, none, pro - basic, none, pro, pro)]


def test_fleet_peak(spark):
    trips = [(1, 1, T(2024, 1, 1, 23, 50), 20), (2, 1, T(2024, 1, 1, 23, 55), 30), (3, 2, T(2024, 1, 1, 23, 40), 10),
             (4, 3, T(2024, 1, 2, 0, 24), 1), (5, 4, T(2024, 1, 2, 0, 25), 5), (6, 5, None, 5), (7, 5, T(2024, 1, 2), 0)]
    deliveries = spark.createDataFrame([(o, r, t, None, m, None) for o, r, t, m in trips], SCHEMAS["deliveries"])
    assert rows(delivery.fleet_peak_by_day(deliveries)) == [
        (D(2024, 1, 1), 2, 1, T(2024, 1, 1, 23, 40)), (D(2024, 1, 2), 3, 2, T(2024, 1, 2, 0, 24))]


def test_demand_forecast(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    found = jobs.pizza_demand_forecast(spark, folder, root=str(tmp_path)).collect()
    kinds = spark.read.parquet(f"{folder}/pizza_kinds.parquet").count()
    assert len({(r.pizza_id, r.forecast_date) for r in found}) == len(found) == 28 * kinds
    assert all(r.forecast >= 0 for r in found)
    [errors] = spark.read.parquet(f"{tmp_path}/errors").collect()
    assert errors.forecast_error <= 1.1 * errors.repeated_mean_error


def test_demand_forecast_of_little_history(spark):
    kinds = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMAS["pizza_kinds"])
    none = spark.createDataFrame([], SCHEMAS["pizza_lines"])
    assert demand.pizza_demand_forecast(none, kinds).forecast.isEmpty()
    one = spark.createDataFrame([(1, 1, 1, None, None, T(2024, 1, 1), T(2024, 1, 1))], SCHEMAS["pizza_lines"])
    forecast = demand.pizza_demand_forecast(one, kinds).forecast.groupBy("pizza_id").avg("forecast")
    assert rows(forecast) == [(1, 1.0), (2, 0.0)]
