"""Orders expected of each customer: against plain sums, with customers who stop, and on held-out dates."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens import jobs
from orderlens.plans.returning import customer_order_forecast
from orderlens.sources.tables import Tables

SCHEMA = "order_id long, customer_id long, pizza_id int, order_time timestamp_ntz"
START = dt.datetime(2024, 1, 1, 12)


def feed(spark, orders):
    """Made-up lines, two for every order, from (customer, day) pairs."""
    rows = [(i, customer, 1, START + dt.timedelta(days=day, minutes=line))
            for i, (customer, day) in enumerate(orders) for line in range(2)]
    return spark.createDataFrame(rows, SCHEMA)


def test_steady_customers_keep_their_average(spark):
    orders = [(1, day) for day in range(0, 400, 10)] + [(2, day) for day in range(5, 400, 20)] + [(3, 399)]
    found = {r.customer_id: r for r in customer_order_forecast(feed(spark, orders)).forecast.collect()}
    assert [found[c].orders for c in (1, 2, 3)] == [40, 20, 1]
    assert found[1].forecast == pytest.approx(9, abs=0.2)
    assert found[2].forecast == pytest.approx(4.5, abs=0.6)
    assert 0 < found[3].forecast <= 1


def test_customers_who_stop_are_expected_less(spark):
    """Half of the customers stop after a while for good, so their latest orders tell more than their average."""
    orders = [(c, day) for c in range(40) for day in range(c % 9, 630 if c % 2 else 200 + 5 * c, 9)]
    found = customer_order_forecast(feed(spark, orders))
    forecast = {r.customer_id: r.forecast for r in found.forecast.collect()}
    assert all(forecast[c] == pytest.approx(10, abs=1.2) for c in range(1, 40, 2))
    assert all(0 <= forecast[c] < 1 for c in range(0, 40, 2))
    errors = found.errors.first()
    assert errors.forecast_error < 0.2 * errors.continued_average_error


def test_short_and_empty_feeds(spark):
    lines = feed(spark, [(1, 0), (1, 1), (2, 1)]).union(spark.createDataFrame([(9, None, 1, START)], SCHEMA))
    rows = customer_order_forecast(lines).forecast.orderBy("customer_id").collect()
    assert [(r.customer_id, r.orders, r.forecast) for r in rows] == [(1, 2, 90.0), (2, 1, 45.0)]
    empty = customer_order_forecast(lines.limit(0))
    assert empty.forecast.count() == 0 and empty.errors.first().forecast_error is None


def test_error_on_held_out_dates(spark, sf_dir, scratch_dir):
    result = jobs.customer_order_forecast(spark, sf_dir, root=scratch_dir)
    assert dict(result.dtypes) == {"customer_id": "bigint", "orders": "bigint", "forecast": "double"}
    lines = Tables(spark, sf_dir).pizza_lines
    assert result.count() == lines.select("customer_id").distinct().count()
    assert result.where("forecast is null or forecast < 0").count() == 0
    errors = spark.read.parquet(f"{scratch_dir}/errors").first()
    assert errors.forecast_error <= 1.05 * errors.continued_average_error
