"""Orders in many parts: no task gets more of a large feed, and the results stay the same."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.operators import spreading
from orderlens.plans import feed, revenue
from orderlens.plans.waits import runner_wait_ranking

ORDERS = 20_000
START = dt.datetime(2024, 1, 1)


@pytest.fixture()
def tables(spark):
    """Made-up orders of one to three lines; every tenth was never picked up."""
    ids = spark.range(ORDERS).withColumnRenamed("id", "order_id")
    at = F.lit(START).cast("timestamp_ntz")
    lines = ids.select("order_id", (F.col("order_id") % 50).alias("customer_id"), at.alias("order_time"),
                       F.explode(F.sequence(F.lit(1), (F.col("order_id") % 3 + 1).cast("int"))).alias("pizza_id"))
    wait = F.make_dt_interval(mins=(F.col("order_id") % 17 + 5).cast("int"))
    deliveries = ids.select("order_id", (F.col("order_id") % 7).alias("runner_id"),
                            F.when(F.col("order_id") % 10 != 0, at + wait).alias("pickup_time"))
    return lines, deliveries


PLANS = {"lines": feed.delivered_lines, "orders": feed.picked_up_orders, "asked ratings": revenue.order_ratings_asked,
         "ratings": lambda lines, deliveries: revenue.order_ratings(lines)}


@pytest.mark.parametrize("name", PLANS)
def test_no_task_gets_much_of_a_large_feed(spark, tables, monkeypatch, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        expected = sorted(map(tuple, PLANS[name](*tables).collect()))
        monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2000)
        found = PLANS[name](*tables)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sorted(map(tuple, found.collect())) == expected
        assert sum(sizes) == len(expected) and max(sizes) < 3000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_tables_are_left_alone(tables):
    assert spreading.spread("order_id", *tables) == list(tables)


def test_orders_are_not_dealt_out_by_size(spark, tables, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = runner_wait_ranking(*tables)
        for df in (found.ranking, found.errors):
            capsys.readouterr()
            df.explain()
            plan = capsys.readouterr().out
            assert "BroadcastHashJoin [total_pizza" in plan and "SortMergeJoin [total_pizza" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
