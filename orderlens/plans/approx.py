"""Approximate aggregates with bounded error: distinct customers per day, wait
quantiles per runner, and spend deciles.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna summaries
behind ``percentile_approx`` are merged from per-task partial states, so these
reports need no exact distinct set or full sort of any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.clock import calendar_date
from orderlens.plans.feed import picked_up_orders
from orderlens.plans.loyalty import customer_spend

# Relative standard deviation of the distinct-count sketch: a 2% standard
# error keeps 95% of days inside a 5% error band (2.5 standard errors) and a
# 10% error is five standard errors away.
DISTINCT_RSD = 0.02
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
DECILES = [i / 10 for i in range(1, 10)]


def approx_daily_customers(lines: DataFrame) -> DataFrame:
    """Per order day: estimated distinct customers and the exact distinct orders."""
    # In one aggregate with the exact count, Spark would keep a sketch per order.
    days = lines.select(calendar_date("order_time").alias("order_date"), "customer_id", "order_id")
    customers = days.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("long").alias("customers_estimate"))
    orders = days.groupBy("order_date").agg(F.count_distinct("order_id").cast("long").alias("orders"))
    same_day = customers["order_date"].eqNullSafe(orders["order_date"])
    return customers.join(orders, same_day).select(customers["order_date"], "customers_estimate", "orders")


def approx_wait_quantiles(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per runner: picked-up orders and approximate median and 90th percentile wait."""
    quantiles = F.percentile_approx("wait", [0.5, 0.9], QUANTILE_ACCURACY)
    per_runner = picked_up_orders(lines, deliveries).groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), quantiles.alias("q"))
    return per_runner.select("runner_id", "orders",
                             F.col("q")[0].cast("long").alias("median_wait"),
                             F.col("q")[1].cast("long").alias("p90_wait"))


def approx_spend_deciles(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Approximate deciles 1-9 of total spend across customers."""
    spend = customer_spend(purchases, dishes)
    summary = spend.agg(F.percentile_approx("total_amount", DECILES, QUANTILE_ACCURACY).alias("q"),
                        F.count(F.lit(1)).cast("long").alias("customers"))
    return summary.select(F.posexplode("q").alias("pos", "spend"), "customers").select(
        (F.col("pos") + 1).cast("int").alias("decile"), F.col("spend").cast("long"), "customers")
