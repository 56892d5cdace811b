"""A fair ranking of runners by how long orders wait for them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.feed import picked_up_orders
from orderlens.session import shared_dir

HELD_OUT_PART = 10


@dataclass
class WaitRanking:
    ranking: DataFrame
    errors: DataFrame


def _with_usual(orders: DataFrame, learned: DataFrame) -> DataFrame:
    """``orders`` with the mean wait of ``learned`` orders that have as many pizzas.

    Most orders have one of a few sizes, so they must not be dealt out by size. The
    means can always be broadcast: n different sizes take more than n * n / 2 lines.
    """
    return orders.join(F.broadcast(learned.groupBy("total_pizza").agg(F.avg("wait").alias("usual"))), "total_pizza")


def _expected(orders: DataFrame) -> DataFrame:
    """Per runner: ``orders``, mean wait, usual wait and the excess to expect of future orders.

    A runner's mean excess is drawn towards 0 as if it had ``doubt`` more orders
    without any. ``doubt`` is how much single orders vary, over how much runners
    differ beyond that; if they don't differ, no excess is expected of anybody.
    """
    runners = _with_usual(orders, orders).withColumn("excess", F.col("wait") - F.col("usual")).groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("wait").alias("avg_wait"), F.avg("usual").alias("usual_wait"),
        F.var_pop("excess").alias("spread"))
    runners = runners.withColumn("excess", F.col("avg_wait") - F.col("usual_wait"))
    sums = runners.agg(
        F.sum(F.col("spread") * F.col("orders")).alias("inside"), F.sum(F.col("orders") - 1).alias("free"),
        F.sum(F.col("orders") * F.col("excess") ** 2).alias("between"), F.count(F.lit(1)).alias("runners"), F.sum("orders").alias("all"))
    noise = F.try_divide(F.col("inside"), F.col("free"))
    doubt = sums.select(F.try_divide(noise * F.col("all"), F.greatest(F.col("between") - noise * F.col("runners"), F.lit(0.0))).alias("doubt")).scalar()
    return runners.withColumn("expected_excess", F.coalesce(F.col("excess") * F.col("orders") / (F.col("orders") + doubt), F.lit(0.0)))


def runner_wait_ranking(lines: DataFrame, deliveries: DataFrame) -> WaitRanking:
    """Runners by the excess wait to expect of them, lowest first, for orders of equal size.

    ``errors`` has one row: the squared error of ``expected_excess`` on held-out
    orders, those with an order_id divisible by 10, beside that of plain means.
    """
    shared_dir(lines.sparkSession)
    orders = picked_up_orders(lines, deliveries).select("order_id", "runner_id", "total_pizza", "wait").checkpoint()
    held_out = F.col("order_id") % HELD_OUT_PART == 0
    learned = _expected(orders.where(~held_out))
    tried = _with_usual(orders.where(held_out), orders).join(learned.select("runner_id", "excess", "expected_excess"), "runner_id")
    real = F.col("wait") - F.col("usual")
    errors = tried.agg(F.sum((real - F.col("expected_excess")) ** 2).alias("expected_error"), F.sum((real - F.col("excess")) ** 2).alias("plain_error"))
    place = F.row_number().over(Window.orderBy("expected_excess", "runner_id")).cast("long")
    return WaitRanking(_expected(orders).select(
        "runner_id", "orders", "avg_wait", "usual_wait", "expected_excess", place.alias("place")), errors)
