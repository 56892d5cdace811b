"""Building blocks over the order-line feed and the deliveries.

* ``picked_up``: deliveries with a pickup time, the only sign of success.
* ``delivered_lines``: lines of picked-up orders, kept line by line.
* ``order_rollup``: one row per order of the feed. An order's lines share its
  customer and time; where a feed disagrees, the smallest value is taken.
* ``picked_up_orders``: ``order_rollup`` joined to the picked-up deliveries,
  one row per order, so averages weigh each order once however many pizzas
  it has.

Orders have at most a few dozen lines, so grouping by ``order_id`` spreads
evenly over the cluster; a customer who places a tenth of all orders only
appears as a grouping value after the order-level collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.clock import minutes_between
from orderlens.operators.spreading import spread


def picked_up(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col("pickup_time").isNotNull())


def delivered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines whose order was picked up (a semi join: lines are never multiplied).

    Only the deliveries are spread; the lines follow them in the join's own shuffle.
    """
    _, deliveries = spread("order_id", lines, deliveries)
    return lines.join(picked_up(deliveries).select("order_id"), "order_id", "left_semi")


def order_rollup(lines: DataFrame) -> DataFrame:
    """Per order: ``customer_id``, ``order_time`` and ``total_pizza`` (lines with a pizza id)."""
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.count("pizza_id").alias("total_pizza"))


def picked_up_orders(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Picked-up orders that have lines, with the delivery columns and ``wait``,
    the whole minutes from order to pickup."""
    lines, deliveries = spread("order_id", lines, deliveries)
    return (order_rollup(lines)
            .join(picked_up(deliveries), "order_id", "inner")
            .withColumn("wait", minutes_between("order_time", "pickup_time")))


def speed_kmh(distance: Column | str = "distance", duration: Column | str = "duration") -> Column:
    """Kilometres per hour as an exact decimal; NULL for a missing or zero duration."""
    distance = F.col(distance) if isinstance(distance, str) else distance
    duration = F.col(duration) if isinstance(duration, str) else duration
    return F.try_divide(distance * F.lit(60), duration)


# SQL fragments shared by the result SQL of the pizza reports.
DELIVERED_LINES_FRAGMENT = """
SELECT l.* FROM pizza_lines l
WHERE l.order_id IN (SELECT order_id FROM deliveries WHERE pickup_time IS NOT NULL)
"""
PICKED_UP_ORDERS_FRAGMENT = """
SELECT o.order_id, o.customer_id, o.order_time, o.total_pizza, d.runner_id, d.pickup_time,
       d.distance, d.duration,
       CAST(trunc((epoch_us(d.pickup_time) - epoch_us(o.order_time)) / 60000000) AS BIGINT)
         AS wait
FROM (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
             COUNT(pizza_id) AS total_pizza
      FROM pizza_lines GROUP BY order_id) o
JOIN deliveries d ON o.order_id = d.order_id
WHERE d.pickup_time IS NOT NULL
"""
