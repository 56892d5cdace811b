"""Pizza order metrics: counts of pizzas, orders and customers, change lists,
and volumes by hour and weekday.

Every report here is one or two aggregations over the line feed; Spark
aggregates partially inside each task, so a customer with a tenth of all
lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.clock import hour_label, weekday_label
from orderlens.functions.lists import is_blank
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.ranking import top_row
from orderlens.plans.feed import DELIVERED_LINES_FRAGMENT, delivered_lines
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS


def _pizzas() -> F.Column:
    return F.count("pizza_id").cast("long")


def pizzas_ordered(lines: DataFrame) -> DataFrame:
    """Lines with a pizza id, delivered or not."""
    return lines.agg(_pizzas().alias("total_pizza"))


PIZZAS_ORDERED_SQL = "SELECT CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza FROM pizza_lines"


def unique_customers(lines: DataFrame) -> DataFrame:
    """Distinct customers with an order line."""
    return lines.agg(F.count_distinct("customer_id").cast("long").alias("total_unique_customer"))


UNIQUE_CUSTOMERS_SQL = """
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS total_unique_customer FROM pizza_lines
"""


def unique_customers_asked(lines: DataFrame) -> DataFrame:
    """Distinct orders in the line feed."""
    return lines.agg(F.count_distinct("order_id").cast("long").alias("total_orders"))


UNIQUE_CUSTOMERS_ASKED_SQL = """
SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders FROM pizza_lines
"""


def successful_orders(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a pickup time, over all runners."""
    return deliveries.agg(F.count("pickup_time").cast("long").alias("total_successful_order"))


SUCCESSFUL_ORDERS_SQL = """
SELECT CAST(COUNT(pickup_time) AS BIGINT) AS total_successful_order FROM deliveries
"""


def successful_orders_asked(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a pickup time, per runner."""
    return (deliveries.where(F.col("pickup_time").isNotNull()).groupBy("runner_id")
            .agg(F.count(F.lit(1)).cast("long").alias("total_successful_order")))


SUCCESSFUL_ORDERS_ASKED_SQL = """
SELECT runner_id, CAST(COUNT(*) AS BIGINT) AS total_successful_order
FROM deliveries WHERE pickup_time IS NOT NULL GROUP BY runner_id
"""


def pizzas_by_type(lines: DataFrame) -> DataFrame:
    """Lines per pizza id, delivered or not; the NULL id shows 0."""
    return lines.groupBy("pizza_id").agg(_pizzas().alias("total_pizza"))


PIZZAS_BY_TYPE_SQL = """
SELECT pizza_id, CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza FROM pizza_lines GROUP BY pizza_id
"""


def pizzas_by_type_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines per pizza id."""
    return pizzas_by_type(delivered_lines(lines, deliveries))


PIZZAS_BY_TYPE_ASKED_SQL = f"""
SELECT pizza_id, CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza
FROM ({DELIVERED_LINES_FRAGMENT}) l GROUP BY pizza_id
"""


def customer_pizza_mix(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    """Lines per customer and listed pizza, with the pizza's name."""
    counts = (lines.where(F.col("pizza_id").isNotNull())
              .groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("total_pizza")))
    names = bounded_broadcast(kinds.select("pizza_id", "pizza_name"),
                              LOOKUP_ROW_LIMITS["pizza_kinds"])
    return counts.join(names, "pizza_id", "inner").select(
        "customer_id", "pizza_id", "pizza_name", F.col("total_pizza").cast("long"))


CUSTOMER_PIZZA_MIX_SQL = """
SELECT l.customer_id, l.pizza_id, k.pizza_name, CAST(COUNT(*) AS BIGINT) AS total_pizza
FROM pizza_lines l JOIN pizza_kinds k ON l.pizza_id = k.pizza_id
GROUP BY l.customer_id, l.pizza_id, k.pizza_name
"""


def largest_order(lines: DataFrame) -> DataFrame:
    """Most lines with a pizza id in one order; no row for an empty feed."""
    per_order = lines.groupBy("order_id").agg(_pizzas().alias("total_pizza"))
    return top_row(per_order, F.desc("total_pizza")).select("total_pizza")


LARGEST_ORDER_SQL = """
SELECT CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza FROM pizza_lines
GROUP BY order_id ORDER BY total_pizza DESC LIMIT 1
"""


def largest_order_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``largest_order`` over delivered lines only."""
    return largest_order(delivered_lines(lines, deliveries))


LARGEST_ORDER_ASKED_SQL = f"""
SELECT CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza FROM ({DELIVERED_LINES_FRAGMENT}) l
GROUP BY order_id ORDER BY total_pizza DESC LIMIT 1
"""


def change_counts(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered lines with at least one blank list (``is_change``)
    and with both lists filled (``is_notchange``), as the written report counts."""
    blank_exc, blank_ext = is_blank("exclusions"), is_blank("extras")
    return (delivered_lines(lines, deliveries).groupBy("customer_id").agg(
        F.count_if(blank_exc | blank_ext).cast("long").alias("is_change"),
        F.count_if(~blank_exc & ~blank_ext).cast("long").alias("is_notchange")))


CHANGE_COUNTS_SQL = f"""
SELECT customer_id,
  CAST(COUNT(*) FILTER (WHERE exclusions IS NULL OR exclusions = '' OR extras IS NULL
                        OR extras = '') AS BIGINT) AS is_change,
  CAST(COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND exclusions <> '' AND extras IS NOT NULL
                        AND extras <> '') AS BIGINT) AS is_notchange
FROM ({DELIVERED_LINES_FRAGMENT}) l GROUP BY customer_id
"""


def change_counts_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per customer, delivered lines with a change (either list non-blank) and without."""
    blank_exc, blank_ext = is_blank("exclusions"), is_blank("extras")
    return (delivered_lines(lines, deliveries).groupBy("customer_id").agg(
        F.count_if(~blank_exc | ~blank_ext).cast("long").alias("is_change"),
        F.count_if(blank_exc & blank_ext).cast("long").alias("is_notchange")))


CHANGE_COUNTS_ASKED_SQL = f"""
SELECT customer_id,
  CAST(COUNT(*) FILTER (WHERE (exclusions IS NOT NULL AND exclusions <> '')
                        OR (extras IS NOT NULL AND extras <> '')) AS BIGINT) AS is_change,
  CAST(COUNT(*) FILTER (WHERE (exclusions IS NULL OR exclusions = '')
                        AND (extras IS NULL OR extras = '')) AS BIGINT) AS is_notchange
FROM ({DELIVERED_LINES_FRAGMENT}) l GROUP BY customer_id
"""


def exclusions_and_extras(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines with both lists non-NULL; NULL when nothing was delivered."""
    both = F.col("exclusions").isNotNull() & F.col("extras").isNotNull()
    return delivered_lines(lines, deliveries).agg(
        F.sum(F.when(both, 1).otherwise(0)).cast("long").alias("total_pizzas"))


EXCLUSIONS_AND_EXTRAS_SQL = f"""
SELECT CAST(SUM(CASE WHEN exclusions IS NOT NULL AND extras IS NOT NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS total_pizzas
FROM ({DELIVERED_LINES_FRAGMENT}) l
"""


def exclusions_and_extras_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Delivered lines with both lists neither NULL nor empty; 0 when none."""
    both = ~is_blank("exclusions") & ~is_blank("extras")
    return delivered_lines(lines, deliveries).agg(
        F.count_if(both).cast("long").alias("total_pizzas"))


EXCLUSIONS_AND_EXTRAS_ASKED_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND exclusions <> ''
                             AND extras IS NOT NULL AND extras <> '') AS BIGINT) AS total_pizzas
FROM ({DELIVERED_LINES_FRAGMENT}) l
"""


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Pizzas per two-digit wall-clock hour, sorted by hour."""
    return (lines.groupBy(hour_label("order_time").alias("hours"))
            .agg(_pizzas().alias("total_pizza")).orderBy("hours"))


VOLUME_BY_HOUR_SQL = """
SELECT lpad(CAST(hour(order_time) AS VARCHAR), 2, '0') AS hours,
       CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza
FROM pizza_lines GROUP BY 1 ORDER BY 1
"""


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Pizzas per weekday of the order date."""
    return (lines.groupBy(weekday_label("order_time").alias("days"))
            .agg(_pizzas().alias("total_pizza")))


VOLUME_BY_WEEKDAY_SQL = """
SELECT strftime(order_time, '%a') AS days, CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza
FROM pizza_lines GROUP BY 1
"""


def volume_by_weekday_asked(lines: DataFrame) -> DataFrame:
    """Distinct orders per weekday of the order date."""
    return (lines.groupBy(weekday_label("order_time").alias("days"))
            .agg(F.count_distinct("order_id").cast("long").alias("total_orders")))


VOLUME_BY_WEEKDAY_ASKED_SQL = """
SELECT strftime(order_time, '%a') AS days, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS total_orders
FROM pizza_lines GROUP BY 1
"""


def volume_heatmap(lines: DataFrame) -> DataFrame:
    """Pizzas and distinct orders per weekday and hour, for staffing."""
    return (lines.groupBy(weekday_label("order_time").alias("days"),
                          hour_label("order_time").alias("hours"))
            .agg(_pizzas().alias("total_pizza"),
                 F.count_distinct("order_id").cast("long").alias("orders")))


VOLUME_HEATMAP_SQL = """
SELECT strftime(order_time, '%a') AS days, lpad(CAST(hour(order_time) AS VARCHAR), 2, '0') AS hours,
       CAST(COUNT(pizza_id) AS BIGINT) AS total_pizza,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders
FROM pizza_lines GROUP BY 1, 2
"""
