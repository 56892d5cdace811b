"""Combined reports: member spend around the join day, customer profiles,
feed lateness, the loyalty summary and the daily order fact table.

Each report is assembled from per-key aggregates (per member, per customer,
per day) that Spark computes partially before shuffling, then joined on that
key; no row-level data is joined across tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import calendar_date, hour_label, minutes_between, weekday_label
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.ranking import first_per_group
from orderlens.operators.sessions import with_previous
from orderlens.plans import loyalty
from orderlens.plans.delivery import CUSTOMER_AVG_DISTANCE_SQL, customer_avg_distance
from orderlens.plans.feed import PICKED_UP_ORDERS_FRAGMENT, picked_up, picked_up_orders
from orderlens.plans.revenue import ASKED_DEFAULT_PRICE, ASKED_PRICES, line_price
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS


def member_before_after(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """Per member: items and spend before, on and after the join day (0 when none)."""
    items = loyalty.daily_items(purchases, dishes)
    rows = members.select("customer_id", "join_date").join(items, "customer_id", "left")
    day, join = F.col("order_date"), F.col("join_date")

    def total(cond, value) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("long")

    amount = F.col("items") * F.col("price")
    return rows.groupBy("customer_id", "join_date").agg(
        total(day < join, F.col("items")).alias("items_before"),
        total(day < join, amount).alias("amount_before"),
        total(day == join, F.col("items")).alias("items_on_join_day"),
        total(day > join, F.col("items")).alias("items_after"),
        total(day > join, amount).alias("amount_after"))


MEMBER_BEFORE_AFTER_SQL = """
WITH pp AS (SELECT p.customer_id, p.order_date, d.price
            FROM diner_purchases p JOIN dishes d ON d.product_id = p.product_id)
SELECT m.customer_id, m.join_date,
  CAST(COUNT(pp.price) FILTER (WHERE pp.order_date < m.join_date) AS BIGINT) AS items_before,
  CAST(COALESCE(SUM(pp.price) FILTER (WHERE pp.order_date < m.join_date), 0) AS BIGINT) AS amount_before,
  CAST(COUNT(pp.price) FILTER (WHERE pp.order_date = m.join_date) AS BIGINT) AS items_on_join_day,
  CAST(COUNT(pp.price) FILTER (WHERE pp.order_date > m.join_date) AS BIGINT) AS items_after,
  CAST(COALESCE(SUM(pp.price) FILTER (WHERE pp.order_date > m.join_date), 0) AS BIGINT) AS amount_after
FROM loyalty_members m LEFT JOIN pp ON pp.customer_id = m.customer_id
GROUP BY m.customer_id, m.join_date
"""


def customer_order_profile(lines: DataFrame, deliveries: DataFrame,
                           kinds: DataFrame) -> DataFrame:
    """Per pizza customer: orders, pizzas, deliveries, first and last order,
    favourite pizza and average distance."""
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.count("pizza_id").alias("pizzas"), F.min("order_time").alias("first"),
        F.max("order_time").alias("last"))
    done = picked_up(deliveries).select("order_id", F.lit(True).alias("_done"))
    base = per_order.join(done, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.count("_done").cast("long").alias("delivered_orders"),
        F.min("first").alias("first_order"), F.max("last").alias("last_order"))
    kind = bounded_broadcast(kinds.select("pizza_id", "pizza_name"),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])
    mix = (lines.where(F.col("pizza_id").isNotNull()).groupBy("customer_id", "pizza_id")
           .agg(F.count(F.lit(1)).alias("n")).join(kind, "pizza_id", "inner"))
    favourite = first_per_group(mix, ["customer_id"], [-F.col("n"), F.col("pizza_id")],
                                ["pizza_name"]).withColumnRenamed("pizza_name", "favourite_pizza")
    distance = customer_avg_distance(lines, deliveries)
    return (base.join(favourite, "customer_id", "left").join(distance, "customer_id", "left")
            .select("customer_id", "orders", "pizzas", "delivered_orders", "first_order",
                    "last_order", "favourite_pizza", "avg_distance"))


CUSTOMER_ORDER_PROFILE_SQL = f"""
WITH base AS (
  SELECT l.customer_id, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders,
         CAST(COUNT(l.pizza_id) AS BIGINT) AS pizzas,
         CAST(COUNT(DISTINCT l.order_id) FILTER (WHERE d.order_id IS NOT NULL) AS BIGINT)
           AS delivered_orders,
         MIN(l.order_time) AS first_order, MAX(l.order_time) AS last_order
  FROM pizza_lines l
  LEFT JOIN (SELECT order_id FROM deliveries WHERE pickup_time IS NOT NULL) d
    ON d.order_id = l.order_id
  GROUP BY l.customer_id),
fav AS (
  SELECT customer_id, pizza_name FROM (
    SELECT l.customer_id, k.pizza_name,
           row_number() OVER (PARTITION BY l.customer_id ORDER BY COUNT(*) DESC, l.pizza_id) AS rn
    FROM pizza_lines l JOIN pizza_kinds k ON k.pizza_id = l.pizza_id
    GROUP BY l.customer_id, l.pizza_id, k.pizza_name) s WHERE rn = 1),
dist AS ({CUSTOMER_AVG_DISTANCE_SQL})
SELECT b.customer_id, b.orders, b.pizzas, b.delivered_orders, b.first_order, b.last_order,
       f.pizza_name AS favourite_pizza, dist.avg_distance
FROM base b LEFT JOIN fav f ON f.customer_id = b.customer_id
LEFT JOIN dist ON dist.customer_id = b.customer_id
"""


def feed_lateness(lines: DataFrame) -> DataFrame:
    """Per day of arrival: lines, lines over 1 hour and over 1 day late, and the
    largest lateness in whole minutes."""
    late_1h = F.col("received_at") > F.col("order_time") + F.expr("INTERVAL '1' HOUR")
    late_1d = F.col("received_at") > F.col("order_time") + F.expr("INTERVAL '24' HOUR")
    return lines.groupBy(calendar_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(late_1h).cast("long").alias("late_1h"),
        F.count_if(late_1d).cast("long").alias("late_1d"),
        F.max(minutes_between("order_time", "received_at")).cast("long").alias("max_late_minutes"))


FEED_LATENESS_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE received_at - order_time > INTERVAL 1 HOUR) AS BIGINT) AS late_1h,
       CAST(COUNT(*) FILTER (WHERE received_at - order_time > INTERVAL 24 HOUR) AS BIGINT) AS late_1d,
       CAST(MAX(trunc((epoch_us(received_at) - epoch_us(order_time)) / 60000000)) AS BIGINT)
         AS max_late_minutes
FROM pizza_lines GROUP BY 1
"""


def customer_loyalty_summary(purchases: DataFrame, dishes: DataFrame,
                             members: DataFrame) -> DataFrame:
    """One row per restaurant customer: visits, spend, first and favourite item,
    points under both schemes and membership."""
    visits = loyalty.customer_visit_days(purchases)
    items = loyalty.daily_items(purchases, dishes).join(
        members.select("customer_id", "join_date", F.lit(True).alias("_member")),
        "customer_id", "left")
    bonus = F.when(F.col("product_id").isin(list(loyalty.DEFAULT_BONUS_PRODUCTS)),
                   F.lit(loyalty.DEFAULT_RATE * loyalty.DEFAULT_MULTIPLIER)) \
        .otherwise(F.lit(loyalty.DEFAULT_RATE))
    promo = loyalty.promo_points_column(loyalty.DEFAULT_RATE, loyalty.DEFAULT_MULTIPLIER,
                                        loyalty.DEFAULT_PROMO_DAYS,
                                        loyalty.DEFAULT_BONUS_PRODUCTS)
    spend = items.groupBy("customer_id").agg(
        F.sum(F.col("items") * F.col("price")).cast("long").alias("total_amount"),
        F.sum(F.col("items") * F.col("price") * bonus).cast("long").alias("points"),
        F.sum(promo).cast("long").alias("promo_points"),
        F.min(F.struct("order_date", "product_id", "product_name")).alias("_first"))
    favourite = loyalty.customer_favourite(purchases, dishes).withColumnRenamed(
        "product_name", "favourite_item")
    member = members.select("customer_id", F.lit(True).alias("member"))
    summary = (visits.join(spend, "customer_id", "left")
               .join(favourite, "customer_id", "left").join(member, "customer_id", "left"))
    is_member = F.coalesce(F.col("member"), F.lit(False))
    return summary.select(
        "customer_id", "total_days",
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        F.col("_first.product_name").alias("first_item"), "favourite_item",
        F.coalesce(F.col("points"), F.lit(0)).cast("long").alias("points"),
        is_member.alias("member"),
        F.when(is_member, F.coalesce(F.col("promo_points"), F.lit(0))).cast("long")
        .alias("promo_points"))


CUSTOMER_LOYALTY_SUMMARY_SQL = f"""
WITH v AS ({loyalty.CUSTOMER_VISIT_DAYS_SQL}),
s AS ({loyalty.CUSTOMER_SPEND_SQL}),
f AS ({loyalty.FIRST_PURCHASE_SQL}),
fav AS ({loyalty.CUSTOMER_FAVOURITE_SQL}),
pts AS ({loyalty.LOYALTY_POINTS_SQL}),
promo AS ({loyalty.MEMBER_PROMO_POINTS_SQL})
SELECT v.customer_id, v.total_days, CAST(COALESCE(s.total_amount, 0) AS BIGINT) AS total_amount,
       f.product_name AS first_item, fav.product_name AS favourite_item,
       CAST(COALESCE(pts.points, 0) AS BIGINT) AS points,
       m.customer_id IS NOT NULL AS member,
       CAST(CASE WHEN m.customer_id IS NOT NULL THEN COALESCE(promo.points, 0) END AS BIGINT)
         AS promo_points
FROM v LEFT JOIN s ON s.customer_id = v.customer_id
LEFT JOIN f ON f.customer_id = v.customer_id
LEFT JOIN fav ON fav.customer_id = v.customer_id
LEFT JOIN pts ON pts.customer_id = v.customer_id
LEFT JOIN loyalty_members m ON m.customer_id = v.customer_id
LEFT JOIN promo ON promo.customer_id = v.customer_id
"""


def daily_order_summary(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per calendar day of order time: orders, pizzas, delivered and cancelled
    orders, and revenue at 12 for the meat pizza and 10 otherwise."""
    per_order = lines.groupBy(calendar_date("order_time").alias("order_date"), "order_id").agg(
        F.count("pizza_id").alias("pizzas"),
        F.sum(line_price(ASKED_PRICES, ASKED_DEFAULT_PRICE)).alias("value"))
    status = deliveries.select("order_id", F.col("pickup_time").isNotNull().alias("_done"))
    rows = per_order.join(status, "order_id", "left")
    done = F.coalesce(F.col("_done"), F.lit(False))
    return rows.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("pizzas").cast("long").alias("pizzas"),
        F.count_if(done).cast("long").alias("delivered_orders"),
        F.count_if(F.col("_done") == F.lit(False)).cast("long").alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(done, F.col("value"))), F.lit(0)).cast("long").alias("revenue"))


DAILY_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT CAST(order_time AS DATE) AS order_date, order_id,
                  COUNT(pizza_id) AS pizzas,
                  SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS value
           FROM pizza_lines GROUP BY 1, 2)
SELECT o.order_date, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(o.pizzas) AS BIGINT) AS pizzas,
       CAST(COUNT(*) FILTER (WHERE d.pickup_time IS NOT NULL) AS BIGINT) AS delivered_orders,
       CAST(COUNT(*) FILTER (WHERE d.order_id IS NOT NULL AND d.pickup_time IS NULL) AS BIGINT)
         AS cancelled_orders,
       CAST(COALESCE(SUM(o.value) FILTER (WHERE d.pickup_time IS NOT NULL), 0) AS BIGINT) AS revenue
FROM o LEFT JOIN deliveries d ON d.order_id = o.order_id
GROUP BY o.order_date
"""


def runner_hourly_load(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Picked-up orders per runner, weekday and hour of order, with the runner's
    share of all picked-up orders in that weekday and hour, to plan shifts."""
    per_slot = (picked_up_orders(lines, deliveries)
                .groupBy("runner_id", weekday_label("order_time").alias("days"),
                         hour_label("order_time").alias("hours"))
                .agg(F.count(F.lit(1)).cast("long").alias("orders")))
    slot = Window.partitionBy("days", "hours")
    return per_slot.withColumn("share", F.col("orders") / F.sum("orders").over(slot))


RUNNER_HOURLY_LOAD_SQL = f"""
WITH o AS ({PICKED_UP_ORDERS_FRAGMENT}),
s AS (SELECT runner_id, strftime(order_time, '%a') AS days,
             lpad(CAST(hour(order_time) AS VARCHAR), 2, '0') AS hours,
             CAST(COUNT(*) AS BIGINT) AS orders
      FROM o GROUP BY 1, 2, 3)
SELECT runner_id, days, hours, orders,
       orders / SUM(orders) OVER (PARTITION BY days, hours) AS share
FROM s
"""


def dish_performance(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """Per menu item, sold or not: purchases, distinct buyers, revenue and the
    share of its purchases made by loyalty members (NULL when never bought)."""
    member = members.select("customer_id", F.lit(True).alias("_member"))
    items = loyalty.daily_items(purchases, dishes).join(member, "customer_id", "left")
    sold = items.groupBy("product_id").agg(
        F.sum("items").alias("purchases"),
        F.count_distinct("customer_id").alias("buyers"),
        F.sum(F.when(F.col("_member"), F.col("items"))).alias("_by_members"))
    menu = dishes.select("product_id", "product_name", "price")
    rows = menu.join(sold, "product_id", "left")
    purchases_col = F.coalesce(F.col("purchases"), F.lit(0)).cast("long")
    return rows.select(
        "product_id", "product_name", purchases_col.alias("purchases"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("long").alias("buyers"),
        (purchases_col * F.col("price")).cast("long").alias("revenue"),
        F.try_divide(F.coalesce(F.col("_by_members"), F.lit(0)).cast("double"),
                     F.col("purchases")).alias("member_share"))


DISH_PERFORMANCE_SQL = """
WITH p AS (SELECT p.product_id, p.customer_id, m.customer_id IS NOT NULL AS member
           FROM diner_purchases p LEFT JOIN loyalty_members m ON m.customer_id = p.customer_id)
SELECT d.product_id, d.product_name, CAST(COUNT(p.product_id) AS BIGINT) AS purchases,
       CAST(COUNT(DISTINCT p.customer_id) AS BIGINT) AS buyers,
       CAST(COUNT(p.product_id) * d.price AS BIGINT) AS revenue,
       CAST(COUNT(p.product_id) FILTER (WHERE p.member) AS DOUBLE) / NULLIF(COUNT(p.product_id), 0)
         AS member_share
FROM dishes d LEFT JOIN p ON p.product_id = d.product_id
GROUP BY d.product_id, d.product_name, d.price
"""


GAP_QUANTILE_ACCURACY = 10_000


def repeat_order_gap(lines: DataFrame) -> DataFrame:
    """Per pizza customer: orders, and the median and mean days between
    consecutive order times (NULL with a single order time), for re-engagement.

    Each order's predecessor comes from ``with_previous``, which never orders a
    customer's whole history in one task; the median is an approximate
    quantile merged from per-task summaries.
    """
    orders = lines.groupBy("customer_id", "order_id").agg(F.min("order_time").alias("order_time"))
    times = orders.groupBy("customer_id", "order_time").agg(F.count(F.lit(1)).alias("_n"))
    gaps = with_previous(times.select("customer_id", "order_time"), "customer_id", "order_time")
    seconds = (F.col("order_time") - F.col("previous")).cast("interval second").cast("bigint")
    gap_days = seconds / F.lit(86_400.0)
    per_customer = gaps.groupBy("customer_id").agg(
        F.percentile_approx(gap_days, 0.5, GAP_QUANTILE_ACCURACY).alias("median_gap_days"),
        F.avg(gap_days).alias("mean_gap_days"))
    counts = orders.groupBy("customer_id").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    return counts.join(per_customer, "customer_id", "inner").select(
        "customer_id", "orders", "median_gap_days", "mean_gap_days")
