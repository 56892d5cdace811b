"""Revenue, ratings, the delivery report and headline figures.

Lines are flagged as delivered by a left join with the picked-up deliveries
(at most one row per order, so lines are never multiplied); revenue and fees
then come out of a single aggregate. One-row results that combine two tables
are aggregated separately and merged by a union and a second one-row
aggregate, never by a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import hash_bucket
from orderlens.operators.distinct_values import with_per_value
from orderlens.operators.spreading import spread
from orderlens.plans.feed import (DELIVERED_LINES_FRAGMENT, PICKED_UP_ORDERS_FRAGMENT,
                                  delivered_lines, picked_up, picked_up_orders, speed_kmh)
from orderlens.plans.ingredients import known_ids, with_topping_names
from orderlens.sources.schemas import RATINGS
from orderlens.sources.sinks import conform, write_keyed_table

# Prices as the written report charges them (pizza 1 at 10, everything else at
# 12) and as the business asked for them (pizza 1 at 12, everything else at 10).
WRITTEN_PRICES: Mapping[int, int] = {1: 10}
WRITTEN_DEFAULT_PRICE = 12
ASKED_PRICES: Mapping[int, int] = {1: 12}
ASKED_DEFAULT_PRICE = 10
EXTRA_FEE = 1
KM_RATE = Decimal("0.3")
RATING_LEVELS = 4
ASKED_RATING_LEVELS = 5

MONEY = "decimal(38,2)"


def line_price(prices: Mapping[int, int], default_price: int) -> Column:
    """Price of one line: ``prices[pizza_id]``, else ``default_price`` (NULL ids included)."""
    price: Column | None = None
    for pizza_id, amount in prices.items():
        cond = F.col("pizza_id") == F.lit(pizza_id)
        price = F.when(cond, F.lit(amount)) if price is None else price.when(cond, F.lit(amount))
    return F.lit(default_price) if price is None else price.otherwise(F.lit(default_price))


def flag_delivered(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``lines`` with ``delivered``: true when the order has a picked-up delivery."""
    done = picked_up(deliveries).select("order_id", F.lit(True).alias("delivered"))
    return (lines.join(done, "order_id", "left")
            .withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(False))))


def _delivered_revenue(prices: Mapping[int, int], default_price: int) -> Column:
    return F.sum(F.when(F.col("delivered"), line_price(prices, default_price))).cast("long")


def revenue(lines: DataFrame, deliveries: DataFrame,
            prices: Mapping[int, int] = WRITTEN_PRICES,
            default_price: int = WRITTEN_DEFAULT_PRICE) -> DataFrame:
    """Revenue of delivered lines; NULL when nothing was delivered."""
    return (delivered_lines(lines, deliveries)
            .agg(F.sum(line_price(prices, default_price)).cast("long").alias("total_money")))


def revenue_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Revenue of delivered lines at 12 for the meat pizza and 10 otherwise."""
    return revenue(lines, deliveries, ASKED_PRICES, ASKED_DEFAULT_PRICE)


_REVENUE_SQL = f"""
SELECT CAST(SUM(CASE WHEN pizza_id = 1 THEN {{p1}} ELSE {{other}} END) AS BIGINT) AS total_money
FROM ({DELIVERED_LINES_FRAGMENT}) l
"""
REVENUE_SQL = _REVENUE_SQL.format(p1=10, other=12)
REVENUE_ASKED_SQL = _REVENUE_SQL.format(p1=12, other=10)


def revenue_with_extras(lines: DataFrame, deliveries: DataFrame,
                        prices: Mapping[int, int] = WRITTEN_PRICES,
                        default_price: int = WRITTEN_DEFAULT_PRICE,
                        extra_fee: int = EXTRA_FEE) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` per comma-separated extras token of
    every line, delivered or not, empty tokens included (as written)."""
    tokens = F.when(F.col("extras").isNotNull(), F.size(F.split("extras", ",", -1)))
    totals = flag_delivered(lines, deliveries).agg(
        _delivered_revenue(prices, default_price).alias("base"),
        F.coalesce(F.sum(tokens), F.lit(0)).cast("long").alias("fee"))
    return totals.select((F.col("base") + F.col("fee") * F.lit(extra_fee))
                         .cast("long").alias("total_money"))


REVENUE_WITH_EXTRAS_SQL = f"""
SELECT CAST(
  (SELECT SUM(CASE WHEN pizza_id = 1 THEN 10 ELSE 12 END) FROM ({DELIVERED_LINES_FRAGMENT}) l)
  + (SELECT COALESCE(SUM(len(string_split(extras, ','))), 0) FROM pizza_lines WHERE extras IS NOT NULL)
  AS BIGINT) AS total_money
"""


def revenue_with_extras_asked(lines: DataFrame, deliveries: DataFrame, toppings: DataFrame,
                              prices: Mapping[int, int] = ASKED_PRICES,
                              default_price: int = ASKED_DEFAULT_PRICE,
                              extra_fee: int = EXTRA_FEE) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` per real extra topping on delivered lines.

    Delivered lines are counted per (pizza, extras) first, so the extras are
    parsed once per distinct combination.
    """
    combos = (delivered_lines(lines, deliveries).groupBy("pizza_id", "extras")
              .agg(F.count(F.lit(1)).alias("n_lines")))
    named = with_topping_names(combos, toppings, ["extras"], ["pizza_id", "extras"])
    totals = named.agg(
        F.sum(line_price(prices, default_price) * F.col("n_lines")).alias("base"),
        F.sum(F.size(known_ids("extras")) * F.col("n_lines")).alias("fee"))
    return totals.select((F.col("base") + F.col("fee") * F.lit(extra_fee))
                         .cast("long").alias("total_money"))


REVENUE_WITH_EXTRAS_ASKED_SQL = f"""
WITH dl AS ({DELIVERED_LINES_FRAGMENT}),
fee AS (SELECT COUNT(*) AS n
        FROM (SELECT trim(unnest(string_split(extras, ','))) AS tok FROM dl) s
        JOIN toppings t ON t.topping_id = CASE WHEN regexp_full_match(s.tok, '[0-9]+')
                                               THEN TRY_CAST(s.tok AS INTEGER) END)
SELECT CAST((SELECT SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) FROM dl)
            + (SELECT n FROM fee) AS BIGINT) AS total_money
"""


def _merge_one_row_frames(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row (union, then max)."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def net_revenue(lines: DataFrame, deliveries: DataFrame,
                prices: Mapping[int, int] = WRITTEN_PRICES,
                default_price: int = WRITTEN_DEFAULT_PRICE,
                km_rate: Decimal = KM_RATE) -> DataFrame:
    """Delivered revenue minus ``km_rate`` per kilometre over every delivery row
    with a distance, picked up or not; an exact decimal, NULL if either side is."""
    base = revenue(lines, deliveries, prices, default_price).select(
        F.col("total_money").cast(MONEY).alias("base"))
    cost = deliveries.agg((F.lit(km_rate) * F.sum("distance")).cast(MONEY).alias("cost"))
    both = _merge_one_row_frames(base, cost)
    return both.select((F.col("base") - F.col("cost")).cast(MONEY).alias("leftover_money"))


def order_profit(lines: DataFrame, deliveries: DataFrame, toppings: DataFrame) -> DataFrame:
    """Sales and extras of every order minus its runner's pay, which is due whether it was picked up or not."""
    def extras(values: DataFrame) -> DataFrame:
        return with_topping_names(values, toppings, ["extras"], ["extras"]).select("extras", F.size(known_ids("extras")).alias("n_extras"))

    sold = with_per_value(lines, ["extras"], extras).groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.sum(line_price(ASKED_PRICES, ASKED_DEFAULT_PRICE)).alias("value"), F.sum("n_extras").alias("n_extras"))
    rows = sold.join(deliveries.select("order_id", "pickup_time", "distance"), "order_id", "full")
    delivered = F.col("pickup_time").isNotNull()

    def earned(amount: Column) -> Column:
        return F.when(delivered, F.coalesce(amount, F.lit(0))).otherwise(0).cast("long")

    return rows.select(
        "order_id", "customer_id", "order_time", delivered.alias("delivered"), earned(F.col("value")).alias("sales"),
        earned(F.col("n_extras") * EXTRA_FEE).alias("extras_fee"),
        F.coalesce(F.lit(KM_RATE) * F.col("distance"), F.lit(0)).cast(MONEY).alias("runner_pay")).withColumn(
        "profit", ((F.col("sales") + F.col("extras_fee")).cast(MONEY) - F.col("runner_pay")).cast(MONEY))


ORDER_PROFIT_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS line, * FROM pizza_lines),
fee AS (SELECT line, COUNT(*) AS n
        FROM (SELECT line, trim(unnest(string_split(extras, ','))) AS tok FROM numbered) s
        JOIN toppings t ON t.topping_id = CASE WHEN regexp_full_match(s.tok, '[0-9]+') THEN TRY_CAST(s.tok AS INTEGER) END
        GROUP BY line),
o AS (SELECT order_id, MIN(customer_id) AS customer_id, MIN(order_time) AS order_time,
             SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS value, SUM(COALESCE(fee.n, 0)) AS extras
      FROM numbered LEFT JOIN fee USING (line) GROUP BY order_id),
p AS (SELECT order_id, o.customer_id, o.order_time, d.pickup_time IS NOT NULL AS delivered,
             CAST(CASE WHEN d.pickup_time IS NULL THEN 0 ELSE COALESCE(o.value, 0) END AS BIGINT) AS sales,
             CAST(CASE WHEN d.pickup_time IS NULL THEN 0 ELSE COALESCE(o.extras, 0) END AS BIGINT) AS extras_fee,
             CAST(COALESCE(0.3 * d.distance, 0) AS DECIMAL(38,2)) AS runner_pay
      FROM o FULL JOIN deliveries d USING (order_id))
SELECT *, CAST(sales + extras_fee - runner_pay AS DECIMAL(38,2)) AS profit FROM p
"""


def net_revenue_asked(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``net_revenue`` at 12 for the meat pizza and 10 otherwise."""
    return net_revenue(lines, deliveries, ASKED_PRICES, ASKED_DEFAULT_PRICE)


_NET_REVENUE_SQL = f"""
SELECT CAST(
  (SELECT SUM(CASE WHEN pizza_id = 1 THEN {{p1}} ELSE {{other}} END) FROM ({DELIVERED_LINES_FRAGMENT}) l)
  - (SELECT 0.3 * SUM(distance) FROM deliveries) AS DECIMAL(38,2)) AS leftover_money
"""
NET_REVENUE_SQL = _NET_REVENUE_SQL.format(p1=10, other=12)
NET_REVENUE_ASKED_SQL = _NET_REVENUE_SQL.format(p1=12, other=10)


def order_ratings(lines: DataFrame, levels: int = RATING_LEVELS) -> DataFrame:
    """A stand-in rating from 1 to ``levels`` for every distinct order of the feed.

    The rating is a hash bucket of the order id, so reruns and retried tasks
    give the same value.
    """
    return _rated(*spread("order_id", lines), levels)


def _rated(lines: DataFrame, levels: int) -> DataFrame:
    orders = lines.select("order_id").distinct()
    return conform(orders.withColumn("rating", hash_bucket("order_id", levels)), RATINGS)


def order_ratings_asked(lines: DataFrame, deliveries: DataFrame,
                        levels: int = ASKED_RATING_LEVELS) -> DataFrame:
    """A stand-in rating from 1 to ``levels`` for every delivered order with lines."""
    return _rated(delivered_lines(lines, deliveries), levels)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Create the keyed ratings table; fails on a NULL or repeated order id, or
    when ``path`` already exists."""
    write_keyed_table(ratings, path, "order_id", RATINGS)


_RATINGS_SQL = """
SELECT order_id,
       CAST(CAST(('0x' || substr(md5(CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) % {levels} + 1
            AS TINYINT) AS rating
FROM (SELECT DISTINCT order_id FROM ({source}) s) o
"""
ORDER_RATINGS_TABLE_SQL = _RATINGS_SQL.format(levels=4, source="SELECT * FROM pizza_lines")
ORDER_RATINGS_TABLE_ASKED_SQL = _RATINGS_SQL.format(levels=5, source=DELIVERED_LINES_FRAGMENT)


def delivery_report(lines: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per delivered, rated order: who, when, how long, how fast, how many."""
    orders = picked_up_orders(lines, deliveries)
    return orders.join(ratings.select("order_id", "rating"), "order_id", "inner").select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        F.col("wait").alias("time_order_pickup"), "duration",
        F.round(speed_kmh(), 0).cast("double").alias("avg_speed"),
        F.col("total_pizza").cast("long"))


DELIVERY_REPORT_SQL = f"""
WITH ratings AS ({ORDER_RATINGS_TABLE_SQL})
SELECT o.customer_id, o.order_id, o.runner_id, r.rating, o.order_time, o.pickup_time,
       o.wait AS time_order_pickup, o.duration,
       CAST(round(o.distance * 60 / NULLIF(o.duration, 0), 0) AS DOUBLE) AS avg_speed,
       CAST(o.total_pizza AS BIGINT) AS total_pizza
FROM ({PICKED_UP_ORDERS_FRAGMENT}) o JOIN ratings r ON r.order_id = o.order_id
"""


def order_kpis(lines: DataFrame, deliveries: DataFrame,
               prices: Mapping[int, int] = ASKED_PRICES,
               default_price: int = ASKED_DEFAULT_PRICE,
               km_rate: Decimal = KM_RATE) -> DataFrame:
    """One row of headline figures for the whole history.

    The line feed is read once: lines are flagged as delivered and rolled up
    per order (the join and the rollup share one shuffle on ``order_id``),
    then a one-row aggregate reads the rollup. Deliveries give a second
    one-row aggregate; the two are merged without a cross join.
    """
    per_order = (flag_delivered(lines, deliveries).groupBy("order_id").agg(
        F.count("pizza_id").alias("n"),
        _delivered_revenue(prices, default_price).alias("rev"),
        F.max("delivered").alias("dlv"),
        F.collect_set("customer_id").alias("customers")))
    # Each order's figures ride on its first customer only, so orders are
    # counted once while every customer is still seen by count_distinct.
    per_customer = per_order.select("n", "rev", "dlv",
                                    F.posexplode("customers").alias("pos", "customer_id"))
    first = F.col("pos") == 0
    from_lines = per_customer.agg(
        F.coalesce(F.sum(F.when(first, F.col("n"))), F.lit(0)).cast("long").alias("total_pizza"),
        F.count_if(first).cast("long").alias("total_orders"),
        F.count_distinct("customer_id").cast("long").alias("total_customers"),
        F.max(F.when(first & F.col("dlv"), F.col("n"))).cast("long").alias("largest_order"),
        F.sum(F.when(first, F.col("rev"))).cast("long").alias("revenue"))
    from_deliveries = deliveries.agg(
        F.count("pickup_time").cast("long").alias("delivered_orders"),
        (F.lit(km_rate) * F.sum("distance")).cast(MONEY).alias("cost"))
    row = _merge_one_row_frames(from_lines, from_deliveries)
    return row.select("total_pizza", "total_orders", "total_customers", "delivered_orders",
                      "largest_order", "revenue",
                      (F.col("revenue").cast(MONEY) - F.col("cost")).cast(MONEY)
                      .alias("leftover_money"))


ORDER_KPIS_SQL = f"""
WITH dl AS ({DELIVERED_LINES_FRAGMENT})
SELECT (SELECT CAST(COUNT(pizza_id) AS BIGINT) FROM pizza_lines) AS total_pizza,
       (SELECT CAST(COUNT(DISTINCT order_id) AS BIGINT) FROM pizza_lines) AS total_orders,
       (SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) FROM pizza_lines) AS total_customers,
       (SELECT CAST(COUNT(pickup_time) AS BIGINT) FROM deliveries) AS delivered_orders,
       (SELECT CAST(MAX(n) AS BIGINT) FROM (SELECT COUNT(pizza_id) AS n FROM dl GROUP BY order_id) s)
         AS largest_order,
       (SELECT CAST(SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) FROM dl) AS revenue,
       CAST((SELECT SUM(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) FROM dl)
            - (SELECT 0.3 * SUM(distance) FROM deliveries) AS DECIMAL(38,2)) AS leftover_money
"""
