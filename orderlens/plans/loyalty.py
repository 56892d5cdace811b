"""Restaurant loyalty reports: spend, visits, first and favourite items, points.

Purchases are priced by an inner join with the menu, so rows with a NULL or
unlisted product drop out. The menu is a fixed-size lookup and is broadcast
after a size check. Reports that need the join date first collapse purchases
to one row per customer, day and product (``daily_items``): a partial
aggregate that shrinks even the busiest customer's history to at most one row
per day and dish before anything is shuffled or joined to the members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.ranking import first_per_group, top_row
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS

DEFAULT_RATE = 10
DEFAULT_MULTIPLIER = 2
DEFAULT_BONUS_PRODUCTS = (1,)
DEFAULT_PROMO_DAYS = 7
ASKED_PROMO_DAYS = 6
ASKED_UNTIL = dt.date(2025, 1, 31)


def menu(dishes: DataFrame) -> DataFrame:
    return bounded_broadcast(dishes.select("product_id", "product_name", "price"),
                             LOOKUP_ROW_LIMITS["dishes"])


def priced(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Purchases whose product is on the menu, with its name and price."""
    return purchases.join(menu(dishes), "product_id", "inner")


def daily_items(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Priced purchases counted per customer, day and product (``items``)."""
    counted = (purchases.where(F.col("product_id").isNotNull())
               .groupBy("customer_id", "order_date", "product_id")
               .agg(F.count(F.lit(1)).alias("items")))
    return counted.join(menu(dishes), "product_id", "inner")


def member_items(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """``daily_items`` of loyalty members, with their ``join_date``."""
    return daily_items(purchases, dishes).join(
        members.select("customer_id", "join_date"), "customer_id", "inner")


def _amount() -> Column:
    return F.col("items") * F.col("price")


def customer_spend(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Total price of each customer's priced purchases."""
    return (daily_items(purchases, dishes).groupBy("customer_id")
            .agg(F.sum(_amount()).cast("long").alias("total_amount")))


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(d.price) AS BIGINT) AS total_amount
FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id
GROUP BY p.customer_id
"""


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, whatever was bought."""
    return (purchases.groupBy("customer_id")
            .agg(F.count_distinct("order_date").cast("long").alias("total_days")))


CUSTOMER_VISIT_DAYS_SQL = """
SELECT customer_id, CAST(COUNT(DISTINCT order_date) AS BIGINT) AS total_days
FROM diner_purchases GROUP BY customer_id
"""


def first_purchase(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each customer's first priced item: earliest day, then lowest product id."""
    return first_per_group(daily_items(purchases, dishes), ["customer_id"],
                           [F.col("order_date"), F.col("product_id")], ["product_name"])


FIRST_PURCHASE_SQL = """
SELECT customer_id, product_name FROM (
  SELECT p.customer_id, d.product_name,
         row_number() OVER (PARTITION BY p.customer_id
                            ORDER BY p.order_date, p.product_id) AS rn
  FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id) t
WHERE rn = 1
"""


def top_product(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """The most purchased menu item; ties go to the lowest product id."""
    counts = (purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("total_purchased"))
              .join(menu(dishes), "product_id", "inner"))
    return top_row(counts, F.desc("total_purchased"), F.asc("product_id")).select(
        "product_name", F.col("total_purchased").cast("long"))


TOP_PRODUCT_SQL = """
SELECT d.product_name, CAST(COUNT(*) AS BIGINT) AS total_purchased
FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id
GROUP BY d.product_id, d.product_name
ORDER BY total_purchased DESC, d.product_id
LIMIT 1
"""


def customer_favourite(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Each customer's most purchased item; ties go to the lowest product id."""
    counts = (daily_items(purchases, dishes)
              .groupBy("customer_id", "product_id", "product_name")
              .agg(F.sum("items").alias("bought")))
    return first_per_group(counts, ["customer_id"],
                           [-F.col("bought"), F.col("product_id")], ["product_name"])


CUSTOMER_FAVOURITE_SQL = """
SELECT customer_id, product_name FROM (
  SELECT customer_id, product_name,
         row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) AS rn
  FROM (SELECT p.customer_id, p.product_id, d.product_name, COUNT(*) AS n
        FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id
        GROUP BY p.customer_id, p.product_id, d.product_name) c) t
WHERE rn = 1
"""


def first_purchase_after_join(purchases: DataFrame, dishes: DataFrame,
                              members: DataFrame) -> DataFrame:
    """First item each member bought strictly after the join day (forward as-of)."""
    after = member_items(purchases, dishes, members).where(
        F.col("order_date") > F.col("join_date"))
    return first_per_group(after, ["customer_id"],
                           [F.col("order_date"), F.col("product_id")], ["product_name"])


FIRST_PURCHASE_AFTER_JOIN_SQL = """
SELECT customer_id, product_name FROM (
  SELECT p.customer_id, d.product_name,
         row_number() OVER (PARTITION BY p.customer_id
                            ORDER BY p.order_date, p.product_id) AS rn
  FROM diner_purchases p
  JOIN dishes d ON p.product_id = d.product_id
  JOIN loyalty_members m ON p.customer_id = m.customer_id
  WHERE p.order_date > m.join_date) t
WHERE rn = 1
"""


def last_purchase_before_join(purchases: DataFrame, dishes: DataFrame,
                              members: DataFrame) -> DataFrame:
    """Last item each member bought strictly before joining (backward as-of);
    of several on that day, the lowest product id."""
    before = member_items(purchases, dishes, members).where(
        F.col("order_date") < F.col("join_date"))
    return first_per_group(before, ["customer_id"],
                           [-F.datediff("order_date", F.lit(dt.date(1970, 1, 1))),
                            F.col("product_id")], ["product_name"])


LAST_PURCHASE_BEFORE_JOIN_SQL = """
SELECT customer_id, product_name FROM (
  SELECT p.customer_id, d.product_name,
         row_number() OVER (PARTITION BY p.customer_id
                            ORDER BY p.order_date DESC, p.product_id) AS rn
  FROM diner_purchases p
  JOIN dishes d ON p.product_id = d.product_id
  JOIN loyalty_members m ON p.customer_id = m.customer_id
  WHERE p.order_date < m.join_date) t
WHERE rn = 1
"""


def pre_membership_spend(purchases: DataFrame, dishes: DataFrame,
                         members: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before the join day."""
    before = member_items(purchases, dishes, members).where(
        F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.sum("items").cast("long").alias("total_items"),
        F.sum(_amount()).cast("long").alias("total_amount"))


PRE_MEMBERSHIP_SPEND_SQL = """
SELECT p.customer_id, CAST(COUNT(*) AS BIGINT) AS total_items,
       CAST(SUM(d.price) AS BIGINT) AS total_amount
FROM diner_purchases p
JOIN dishes d ON p.product_id = d.product_id
JOIN loyalty_members m ON p.customer_id = m.customer_id
WHERE p.order_date < m.join_date
GROUP BY p.customer_id
"""


def loyalty_points(purchases: DataFrame, dishes: DataFrame, rate: int = DEFAULT_RATE,
                   bonus_products: Iterable[int] = DEFAULT_BONUS_PRODUCTS,
                   multiplier: int = DEFAULT_MULTIPLIER) -> DataFrame:
    """``rate`` points per currency unit, times ``multiplier`` for bonus products."""
    factor = (F.when(F.col("product_id").isin(list(bonus_products)), F.lit(rate * multiplier))
              .otherwise(F.lit(rate)))
    return (daily_items(purchases, dishes).groupBy("customer_id")
            .agg(F.sum(_amount() * factor).cast("long").alias("points")))


LOYALTY_POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(d.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id
GROUP BY p.customer_id
"""


def promo_points_column(rate: int, multiplier: int, promo_days: int,
                        bonus_products: Iterable[int]) -> Column:
    """Points of one ``member_items`` row: doubled inside the promotion window
    (join day to join day + ``promo_days``) or for a bonus product, never both;
    base rate only when the join day is unknown."""
    in_window = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days))
    factor = (F.when(F.col("join_date").isNull(), F.lit(rate))
              .when(in_window, F.lit(rate * multiplier))
              .when(F.col("product_id").isin(list(bonus_products)), F.lit(rate * multiplier))
              .otherwise(F.lit(rate)))
    return _amount() * factor


def member_promo_points(purchases: DataFrame, dishes: DataFrame, members: DataFrame,
                        promo_days: int = DEFAULT_PROMO_DAYS,
                        until: dt.date | str | None = None, rate: int = DEFAULT_RATE,
                        multiplier: int = DEFAULT_MULTIPLIER,
                        bonus_products: Iterable[int] = DEFAULT_BONUS_PRODUCTS) -> DataFrame:
    """Members' points with a double-points window after joining.

    ``until`` (inclusive), when given, drops later purchases.
    """
    rows = member_items(purchases, dishes, members)
    if until is not None:
        rows = rows.where(F.col("order_date") <= F.lit(until).cast("date"))
    points = promo_points_column(rate, multiplier, promo_days, bonus_products)
    return rows.groupBy("customer_id").agg(F.sum(points).cast("long").alias("points"))


def member_promo_points_asked(purchases: DataFrame, dishes: DataFrame, members: DataFrame,
                              until: dt.date | str = ASKED_UNTIL) -> DataFrame:
    """A seven-day promotion week from the join day, up to a cut-off date."""
    return member_promo_points(purchases, dishes, members,
                               promo_days=ASKED_PROMO_DAYS, until=until)


_PROMO_SQL = """
SELECT p.customer_id,
       CAST(SUM(d.price * CASE
           WHEN m.join_date IS NULL THEN 10
           WHEN p.order_date BETWEEN m.join_date AND m.join_date + INTERVAL {days} DAY THEN 20
           WHEN p.product_id = 1 THEN 20
           ELSE 10 END) AS BIGINT) AS points
FROM diner_purchases p
JOIN dishes d ON p.product_id = d.product_id
JOIN loyalty_members m ON p.customer_id = m.customer_id
{where}
GROUP BY p.customer_id
"""
MEMBER_PROMO_POINTS_SQL = _PROMO_SQL.format(days=7, where="")
MEMBER_PROMO_POINTS_ASKED_SQL = _PROMO_SQL.format(
    days=6, where="WHERE p.order_date <= DATE '2025-01-31'")


def loyalty_points_statement(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """Per member and purchase day: amount spent, points earned and the balance so far.

    Days are summed up before they are put in order, so even the busiest
    member has one row per calendar day in the running balance.
    """
    points = promo_points_column(DEFAULT_RATE, DEFAULT_MULTIPLIER, DEFAULT_PROMO_DAYS, DEFAULT_BONUS_PRODUCTS)
    days = member_items(purchases, dishes, members).groupBy("customer_id", "order_date").agg(
        F.sum(_amount()).cast("long").alias("spent"), F.sum(points).cast("long").alias("earned"))
    so_far = Window.partitionBy("customer_id").orderBy("order_date")
    return days.withColumn("balance", F.sum("earned").over(so_far))


LOYALTY_POINTS_STATEMENT_SQL = """
WITH d AS (SELECT p.customer_id, p.order_date, CAST(SUM(d.price) AS BIGINT) AS spent,
                  CAST(SUM(d.price * CASE
                      WHEN m.join_date IS NULL THEN 10
                      WHEN p.order_date BETWEEN m.join_date AND m.join_date + INTERVAL 7 DAY THEN 20
                      WHEN p.product_id = 1 THEN 20
                      ELSE 10 END) AS BIGINT) AS earned
           FROM diner_purchases p
           JOIN dishes d ON p.product_id = d.product_id
           JOIN loyalty_members m ON p.customer_id = m.customer_id
           GROUP BY p.customer_id, p.order_date)
SELECT *, CAST(SUM(earned) OVER (PARTITION BY customer_id ORDER BY order_date) AS BIGINT) AS balance FROM d
"""


def dishes_bought_together(purchases: DataFrame, dishes: DataFrame) -> DataFrame:
    """Pairs of dishes bought by one customer on one day, with the lift over chance.

    Baskets with the same dishes are counted first, so pairs are made once per
    kind of basket, not once per basket.
    """
    bought = daily_items(purchases, dishes)
    baskets = bought.groupBy("customer_id", "order_date").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    firsts = kinds.select("n", "items", F.explode("items").alias("product_id"))
    pairs = (firsts.select("n", "product_id", F.explode("items").alias("other_product_id"))
             .where("product_id <= other_product_id")
             .groupBy("product_id", "other_product_id").agg(F.sum("n").alias("baskets")))
    # A dish paired with itself counts the baskets that hold it.
    single = pairs.where("product_id = other_product_id").join(dishes.select("product_id", "product_name"), "product_id")
    one = single.select("product_id", "product_name", F.col("baskets").alias("_one"))
    other = single.select("other_product_id", F.col("product_name").alias("other_product_name"), F.col("baskets").alias("_other"))
    every = kinds.agg(F.sum("n")).scalar()
    lift = F.col("baskets").cast("double") * every / (F.col("_one").cast("double") * F.col("_other"))
    return (pairs.where("product_id < other_product_id").join(one, "product_id").join(other, "other_product_id")
            .select("product_id", "product_name", "other_product_id", "other_product_name", "baskets", lift.alias("lift")))


DISHES_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT p.customer_id, p.order_date, d.product_id, d.product_name
           FROM diner_purchases p JOIN dishes d ON p.product_id = d.product_id),
s AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
t AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM b))
SELECT x.product_id, x.product_name, y.product_id AS other_product_id, y.product_name AS other_product_name,
       CAST(COUNT(*) AS BIGINT) AS baskets,
       CAST(COUNT(*) AS DOUBLE) * (SELECT n FROM t)
         / ((SELECT n FROM s WHERE s.product_id = x.product_id) * (SELECT n FROM s WHERE s.product_id = y.product_id)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id < y.product_id
GROUP BY x.product_id, x.product_name, y.product_id, y.product_name
"""
