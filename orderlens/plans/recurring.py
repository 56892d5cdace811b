"""Recurring revenue of the subscription service, month by month.

What counts is the plan a subscriber holds at a month's end. Only months in
which a subscriber's plan changes are looked at; a running sum over the monthly
totals carries everybody else along, so no row is made per subscriber and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import month_start
from orderlens.operators.lookup import bounded_broadcast
from orderlens.plans.journeys import EVENTS_FRAGMENT, plan_events, with_neighbour_events
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS

MONEY = "decimal(38,2)"


def month_end_plans(plan_changes: DataFrame) -> DataFrame:
    """The last plan of every subscriber and month with an event."""
    last = F.max(F.struct("start_time", "seq", "plan_name"))
    return (plan_events(plan_changes).groupBy("customer_id", month_start("start_time").alias("month"))
            .agg(last.alias("last")).select("customer_id", "month", "last.plan_name"))


def _months(plan_changes: DataFrame) -> DataFrame:
    """All months from the earliest event to the latest, without gaps."""
    first, last = month_start(F.min("start_time")), month_start(F.max("start_time"))
    span = plan_changes.agg(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")).alias("months"))
    return span.select(F.explode("months").alias("month"))


def plan_revenue_by_month(plan_changes: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Subscribers and monthly revenue of every priced plan that somebody holds at a month's end."""
    before = F.lag("plan_name").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = month_end_plans(plan_changes).withColumn("before", before)
    changes = (moves.select("month", F.explode(F.array(
                   F.struct(F.col("plan_name"), F.lit(1).alias("n")),
                   F.struct(F.col("before").alias("plan_name"), F.lit(-1).alias("n")))).alias("m"))
               .groupBy("month", "m.plan_name").agg(F.sum("m.n").alias("n")))
    months = _months(plan_changes).agg(F.collect_list("month")).scalar()
    grid = plan_prices.select("plan_name", "monthly_price", F.explode(months).alias("month"))
    so_far = Window.partitionBy("plan_name").orderBy("month")
    held = grid.join(changes, ["month", "plan_name"], "left").withColumn(
        "subscribers", F.coalesce(F.sum("n").over(so_far), F.lit(0)).cast("long"))
    return held.where("subscribers > 0").select(
        "month", "plan_name", "subscribers", (F.col("subscribers") * F.col("monthly_price")).cast(MONEY).alias("revenue"))


_MONTH_ENDS_FRAGMENT = f"""
ev AS ({EVENTS_FRAGMENT}),
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(start_time)),
                                              date_trunc('month', MAX(start_time)), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM ev),
held AS (SELECT m.month, ev.customer_id, last(ev.plan_name ORDER BY ev.start_time, ev.seq) AS plan_name
         FROM months m JOIN ev ON ev.start_time < m.month + INTERVAL 1 MONTH
         GROUP BY m.month, ev.customer_id)
"""
PLAN_REVENUE_BY_MONTH_SQL = f"""
WITH {_MONTH_ENDS_FRAGMENT}
SELECT h.month, h.plan_name, CAST(COUNT(*) AS BIGINT) AS subscribers,
       CAST(COUNT(*) * p.monthly_price AS DECIMAL(38,2)) AS revenue
FROM held h JOIN plan_prices p ON p.plan_name = h.plan_name
GROUP BY h.month, h.plan_name, p.monthly_price
"""


def recurring_revenue_movements(plan_changes: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Per month, what started, upgraded, downgraded and ended between opening and closing revenue."""
    prices = bounded_broadcast(plan_prices.select("plan_name", "monthly_price"), LOOKUP_ROW_LIMITS["plan_prices"])
    history = Window.partitionBy("customer_id").orderBy("month")
    values = (month_end_plans(plan_changes).join(prices, "plan_name", "left")
              .withColumn("new", F.coalesce("monthly_price", F.lit(0).cast("decimal(8,2)")))
              .withColumn("old", F.coalesce(F.lag("new").over(history), F.lit(0).cast("decimal(8,2)"))))
    old, new = F.col("old"), F.col("new")

    def total(case: Column, amount: Column) -> Column:
        return F.sum(F.when(case, amount))

    moved = values.groupBy("month").agg(
        total(old == 0, new).alias("started"), total((old > 0) & (new > old), new - old).alias("upgraded"),
        total((new > 0) & (new < old), old - new).alias("downgraded"), total(new == 0, old).alias("ended"))
    names = ["started", "upgraded", "downgraded", "ended"]
    rows = _months(plan_changes).join(moved, "month", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in names])
    change = F.col("started") + F.col("upgraded") - F.col("downgraded") - F.col("ended")
    # One row per month, so the running total fits one task at any volume.
    closing = F.sum(change).over(Window.orderBy("month")).cast(MONEY)
    return rows.withColumn("closing", closing).select(
        "month", (F.col("closing") - change).cast(MONEY).alias("opening"), *names, "closing")


RECURRING_REVENUE_MOVEMENTS_SQL = f"""
WITH {_MONTH_ENDS_FRAGMENT},
v AS (SELECT h.month, h.customer_id, COALESCE(p.monthly_price, 0) AS new
      FROM held h LEFT JOIN plan_prices p ON p.plan_name = h.plan_name),
w AS (SELECT month, new, COALESCE(lag(new) OVER (PARTITION BY customer_id ORDER BY month), 0) AS old FROM v)
SELECT month, CAST(SUM(old) AS DECIMAL(38,2)) AS opening,
       CAST(COALESCE(SUM(new) FILTER (WHERE old = 0), 0) AS DECIMAL(38,2)) AS started,
       CAST(COALESCE(SUM(new - old) FILTER (WHERE old > 0 AND new > old), 0) AS DECIMAL(38,2)) AS upgraded,
       CAST(COALESCE(SUM(old - new) FILTER (WHERE new > 0 AND new < old), 0) AS DECIMAL(38,2)) AS downgraded,
       CAST(COALESCE(SUM(old) FILTER (WHERE new = 0), 0) AS DECIMAL(38,2)) AS ended,
       CAST(SUM(new) AS DECIMAL(38,2)) AS closing
FROM w GROUP BY month
"""


def subscription_invoices(plan_changes: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Every bill that has fallen due so far. Bills follow the day on which the plan began, or the month's last day."""
    prices = bounded_broadcast(plan_prices.where("billing_months >= 1"), LOOKUP_ROW_LIMITS["plan_prices"])
    last = plan_changes.agg(F.max("start_time")).scalar()
    held = (with_neighbour_events(plan_events(plan_changes), ["start_time"]).join(prices, "plan_name")
            .withColumn("until", F.coalesce("next_start_time", last)))
    months = 12 * (F.year("until") - F.year("start_time")) + F.month("until") - F.month("start_time")
    bills = held.select("*", F.explode(F.sequence(F.lit(1), F.floor(months / F.col("billing_months")).cast("int") + 1)).alias("bill_number"))
    due = F.col("start_time") + F.make_ym_interval(F.lit(0), (F.col("bill_number") - 1) * F.col("billing_months"))
    return (bills.withColumn("due_time", due)
            .where((F.col("due_time") < F.col("until")) | F.col("next_start_time").isNull() & (F.col("due_time") == F.col("until")))
            .select("customer_id", "seq", "bill_number", "plan_name", "due_time",
                    (F.col("monthly_price") * F.col("billing_months")).cast("decimal(18,2)").alias("amount")))


SUBSCRIPTION_INVOICES_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
t AS (SELECT *, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time, seq) AS next_start FROM ev),
b AS (SELECT t.*, p.monthly_price, p.billing_months, unnest(range(1, 400)) AS n FROM t JOIN plan_prices p USING (plan_name)
      WHERE p.billing_months >= 1),
d AS (SELECT *, start_time + to_months(CAST((n - 1) * billing_months AS INTEGER)) AS due_time FROM b)
SELECT customer_id, seq, CAST(n AS INTEGER) AS bill_number, plan_name, due_time,
       CAST(monthly_price * billing_months AS DECIMAL(18,2)) AS amount
FROM d WHERE due_time < next_start OR next_start IS NULL AND due_time <= (SELECT MAX(start_time) FROM ev)
"""
