"""Streaming and incremental versions of the reports, built on ``PartitionRecompute``.

Every job reads its feed with ``readStream`` (a folder or a file pattern of
Parquet files; new files are new arrivals), keeps its partial rows and its
result under one ``root`` folder, and returns the result table as stored.

* ``daily_order_summary``: the result is partitioned by order date and the
  partial rows by order month; a late line re-derives the summary of its own
  date only.
* ``stream_volume_by_hour``: partitions are months of order time holding hourly
  windows.
* ``order_status_stream``: partitions are ranges of order numbers.
* ``stream_order_sessions``, ``stream_plan_transitions``, ``current_plans``:
  partitions are hash buckets of ``customer_id``; a customer's whole history
  is in one bucket, so a late event re-derives exactly the customers that
  share its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.clock import calendar_date, hour_start
from orderlens.functions.text import canonical_code
from orderlens.operators.sessions import sessionize
from orderlens.plans.journeys import (EVENTS_FRAGMENT, PLAN_TRANSITIONS_SQL, counts_from_steps,
                                      with_previous_plan)
from orderlens.plans.revenue import ASKED_DEFAULT_PRICE, ASKED_PRICES, line_price
from orderlens.streaming.recompute import PartitionRecompute

BUCKET = "bucket"
DEFAULT_BUCKETS = 64
SESSION_GAP_MINUTES = 30
ACTIVE_DAYS = 28
#: Sketches with 2 ** 14 counters have a standard error below 1%.
SKETCH_BITS = 14
PART, ORDERS_PER_PART = "part", 1 << 18
DELIVERY = "struct<pickup_time:timestamp_ntz,runner_id:bigint>"


def customer_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


# Daily order summary ------------------------------------------------------------

def daily_order_summary(spark: SparkSession, lines_stream: DataFrame, deliveries: DataFrame,
                        root: str, available_now: bool = True) -> DataFrame:
    """Daily fact table of orders, pizzas, deliveries, cancellations and revenue,
    partitioned by ``order_date``; each run rewrites only the dates touched by
    newly received lines or by deliveries that are new or have changed."""

    def to_partials(batch: DataFrame) -> DataFrame:
        per_order = batch.groupBy(calendar_date("order_time").alias("order_date"), "order_id").agg(
            F.count("pizza_id").alias("pizzas"),
            F.sum(line_price(ASKED_PRICES, ASKED_DEFAULT_PRICE)).alias("value"))
        return per_order.withColumn("order_month", F.trunc("order_date", "month"))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("order_month", "order_date", "order_id").agg(
            F.sum("pizzas").alias("pizzas"), F.sum("value").cast("long").alias("value"))

    def finish(per_order: DataFrame) -> DataFrame:
        status = deliveries.select("order_id", F.col("pickup_time").isNotNull().alias("_done"))
        rows = per_order.join(status, "order_id", "left")
        done = F.coalesce(F.col("_done"), F.lit(False))
        return rows.groupBy("order_date").agg(
            F.count(F.lit(1)).cast("long").alias("orders"),
            F.sum("pizzas").cast("long").alias("pizzas"),
            F.count_if(done).cast("long").alias("delivered_orders"),
            F.count_if(F.col("_done") == F.lit(False)).cast("long").alias("cancelled_orders"),
            F.coalesce(F.sum(F.when(done, F.col("value"))), F.lit(0)).cast("long")
            .alias("revenue"))

    job = PartitionRecompute(spark, root, lines_stream.schema, "order_date", to_partials, merge, finish,
                             partials_col="order_month")
    rerun = job.has_result()
    job.run(lines_stream, available_now)
    if rerun and available_now:
        job.refresh()
    return job.result().select("order_date", "orders", "pizzas", "delivered_orders",
                               "cancelled_orders", "revenue")


# Hourly volume --------------------------------------------------------------------

def stream_volume_by_hour(spark: SparkSession, lines_stream: DataFrame, root: str,
                          available_now: bool = True) -> DataFrame:
    """Orders and pizzas per one-hour window of order time; late lines still count."""

    def to_partials(batch: DataFrame) -> DataFrame:
        return (batch.withColumn("window_start", hour_start("order_time"))
                .groupBy(F.trunc(F.to_date("window_start"), "month").alias("window_month"),
                         "window_start", "order_id")
                .agg(F.count("pizza_id").alias("pizzas")))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("window_month", "window_start", "order_id").agg(F.sum("pizzas").alias("pizzas"))

    def finish(per_order: DataFrame) -> DataFrame:
        return per_order.groupBy("window_month", "window_start").agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("pizzas").cast("long").alias("pizzas"))

    job = PartitionRecompute(spark, root, lines_stream.schema, "window_month", to_partials, merge, finish)
    job.run(lines_stream, available_now)
    return job.result().select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL '1' HOUR")).alias("window_end"),
        "orders", "pizzas")


# Order sessions -------------------------------------------------------------------

def order_sessions(orders: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions from per-(customer, order) rows holding ``order_time`` and ``pizzas``."""
    times = orders.groupBy("customer_id", "order_time").agg(F.count(F.lit(1)).alias("_n"))
    numbered = sessionize(times.select("customer_id", "order_time"), "customer_id",
                          "order_time", gap_minutes)
    tagged = orders.join(numbered, ["customer_id", "order_time"], "inner")
    return tagged.groupBy("customer_id", "session_no").agg(
        F.min("order_time").alias("session_start"),
        (F.max("order_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
        .alias("session_end"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("pizzas").cast("long").alias("pizzas"))


def stream_order_sessions(spark: SparkSession, lines_stream: DataFrame, root: str,
                          gap_minutes: int = SESSION_GAP_MINUTES, buckets: int = DEFAULT_BUCKETS,
                          available_now: bool = True) -> DataFrame:
    """Sessions of each customer's orders: orders less than ``gap_minutes`` apart
    share a session. Late lines may merge or extend sessions."""

    def to_partials(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("customer_id", "order_id", "order_time")
                .agg(F.count("pizza_id").alias("pizzas"))
                .withColumn(BUCKET, customer_bucket(buckets)))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(BUCKET, "customer_id", "order_id", "order_time").agg(F.sum("pizzas").alias("pizzas"))

    def finish(orders: DataFrame) -> DataFrame:
        return order_sessions(orders, gap_minutes).withColumn(BUCKET, customer_bucket(buckets))

    job = PartitionRecompute(spark, root, lines_stream.schema, BUCKET, to_partials, merge, finish)
    job.run(lines_stream, available_now)
    return job.result().select("customer_id", "session_start", "session_end", "orders", "pizzas")


# Plan changes -------------------------------------------------------------------

def _event_partials(buckets: int):
    def to_partials(batch: DataFrame) -> DataFrame:
        return (batch.select("customer_id", "start_time", "seq",
                             canonical_code("plan_name").alias("plan_name"))
                .withColumn(BUCKET, customer_bucket(buckets)))
    return to_partials


def _distinct_events(partials: DataFrame) -> DataFrame:
    return partials.dropDuplicates([BUCKET, "customer_id", "seq"])


def stream_plan_transitions(spark: SparkSession, changes_stream: DataFrame, root: str,
                            buckets: int = DEFAULT_BUCKETS,
                            available_now: bool = True) -> DataFrame:
    """Plan transition counts kept right while events arrive late and repeated.

    The stored result holds each customer's distinct (plan, previous plan)
    steps; the counts are a small aggregate over it.
    """

    def finish(events: DataFrame) -> DataFrame:
        steps = with_previous_plan(events)
        return steps.select(BUCKET, "customer_id", "plan_name", "previous_plan").distinct()

    job = PartitionRecompute(spark, root, changes_stream.schema, BUCKET, _event_partials(buckets), _distinct_events, finish)
    job.run(changes_stream, available_now)
    return counts_from_steps(job.result())


def current_plans(spark: SparkSession, changes_stream: DataFrame, root: str,
                  buckets: int = DEFAULT_BUCKETS, available_now: bool = True) -> DataFrame:
    """Upsert of every customer's current plan: the latest event by start time,
    then seq. A late event with an earlier start never replaces a later one."""

    def latest_event(partials: DataFrame) -> DataFrame:
        latest = partials.groupBy(BUCKET, "customer_id").agg(
            F.max(F.struct("start_time", "seq", "plan_name")).alias("_last"))
        return latest.select(BUCKET, "customer_id", "_last.*")

    job = PartitionRecompute(spark, root, changes_stream.schema, BUCKET, _event_partials(buckets), latest_event, lambda plans: plans)
    job.run(changes_stream, available_now)
    return job.result().select("customer_id", "plan_name", "start_time", "seq")


# Order board -----------------------------------------------------------------------

def order_status(orders: DataFrame) -> DataFrame:
    """Status of every order from per-order rows with ``delivery``, which is null without a deliveries row."""
    return orders.select(
        "order_id",
        F.when(F.col("delivery").isNull(), "waiting").when(F.col("delivery.pickup_time").isNull(), "cancelled").otherwise("picked up").alias("status"),
        "order_time", "pizzas", "delivery.runner_id", "delivery.pickup_time")


def order_status_stream(spark: SparkSession, lines_stream: DataFrame, deliveries_stream: DataFrame, root: str,
                        orders_per_part: int = ORDERS_PER_PART, available_now: bool = True) -> DataFrame:
    """Order board: one row per order, upserted as order lines and delivery records arrive in any order.

    Both feeds run in one streaming query, so one checkpoint covers them and a row
    counts once after a stop. Order numbers grow with time: partitions are ranges
    of them, and a batch rewrites those of the latest orders and of late arrivals.
    """
    lines = lines_stream.select(
        "order_id", "order_time", F.when(F.col("pizza_id").isNotNull(), 1).otherwise(0).cast("long").alias("pizzas"),
        F.lit(None).cast(DELIVERY).alias("delivery"))
    deliveries = deliveries_stream.select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"), F.lit(0).cast("long").alias("pizzas"),
        F.struct("pickup_time", "runner_id").cast(DELIVERY).alias("delivery"))
    feed = lines.unionByName(deliveries).where("order_id is not null")

    def to_partials(batch: DataFrame) -> DataFrame:
        return batch.withColumn(PART, F.floor(F.col("order_id") / orders_per_part))

    def merge(partials: DataFrame) -> DataFrame:
        # A record that was sent again with a pickup time replaces the one without.
        return partials.groupBy(PART, "order_id").agg(
            F.min("order_time").alias("order_time"), F.sum("pizzas").alias("pizzas"), F.max("delivery").alias("delivery"))

    job = PartitionRecompute(spark, root, feed.schema, PART, to_partials, merge, lambda orders: order_status(orders).withColumn(
        PART, F.floor(F.col("order_id") / orders_per_part)))
    job.run(feed, available_now)
    return job.result().select("order_id", "status", "order_time", "pizzas", "runner_id", "pickup_time")


# Active customers ------------------------------------------------------------------

def rolling_active_customers(spark: SparkSession, lines_stream: DataFrame, root: str, available_now: bool = True) -> DataFrame:
    """Estimated distinct customers of the last 28 dates, for every date of the feed.

    One sketch of the customers of each order date is stored. A run reads new lines
    only, merges them into the sketches of their dates, and estimates from merged
    sketches, in which a customer of several dates counts once.
    """
    def to_partials(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(calendar_date("order_time").alias("order_date"))
                .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
                .withColumn("order_month", F.trunc("order_date", "month")))

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("order_month", "order_date").agg(F.hll_union_agg("customers").alias("customers"))

    job = PartitionRecompute(spark, root, lines_stream.schema, "order_month", to_partials, merge, lambda days: days)
    job.run(lines_stream, available_now)
    days = job.result()
    last = days.agg(F.max("order_date")).scalar()
    dates = days.agg(F.sequence(F.min("order_date"), F.max("order_date")).alias("dates")).select(F.explode("dates").alias("active_date"))
    counted = F.sequence("order_date", F.least(F.date_add("order_date", ACTIVE_DAYS - 1), last))
    active = (days.select("customers", F.explode(counted).alias("active_date"))
              .groupBy("active_date").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("estimate")))
    return dates.join(active, "active_date", "left").select(
        "active_date", F.coalesce("estimate", F.lit(0)).cast("long").alias("customers_estimate"))


# Result SQL: the streamed results must equal these batch answers.
STREAM_PLAN_TRANSITIONS_SQL = PLAN_TRANSITIONS_SQL

STREAM_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', order_time) AS window_start,
       date_trunc('hour', order_time) + INTERVAL 1 HOUR AS window_end,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(pizza_id) AS BIGINT) AS pizzas
FROM pizza_lines GROUP BY 1, 2
"""

STREAM_ORDER_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT customer_id, order_time FROM pizza_lines),
g AS (SELECT customer_id, order_time,
             CASE WHEN lag(order_time) OVER w IS NULL
                       OR order_time - lag(order_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END
               AS is_start
      FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)),
n AS (SELECT customer_id, order_time,
             SUM(is_start) OVER (PARTITION BY customer_id ORDER BY order_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM g)
SELECT l.customer_id, MIN(l.order_time) AS session_start,
       MAX(l.order_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders, CAST(COUNT(l.pizza_id) AS BIGINT) AS pizzas
FROM pizza_lines l JOIN n ON n.customer_id = l.customer_id AND n.order_time = l.order_time
GROUP BY l.customer_id, n.session_no
"""

CURRENT_PLANS_STREAM_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT})
SELECT customer_id, last(plan_name ORDER BY start_time, seq) AS plan_name,
       last(start_time ORDER BY start_time, seq) AS start_time,
       last(seq ORDER BY start_time, seq) AS seq
FROM ev GROUP BY customer_id
"""

ORDER_STATUS_STREAM_SQL = """
WITH l AS (SELECT order_id, MIN(order_time) AS order_time, COUNT(pizza_id) AS pizzas FROM pizza_lines GROUP BY order_id)
SELECT order_id,
       CASE WHEN d.order_id IS NULL THEN 'waiting' WHEN d.pickup_time IS NULL THEN 'cancelled' ELSE 'picked up' END AS status,
       l.order_time, CAST(COALESCE(l.pizzas, 0) AS BIGINT) AS pizzas, d.runner_id, d.pickup_time
FROM l FULL JOIN deliveries d USING (order_id)
"""
