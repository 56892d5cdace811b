"""Delivery performance: runner sign-ups, pickup waits, distances, speeds and
success rates.

Waits and distances are measured per picked-up order (``picked_up_orders``),
never per line, so an order of ten pizzas weighs as much as an order of one.
Speeds are exact decimals until the final cast, so rounding to two places
rounds the true mean.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import sunday_week, weeks_from
from orderlens.plans.feed import PICKED_UP_ORDERS_FRAGMENT, picked_up, picked_up_orders, speed_kmh

DEFAULT_ANCHOR = dt.date(2021, 1, 1)


def signups_by_week(runners: DataFrame) -> DataFrame:
    """Runners per Sunday-first week of the year (weeks of all years merged)."""
    return (runners.groupBy(sunday_week("registration_date").alias("weeks"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_runners")))


SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(strftime(registration_date, '%U') AS INTEGER) AS weeks,
       CAST(COUNT(*) AS BIGINT) AS total_runners
FROM runners GROUP BY 1
"""


def signups_by_week_asked(runners: DataFrame, anchor: dt.date | str = DEFAULT_ANCHOR) -> DataFrame:
    """Runners per seven-day period counted from ``anchor`` (the anchor day is week 1)."""
    return (runners.groupBy(weeks_from("registration_date", anchor).alias("weeks"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_runners")))


SIGNUPS_BY_WEEK_ASKED_SQL = """
SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) + 1 AS INTEGER)
         AS weeks,
       CAST(COUNT(*) AS BIGINT) AS total_runners
FROM runners GROUP BY 1
"""


def runner_pickup_minutes(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean whole-minute wait from order to pickup per runner, each order once."""
    return (picked_up_orders(lines, deliveries).groupBy("runner_id")
            .agg(F.avg("wait").cast("double").alias("runner_arrive")))


RUNNER_PICKUP_MINUTES_SQL = f"""
SELECT runner_id, AVG(wait) AS runner_arrive FROM ({PICKED_UP_ORDERS_FRAGMENT}) o GROUP BY runner_id
"""


def prep_time_by_order_size(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean wait by the number of pizzas in the order."""
    return (picked_up_orders(lines, deliveries).groupBy("total_pizza")
            .agg(F.avg("wait").cast("double").alias("avg_preptime"))
            .select(F.col("total_pizza").cast("long"), "avg_preptime"))


PREP_TIME_BY_ORDER_SIZE_SQL = f"""
SELECT CAST(total_pizza AS BIGINT) AS total_pizza, AVG(wait) AS avg_preptime
FROM ({PICKED_UP_ORDERS_FRAGMENT}) o GROUP BY total_pizza
"""


def mean_distance():
    """Mean of a decimal distance: the exact decimal sum over the count, as a double."""
    return F.try_divide(F.sum("distance").cast("double"), F.count("distance"))


def customer_avg_distance(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean distance over each customer's picked-up orders (NULL distances skipped)."""
    return (picked_up_orders(lines, deliveries).groupBy("customer_id")
            .agg(mean_distance().alias("avg_distance")))


CUSTOMER_AVG_DISTANCE_SQL = f"""
SELECT customer_id, CAST(SUM(distance) AS DOUBLE) / NULLIF(COUNT(distance), 0) AS avg_distance
FROM ({PICKED_UP_ORDERS_FRAGMENT}) o GROUP BY customer_id
"""


def pickup_time_range(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Longest and shortest order-to-pickup wait and their difference."""
    return (picked_up_orders(lines, deliveries)
            .agg(F.max("wait").alias("longest"), F.min("wait").alias("shortest"))
            .withColumn("difference", F.col("longest") - F.col("shortest")))


PICKUP_TIME_RANGE_SQL = f"""
SELECT MAX(wait) AS longest, MIN(wait) AS shortest, MAX(wait) - MIN(wait) AS difference
FROM ({PICKED_UP_ORDERS_FRAGMENT}) o
"""


def pickup_time_range_asked(deliveries: DataFrame) -> DataFrame:
    """Longest and shortest delivery duration of picked-up orders and their difference."""
    done = picked_up(deliveries).where(F.col("duration").isNotNull())
    return (done.agg(F.max("duration").alias("longest"), F.min("duration").alias("shortest"))
            .withColumn("difference", F.col("longest") - F.col("shortest")))


PICKUP_TIME_RANGE_ASKED_SQL = """
SELECT MAX(duration) AS longest, MIN(duration) AS shortest,
       MAX(duration) - MIN(duration) AS difference
FROM deliveries WHERE pickup_time IS NOT NULL AND duration IS NOT NULL
"""


def runner_avg_speed(deliveries: DataFrame) -> DataFrame:
    """Per runner, the mean of per-order speeds over all rows, to 2 decimals."""
    return (deliveries.groupBy("runner_id")
            .agg(F.round(F.avg(speed_kmh()), 2).cast("double").alias("avg_speed")))


RUNNER_AVG_SPEED_SQL = """
SELECT runner_id, round(AVG(distance * 60 / NULLIF(duration, 0)), 2) AS avg_speed
FROM deliveries GROUP BY runner_id
"""


def runner_avg_speed_asked(deliveries: DataFrame) -> DataFrame:
    """Speed of every picked-up delivery, to 2 decimals."""
    return picked_up(deliveries).select(
        "runner_id", "order_id", F.round(speed_kmh(), 2).cast("double").alias("speed"))


RUNNER_AVG_SPEED_ASKED_SQL = """
SELECT runner_id, order_id, round(distance * 60 / NULLIF(duration, 0), 2) AS speed
FROM deliveries WHERE pickup_time IS NOT NULL
"""


def runner_success_rate(deliveries: DataFrame) -> DataFrame:
    """Whole percent of each runner's assigned orders that were picked up."""
    share = F.try_divide(F.count("pickup_time") * F.lit(100), F.count(F.lit(1)))
    return deliveries.groupBy("runner_id").agg(
        F.round(share, 0).cast("double").alias("delivery_percentage"))


RUNNER_SUCCESS_RATE_SQL = """
SELECT runner_id, round(100.0 * COUNT(pickup_time) / COUNT(*), 0) AS delivery_percentage
FROM deliveries GROUP BY runner_id
"""


def runner_scorecard(runners: DataFrame, deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per registered runner: workload, success, waits, distance and speed."""
    done = F.col("pickup_time").isNotNull()
    work = deliveries.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(done).alias("picked_up"),
        F.sum(F.when(done, F.col("distance"))).alias("total_distance"),
        F.avg(F.when(done, speed_kmh())).cast("double").alias("avg_speed"))
    waits = (picked_up_orders(lines, deliveries).groupBy("runner_id")
             .agg(F.avg("wait").cast("double").alias("avg_wait")))
    card = runners.select("runner_id", "registration_date").join(work, "runner_id", "left") \
        .join(waits, "runner_id", "left")
    assigned = F.coalesce(F.col("assigned"), F.lit(0)).cast("long")
    return card.select(
        "runner_id", "registration_date",
        assigned.alias("assigned"),
        F.coalesce(F.col("picked_up"), F.lit(0)).cast("long").alias("picked_up"),
        F.try_divide(F.col("picked_up") * F.lit(100.0), F.col("assigned")).cast("double")
        .alias("success_pct"),
        F.col("total_distance").cast("decimal(15,1)").alias("total_distance"),
        "avg_wait", "avg_speed")


RUNNER_SCORECARD_SQL = f"""
WITH work AS (
  SELECT runner_id, COUNT(*) AS assigned, COUNT(pickup_time) AS picked_up,
         SUM(CASE WHEN pickup_time IS NOT NULL THEN distance END) AS total_distance,
         AVG(CASE WHEN pickup_time IS NOT NULL THEN distance * 60 / NULLIF(duration, 0) END)
           AS avg_speed
  FROM deliveries GROUP BY runner_id),
waits AS (SELECT runner_id, AVG(wait) AS avg_wait FROM ({PICKED_UP_ORDERS_FRAGMENT}) o
          GROUP BY runner_id)
SELECT r.runner_id, r.registration_date,
       CAST(COALESCE(w.assigned, 0) AS BIGINT) AS assigned,
       CAST(COALESCE(w.picked_up, 0) AS BIGINT) AS picked_up,
       100.0 * w.picked_up / NULLIF(w.assigned, 0) AS success_pct,
       CAST(w.total_distance AS DECIMAL(15,1)) AS total_distance,
       a.avg_wait, w.avg_speed
FROM runners r LEFT JOIN work w ON r.runner_id = w.runner_id
LEFT JOIN waits a ON r.runner_id = a.runner_id
"""


def fleet_peak_by_day(deliveries: DataFrame) -> DataFrame:
    """Per date: runners on the road, the most at one moment, and the first such moment.

    Trips are cut at midnight, and what a runner's earlier trips of the day
    cover already is cut off, so each runner counts once at any moment. Runners
    leaving and coming back are then summed per moment and added up per date.
    """
    trips = deliveries.where("pickup_time is not null and duration > 0").select(
        "runner_id", F.col("pickup_time").alias("leaves"),
        (F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration"))).alias("returns"))
    last_day = F.to_date(F.col("returns") - F.expr("INTERVAL '0.000001' SECOND"))
    days = trips.select("*", F.explode(F.sequence(F.to_date("leaves"), last_day)).alias("trip_date"))
    pieces = days.select(
        "runner_id", "trip_date", F.greatest("leaves", F.col("trip_date").cast("timestamp_ntz")).alias("leaves"),
        F.least("returns", F.date_add("trip_date", 1).cast("timestamp_ntz")).alias("returns"))
    earlier = (Window.partitionBy("runner_id", "trip_date").orderBy("leaves", "returns")
               .rowsBetween(Window.unboundedPreceding, -1))
    apart = (pieces.withColumn("covered", F.max("returns").over(earlier))
             .withColumn("leaves", F.greatest("leaves", "covered")).where("leaves < returns"))
    new_runner = F.col("covered").isNull().cast("int")
    moments = (apart.select("trip_date", F.explode(F.array(
                   F.struct(F.col("leaves").alias("at"), F.lit(1).alias("change"), new_runner.alias("new")),
                   F.struct(F.col("returns").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("new")))).alias("m"))
               .groupBy("trip_date", "m.at").agg(F.sum("m.change").alias("change"), F.sum("m.new").alias("new")))
    on_road = moments.withColumn("on_road", F.sum("change").over(Window.partitionBy("trip_date").orderBy("at")))
    return on_road.groupBy("trip_date").agg(
        F.sum("new").cast("long").alias("runners"), F.max("on_road").cast("long").alias("peak_runners"),
        F.min_by("at", F.struct(-F.col("on_road"), F.col("at"))).alias("peak_time"))


FLEET_PEAK_BY_DAY_SQL = """
WITH t AS (SELECT runner_id, pickup_time AS a, pickup_time + to_minutes(duration) AS b
           FROM deliveries WHERE pickup_time IS NOT NULL AND duration > 0),
d AS (SELECT runner_id, a, b, CAST(unnest(generate_series(date_trunc('day', a),
             date_trunc('day', b - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS DATE) AS trip_date FROM t),
p AS (SELECT runner_id, trip_date, greatest(a, CAST(trip_date AS TIMESTAMP)) AS a, b FROM d),
m AS (SELECT DISTINCT trip_date, a AS moment FROM p),
c AS (SELECT m.trip_date, m.moment, COUNT(DISTINCT p.runner_id) AS n
      FROM m JOIN p ON p.trip_date = m.trip_date AND p.a <= m.moment AND m.moment < p.b
      GROUP BY m.trip_date, m.moment)
SELECT c.trip_date, (SELECT CAST(COUNT(DISTINCT runner_id) AS BIGINT) FROM p WHERE p.trip_date = c.trip_date) AS runners,
       CAST(MAX(n) AS BIGINT) AS peak_runners, first(moment ORDER BY n DESC, moment) AS peak_time
FROM c GROUP BY c.trip_date
"""
