"""What subscribers' plan histories tell: as known in the past, until they churn, and by common routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import days_between
from orderlens.functions.text import PAID_PLANS
from orderlens.plans.journeys import CHURN, EVENTS_FRAGMENT, plan_events
from orderlens.session import shared_dir

#: A route is common if this share of all subscribers follows it.
COMMON_SHARE = 0.01
_SPANS = "array<struct<end_time:timestamp_ntz,known_from:timestamp_ntz>>"


def plan_history_as_known(plan_changes: DataFrame) -> DataFrame:
    """Every event with its end, for each span of time in which we knew that end.

    An event ends when the next one starts that has arrived so far. Of the events
    after it, those count that arrived before all events between them and it;
    going away from the event, they lead back in time. The changes of one
    subscriber are few, so they are handled as one row.
    """
    history = F.array_sort(F.collect_list(F.struct("start_time", "seq", "ingested_at", "plan_name")))
    events = (plan_events(plan_changes).groupBy("customer_id").agg(history.alias("history"))
              .select("customer_id", "history", F.posexplode("history").alias("place", "own")))
    arrived = F.col("own.ingested_at")

    def look(state: Column, later: Column) -> Column:
        """Add the next known end; ``spans`` runs from the present back to the event's arrival."""
        spans, lowest = state["spans"], state["lowest"]
        span = F.struct(later["start_time"].alias("end_time"), F.greatest(later["ingested_at"], arrived).alias("known_from"))
        same = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end_time"] == later["start_time"])
        kept = F.when(same, F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0)))).otherwise(spans)
        news = lowest.isNull() | (lowest > arrived) & (later["ingested_at"] < lowest)
        return F.when(news, F.struct(F.concat(kept, F.array(span)).cast(_SPANS).alias("spans"), later["ingested_at"].alias("lowest"))).otherwise(state)

    start = F.struct(F.array().cast(_SPANS).alias("spans"), F.lit(None).cast("timestamp_ntz").alias("lowest"))
    later = F.slice("history", F.col("place") + 2, F.size("history"))
    found = events.select("customer_id", "own", F.aggregate(later, start, look).alias("found"))
    # Before anything after the event had arrived, it had no end.
    endless = F.array(F.struct(F.lit(None).cast("timestamp_ntz").alias("end_time"), arrived.alias("known_from"))).cast(_SPANS)
    spans = F.when(F.col("found.lowest") <= arrived, F.col("found.spans")).otherwise(F.concat("found.spans", endless))
    placed = found.select("customer_id", "own", spans.alias("spans")).select(
        "customer_id", "own", "spans", F.posexplode("spans").alias("place", "span"))
    return placed.select(
        "customer_id", "own.seq", "own.plan_name", "own.start_time", "span.end_time", "span.known_from",
        F.when(F.col("place") > 0, F.get("spans", F.col("place") - 1)["known_from"]).alias("known_to"))


def subscriber_survival(plan_changes: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per first paid plan: who still subscribes counts for the days seen so far."""
    events = plan_events(plan_changes).withColumn("at", F.struct("start_time", "seq"))
    entered = (events.where(F.col("plan_name").isin(PAID_PLANS)).groupBy("customer_id")
               .agg(F.min(F.struct("start_time", "seq", "plan_name")).alias("first"))
               .select("customer_id", F.struct("first.start_time", "first.seq").alias("entered"), "first.plan_name"))
    churned = events.where(F.col("plan_name") == CHURN).select("customer_id", "at")
    left = (entered.join(churned, "customer_id", "left").groupBy("customer_id", "plan_name", "entered")
            .agg(F.min(F.when(F.col("at") > F.col("entered"), F.col("at"))).alias("left")))
    end = plan_changes.agg(F.max("start_time")).scalar()
    stays = left.select("plan_name", F.col("left").isNotNull().alias("churned"),
                        days_between(F.col("entered.start_time"), F.coalesce("left.start_time", end)).alias("days"))
    by_days = stays.groupBy("plan_name", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("churned").alias("churned"))
    # From here on there is one row per plan and day at most.
    longest = Window.partitionBy("plan_name").orderBy(F.desc("days"))
    so_far = Window.partitionBy("plan_name").orderBy("days")
    return (by_days.withColumn("at_risk", F.sum("n").over(longest)).where("churned > 0")
            .select("plan_name", "days", "at_risk", "churned",
                    F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far).alias("survival")))


SUBSCRIBER_SURVIVAL_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_time, seq) AS place FROM ev),
entered AS (SELECT customer_id, MIN(place) AS place FROM numbered
            WHERE plan_name IN ('basic monthly', 'pro monthly', 'pro annual') GROUP BY customer_id),
stays AS (SELECT n.customer_id, n.plan_name, n.start_time,
                 (SELECT MIN(c.start_time) FROM numbered c
                  WHERE c.customer_id = n.customer_id AND c.plan_name = 'churn' AND c.place > n.place) AS left_at
          FROM entered e JOIN numbered n ON n.customer_id = e.customer_id AND n.place = e.place),
d AS (SELECT plan_name, left_at IS NOT NULL AS churned,
             CAST(trunc((epoch_us(COALESCE(left_at, (SELECT MAX(start_time) FROM ev))) - epoch_us(start_time)) / 86400000000) AS BIGINT) AS days
      FROM stays),
steps AS (SELECT plan_name, days, COUNT(*) FILTER (churned) AS churned,
                 SUM(COUNT(*)) OVER (PARTITION BY plan_name ORDER BY days DESC) AS at_risk
          FROM d GROUP BY plan_name, days)
SELECT plan_name, days, CAST(at_risk AS BIGINT) AS at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY plan_name ORDER BY days) AS survival
FROM steps WHERE churned > 0
"""


def journey_patterns(plan_changes: DataFrame, common_share: float = COMMON_SHARE) -> DataFrame:
    """Routes through two or more different plans that many subscribers follow, detours allowed.

    Routes grow by one plan at a time, and only common ones grow on: whoever
    follows a route also follows it without its last plan. For each subscriber
    and route, only the earliest moment of completion is kept.
    """
    shared_dir(plan_changes.sparkSession)
    events = plan_events(plan_changes).select("customer_id", "plan_name", F.struct("start_time", "seq").alias("at")).checkpoint()
    least = common_share * events.select("customer_id").distinct().count()
    followed = events.groupBy("customer_id", F.array("plan_name").alias("route")).agg(F.min("at").alias("done"))
    counted, found = None, None
    while True:
        followed = followed.checkpoint()
        customers = followed.groupBy("route").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()
        if customers.isEmpty():
            break
        if counted is not None:
            shorter = counted.select(F.col("route").alias("shorter"), F.col("customers").alias("before"))
            longer = customers.join(shorter, F.slice("route", 1, F.size("route") - 1) == F.col("shorter")).select(
                F.array_join("route", " > ").alias("pattern"), "customers", (F.col("customers") / F.col("before")).alias("share"))
            found = longer if found is None else found.union(longer)
        counted = customers
        followed = (followed.join(customers.select("route"), "route", "left_semi").join(events, "customer_id")
                    .where((F.col("at") > F.col("done")) & ~F.array_contains("route", F.col("plan_name")))
                    .groupBy("customer_id", F.array_append("route", F.col("plan_name")).alias("route")).agg(F.min("at").alias("done")))
    return found if found is not None else plan_changes.sparkSession.createDataFrame([], "pattern string, customers long, share double")
