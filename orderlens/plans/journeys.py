"""Subscription journeys: plan paths, transitions, tenures, cohorts, final plans
and eventual churn.

The plan-change feed repeats some events (resends carry the same ``seq`` and
are identical in every column) and spells plans loosely (``' PRO ANNUAL'``).
``plan_events`` cleans both. Each event's neighbours (previous and next plan,
next start) come from ``operators.sessions.with_neighbours``, which orders
events only within (customer, day) buckets, so a subscriber with an unusually
long history never lands in one task. Only ``customer_journeys`` gathers a
whole history, because its output is that history as one string.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from orderlens.functions.clock import days_between, month_start
from orderlens.functions.text import PAID_PLANS, canonical_code
from orderlens.operators.sessions import with_neighbours

START = "start"
CHURN = "churn"
TRIAL = "trial"
MAX_STEPS = 100_000


def plan_events(plan_changes: DataFrame) -> DataFrame:
    """One row per event (resends dropped), plan names canonical."""
    return (plan_changes
            .select("customer_id", "start_time", "seq",
                    canonical_code("plan_name").alias("plan_name"), "ingested_at")
            .dropDuplicates(["customer_id", "seq"]))


def with_neighbour_events(events: DataFrame, carry: list[str]) -> DataFrame:
    """Events with ``previous_<c>`` / ``next_<c>``: the values of the customer's
    preceding and following events, in (start_time, seq) order."""
    return with_neighbours(events, "customer_id", "start_time", "seq", carry)


EVENTS_FRAGMENT = """
SELECT DISTINCT customer_id, start_time, seq, lower(trim(plan_name)) AS plan_name FROM plan_changes
"""


def customer_journeys(plan_changes: DataFrame) -> DataFrame:
    """Each customer's first plan, last plan and the whole path joined by ``' > '``."""
    path = F.array_sort(F.collect_list(F.struct("start_time", "seq", "plan_name")))
    per_customer = plan_events(plan_changes).groupBy("customer_id").agg(path.alias("path"))
    return per_customer.select(
        "customer_id",
        F.col("path")[0]["plan_name"].alias("first_plan"),
        F.element_at("path", -1)["plan_name"].alias("last_plan"),
        F.array_join(F.transform("path", lambda e: e["plan_name"]), " > ").alias("journey"))


CUSTOMER_JOURNEYS_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT})
SELECT customer_id, first(plan_name ORDER BY start_time, seq) AS first_plan,
       last(plan_name ORDER BY start_time, seq) AS last_plan,
       string_agg(plan_name, ' > ' ORDER BY start_time, seq) AS journey
FROM ev GROUP BY customer_id
"""


def with_previous_plan(events: DataFrame) -> DataFrame:
    """Events with ``previous_plan``: the customer's preceding plan, or ``'start'``."""
    steps = with_neighbour_events(events, ["plan_name"])
    return (steps.withColumn("previous_plan",
                             F.coalesce(F.col("previous_plan_name"), F.lit(START)))
            .drop("previous_plan_name", "next_plan_name"))


def counts_from_steps(steps: DataFrame) -> DataFrame:
    """Distinct customers per (plan, previous plan) and per plan, from rows of
    ``customer_id``, ``plan_name`` and ``previous_plan``.

    One ``rollup`` computes both counts in a single pass; the per-plan subtotal
    rows (``grouping_id`` 1) are then joined to the pair rows, both a handful
    of rows.
    """
    counted = steps.rollup("plan_name", "previous_plan").agg(
        F.count_distinct("customer_id").cast("long").alias("n"),
        F.grouping_id().alias("_level"))
    pairs = counted.where(F.col("_level") == 0).select(
        "plan_name", "previous_plan", F.col("n").alias("customers"))
    per_plan = counted.where(F.col("_level") == 1).select(
        "plan_name", F.col("n").alias("plan_customers"))
    return pairs.join(per_plan, "plan_name", "inner").select(
        "plan_name", "previous_plan", "customers", "plan_customers")


def transition_counts(events: DataFrame) -> DataFrame:
    """Distinct customers per (plan, previous plan) and per plan."""
    return counts_from_steps(with_previous_plan(events))


def plan_transitions(plan_changes: DataFrame) -> DataFrame:
    """Customers reaching each plan, overall and by the plan held just before."""
    return transition_counts(plan_events(plan_changes))


PLAN_TRANSITIONS_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
t AS (SELECT customer_id, plan_name,
             COALESCE(lag(plan_name) OVER (PARTITION BY customer_id ORDER BY start_time, seq),
                      'start') AS previous_plan
      FROM ev),
p AS (SELECT plan_name, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS plan_customers
      FROM ev GROUP BY plan_name)
SELECT t.plan_name, t.previous_plan, CAST(COUNT(DISTINCT t.customer_id) AS BIGINT) AS customers,
       p.plan_customers
FROM t JOIN p ON p.plan_name = t.plan_name
GROUP BY t.plan_name, t.previous_plan, p.plan_customers
"""


def plan_tenure(plan_changes: DataFrame) -> DataFrame:
    """Every event with the start of the next one and the whole days in between."""
    events = with_neighbour_events(plan_events(plan_changes), ["start_time"]).withColumn(
        "end_time", F.col("next_start_time"))
    return events.select("customer_id", "seq", "plan_name", "start_time", "end_time",
                         days_between("start_time", "end_time").alias("days_held"))


PLAN_TENURE_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
t AS (SELECT *, lead(start_time) OVER (PARTITION BY customer_id ORDER BY start_time, seq)
                  AS end_time FROM ev)
SELECT customer_id, seq, plan_name, start_time, end_time,
       CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 86400000000) AS BIGINT) AS days_held
FROM t
"""


def monthly_trial_cohorts(plan_changes: DataFrame) -> DataFrame:
    """Per month of first trial: customers who started, ever paid, ever churned."""
    plan = F.col("plan_name")
    per_customer = plan_events(plan_changes).groupBy("customer_id").agg(
        F.min(F.when(plan == TRIAL, F.col("start_time"))).alias("first_trial"),
        F.max(plan.isin(PAID_PLANS)).alias("paid"),
        F.max(plan == CHURN).alias("churned"))
    return (per_customer.where(F.col("first_trial").isNotNull())
            .groupBy(month_start("first_trial").alias("cohort_month"))
            .agg(F.count(F.lit(1)).cast("long").alias("started"),
                 F.count_if("paid").cast("long").alias("paid"),
                 F.count_if("churned").cast("long").alias("churned")))


MONTHLY_TRIAL_COHORTS_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
c AS (SELECT customer_id,
             CAST(date_trunc('month', MIN(start_time) FILTER (WHERE plan_name = 'trial')) AS DATE)
               AS cohort_month,
             bool_or(plan_name IN ('basic monthly', 'pro monthly', 'pro annual')) AS paid,
             bool_or(plan_name = 'churn') AS churned
      FROM ev GROUP BY customer_id)
SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS started,
       CAST(COUNT(*) FILTER (WHERE paid) AS BIGINT) AS paid,
       CAST(COUNT(*) FILTER (WHERE churned) AS BIGINT) AS churned
FROM c WHERE cohort_month IS NOT NULL GROUP BY cohort_month
"""


def final_plans(plan_changes: DataFrame) -> DataFrame:
    """Each customer's latest event: customer_id, plan_name, start_time, seq."""
    last = F.max(F.struct("start_time", "seq", "plan_name"))
    per_customer = plan_events(plan_changes).groupBy("customer_id").agg(last.alias("last"))
    return per_customer.select("customer_id", "last.plan_name", "last.start_time", "last.seq")


def final_plan_counts(plan_changes: DataFrame) -> DataFrame:
    """Customers per final plan: where journeys end up."""
    return (final_plans(plan_changes).groupBy("plan_name")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


FINAL_PLAN_COUNTS_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
f AS (SELECT customer_id, last(plan_name ORDER BY start_time, seq) AS plan_name
      FROM ev GROUP BY customer_id)
SELECT plan_name, CAST(COUNT(*) AS BIGINT) AS customers FROM f GROUP BY plan_name
"""

_CHURN_SCHEMA = StructType([StructField("plan_name", StringType()),
                            StructField("events", LongType()),
                            StructField("churn_probability", DoubleType())])


def _eliminate_plans(transitions: pd.DataFrame, plans: list) -> np.ndarray:
    """Chance of churn from each plan, by taking plans out of the chain one after the other.

    The ways into a plan are joined to the ways out of it, and those back to
    itself are left out. Nothing is subtracted, so rare churn keeps its digits.
    Plans with few neighbours go first, which keeps the chain sparse.
    """
    ways = {p: {} for p in plans}
    into = {p: set() for p in plans}
    for plan, following, n in transitions[["plan_name", "next_plan", "n"]].itertuples(index=False):
        following = following if following in ways or following == CHURN else None
        if following != plan:
            ways[plan][following] = ways[plan].get(following, 0.0) + float(n)
            if following in into:
                into[following].add(plan)
    order = sorted(plans, key=lambda p: len(ways[p]) * len(into[p]))
    for plan in order:
        out = sum(ways[plan].values())
        for before in into[plan]:
            through = ways[before].pop(plan)
            for following, n in ways[plan].items():
                if following != before:
                    ways[before][following] = ways[before].get(following, 0.0) + through * n / out
                    if following in into:
                        into[following].add(before)
        for following in ways[plan]:
            if following in into:
                into[following].discard(plan)
    chance = {CHURN: 1.0, None: 0.0}
    for plan in reversed(order):
        out = sum(ways[plan].values())
        chance[plan] = sum(n * chance[q] for q, n in ways[plan].items()) / out if out else 0.0
    return np.array([chance[p] for p in plans])


def solve_absorption(transitions: pd.DataFrame) -> pd.DataFrame:
    """Probability of eventually reaching churn from each plan.

    ``transitions`` holds ``plan_name``, ``next_plan`` (None when the history
    ends there) and ``n``. With P(p, q) = n(p, q) / events(p), c(churn) = 1
    and c(p) = sum_q P(p, q) c(q); a history that ends adds nothing.
    """
    events = transitions.groupby("plan_name")["n"].sum()
    plans = [p for p in events.index if p != CHURN]
    index = {p: i for i, p in enumerate(plans)}
    known = transitions[transitions["plan_name"].isin(index)]
    here = known["plan_name"].map(index).to_numpy(dtype=np.int64)
    share = (known["n"] / known["plan_name"].map(events)).to_numpy(dtype=float)
    ends = (known["next_plan"] == CHURN).to_numpy()
    goes_on = known["next_plan"].isin(index).to_numpy()
    following = known["next_plan"][goes_on].map(index).to_numpy(dtype=np.int64)
    at_once = np.bincount(here[ends], share[ends], len(plans))
    # Chance of churn within so many more changes, until further ones add nothing.
    solution = at_once
    for _ in range(MAX_STEPS):
        further = at_once + np.bincount(here[goes_on], share[goes_on] * solution[following], len(plans))
        done = np.abs(further - solution).max(initial=0.0) < 1e-15
        solution = further
        if done:
            break
    else:
        solution = _eliminate_plans(known, plans)
    return pd.DataFrame({"plan_name": plans,
                         "events": [int(events[p]) for p in plans],
                         "churn_probability": np.clip(solution, 0.0, 1.0)})


def eventual_churn_probability(plan_changes: DataFrame) -> DataFrame:
    """For each plan, the chance that a subscriber holding it eventually churns.

    Transition counts are aggregated in Spark (a partial aggregate per task);
    the result has at most one row per observed pair of plans, and a single
    pandas task follows these pairs step by step.
    """
    steps = with_neighbour_events(plan_events(plan_changes), ["plan_name"]).withColumn(
        "next_plan", F.col("next_plan_name"))
    counts = steps.groupBy("plan_name", "next_plan").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(F.lit("all").alias("chain"))
            .applyInPandas(lambda key, pdf: solve_absorption(pdf), _CHURN_SCHEMA))


RETENTION_MONTHS = 12


def customer_retention_curve(plan_changes: DataFrame,
                             max_months: int = RETENTION_MONTHS) -> DataFrame:
    """Per monthly trial cohort and month k = 1 .. ``max_months`` after each
    subscriber's first trial: subscribers observed at that point (it lies on or
    before the last event in the feed), those then on a paid plan, and the share.

    The plan held at a point is the one whose interval [start, next start)
    contains it. Intervals come from the bucketed next-event lookup and are
    exploded by the calendar months they cover, so points join them on
    (customer, month): a subscriber with a long history spreads over many
    join keys instead of one.
    """
    events = plan_events(plan_changes)
    data_end = events.agg(F.max("start_time")).scalar()
    starts = (events.groupBy("customer_id")
              .agg(F.min(F.when(F.col("plan_name") == TRIAL, F.col("start_time"))).alias("first_trial"))
              .where(F.col("first_trial").isNotNull()))
    points = (starts.select("customer_id", "first_trial",
                            F.explode(F.sequence(F.lit(1), F.lit(max_months))).alias("months_after"))
              .withColumn("as_of", F.col("first_trial")
                          + F.make_ym_interval(F.lit(0), F.col("months_after")))
              .where(F.col("as_of") <= data_end)
              .withColumn("month", month_start("as_of")))
    intervals = with_neighbour_events(events, ["start_time"]).select(
        "customer_id", "plan_name", "start_time", F.col("next_start_time").alias("end_time"))
    covered = F.sequence(month_start("start_time"),
                         month_start(F.coalesce(F.col("end_time"), data_end)),
                         F.expr("INTERVAL 1 MONTH"))
    by_month = intervals.select("*", F.explode(covered).alias("month"))
    inside = (F.col("start_time") <= F.col("as_of")) & (
        F.col("end_time").isNull() | (F.col("as_of") < F.col("end_time")))
    at_point = points.join(by_month, ["customer_id", "month"], "inner").where(inside)
    return (at_point.groupBy(month_start("first_trial").alias("cohort_month"),
                             F.col("months_after").cast("int").alias("months_after"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.count_if(F.col("plan_name").isin(PAID_PLANS)).cast("long").alias("paid"))
            .withColumn("paid_share", F.col("paid") / F.col("customers")))


CUSTOMER_RETENTION_CURVE_SQL = f"""
WITH ev AS ({EVENTS_FRAGMENT}),
c AS (SELECT customer_id, MIN(start_time) FILTER (WHERE plan_name = 'trial') AS first_trial
      FROM ev GROUP BY customer_id),
e AS (SELECT MAX(start_time) AS data_end FROM ev),
a AS (SELECT c.customer_id, c.first_trial, k.range AS months_after,
             c.first_trial + to_months(CAST(k.range AS INTEGER)) AS as_of
      FROM c, range(1, 13) k, e
      WHERE c.first_trial IS NOT NULL
        AND c.first_trial + to_months(CAST(k.range AS INTEGER)) <= e.data_end),
p AS (SELECT a.*, (SELECT plan_name FROM ev
                   WHERE ev.customer_id = a.customer_id AND ev.start_time <= a.as_of
                   ORDER BY ev.start_time DESC, ev.seq DESC LIMIT 1) AS plan_name
      FROM a)
SELECT CAST(date_trunc('month', first_trial) AS DATE) AS cohort_month,
       CAST(months_after AS INTEGER) AS months_after, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE plan_name IN ('basic monthly', 'pro monthly', 'pro annual'))
            AS BIGINT) AS paid,
       COUNT(*) FILTER (WHERE plan_name IN ('basic monthly', 'pro monthly', 'pro annual'))
         / COUNT(*) AS paid_share
FROM p GROUP BY 1, 2
"""
