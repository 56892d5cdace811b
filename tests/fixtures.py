"""Small hand-made tables for golden tests, written as a dataset folder.

The rows are made up for the tests: three restaurant customers around their
join days, four pizza orders with NULL and empty change lists, and three
subscription journeys. Expected values in the tests are worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from orderlens.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime

DISHES = [(1, "sushi", 10), (2, "soup", 6), (3, "rice", 4)]
MEMBERS = [(1, D(2021, 1, 10)), (2, D(2021, 1, 5))]
PURCHASES = [
    (1, D(2021, 1, 8), 2), (1, D(2021, 1, 8), 3),   # same-day tie
    (1, D(2021, 1, 10), 2),                          # join day
    (1, D(2021, 1, 17), 3),                          # day +7
    (1, D(2021, 1, 18), 2),                          # day +8
    (1, D(2021, 2, 2), 1),                           # after January
    (2, D(2021, 1, 6), 1),                           # bonuses do not stack
    (3, D(2021, 1, 3), 3),                           # not a member
    (3, D(2021, 1, 4), 9),                           # not on the menu
]
KINDS = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 3, 4, 6, 10"), (2, "4, 6, 9, 12")]
TOPPINGS = [(1, "Bacon"), (2, "Anchovy"), (3, "Beef"), (4, "Cheese"), (5, "Olives"),
            (6, "Mushroom"), (7, "Spinach"), (8, "Garlic"), (9, "Peppers"), (10, "Salami"),
            (11, "Basil"), (12, "Corn")]
LINES = [
    (1, 101, 1, None, None, T(2021, 1, 1, 18, 0, 50)),
    (2, 101, 1, "4, 1", "6, 9", T(2021, 1, 2, 9, 10)),
    (2, 101, 2, None, "12", T(2021, 1, 2, 9, 10)),
    (3, 102, 1, "", "12", T(2021, 1, 3, 23, 55)),
    (4, 103, 2, "4", "6", T(2021, 1, 3, 18, 30)),
]
DELIVERIES = [
    (1, 1, T(2021, 1, 1, 18, 11, 10), Decimal("10.0"), 30, None),
    (2, 1, T(2021, 1, 2, 9, 30), Decimal("15.0"), 20, ""),
    (3, 2, T(2021, 1, 4, 0, 12, 59), Decimal("6.0"), 0, "null"),
    (4, 2, None, None, None, " Customer Cancellation "),
]
RUNNERS = [(1, D(2021, 1, 1)), (2, D(2021, 1, 3)), (3, D(2021, 1, 8))]
PRICES = [("trial", Decimal("0.00"), None), ("basic monthly", Decimal("9.90"), 1), ("pro monthly", Decimal("19.90"), 1)]
JOURNEYS = {1: ["trial", "basic monthly", "pro monthly"], 2: ["trial", "churn"],
            3: ["trial", "pro monthly", "churn"]}


def plan_change_rows():
    rows, seq = [], 0
    for customer, plans in JOURNEYS.items():
        for day, plan in enumerate(plans):
            seq += 1
            start = T(2021, 1, 1 + day, 12)
            rows.append((customer, start, seq, plan, start))
    return rows


def write_dataset(spark: SparkSession, base: str) -> str:
    """Write every table of the fixture under ``base`` and return ``base``."""
    lines = [row + (row[5],) for row in LINES]
    tables = {"dishes": DISHES, "loyalty_members": MEMBERS, "diner_purchases": PURCHASES,
              "pizza_kinds": KINDS, "recipes": RECIPES, "toppings": TOPPINGS,
              "pizza_lines": lines, "deliveries": DELIVERIES, "runners": RUNNERS,
              "plan_changes": plan_change_rows(), "plan_prices": PRICES}
    for name, rows in tables.items():
        (spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("errorifexists")
         .parquet(os.path.join(base, f"{name}.parquet")))
    return base
