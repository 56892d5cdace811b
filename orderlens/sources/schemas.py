"""Declared schemas and keys of the source tables.

Reading with a declared schema (instead of trusting each file's footer) keeps a
job's types stable when an upstream writer changes a column's width, and lets
Spark skip schema inference over thousands of files.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, ByteType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType, ArrayType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


DISHES = _schema(("product_id", IntegerType()), ("product_name", StringType()),
                 ("price", IntegerType()))
LOYALTY_MEMBERS = _schema(("customer_id", LongType()), ("join_date", DateType()))
DINER_PURCHASES = _schema(("customer_id", LongType()), ("order_date", DateType()),
                          ("product_id", IntegerType()))
PIZZA_KINDS = _schema(("pizza_id", IntegerType()), ("pizza_name", StringType()))
RECIPES = _schema(("pizza_id", IntegerType()), ("toppings", StringType()))
TOPPINGS = _schema(("topping_id", IntegerType()), ("topping_name", StringType()))
PIZZA_LINES = _schema(("order_id", LongType()), ("customer_id", LongType()),
                      ("pizza_id", IntegerType()), ("exclusions", StringType()),
                      ("extras", StringType()), ("order_time", TimestampNTZType()),
                      ("received_at", TimestampNTZType()))
DELIVERIES = _schema(("order_id", LongType()), ("runner_id", LongType()),
                     ("pickup_time", TimestampNTZType()), ("distance", DecimalType(5, 1)),
                     ("duration", IntegerType()), ("cancellation", StringType()))
RUNNERS = _schema(("runner_id", LongType()), ("registration_date", DateType()))
PLAN_CHANGES = _schema(("customer_id", LongType()), ("start_time", TimestampNTZType()),
                       ("seq", LongType()), ("plan_name", StringType()),
                       ("ingested_at", TimestampNTZType()))
PLAN_PRICES = _schema(("plan_name", StringType()), ("monthly_price", DecimalType(8, 2)),
                      ("billing_months", IntegerType()))

SCHEMAS: dict[str, StructType] = {
    "dishes": DISHES,
    "loyalty_members": LOYALTY_MEMBERS,
    "diner_purchases": DINER_PURCHASES,
    "pizza_kinds": PIZZA_KINDS,
    "recipes": RECIPES,
    "toppings": TOPPINGS,
    "pizza_lines": PIZZA_LINES,
    "deliveries": DELIVERIES,
    "runners": RUNNERS,
    "plan_changes": PLAN_CHANGES,
    "plan_prices": PLAN_PRICES,
}

# Declared unique key of each keyed table. plan_changes may repeat a key, but
# only as an identical resend of the same event.
KEYS: dict[str, str] = {
    "dishes": "product_id",
    "loyalty_members": "customer_id",
    "pizza_kinds": "pizza_id",
    "recipes": "pizza_id",
    "toppings": "topping_id",
    "deliveries": "order_id",
    "runners": "runner_id",
    "plan_changes": "seq",
}
RESENDS_ALLOWED = frozenset({"plan_changes"})

# Lookup tables have a fixed size whatever the volume of orders; these bounds
# guard the broadcast of each one (see operators.lookup).
LOOKUP_ROW_LIMITS: dict[str, int] = {
    "dishes": 10_000,
    "pizza_kinds": 10_000,
    "recipes": 10_000,
    "toppings": 10_000,
    "plan_prices": 10_000,
}

# Tables written by the library.
RATINGS = _schema(("order_id", LongType()), ("rating", ByteType()))
CONFORMED_PIZZA_LINES = _schema(("order_id", LongType()), ("customer_id", LongType()),
                                ("pizza_id", IntegerType()),
                                ("exclusion_ids", ArrayType(IntegerType())),
                                ("extra_ids", ArrayType(IntegerType())),
                                ("order_time", TimestampNTZType()),
                                ("received_at", TimestampNTZType()))
CONFORMED_DELIVERIES = _schema(*[(f.name, f.dataType) for f in DELIVERIES.fields],
                               ("delivered", BooleanType()))
