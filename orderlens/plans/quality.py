"""Data quality: key checks, unresolved references, and the conform jobs that
turn raw feeds into clean tables with a quarantine beside them.

Each conform job flags every row once and writes one table partitioned by
``status`` (``conformed`` or ``quarantine``), so the source is scanned a single
time; the folder ``<out>/status=conformed`` is then itself the clean table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.functions.lists import token_id, tokens
from orderlens.functions.text import PLANS, canonical_code
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.distinct_values import with_per_value
from orderlens.plans.ingredients import CHANGE_KEYS, with_topping_names
from orderlens.sources.schemas import (CONFORMED_DELIVERIES, CONFORMED_PIZZA_LINES, KEYS,
                                       LOOKUP_ROW_LIMITS, PLAN_CHANGES, RESENDS_ALLOWED)
from orderlens.sources.sinks import KeyViolation, conform, open_files, write_keyed_table

CONFORMED = "conformed"
QUARANTINE = "quarantine"


# Key checks ------------------------------------------------------------------

def key_report(df: DataFrame, table_name: str, key: str, resends_allowed: bool) -> DataFrame:
    """One row: rows, NULL keys, repeated keys and conflicting keys of one table.

    Only the key, its number of rows and two checksums are shuffled, once, so a key
    repeated a million times costs one partial row per task. Rows of one key
    differ if the smallest and largest of their 64-bit checksums do; NULLs are
    part of a checksum by their place.
    """
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    per_key = df.select(F.col(key), row.alias("_row")).groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_least"), F.max("_row").alias("_most"))
    has_key = F.col(key).isNotNull()
    report = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.count_if(has_key & (F.col("_rows") > 1)).cast("long").alias("duplicate_keys"),
        F.count_if(has_key & (F.col("_least") != F.col("_most"))).cast("long").alias("conflicting_keys"))
    valid = (F.col("null_keys") == 0) & (F.col("conflicting_keys") == 0)
    if not resends_allowed:
        valid = valid & (F.col("duplicate_keys") == 0)
    return report.select(F.lit(table_name).alias("table_name"), "row_count", "null_keys",
                         "duplicate_keys", "conflicting_keys", valid.alias("valid"))


def table_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Key reports of the given tables (name -> frame) for their declared keys."""
    reports = [key_report(df, name, KEYS[name], name in RESENDS_ALLOWED)
               for name, df in tables.items()]
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


def require_valid(checks: DataFrame) -> None:
    """Stop a load when any checked table is not valid."""
    bad = [r["table_name"] for r in checks.where(~F.col("valid")).select("table_name").collect()]
    if bad:
        raise KeyViolation(f"tables with invalid keys: {', '.join(sorted(bad))}")


def _key_check_sql(table: str, key: str, resends: bool) -> str:
    dup = "" if resends else " AND duplicate_keys = 0"
    return f"""
SELECT '{table}' AS table_name, row_count, null_keys, duplicate_keys, conflicting_keys,
       (null_keys = 0 AND conflicting_keys = 0{dup}) AS valid
FROM (SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS row_count,
             CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
             CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys,
             CAST(COUNT(*) FILTER (WHERE k IS NOT NULL AND v > 1) AS BIGINT) AS conflicting_keys
      FROM (SELECT k, COUNT(*) AS n, COUNT(DISTINCT r) AS v
            FROM (SELECT {key} AS k, t AS r FROM {table} t) s GROUP BY k) g) a"""


TABLE_KEY_CHECKS_SQL = "\nUNION ALL\n".join(
    _key_check_sql(name, key, name in RESENDS_ALLOWED) for name, key in KEYS.items())


# Orphan references ------------------------------------------------------------

def _check(name: str, frame: DataFrame, bad: Column, total: Column) -> DataFrame:
    return frame.agg(F.lit(name).alias("check_name"),
                     F.coalesce(bad, F.lit(0)).cast("long").alias("bad_rows"),
                     F.coalesce(total, F.lit(0)).cast("long").alias("total_rows"))


def orphan_references(purchases: DataFrame, dishes: DataFrame, members: DataFrame,
                      lines: DataFrame, kinds: DataFrame, deliveries: DataFrame,
                      runners: DataFrame) -> DataFrame:
    """Rows whose references do not resolve, one row per check."""
    menu = bounded_broadcast(dishes.select("product_id", F.lit(True).alias("_menu")),
                             LOOKUP_ROW_LIMITS["dishes"])
    kind = bounded_broadcast(kinds.select("pizza_id", F.lit(True).alias("_kind")),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])
    purchase = _check("purchase_product",
                      purchases.select("product_id").join(menu, "product_id", "left"),
                      F.count_if(F.col("_menu").isNull()), F.count(F.lit(1)))
    buyers = purchases.select("customer_id").distinct().withColumn("_bought", F.lit(True))
    member = _check("member_without_purchase",
                    members.select("customer_id").join(buyers, "customer_id", "left"),
                    F.count_if(F.col("_bought").isNull()), F.count(F.lit(1)))
    line = _check("line_pizza", lines.select("pizza_id").join(kind, "pizza_id", "left"),
                  F.count_if(F.col("_kind").isNull()), F.count(F.lit(1)))
    # Orders of the feed against delivery rows: one full outer join answers both
    # directions.
    line_orders = lines.select("order_id").distinct().withColumn("_lines", F.lit(True))
    delivery_rows = deliveries.select("order_id").withColumn("_delivery", F.lit(True))
    both = line_orders.join(delivery_rows, "order_id", "full_outer")
    has_lines, has_delivery = F.col("_lines").isNotNull(), F.col("_delivery").isNotNull()
    without_delivery = _check("line_without_delivery", both,
                              F.count_if(has_lines & ~has_delivery), F.count_if(has_lines))
    without_lines = _check("delivery_without_lines", both,
                           F.count_if(has_delivery & ~has_lines), F.count_if(has_delivery))
    known_runners = runners.select("runner_id").distinct().withColumn("_runner", F.lit(True))
    runner = _check("delivery_runner",
                    deliveries.select("runner_id").join(known_runners, "runner_id", "left"),
                    F.count_if(F.col("_runner").isNull()), F.count(F.lit(1)))
    result = purchase
    for frame in (member, line, without_delivery, without_lines, runner):
        result = result.unionByName(frame)
    return result


ORPHAN_REFERENCES_SQL = """
SELECT 'purchase_product' AS check_name,
       CAST(COUNT(*) FILTER (WHERE product_id IS NULL
                             OR product_id NOT IN (SELECT product_id FROM dishes)) AS BIGINT)
         AS bad_rows,
       CAST(COUNT(*) AS BIGINT) AS total_rows
FROM diner_purchases
UNION ALL
SELECT 'member_without_purchase',
       CAST(COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM diner_purchases))
            AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM loyalty_members
UNION ALL
SELECT 'line_pizza',
       CAST(COUNT(*) FILTER (WHERE pizza_id IS NULL
                             OR pizza_id NOT IN (SELECT pizza_id FROM pizza_kinds)) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM pizza_lines
UNION ALL
SELECT 'line_without_delivery',
       CAST(COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM deliveries)) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM (SELECT DISTINCT order_id FROM pizza_lines) o
UNION ALL
SELECT 'delivery_without_lines',
       CAST(COUNT(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM pizza_lines)) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM deliveries
UNION ALL
SELECT 'delivery_runner',
       CAST(COUNT(*) FILTER (WHERE runner_id NOT IN (SELECT runner_id FROM runners)) AS BIGINT),
       CAST(COUNT(*) AS BIGINT)
FROM deliveries
"""


# Conform jobs ---------------------------------------------------------------

def write_checked(flagged: DataFrame, out: str) -> None:
    """Write a flagged frame as one table partitioned by ``status``.

    Rows go straight to the file of their status, so a task's memory doesn't grow
    with its rows.
    """
    with open_files(flagged.sparkSession, len((CONFORMED, QUARANTINE))):
        flagged.write.mode("errorifexists").partitionBy("status").parquet(out)


def read_part(spark: SparkSession, out: str, status: str, schema=None) -> DataFrame:
    """Read the ``conformed`` or ``quarantine`` part of a checked table.

    The part may have no rows and so no folder; the whole table is read and Spark
    prunes the other part. With a ``schema``, a table without any rows reads too.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("status", StringType())]))
    return reader.parquet(out).where(F.col("status") == status).drop("status")


def _status(reason: Column) -> Column:
    return F.when(reason.isNull(), F.lit(CONFORMED)).otherwise(F.lit(QUARANTINE))


def parse_id_list(c: str) -> Column:
    """A typed id list: split on commas, trim, drop empty tokens, keep order and
    repeats. NULL stays NULL; ``''`` and the text ``null`` (any case) give ``[]``.
    A token that is not a whole number becomes NULL."""
    col = F.col(c)
    kept = F.filter(tokens(col), lambda t: t != F.lit(""))
    parsed = F.transform(kept, token_id)
    return (F.when(col.isNull(), F.lit(None).cast("array<int>"))
            .when(F.lower(F.trim(col)) == F.lit("null"), F.array().cast("array<int>"))
            .otherwise(parsed))


def flag_pizza_lines(lines: DataFrame, kinds: DataFrame, toppings: DataFrame) -> DataFrame:
    """Every line with parsed id lists, a quarantine ``reason`` (NULL when valid)
    and ``status``. Parsing and checks run once per distinct (pizza, exclusions,
    extras) combination."""
    kind = bounded_broadcast(kinds.select("pizza_id", F.lit(True).alias("_kind")),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])

    def all_known(ids: str) -> Column:
        return F.coalesce(F.forall(F.col(ids), lambda i: i.isNotNull() & F.map_contains_key(
            F.col("_topping_names"), i)), F.lit(True))

    def checks(combos: DataFrame) -> DataFrame:
        rows = with_topping_names(combos.join(kind, "pizza_id", "left"), toppings,
                                  ["exclusions", "extras"], CHANGE_KEYS)
        rows = rows.withColumn("exclusion_ids", parse_id_list("exclusions")) \
            .withColumn("extra_ids", parse_id_list("extras"))
        reason = (F.when(F.col("pizza_id").isNull(), F.lit("pizza_id is NULL"))
                  .when(F.col("_kind").isNull(), F.lit("pizza_id not in pizza_kinds"))
                  .when(~all_known("exclusion_ids"), F.lit("exclusions name an unknown topping"))
                  .when(~all_known("extra_ids"), F.lit("extras name an unknown topping")))
        return rows.select(*CHANGE_KEYS, "exclusion_ids", "extra_ids", reason.alias("reason"),
                           _status(reason).alias("status"))

    return with_per_value(lines, CHANGE_KEYS, checks).select(
        *lines.columns, "exclusion_ids", "extra_ids", "reason", "status")


def conformed_pizza_lines(flagged: DataFrame) -> DataFrame:
    return conform(flagged.where(F.col("status") == CONFORMED), CONFORMED_PIZZA_LINES)


CONFORM_PIZZA_LINES_SQL = """
WITH tl AS (SELECT list(topping_id) AS ids FROM toppings),
p AS (SELECT l.*,
        CASE WHEN exclusions IS NULL THEN NULL
             WHEN lower(trim(exclusions)) = 'null' THEN []::INTEGER[]
             ELSE list_transform(list_filter(list_transform(string_split(exclusions, ','),
                                                            lambda t: trim(t)), lambda t: t <> ''),
                                 lambda t: CASE WHEN regexp_full_match(t, '[0-9]+')
                                                THEN TRY_CAST(t AS INTEGER) END) END AS exclusion_ids,
        CASE WHEN extras IS NULL THEN NULL
             WHEN lower(trim(extras)) = 'null' THEN []::INTEGER[]
             ELSE list_transform(list_filter(list_transform(string_split(extras, ','),
                                                            lambda t: trim(t)), lambda t: t <> ''),
                                 lambda t: CASE WHEN regexp_full_match(t, '[0-9]+')
                                                THEN TRY_CAST(t AS INTEGER) END) END AS extra_ids
      FROM pizza_lines l)
SELECT order_id, customer_id, pizza_id, exclusion_ids, extra_ids, order_time, received_at
FROM p, tl
WHERE pizza_id IN (SELECT pizza_id FROM pizza_kinds)
  AND (exclusion_ids IS NULL OR (len(list_filter(exclusion_ids, lambda i: i IS NULL)) = 0
                                 AND list_has_all(tl.ids, exclusion_ids)))
  AND (extra_ids IS NULL OR (len(list_filter(extra_ids, lambda i: i IS NULL)) = 0
                             AND list_has_all(tl.ids, extra_ids)))
"""


def canonical_cancellation(c: Column | str = "cancellation") -> Column:
    """``'customer'``, ``'restaurant'``, NULL for no reason, else the trimmed lower-case text."""
    text = canonical_code(c)
    return (F.when(text.isNull() | (text == "") | (text == "null"), F.lit(None).cast("string"))
            .when(text == "customer cancellation", F.lit("customer"))
            .when(text == "restaurant cancellation", F.lit("restaurant"))
            .otherwise(text))


def conform_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a canonical cancellation reason and a ``delivered`` flag."""
    return conform(deliveries.withColumn("cancellation", canonical_cancellation())
                   .withColumn("delivered", F.col("pickup_time").isNotNull()),
                   CONFORMED_DELIVERIES)


def write_conformed_deliveries(conformed: DataFrame, out: str) -> None:
    """Fail on a NULL or repeated order id, else write the table."""
    write_keyed_table(conformed, out, "order_id", CONFORMED_DELIVERIES)


CONFORM_DELIVERIES_SQL = """
SELECT order_id, runner_id, pickup_time, distance, duration,
       CASE WHEN lower(trim(cancellation)) IS NULL OR lower(trim(cancellation)) IN ('', 'null')
              THEN NULL
            WHEN lower(trim(cancellation)) = 'customer cancellation' THEN 'customer'
            WHEN lower(trim(cancellation)) = 'restaurant cancellation' THEN 'restaurant'
            ELSE lower(trim(cancellation)) END AS cancellation,
       pickup_time IS NOT NULL AS delivered
FROM deliveries
"""


def flag_plan_changes(plan_changes: DataFrame) -> DataFrame:
    """One row per event (resends collapsed by ``seq``), canonical plan names,
    a quarantine ``reason`` and ``status``. Rows without a ``seq`` are no resends
    of each other; every one of them goes to quarantine."""
    known = F.col("seq").isNotNull()
    events = plan_changes.where(known).dropDuplicates(["seq"]).union(
        plan_changes.where(~known)).withColumn("plan_name", canonical_code("plan_name"))
    any_null = F.lit(False)
    for c in PLAN_CHANGES.fieldNames():
        any_null = any_null | F.col(c).isNull()
    reason = (F.when(any_null, F.lit("NULL field"))
              .when(~F.col("plan_name").isin(PLANS), F.lit("unknown plan")))
    return events.select(*PLAN_CHANGES.fieldNames(), reason.alias("reason"),
                         _status(reason).alias("status"))


def conformed_plan_changes(flagged: DataFrame) -> DataFrame:
    return conform(flagged.where(F.col("status") == CONFORMED), PLAN_CHANGES)


CONFORM_PLAN_CHANGES_SQL = """
SELECT DISTINCT customer_id, start_time, seq, lower(trim(plan_name)) AS plan_name, ingested_at
FROM plan_changes
WHERE lower(trim(plan_name)) IN ('trial', 'basic monthly', 'pro monthly', 'pro annual', 'churn')
  AND customer_id IS NOT NULL AND start_time IS NOT NULL AND seq IS NOT NULL
  AND ingested_at IS NOT NULL
"""


def flag_purchases(purchases: DataFrame, dishes: DataFrame, members: DataFrame) -> DataFrame:
    """Purchases priced from the menu and tagged with membership; rows with a
    NULL or unlisted product carry a quarantine ``reason``."""
    menu = bounded_broadcast(dishes.select("product_id", "product_name", "price"),
                             LOOKUP_ROW_LIMITS["dishes"])
    member = members.select("customer_id", "join_date", F.lit(True).alias("_member"))
    rows = purchases.join(menu, "product_id", "left").join(member, "customer_id", "left")
    reason = (F.when(F.col("product_id").isNull(), F.lit("product_id is NULL"))
              .when(F.col("price").isNull(), F.lit("product_id not in dishes")))
    after = F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False))
    return rows.select("customer_id", "order_date", "product_id", "product_name", "price",
                       F.col("_member").isNotNull().alias("member"), "join_date",
                       after.alias("after_join"), reason.alias("reason"),
                       _status(reason).alias("status"))


def priced_purchases(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("status") == CONFORMED).select(
        "customer_id", "order_date", "product_id", "product_name", "price", "member",
        "join_date", "after_join")


PRICED_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id, d.product_name, d.price,
       m.customer_id IS NOT NULL AS member, m.join_date,
       COALESCE(p.order_date >= m.join_date, false) AS after_join
FROM diner_purchases p JOIN dishes d ON d.product_id = p.product_id
LEFT JOIN loyalty_members m ON m.customer_id = p.customer_id
"""
