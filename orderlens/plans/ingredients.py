"""Ingredients: recipe contents, popular extras and exclusions, line labels,
ingredient strings and topping usage.

Recipes and change lists are comma-separated id lists (``functions.lists``).
Lines have no key, so nothing here explodes lines and regroups them: per-line
results are computed with array functions inside the row, and the topping
names travel as one map value (a scalar subquery over the fixed-size toppings
table) instead of a join per token. Usage totals first collapse identical
(pizza, exclusions, extras) combinations, so the array work runs once per
distinct combination rather than once per pizza.

The ``*_asked`` variants answer the business question directly; the plain
ones compute the reports as written, including their order-level effects:
there, one line's changes apply to every line of its order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import month_start
from orderlens.functions.lists import occurrences, token_id, token_ids, tokens
from orderlens.operators.distinct_values import with_per_value
from orderlens.operators.lookup import bounded_broadcast
from orderlens.operators.ranking import top_row
from orderlens.plans.feed import DELIVERED_LINES_FRAGMENT, delivered_lines
from orderlens.sources.schemas import LOOKUP_ROW_LIMITS

# The four fixed menu labels of the as-written line label, first matching rule wins.
LABEL_PLAIN = "Meat Lovers"
LABEL_EXCLUDE_CHEESE_BACON_EXTRA_MUSHROOM_PEPPERS = (
    "Meat Lovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers")
LABEL_EXCLUDE_BEEF = "Meat Lovers - Exclude Beef"
LABEL_EXTRA_BACON = "Meat Lovers - Extra Bacon"

MEAT_PIZZA = 1
VEGETARIAN_PIZZA = 2

_NAMES = "_topping_names"
# A line's pizza and change lists: everything its per-line results depend on.
CHANGE_KEYS = ["pizza_id", "exclusions", "extras"]
# The id lists a line's results read: its recipe and its two change lists.
LIST_COLUMNS = ["toppings", "exclusions", "extras"]


def topping_names(toppings: DataFrame) -> Column:
    """A scalar subquery: the map ``topping_id -> topping_name``."""
    small = toppings.select("topping_id", "topping_name")
    return small.agg(F.map_from_entries(
        F.collect_list(F.struct("topping_id", "topping_name")))).scalar()


def with_topping_names(df: DataFrame, toppings: DataFrame, lists: Sequence[str],
                       keys: Sequence[str]) -> DataFrame:
    """``df`` with a topping-name map column, usable inside array lambdas.

    Within the size bound of the toppings lookup, the map is the whole table
    as one scalar value. Beyond it, each row gets a map of just the toppings
    its ``lists`` name: token ids are exploded, joined to the toppings by a
    shuffled join and collected per ``keys`` (which must identify the rows of
    ``df``), then joined back null-safely.
    """
    small = toppings.select("topping_id", "topping_name")
    limit = LOOKUP_ROW_LIMITS["toppings"]
    if small.limit(limit + 1).count() <= limit:
        return df.withColumn(_NAMES, topping_names(small))
    ids = F.flatten(F.array(*[F.coalesce(token_ids(c), F.array().cast("array<int>"))
                              for c in lists]))
    wanted = (df.select(*keys, F.explode(ids).alias("topping_id"))
              .where(F.col("topping_id").isNotNull()).distinct())
    per_row = (wanted.join(small, "topping_id", "inner").groupBy(*keys)
               .agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))
                    .alias(_NAMES)))
    right = per_row.select(*[F.col(k).alias(f"_n_{k}") for k in keys], _NAMES)
    cond = [df[k].eqNullSafe(right[f"_n_{k}"]) for k in keys]
    empty = F.create_map().cast("map<int,string>")
    return (df.join(right, cond, "left").drop(*[f"_n_{k}" for k in keys])
            .withColumn(_NAMES, F.coalesce(F.col(_NAMES), empty)))


def _name_of(topping_id: Column) -> Column:
    return F.try_element_at(F.col(_NAMES), topping_id)


def known_ids(c: Column | str) -> Column:
    """Ids of a list that name a topping, in list order with repeats; ``[]`` for NULL."""
    ids = F.filter(token_ids(c), lambda i: i.isNotNull() & _name_of(i).isNotNull())
    return F.coalesce(ids, F.array().cast("array<int>"))


def recipe_items(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per recipe token that names a topping: pizza_id, token, topping_id, topping_name."""
    names = bounded_broadcast(toppings.select("topping_id", "topping_name"),
                              LOOKUP_ROW_LIMITS["toppings"])
    exploded = recipes.select("pizza_id", F.explode(tokens("toppings")).alias("token"))
    return (exploded.withColumn("topping_id", token_id(F.col("token")))
            .join(names, "topping_id", "inner"))


def _recipe_lookup(recipes: DataFrame) -> DataFrame:
    return bounded_broadcast(recipes.select("pizza_id", "toppings"), LOOKUP_ROW_LIMITS["recipes"])


# Shared SQL: recipe tokens that name a topping.
RECIPE_ITEMS_FRAGMENT = """
SELECT r.pizza_id, r.tok, t.topping_id, t.topping_name
FROM (SELECT pizza_id, trim(unnest(string_split(toppings, ','))) AS tok FROM recipes) r
JOIN toppings t
  ON t.topping_id = CASE WHEN regexp_full_match(r.tok, '[0-9]+') THEN TRY_CAST(r.tok AS INTEGER) END
"""


def _tok_id_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({expr}), '[0-9]+') "
            f"THEN TRY_CAST(trim({expr}) AS INTEGER) END")


def shared_toppings(recipes: DataFrame, toppings: DataFrame, left: int = MEAT_PIZZA,
                    right: int = VEGETARIAN_PIZZA) -> DataFrame:
    """Toppings of the ``left`` recipe paired with equal ones of the ``right``
    recipe (an inner self-join: repeats multiply)."""
    items = recipe_items(recipes, toppings)
    a = items.where(F.col("pizza_id") == left).select("topping_id", "topping_name")
    b = items.where(F.col("pizza_id") == right).select("topping_id")
    return a.join(b, "topping_id", "inner").select("topping_id", "topping_name")


SHARED_TOPPINGS_SQL = f"""
WITH items AS ({RECIPE_ITEMS_FRAGMENT})
SELECT a.topping_id, a.topping_name
FROM items a JOIN items b ON a.topping_id = b.topping_id
WHERE a.pizza_id = 1 AND b.pizza_id = 2
"""


def shared_toppings_asked(recipes: DataFrame, toppings: DataFrame,
                          kinds: DataFrame) -> DataFrame:
    """Each recipe's distinct topping names, sorted and joined with ``', '``."""
    names = with_topping_names(_recipe_lookup(recipes), toppings, ["toppings"], ["pizza_id"])
    listed = F.array_sort(F.array_distinct(F.transform(known_ids("toppings"), _name_of)))
    standard = F.when(F.size(listed) > 0, F.array_join(listed, ", "))
    kind = bounded_broadcast(kinds.select("pizza_id", "pizza_name"),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])
    return (names.select("pizza_id", standard.alias("standard_toppings"))
            .join(kind, "pizza_id", "left")
            .select("pizza_id", "pizza_name", "standard_toppings"))


SHARED_TOPPINGS_ASKED_SQL = f"""
WITH items AS ({RECIPE_ITEMS_FRAGMENT})
SELECT r.pizza_id, k.pizza_name,
       (SELECT string_agg(DISTINCT i.topping_name, ', ' ORDER BY i.topping_name)
        FROM items i WHERE i.pizza_id = r.pizza_id) AS standard_toppings
FROM recipes r LEFT JOIN pizza_kinds k ON k.pizza_id = r.pizza_id
"""


def top_change(lines: DataFrame, toppings: DataFrame, column: str) -> DataFrame:
    """The topping named most often in ``column`` over all lines; ties to the lowest id."""
    ids = lines.select(F.explode(token_ids(column)).alias("topping_id"))
    counts = (ids.where(F.col("topping_id").isNotNull()).groupBy("topping_id")
              .agg(F.count(F.lit(1)).cast("long").alias("total")))
    names = bounded_broadcast(toppings.select("topping_id", "topping_name"),
                              LOOKUP_ROW_LIMITS["toppings"])
    named = counts.join(names, "topping_id", "inner")
    return top_row(named, F.desc("total"), F.asc("topping_id")).select(
        "topping_id", "topping_name", "total", F.lit(1).alias("number"))


def top_extra(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most frequently added extra topping."""
    return top_change(lines, toppings, "extras")


def top_exclusion(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """The most frequently excluded topping."""
    return top_change(lines, toppings, "exclusions")


_TOP_CHANGE_SQL = f"""
WITH ids AS (SELECT {_tok_id_sql('tok')} AS tid
             FROM (SELECT unnest(string_split({{col}}, ',')) AS tok FROM pizza_lines) s)
SELECT t.topping_id, t.topping_name, CAST(COUNT(*) AS BIGINT) AS total, 1 AS number
FROM ids JOIN toppings t ON t.topping_id = ids.tid
GROUP BY t.topping_id, t.topping_name
ORDER BY total DESC, t.topping_id LIMIT 1
"""
TOP_EXTRA_SQL = _TOP_CHANGE_SQL.format(col="extras")
TOP_EXCLUSION_SQL = _TOP_CHANGE_SQL.format(col="exclusions")


def fixed_label() -> Column:
    """The as-written menu label: raw substring tests, pizza 1 only."""
    exc, ext = F.col("exclusions"), F.col("extras")
    meat = F.col("pizza_id") == MEAT_PIZZA
    plain = exc.isNull() & (ext.isNull() | (ext == ""))
    both = exc.contains("4") & exc.contains("1") & ext.contains("6") & ext.contains("9")
    return (F.when(meat & plain, LABEL_PLAIN)
            .when(meat & both, LABEL_EXCLUDE_CHEESE_BACON_EXTRA_MUSHROOM_PEPPERS)
            .when(meat & exc.contains("3"), LABEL_EXCLUDE_BEEF)
            .when(meat & ext.contains("1"), LABEL_EXTRA_BACON)
            .otherwise(LABEL_PLAIN))


def order_item_labels(lines: DataFrame) -> DataFrame:
    """Every line with one of the four fixed labels."""
    return lines.withColumn("order_item", fixed_label())


def order_item_labels_asked(lines: DataFrame, kinds: DataFrame,
                            toppings: DataFrame) -> DataFrame:
    """Every line labelled ``<pizza> - Exclude a, b - Extra c, d`` from its exact lists.

    The label depends only on (pizza, exclusions, extras), so it is built once
    per distinct combination and joined back to the lines.
    """
    kind = bounded_broadcast(kinds.select("pizza_id", "pizza_name"),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])

    def part(column: str, title: str) -> Column:
        listed = F.transform(known_ids(column), _name_of)
        return F.when(F.size(listed) > 0, F.concat(F.lit(title), F.array_join(listed, ", "))) \
            .otherwise(F.lit(""))

    def labels(combos: DataFrame) -> DataFrame:
        named = with_topping_names(combos.join(kind, "pizza_id", "left"), toppings,
                                   ["exclusions", "extras"], CHANGE_KEYS)
        label = F.concat(F.col("pizza_name"), part("exclusions", " - Exclude "),
                         part("extras", " - Extra "))
        return named.select(*CHANGE_KEYS, label.alias("order_item"))

    return with_per_value(lines, CHANGE_KEYS, labels).select(*lines.columns, "order_item")


ORDER_ITEM_LABELS_ASKED_SQL = f"""
WITH l AS (SELECT row_number() OVER () AS ln, * FROM pizza_lines),
ex AS (SELECT ln, generate_subscripts(string_split(exclusions, ','), 1) AS pos,
              unnest(string_split(exclusions, ',')) AS tok FROM l),
et AS (SELECT ln, generate_subscripts(string_split(extras, ','), 1) AS pos,
              unnest(string_split(extras, ',')) AS tok FROM l),
exn AS (SELECT ex.ln, string_agg(t.topping_name, ', ' ORDER BY ex.pos) AS names
        FROM ex JOIN toppings t ON t.topping_id = {_tok_id_sql('ex.tok')} GROUP BY ex.ln),
etn AS (SELECT et.ln, string_agg(t.topping_name, ', ' ORDER BY et.pos) AS names
        FROM et JOIN toppings t ON t.topping_id = {_tok_id_sql('et.tok')} GROUP BY et.ln)
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time, l.received_at,
       k.pizza_name
         || CASE WHEN exn.names IS NULL THEN '' ELSE ' - Exclude ' || exn.names END
         || CASE WHEN etn.names IS NULL THEN '' ELSE ' - Extra ' || etn.names END AS order_item
FROM l LEFT JOIN pizza_kinds k ON k.pizza_id = l.pizza_id
LEFT JOIN exn ON exn.ln = l.ln LEFT JOIN etn ON etn.ln = l.ln
"""


def _recipe_named_tokens(recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per recipe: ``named``, an array of (token, topping_id, topping_name) for its
    tokens that name a topping, in recipe order with repeats."""
    with_names = with_topping_names(_recipe_lookup(recipes), toppings, ["toppings"],
                                    ["pizza_id"])
    entries = F.transform(tokens("toppings"), lambda t: F.struct(
        t.alias("token"), token_id(t).alias("topping_id"),
        _name_of(token_id(t)).alias("topping_name")))
    named = F.filter(entries, lambda e: e["topping_name"].isNotNull())
    return with_names.select("pizza_id", F.coalesce(named, F.array()).alias("named"))


def ingredient_lists(lines: DataFrame, recipes: DataFrame, toppings: DataFrame) -> DataFrame:
    """The as-written ingredient strings, per order, customer and pizza.

    ``X``, the bag of exclusion tokens of the whole order, decides each recipe
    topping of every line of the order: ``2x<name>`` once if the topping is not
    in ``X``, else ``<name>`` once per occurrence in ``X``.
    """
    by_order = lines.repartition("order_id")
    groups = (by_order.withColumn("label", fixed_label())
              .groupBy("order_id", "customer_id", "pizza_id")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.min("label").alias("order_item"),
                   F.flatten(F.collect_list(tokens("exclusions"))).alias("group_exclusions")))
    per_order = Window.partitionBy("order_id")
    groups = groups.withColumn(
        "order_exclusions", F.flatten(F.collect_list("group_exclusions").over(per_order)))
    recipe = bounded_broadcast(_recipe_named_tokens(recipes, toppings), LOOKUP_ROW_LIMITS["recipes"])
    joined = groups.join(recipe, "pizza_id", "inner")

    def entries(r: Column) -> Column:
        n = occurrences(F.col("order_exclusions"), r["token"])
        doubled = F.array(F.struct(F.lit(True).alias("prefixed"), r["topping_name"].alias("name"),
                                   F.concat(F.lit("2x"), r["topping_name"]).alias("text")))
        single = F.struct(F.lit(False).alias("prefixed"), r["topping_name"].alias("name"),
                          r["topping_name"].alias("text"))
        return F.when(n == 0, doubled).otherwise(F.array_repeat(single, n))

    one_line = F.flatten(F.transform(F.col("named"), entries))
    all_lines = F.flatten(F.array_repeat(one_line, F.col("n_lines").cast("int")))
    text = F.array_join(F.transform(F.array_sort(all_lines), lambda e: e["text"]), ",")
    # Sorted before the strings are built, which are much longer than what they are built from.
    return (joined.where(F.size("named") > 0)
            .select("order_id", "customer_id", "pizza_id", "order_item", "n_lines", "order_exclusions", "named")
            .orderBy("order_id", "customer_id", "pizza_id")
            .select("order_id", "customer_id", "pizza_id", "order_item", text.alias("ingredients")))


#: The result without its labels.
UNLABELLED_INGREDIENT_LISTS = f"""
WITH l AS (SELECT * FROM pizza_lines),
x AS (SELECT order_id, tok, COUNT(*) AS n
      FROM (SELECT order_id, trim(unnest(string_split(exclusions, ','))) AS tok FROM pizza_lines) s
      GROUP BY order_id, tok),
rec AS ({RECIPE_ITEMS_FRAGMENT}),
e AS (SELECT l.order_id, l.customer_id, l.pizza_id, rec.topping_name AS name,
             COALESCE(x.n, 0) AS n
      FROM l JOIN rec ON l.pizza_id = rec.pizza_id
      LEFT JOIN x ON x.order_id = l.order_id AND x.tok = rec.tok),
entries AS (
  SELECT order_id, customer_id, pizza_id, 1 AS prefixed, name, '2x' || name AS entry
  FROM e WHERE n = 0
  UNION ALL
  SELECT order_id, customer_id, pizza_id, 0 AS prefixed, name, name AS entry
  FROM (SELECT *, unnest(range(n)) AS i FROM e WHERE n > 0) s),
g AS (SELECT DISTINCT order_id, customer_id, pizza_id FROM l)
SELECT g.order_id, g.customer_id, g.pizza_id,
       string_agg(en.entry, ',' ORDER BY en.prefixed, en.name) AS ingredients
FROM g JOIN entries en
  ON en.order_id = g.order_id AND en.customer_id = g.customer_id AND en.pizza_id = g.pizza_id
GROUP BY g.order_id, g.customer_id, g.pizza_id
ORDER BY 1, 2, 3
"""


def _quantities(recipe_ids: Column, extra_ids: Column, exclusion_ids: Column) -> Column:
    """Per topping of the recipe or the extras: (topping_id, c) with
    c = recipe count + extras count - exclusions count, floored at 0."""
    candidates = F.array_distinct(F.concat(recipe_ids, extra_ids))
    return F.transform(candidates, lambda t: F.struct(
        t.alias("topping_id"),
        F.greatest(occurrences(recipe_ids, t) + occurrences(extra_ids, t)
                   - occurrences(exclusion_ids, t), F.lit(0)).alias("c")))


def with_quantities(df: DataFrame) -> DataFrame:
    """``df`` (holding ``toppings``, ``extras``, ``exclusions`` and the topping-name
    map) with ``quantities``, the per-topping counts of ``_quantities``.

    The three id lists are parsed into columns first, so each list is parsed
    once per row rather than once per candidate topping.
    """
    parsed = (df.withColumn("_recipe_ids", known_ids("toppings"))
              .withColumn("_extra_ids", known_ids("extras"))
              .withColumn("_exclusion_ids", known_ids("exclusions")))
    return parsed.withColumn("quantities", _quantities(
        F.col("_recipe_ids"), F.col("_extra_ids"), F.col("_exclusion_ids")))


def ingredient_lists_asked(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                           kinds: DataFrame) -> DataFrame:
    """Per line: ``<pizza>: `` then its toppings (recipe - exclusions + extras) by
    name, ``<n>x<name>`` for a topping used n > 1 times. Built once per distinct
    (pizza, exclusions, extras) combination and joined back to the lines."""
    kind = bounded_broadcast(kinds.select("pizza_id", "pizza_name"),
                             LOOKUP_ROW_LIMITS["pizza_kinds"])

    def ingredients(combos: DataFrame) -> DataFrame:
        rows = with_quantities(with_topping_names(
            combos.join(kind, "pizza_id", "left").join(_recipe_lookup(recipes), "pizza_id", "left"),
            toppings, LIST_COLUMNS, CHANGE_KEYS)).withColumn("_used", F.filter("quantities", lambda q: q["c"] > 0))
        qty = F.col("_used")
        by_name = F.array_sort(F.transform(qty, lambda q: F.struct(
            _name_of(q["topping_id"]).alias("name"), q["c"].alias("c"))))
        text = F.array_join(F.transform(by_name, lambda q: F.when(
            q["c"] > 1, F.concat(q["c"].cast("string"), F.lit("x"), q["name"]))
            .otherwise(q["name"])), ", ")
        return rows.select(*CHANGE_KEYS,
                           F.concat(F.col("pizza_name"), F.lit(": "), text).alias("ingredients"))

    return with_per_value(lines, CHANGE_KEYS, ingredients).select(
        "order_id", "customer_id", "pizza_id", "exclusions", "extras", "ingredients")


def _line_counts_sql(lines_sql: str, keep: str) -> str:
    """Per numbered line ``ln`` and topping: recipe + extras - exclusions."""
    return f"""
l AS (SELECT row_number() OVER () AS ln, {keep} FROM ({lines_sql}) src),
rid AS (SELECT pizza_id, {_tok_id_sql('tok')} AS tid
        FROM (SELECT pizza_id, unnest(string_split(toppings, ',')) AS tok FROM recipes) s),
toks AS (
  SELECT l.ln, rid.tid, 1 AS d FROM l JOIN rid ON rid.pizza_id = l.pizza_id
  UNION ALL
  SELECT ln, {_tok_id_sql('tok')}, 1 FROM (SELECT ln, unnest(string_split(extras, ',')) AS tok FROM l) s
  UNION ALL
  SELECT ln, {_tok_id_sql('tok')}, -1
  FROM (SELECT ln, unnest(string_split(exclusions, ',')) AS tok FROM l) s),
c AS (SELECT ln, tid, SUM(d) AS c FROM toks WHERE tid IN (SELECT topping_id FROM toppings)
      GROUP BY ln, tid)"""


INGREDIENT_LISTS_ASKED_SQL = f"""
WITH {_line_counts_sql('SELECT * FROM pizza_lines', '*')},
agg AS (SELECT c.ln, string_agg(CASE WHEN c.c > 1 THEN CAST(c.c AS VARCHAR) || 'x' || t.topping_name
                                     ELSE t.topping_name END, ', ' ORDER BY t.topping_name, c.c) AS s
        FROM c JOIN toppings t ON t.topping_id = c.tid WHERE c.c > 0 GROUP BY c.ln)
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras,
       k.pizza_name || ': ' || COALESCE(agg.s, '') AS ingredients
FROM l LEFT JOIN pizza_kinds k ON k.pizza_id = l.pizza_id LEFT JOIN agg ON agg.ln = l.ln
"""


def ingredient_usage(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    """The as-written usage count over delivered lines, most used first.

    Each delivered line adds ``size(X) - n(t, X) + n(t, E)`` for every named
    recipe token ``t`` of its pizza, where ``X`` and ``E`` are the bags of
    exclusion and extra tokens of the whole order. Lines are counted per order and
    pizza, so the bags are looked at once for each of them and then left behind.
    """
    per_order = (delivered_lines(lines, deliveries).groupBy("order_id").agg(
        F.flatten(F.collect_list(tokens("exclusions"))).alias("x"),
        F.flatten(F.collect_list(tokens("extras"))).alias("e"),
        F.collect_list("pizza_id").alias("pizzas")))
    counted = F.transform(F.array_distinct("pizzas"), lambda p: F.struct(
        p.alias("pizza_id"), occurrences(F.col("pizzas"), p).alias("n_lines")))
    per_pizza = per_order.select("x", "e", F.inline(counted))
    recipe = bounded_broadcast(_recipe_named_tokens(recipes, toppings), LOOKUP_ROW_LIMITS["recipes"])

    def weighted(r: Column) -> Column:
        weight = F.size("x") - occurrences(F.col("x"), r["token"]) + occurrences(F.col("e"), r["token"])
        return F.struct(r["topping_id"].alias("topping_id"), r["topping_name"].alias("topping_name"),
                        (F.col("n_lines").cast("long") * weight).alias("weight"))

    items = per_pizza.join(recipe, "pizza_id", "inner").select(F.inline(F.transform("named", weighted)))
    totals = items.groupBy("topping_id", "topping_name").agg(F.sum("weight").cast("long").alias("total_toppings"))
    return (totals.where(F.col("total_toppings") > 0)
            .select("topping_name", "total_toppings").orderBy(F.desc("total_toppings")))


INGREDIENT_USAGE_SQL = f"""
WITH dl AS ({DELIVERED_LINES_FRAGMENT}),
x AS (SELECT order_id, tok, COUNT(*) AS n
      FROM (SELECT order_id, trim(unnest(string_split(exclusions, ','))) AS tok FROM dl) s
      GROUP BY 1, 2),
xs AS (SELECT order_id, SUM(n) AS sx FROM x GROUP BY 1),
e AS (SELECT order_id, tok, COUNT(*) AS n
      FROM (SELECT order_id, trim(unnest(string_split(extras, ','))) AS tok FROM dl) s
      GROUP BY 1, 2),
rec AS ({RECIPE_ITEMS_FRAGMENT}),
w AS (SELECT rec.topping_id, rec.topping_name,
             COALESCE(xs.sx, 0) - COALESCE(x.n, 0) + COALESCE(e.n, 0) AS w
      FROM dl JOIN rec ON dl.pizza_id = rec.pizza_id
      LEFT JOIN xs ON xs.order_id = dl.order_id
      LEFT JOIN x ON x.order_id = dl.order_id AND x.tok = rec.tok
      LEFT JOIN e ON e.order_id = dl.order_id AND e.tok = rec.tok)
SELECT topping_name, CAST(SUM(w) AS BIGINT) AS total_toppings
FROM w GROUP BY topping_id, topping_name HAVING SUM(w) > 0
ORDER BY total_toppings DESC
"""


def topping_quantities(lines: DataFrame, recipes: DataFrame, toppings: DataFrame,
                       *keys: Column) -> DataFrame:
    """Quantity of each topping over ``lines`` (recipe + extras - exclusions per
    line, floored at 0), per topping and the extra grouping ``keys``.

    Identical (pizza, exclusions, extras, keys) combinations are counted first,
    a partial aggregate that leaves a few thousand combinations however many
    lines there are; the per-line arithmetic then runs once per combination.
    """
    key_names = [f"_k{i}" for i in range(len(keys))]
    combos = (lines.groupBy("pizza_id", "exclusions", "extras",
                            *[k.alias(n) for k, n in zip(keys, key_names)])
              .agg(F.count(F.lit(1)).alias("n_lines")))
    rows = with_quantities(with_topping_names(
        combos.join(_recipe_lookup(recipes), "pizza_id", "left"), toppings, LIST_COLUMNS,
        CHANGE_KEYS + key_names))
    exploded = rows.select(*key_names, "n_lines", F.explode("quantities").alias("q"))
    names = bounded_broadcast(toppings.select("topping_id", "topping_name"),
                              LOOKUP_ROW_LIMITS["toppings"])
    totals = (exploded.groupBy(*key_names, F.col("q.topping_id").alias("topping_id"))
              .agg(F.sum(F.col("q.c") * F.col("n_lines")).cast("long").alias("total_toppings")))
    return totals.where(F.col("total_toppings") > 0).join(names, "topping_id", "inner")


def ingredient_usage_asked(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                           toppings: DataFrame) -> DataFrame:
    """Quantity of each topping used in delivered pizzas, most used first."""
    totals = topping_quantities(delivered_lines(lines, deliveries), recipes, toppings)
    return (totals.select("topping_name", "total_toppings")
            .orderBy(F.desc("total_toppings"), F.asc("topping_name")))


INGREDIENT_USAGE_ASKED_SQL = f"""
WITH {_line_counts_sql(DELIVERED_LINES_FRAGMENT, '*')}
SELECT t.topping_name, CAST(SUM(GREATEST(c.c, 0)) AS BIGINT) AS total_toppings
FROM c JOIN toppings t ON t.topping_id = c.tid
GROUP BY t.topping_id, t.topping_name HAVING SUM(GREATEST(c.c, 0)) > 0
ORDER BY total_toppings DESC, t.topping_name
"""


def topping_demand_by_month(lines: DataFrame, deliveries: DataFrame, recipes: DataFrame,
                            toppings: DataFrame) -> DataFrame:
    """Quantity of each topping in delivered pizzas per month of order, for stock planning."""
    totals = topping_quantities(delivered_lines(lines, deliveries), recipes, toppings,
                                month_start("order_time"))
    return totals.select(F.col("_k0").alias("month"), "topping_id", "topping_name",
                         "total_toppings")


TOPPING_DEMAND_BY_MONTH_SQL = f"""
WITH {_line_counts_sql(DELIVERED_LINES_FRAGMENT, '*')},
lm AS (SELECT ln, CAST(date_trunc('month', order_time) AS DATE) AS month FROM l)
SELECT lm.month, t.topping_id, t.topping_name,
       CAST(SUM(GREATEST(c.c, 0)) AS BIGINT) AS total_toppings
FROM c JOIN toppings t ON t.topping_id = c.tid JOIN lm ON lm.ln = c.ln
GROUP BY lm.month, t.topping_id, t.topping_name HAVING SUM(GREATEST(c.c, 0)) > 0
"""
