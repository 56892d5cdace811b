"""Beyond a lookup's size bound the reports take their non-broadcast path and
must give the same results."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.sources import schemas

LIST_REPORTS = ["shared_toppings_asked", "order_item_labels_asked", "ingredient_lists",
                "ingredient_lists_asked", "ingredient_usage_asked", "topping_demand_by_month",
                "revenue_with_extras_asked"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", LIST_REPORTS)
def test_small_and_large_lookup_paths_agree(spark, odd_dir, monkeypatch, name):
    expected = rows(getattr(jobs, name)(spark, odd_dir))
    monkeypatch.setitem(schemas.LOOKUP_ROW_LIMITS, "toppings", 3)
    monkeypatch.setitem(schemas.LOOKUP_ROW_LIMITS, "recipes", 2)
    monkeypatch.setitem(schemas.LOOKUP_ROW_LIMITS, "pizza_kinds", 2)
    assert rows(getattr(jobs, name)(spark, odd_dir)) == expected


def test_line_checks_agree_beyond_the_bound(spark, odd_dir, monkeypatch):
    from orderlens.plans import quality
    from orderlens.sources.tables import Tables
    t = Tables(spark, odd_dir)
    expected = rows(quality.flag_pizza_lines(t.pizza_lines, t.pizza_kinds, t.toppings))
    monkeypatch.setitem(schemas.LOOKUP_ROW_LIMITS, "toppings", 3)
    monkeypatch.setitem(schemas.LOOKUP_ROW_LIMITS, "pizza_kinds", 2)
    got = rows(quality.flag_pizza_lines(t.pizza_lines, t.pizza_kinds, t.toppings))
    assert got == expected
