"""Every report that has a result SQL constant (``<NAME>_SQL`` beside its
code) must return the same rows as that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import orderlens.plans
import orderlens.streaming
from orderlens import jobs
from orderlens.plans import ingredients
from tests.sql_check import assert_same_rows, duck_frame


def _result_sql() -> dict[str, str]:
    found = {}
    modules = [f"orderlens.plans.{i.name}" for i in pkgutil.iter_modules(orderlens.plans.__path__)]
    modules += [f"orderlens.streaming.{i.name}"
                for i in pkgutil.iter_modules(orderlens.streaming.__path__)]
    for name in modules:
        module = importlib.import_module(name)
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                found[attr[:-4].lower()] = value
    return found


RESULT_SQL = _result_sql()


@pytest.mark.parametrize("name", sorted(RESULT_SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    job = getattr(jobs, name)
    assert_same_rows(job(spark, base), duck_frame(base, RESULT_SQL[name]))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingredient_lists_match_sql_but_for_their_labels(spark, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    assert_same_rows(jobs.ingredient_lists(spark, base).drop("order_item"), duck_frame(base, ingredients.UNLABELLED_INGREDIENT_LISTS))
