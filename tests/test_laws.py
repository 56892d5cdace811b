"""Laws that tie reports together, stability under repartitioning, and plan shape."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import loyalty
from orderlens.sources.tables import Tables


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_volumes_sum_to_pizzas_ordered(spark, dataset):
    from tests.conftest import data_root
    base = f"{data_root()}/{dataset}"
    pizzas = jobs.pizzas_ordered(spark, base).first()[0]
    for name in ["pizzas_by_type", "volume_by_hour", "volume_by_weekday", "volume_heatmap"]:
        assert total(getattr(jobs, name)(spark, base), "total_pizza") == pizzas, name
    by_runner = total(jobs.successful_orders_asked(spark, base), "total_successful_order")
    assert by_runner == jobs.successful_orders(spark, base).first()[0]


def test_monthly_topping_demand_sums_to_usage(spark, sf_dir):
    monthly = jobs.topping_demand_by_month(spark, sf_dir).groupBy("topping_name").agg(
        F.sum("total_toppings").alias("t"))
    usage = {r[0]: r[1] for r in jobs.ingredient_usage_asked(spark, sf_dir).collect()}
    assert {r[0]: r[1] for r in monthly.collect()} == usage


def test_before_after_agrees_with_pre_membership_spend(spark, odd_dir):
    before = {r["customer_id"]: (r["items_before"], r["amount_before"])
              for r in jobs.member_before_after(spark, odd_dir).collect()}
    for r in jobs.pre_membership_spend(spark, odd_dir).collect():
        assert before[r["customer_id"]] == (r["total_items"], r["total_amount"])


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    plain = sorted(loyalty.customer_favourite(t.diner_purchases, t.dishes).collect())
    shuffled = t.diner_purchases.repartition(13, "order_date")
    assert sorted(loyalty.customer_favourite(shuffled, t.dishes).collect()) == plain


def test_order_kpis_agree_with_their_parts(spark, odd_dir):
    kpis = jobs.order_kpis(spark, odd_dir).first()
    assert kpis["total_pizza"] == jobs.pizzas_ordered(spark, odd_dir).first()[0]
    assert kpis["revenue"] == jobs.revenue_asked(spark, odd_dir).first()[0]
    assert kpis["leftover_money"] == jobs.net_revenue_asked(spark, odd_dir).first()[0]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BATCH_REPORTS = [
    "customer_spend", "first_purchase", "customer_favourite", "member_promo_points",
    "change_counts", "volume_heatmap", "runner_scorecard", "ingredient_lists",
    "ingredient_usage", "ingredient_usage_asked", "order_item_labels_asked", "revenue_with_extras",
    "net_revenue", "order_kpis", "plan_transitions", "customer_order_profile",
    "orphan_references", "table_key_checks", "approx_wait_quantiles",
]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_dir, name):
    text = plan_text(getattr(jobs, name)(spark, sf_dir))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"]:
        assert forbidden not in text, forbidden


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(jobs.pizzas_ordered(spark, sf_dir))
    assert "ReadSchema: struct<pizza_id:int>" in text
    text = plan_text(jobs.successful_orders_asked(spark, sf_dir))
    assert "IsNotNull(pickup_time)" in text


def test_delivery_report_has_one_row_per_delivered_order_with_lines(spark, odd_dir):
    t = Tables(spark, odd_dir)
    report = jobs.delivery_report(spark, odd_dir)
    expected = (t.pizza_lines.select("order_id").distinct()
                .join(t.deliveries.where(F.col("pickup_time").isNotNull()), "order_id", "left_semi"))
    assert report.count() == report.select("order_id").distinct().count() == expected.count()


def test_windows_are_partitioned(spark, sf_dir):
    for name in ["plan_tenure", "runner_hourly_load", "ingredient_lists"]:
        text = plan_text(getattr(jobs, name)(spark, sf_dir))
        assert "Window" in text
        assert "SinglePartition" not in text.split("Window")[1].split("\n\n")[0], name
