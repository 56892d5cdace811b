"""Golden results on hand-made tables (see tests/fixtures.py)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlens import jobs
from orderlens.plans import loyalty
from orderlens.sources.tables import Tables
from tests.fixtures import write_dataset


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_dataset(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_loyalty(spark, base):
    assert as_dict(jobs.customer_spend(spark, base)) == {1: 36, 2: 10, 3: 4}
    assert as_dict(jobs.customer_visit_days(spark, base)) == {1: 5, 2: 1, 3: 2}
    assert as_dict(jobs.first_purchase(spark, base)) == {1: "soup", 2: "sushi", 3: "rice"}
    assert rows(jobs.top_product(spark, base)) == [("soup", 3)]
    assert as_dict(jobs.customer_favourite(spark, base)) == {1: "soup", 2: "sushi", 3: "rice"}
    assert as_dict(jobs.first_purchase_after_join(spark, base)) == {1: "rice", 2: "sushi"}
    assert as_dict(jobs.last_purchase_before_join(spark, base)) == {1: "soup"}
    assert rows(jobs.pre_membership_spend(spark, base)) == [(1, 2, 10)]
    assert as_dict(jobs.loyalty_points(spark, base)) == {1: 460, 2: 200, 3: 40}
    assert as_dict(jobs.member_promo_points(spark, base)) == {1: 560, 2: 200}
    t = Tables(spark, base)
    asked = loyalty.member_promo_points_asked(t.diner_purchases, t.dishes, t.loyalty_members,
                                              until=dt.date(2021, 1, 31))
    assert as_dict(asked) == {1: 320, 2: 200}


def test_member_before_after(spark, base):
    assert rows(jobs.member_before_after(spark, base)) == [
        (1, dt.date(2021, 1, 10), 2, 10, 1, 3, 20), (2, dt.date(2021, 1, 5), 0, 0, 0, 1, 10)]


def test_order_counts(spark, base):
    assert rows(jobs.pizzas_ordered(spark, base)) == [(5,)]
    assert rows(jobs.unique_customers(spark, base)) == [(3,)]
    assert rows(jobs.unique_customers_asked(spark, base)) == [(4,)]
    assert rows(jobs.successful_orders(spark, base)) == [(3,)]
    assert rows(jobs.largest_order(spark, base)) == [(2,)]
    assert rows(jobs.exclusions_and_extras(spark, base)) == [(2,)]
    assert rows(jobs.exclusions_and_extras_asked(spark, base)) == [(1,)]
    assert rows(jobs.pizzas_by_type(spark, base)) == [(1, 3), (2, 2)]
    assert rows(jobs.customer_pizza_mix(spark, base)) == [
        (101, 1, "Meatlovers", 2), (101, 2, "Vegetarian", 1), (102, 1, "Meatlovers", 1),
        (103, 2, "Vegetarian", 1)]
    assert rows(jobs.change_counts(spark, base)) == [(101, 2, 1), (102, 1, 0)]
    assert rows(jobs.change_counts_asked(spark, base)) == [(101, 2, 1), (102, 1, 0)]


def test_volumes_are_sorted_and_zone_free(spark, base):
    expected = [("09", 2), ("18", 2), ("23", 1)]
    assert [tuple(r) for r in jobs.volume_by_hour(spark, base).collect()] == expected
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [tuple(r) for r in jobs.volume_by_hour(spark, base).collect()] == expected
        assert rows(jobs.runner_pickup_minutes(spark, base)) == [(1, 15.0), (2, 17.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows(jobs.volume_by_weekday(spark, base)) == [("Fri", 1), ("Sat", 2), ("Sun", 2)]


def test_delivery(spark, base):
    assert rows(jobs.signups_by_week(spark, base)) == [(0, 1), (1, 2)]
    assert rows(jobs.signups_by_week_asked(spark, base)) == [(1, 2), (2, 1)]
    assert rows(jobs.runner_pickup_minutes(spark, base)) == [(1, 15.0), (2, 17.0)]
    assert rows(jobs.prep_time_by_order_size(spark, base)) == [(1, 13.5), (2, 20.0)]
    assert rows(jobs.customer_avg_distance(spark, base)) == [(101, 12.5), (102, 6.0)]
    assert rows(jobs.pickup_time_range(spark, base)) == [(20, 10, 10)]
    assert rows(jobs.pickup_time_range_asked(spark, base)) == [(30, 0, 30)]
    speeds = as_dict(jobs.runner_avg_speed(spark, base))
    assert speeds == {1: 32.5, 2: None}
    assert rows(jobs.runner_success_rate(spark, base)) == [(1, 100.0), (2, 50.0)]


def test_ingredients(spark, base):
    assert rows(jobs.shared_toppings(spark, base)) == [(4, "Cheese"), (6, "Mushroom")]
    assert rows(jobs.top_extra(spark, base)) == [(6, "Mushroom", 2, 1)]
    assert rows(jobs.top_exclusion(spark, base)) == [(4, "Cheese", 2, 1)]
    labels = [r["order_item"] for r in jobs.order_item_labels(spark, base).orderBy(
        "order_id", "pizza_id").collect()]
    assert labels == ["Meat Lovers", "Meat Lovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers",
                      "Meat Lovers", "Meat Lovers - Extra Bacon", "Meat Lovers"]
    lists = [(r["order_id"], r["pizza_id"], r["ingredients"])
             for r in jobs.ingredient_lists(spark, base).collect()]
    meat_all = "2xBacon,2xBeef,2xCheese,2xMushroom,2xSalami"
    veg = "Cheese,2xCorn,2xMushroom,2xPeppers"
    assert lists == [(1, 1, meat_all), (2, 1, "Bacon,Cheese,2xBeef,2xMushroom,2xSalami"),
                     (2, 2, veg), (3, 1, meat_all), (4, 2, veg)]
    usage = [tuple(r) for r in jobs.ingredient_usage(spark, base).collect()]
    assert usage[0] == ("Mushroom", 7)
    assert sorted(usage[1:]) == [("Bacon", 2), ("Beef", 3), ("Cheese", 3), ("Corn", 3),
                                 ("Peppers", 3), ("Salami", 3)]
    assert [r[1] for r in usage] == sorted([r[1] for r in usage], reverse=True)


def test_ingredients_asked(spark, base):
    labels = {(r["order_id"], r["pizza_id"]): r["order_item"]
              for r in jobs.order_item_labels_asked(spark, base).collect()}
    assert labels[(2, 1)] == "Meatlovers - Exclude Cheese, Bacon - Extra Mushroom, Peppers"
    assert labels[(3, 1)] == "Meatlovers - Extra Corn"
    lists = {(r["order_id"], r["pizza_id"]): r["ingredients"]
             for r in jobs.ingredient_lists_asked(spark, base).collect()}
    assert lists[(2, 1)] == "Meatlovers: Beef, 2xMushroom, Peppers, Salami"
    assert lists[(4, 2)] == "Vegetarian: Corn, 2xMushroom, Peppers"
    usage = [tuple(r) for r in jobs.ingredient_usage_asked(spark, base).collect()]
    # Delivered: order 1 (meat), order 2 (meat -4 -1 +6 +9, veg +12), order 3 (meat +12).
    assert usage == [("Mushroom", 5), ("Beef", 3), ("Cheese", 3), ("Corn", 3), ("Salami", 3),
                     ("Bacon", 2), ("Peppers", 2)]


def test_revenue(spark, base):
    assert rows(jobs.revenue(spark, base)) == [(42,)]
    assert rows(jobs.revenue_asked(spark, base)) == [(46,)]
    assert rows(jobs.revenue_with_extras(spark, base)) == [(47,)]
    assert rows(jobs.revenue_with_extras_asked(spark, base)) == [(50,)]
    assert rows(jobs.net_revenue(spark, base)) == [(Decimal("32.70"),)]
    assert rows(jobs.net_revenue_asked(spark, base)) == [(Decimal("36.70"),)]
    report = [(r["order_id"], r["time_order_pickup"], r["duration"], r["avg_speed"],
               r["total_pizza"]) for r in jobs.delivery_report(spark, base).collect()]
    assert sorted(report) == [(1, 10, 30, 20.0, 1), (2, 20, 20, 45.0, 2), (3, 17, 0, None, 1)]


def test_ratings_table_is_keyed_and_not_overwritten(spark, base, scratch_dir):
    out = os.path.join(scratch_dir, "ratings")
    table = jobs.order_ratings_table(spark, base, out)
    assert rows(table) == [(1, 1), (2, 2), (3, 3), (4, 2)]
    assert table.schema["rating"].dataType.typeName() == "byte"
    with pytest.raises(Exception):
        jobs.order_ratings_table(spark, base, out)


def test_journeys(spark, base):
    journeys = {r["customer_id"]: r["journey"]
                for r in jobs.customer_journeys(spark, base).collect()}
    assert journeys == {1: "trial > basic monthly > pro monthly", 2: "trial > churn",
                        3: "trial > pro monthly > churn"}
    assert rows(jobs.plan_transitions(spark, base)) == sorted([
        ("trial", "start", 3, 3), ("basic monthly", "trial", 1, 1),
        ("pro monthly", "basic monthly", 1, 2), ("pro monthly", "trial", 1, 2),
        ("churn", "trial", 1, 2), ("churn", "pro monthly", 1, 2)])
    assert as_dict(jobs.final_plan_counts(spark, base)) == {"pro monthly": 1, "churn": 2}
    churn = {r["plan_name"]: (r["events"], r["churn_probability"])
             for r in jobs.eventual_churn_probability(spark, base).collect()}
    # trial: 1/3 churn now, 1/3 to pro monthly (then churn 1/2), 1/3 to basic (then pro monthly).
    assert churn["pro monthly"] == (2, pytest.approx(0.5))
    assert churn["basic monthly"] == (1, pytest.approx(0.5))
    assert churn["trial"] == (3, pytest.approx(1 / 3 + 1 / 6 + 1 / 6))


def test_answers_to_the_asked_questions(spark, base):
    assert as_dict(jobs.successful_orders_asked(spark, base)) == {1: 2, 2: 1}
    assert as_dict(jobs.pizzas_by_type_asked(spark, base)) == {1: 3, 2: 1}
    assert rows(jobs.largest_order_asked(spark, base)) == [(2,)]
    assert as_dict(jobs.volume_by_weekday_asked(spark, base)) == {"Fri": 1, "Sat": 1, "Sun": 2}
    assert rows(jobs.runner_avg_speed_asked(spark, base)) == [(1, 1, 20.0), (1, 2, 45.0), (2, 3, None)]
    assert rows(jobs.shared_toppings_asked(spark, base)) == [
        (1, "Meatlovers", "Bacon, Beef, Cheese, Mushroom, Salami"), (2, "Vegetarian", "Cheese, Corn, Mushroom, Peppers")]
    ratings = as_dict(jobs.order_ratings_table_asked(spark, base))
    assert sorted(ratings) == [1, 2, 3] and set(ratings.values()) <= set(range(1, 6))


def test_combined_order_reports(spark, base):
    T, D = dt.datetime, dt.date
    assert rows(jobs.volume_heatmap(spark, base)) == [
        ("Fri", "18", 1, 1), ("Sat", "09", 2, 1), ("Sun", "18", 1, 1), ("Sun", "23", 1, 1)]
    assert rows(jobs.runner_scorecard(spark, base)) == [
        (1, D(2021, 1, 1), 2, 2, 100.0, Decimal("25.0"), 15.0, 32.5),
        (2, D(2021, 1, 3), 2, 1, 50.0, Decimal("6.0"), 17.0, None),
        (3, D(2021, 1, 8), 0, 0, None, None, None, None)]
    assert rows(jobs.customer_order_profile(spark, base)) == [
        (101, 2, 3, 2, T(2021, 1, 1, 18, 0, 50), T(2021, 1, 2, 9, 10), "Meatlovers", 12.5),
        (102, 1, 1, 1, T(2021, 1, 3, 23, 55), T(2021, 1, 3, 23, 55), "Meatlovers", 6.0),
        (103, 1, 1, 0, T(2021, 1, 3, 18, 30), T(2021, 1, 3, 18, 30), "Vegetarian", None)]
    assert rows(jobs.runner_hourly_load(spark, base)) == [
        (1, "Fri", "18", 1, 1.0), (1, "Sat", "09", 1, 1.0), (2, "Sun", "23", 1, 1.0)]
    assert {r["topping_name"]: r["total_toppings"] for r in jobs.topping_demand_by_month(spark, base).where("month = '2021-01-01'").collect()} == {
        "Mushroom": 5, "Beef": 3, "Cheese": 3, "Corn": 3, "Salami": 3, "Bacon": 2, "Peppers": 2}
    assert rows(jobs.feed_lateness(spark, base)) == [
        (D(2021, 1, 1), 1, 0, 0, 0), (D(2021, 1, 2), 2, 0, 0, 0), (D(2021, 1, 3), 2, 0, 0, 0)]


def test_combined_loyalty_reports(spark, base):
    assert rows(jobs.customer_loyalty_summary(spark, base)) == [
        (1, 5, 36, "soup", "soup", 460, True, 560), (2, 1, 10, "sushi", "sushi", 200, True, 200),
        (3, 2, 4, "rice", "rice", 40, False, None)]
    assert rows(jobs.dish_performance(spark, base)) == [
        (1, "sushi", 2, 2, 20, 1.0), (2, "soup", 3, 1, 18, 1.0), (3, "rice", 3, 2, 12, pytest.approx(2 / 3))]
    # One purchase is of a dish that isn't on the menu; everything else resolves.
    assert {r["check_name"]: (r["bad_rows"], r["total_rows"]) for r in jobs.orphan_references(spark, base).collect()} == {
        "purchase_product": (1, 9), "member_without_purchase": (0, 2), "line_pizza": (0, 5),
        "line_without_delivery": (0, 4), "delivery_without_lines": (0, 4), "delivery_runner": (0, 4)}


def test_tenure_and_cohorts(spark, base):
    held = {(r["customer_id"], r["plan_name"]): r["days_held"] for r in jobs.plan_tenure(spark, base).collect()}
    assert held == {(1, "trial"): 1, (1, "basic monthly"): 1, (1, "pro monthly"): None, (2, "trial"): 1, (2, "churn"): None,
                    (3, "trial"): 1, (3, "pro monthly"): 1, (3, "churn"): None}
    assert rows(jobs.monthly_trial_cohorts(spark, base)) == [(dt.date(2021, 1, 1), 3, 2, 2)]


def test_empty_inputs(spark):
    from orderlens.plans import orders as order_plans
    from orderlens.plans import revenue as money
    from orderlens.sources.schemas import SCHEMAS
    lines = spark.createDataFrame([], SCHEMAS["pizza_lines"])
    deliveries = spark.createDataFrame([], SCHEMAS["deliveries"])
    assert order_plans.largest_order(lines).count() == 0
    assert order_plans.largest_order_asked(lines, deliveries).count() == 0
    assert rows(order_plans.pizzas_ordered(lines)) == [(0,)]
    assert rows(order_plans.unique_customers(lines)) == [(0,)]
    assert rows(order_plans.exclusions_and_extras(lines, deliveries)) == [(None,)]
    assert rows(order_plans.exclusions_and_extras_asked(lines, deliveries)) == [(0,)]
    assert rows(money.revenue(lines, deliveries)) == [(None,)]
    assert rows(money.revenue_with_extras(lines, deliveries)) == [(None,)]
    assert rows(money.net_revenue(lines, deliveries)) == [(None,)]
    kpis = money.order_kpis(lines, deliveries).first()
    assert (kpis["total_pizza"], kpis["total_orders"], kpis["largest_order"],
            kpis["revenue"], kpis["leftover_money"]) == (0, 0, None, None, None)


def test_retention_curve(spark):
    from orderlens.plans import journeys
    from orderlens.sources.schemas import SCHEMAS
    T = dt.datetime
    # Made-up subscription histories; the last event (customer 3) ends the observed data.
    rows = [(1, T(2024, 1, 1), 1, "trial"), (1, T(2024, 1, 8), 2, "basic monthly"),
            (1, T(2024, 3, 15), 3, "churn"),
            (2, T(2024, 1, 20), 4, "trial"), (2, T(2024, 1, 27), 5, "pro monthly"),
            (2, T(2024, 1, 27), 6, "pro monthly"),
            (3, T(2024, 5, 1), 7, "trial")]
    changes = spark.createDataFrame([r + (r[1],) for r in rows], SCHEMAS["plan_changes"])
    curve = sorted(tuple(r) for r in journeys.customer_retention_curve(changes).collect())
    assert curve == [(dt.date(2024, 1, 1), 1, 2, 2, 1.0), (dt.date(2024, 1, 1), 2, 2, 2, 1.0),
                       (dt.date(2024, 1, 1), 3, 2, 1, 0.5), (dt.date(2024, 1, 1), 4, 1, 0, 0.0)]
