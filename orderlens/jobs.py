"""Reports bound to a dataset folder: each job takes ``(spark, base)``.

``base`` is a folder holding one Parquet table per source (see
``orderlens.sources.schemas``). Every job returns a lazy DataFrame; writing
jobs also take an output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import (approx, delivery, demand, histories, ingredients, journeys, levels, loyalty,
                             models, orders, quality, recurring, reports, returning, uplift, waits)
from orderlens.plans import revenue as money
from orderlens.streaming import feeds
from orderlens.session import new_run_dir
from orderlens.sources.schemas import (CONFORMED_DELIVERIES, CONFORMED_PIZZA_LINES, KEYS,
                                       PLAN_CHANGES, RATINGS)
from orderlens.sources.sinks import append_missing, replace_table
from orderlens.sources.tables import Tables


# Restaurant loyalty ---------------------------------------------------------

def customer_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.customer_spend(t.diner_purchases, t.dishes)


def customer_visit_days(spark: SparkSession, base: str) -> DataFrame:
    return loyalty.customer_visit_days(Tables(spark, base).diner_purchases)


def first_purchase(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.first_purchase(t.diner_purchases, t.dishes)


def top_product(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.top_product(t.diner_purchases, t.dishes)


def customer_favourite(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.customer_favourite(t.diner_purchases, t.dishes)


def first_purchase_after_join(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.first_purchase_after_join(t.diner_purchases, t.dishes, t.loyalty_members)


def last_purchase_before_join(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.last_purchase_before_join(t.diner_purchases, t.dishes, t.loyalty_members)


def pre_membership_spend(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.pre_membership_spend(t.diner_purchases, t.dishes, t.loyalty_members)


def loyalty_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.loyalty_points(t.diner_purchases, t.dishes)


def member_promo_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.member_promo_points(t.diner_purchases, t.dishes, t.loyalty_members)


def member_promo_points_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.member_promo_points_asked(t.diner_purchases, t.dishes, t.loyalty_members)


def loyalty_points_statement(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.loyalty_points_statement(t.diner_purchases, t.dishes, t.loyalty_members)


def dishes_bought_together(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return loyalty.dishes_bought_together(t.diner_purchases, t.dishes)


# Pizza orders ---------------------------------------------------------------


def pizzas_ordered(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.pizzas_ordered(t.pizza_lines)


def unique_customers(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.unique_customers(t.pizza_lines)


def unique_customers_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.unique_customers_asked(t.pizza_lines)


def successful_orders(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.successful_orders(t.deliveries)


def successful_orders_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.successful_orders_asked(t.deliveries)


def pizzas_by_type(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.pizzas_by_type(t.pizza_lines)


def pizzas_by_type_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.pizzas_by_type_asked(t.pizza_lines, t.deliveries)


def customer_pizza_mix(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.customer_pizza_mix(t.pizza_lines, t.pizza_kinds)


def largest_order(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.largest_order(t.pizza_lines)


def largest_order_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.largest_order_asked(t.pizza_lines, t.deliveries)


def change_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.change_counts(t.pizza_lines, t.deliveries)


def change_counts_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.change_counts_asked(t.pizza_lines, t.deliveries)


def exclusions_and_extras(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.exclusions_and_extras(t.pizza_lines, t.deliveries)


def exclusions_and_extras_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.exclusions_and_extras_asked(t.pizza_lines, t.deliveries)


def volume_by_hour(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.volume_by_hour(t.pizza_lines)


def volume_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.volume_by_weekday(t.pizza_lines)


def volume_by_weekday_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.volume_by_weekday_asked(t.pizza_lines)


def volume_heatmap(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return orders.volume_heatmap(t.pizza_lines)


# Deliveries -----------------------------------------------------------------


def signups_by_week(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.signups_by_week(t.runners)


def signups_by_week_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.signups_by_week_asked(t.runners)


def runner_pickup_minutes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.runner_pickup_minutes(t.pizza_lines, t.deliveries)


def prep_time_by_order_size(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.prep_time_by_order_size(t.pizza_lines, t.deliveries)


def customer_avg_distance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.customer_avg_distance(t.pizza_lines, t.deliveries)


def pickup_time_range(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.pickup_time_range(t.pizza_lines, t.deliveries)


def pickup_time_range_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.pickup_time_range_asked(t.deliveries)


def runner_avg_speed(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.runner_avg_speed(t.deliveries)


def runner_avg_speed_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.runner_avg_speed_asked(t.deliveries)


def runner_success_rate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.runner_success_rate(t.deliveries)


def runner_scorecard(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return delivery.runner_scorecard(t.runners, t.deliveries, t.pizza_lines)


# Ingredients ----------------------------------------------------------------


def shared_toppings(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.shared_toppings(t.recipes, t.toppings)


def shared_toppings_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.shared_toppings_asked(t.recipes, t.toppings, t.pizza_kinds)


def top_extra(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.top_extra(t.pizza_lines, t.toppings)


def top_exclusion(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.top_exclusion(t.pizza_lines, t.toppings)


def order_item_labels(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.order_item_labels(t.pizza_lines)


def order_item_labels_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.order_item_labels_asked(t.pizza_lines, t.pizza_kinds, t.toppings)


def ingredient_lists(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.ingredient_lists(t.pizza_lines, t.recipes, t.toppings)


def ingredient_lists_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.ingredient_lists_asked(t.pizza_lines, t.recipes, t.toppings, t.pizza_kinds)


def ingredient_usage(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.ingredient_usage(t.pizza_lines, t.deliveries, t.recipes, t.toppings)


def ingredient_usage_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.ingredient_usage_asked(t.pizza_lines, t.deliveries, t.recipes, t.toppings)


def topping_demand_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ingredients.topping_demand_by_month(t.pizza_lines, t.deliveries, t.recipes, t.toppings)


# Revenue and ratings --------------------------------------------------------


def revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.revenue(t.pizza_lines, t.deliveries)


def revenue_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.revenue_asked(t.pizza_lines, t.deliveries)


def revenue_with_extras(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.revenue_with_extras(t.pizza_lines, t.deliveries)


def revenue_with_extras_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.revenue_with_extras_asked(t.pizza_lines, t.deliveries, t.toppings)


def net_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.net_revenue(t.pizza_lines, t.deliveries)


def net_revenue_asked(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.net_revenue_asked(t.pizza_lines, t.deliveries)


def order_kpis(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.order_kpis(t.pizza_lines, t.deliveries)


def order_ratings_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Create the keyed ratings table at ``out`` (default: a new folder under the
    shared folder) and return it as stored."""
    t = Tables(spark, base)
    path = out or new_run_dir(spark, "order_ratings")
    money.write_ratings(money.order_ratings(t.pizza_lines), path)
    return spark.read.schema(RATINGS).parquet(path)


def order_ratings_table_asked(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Create the keyed 1-5 ratings table of delivered orders and return it as stored."""
    t = Tables(spark, base)
    path = out or new_run_dir(spark, "order_ratings_delivered")
    money.write_ratings(money.order_ratings_asked(t.pizza_lines, t.deliveries), path)
    return spark.read.schema(RATINGS).parquet(path)


def delivery_report(spark: SparkSession, base: str, ratings: DataFrame | None = None) -> DataFrame:
    """The delivery report; ratings default to ``order_ratings`` of the same feed."""
    t = Tables(spark, base)
    if ratings is None:
        ratings = money.order_ratings(t.pizza_lines)
    return money.delivery_report(t.pizza_lines, t.deliveries, ratings)


# Subscription journeys ------------------------------------------------------


def customer_journeys(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.customer_journeys(t.plan_changes)


def plan_transitions(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.plan_transitions(t.plan_changes)


def plan_tenure(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.plan_tenure(t.plan_changes)


def monthly_trial_cohorts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.monthly_trial_cohorts(t.plan_changes)


def final_plan_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.final_plan_counts(t.plan_changes)


def plan_revenue_by_month(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recurring.plan_revenue_by_month(t.plan_changes, t.plan_prices)


def recurring_revenue_movements(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return recurring.recurring_revenue_movements(t.plan_changes, t.plan_prices)


def subscription_invoices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add the bills due by now to the invoices at ``out``, none of them twice, and return all."""
    t = Tables(spark, base)
    due = recurring.subscription_invoices(t.plan_changes, t.plan_prices)
    return append_missing(due, out or new_run_dir(spark, "subscription_invoices"), ["seq", "bill_number"])


def customer_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.customer_retention_curve(t.plan_changes)


def eventual_churn_probability(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return journeys.eventual_churn_probability(t.plan_changes)


def plan_history_as_known(spark: SparkSession, base: str) -> DataFrame:
    return histories.plan_history_as_known(Tables(spark, base).plan_changes)


def subscriber_survival(spark: SparkSession, base: str) -> DataFrame:
    return histories.subscriber_survival(Tables(spark, base).plan_changes)


def journey_patterns(spark: SparkSession, base: str) -> DataFrame:
    return histories.journey_patterns(Tables(spark, base).plan_changes)


# Combined reports -----------------------------------------------------------


def member_before_after(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.member_before_after(t.diner_purchases, t.dishes, t.loyalty_members)


def customer_order_profile(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.customer_order_profile(t.pizza_lines, t.deliveries, t.pizza_kinds)


def order_profit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return money.order_profit(t.pizza_lines, t.deliveries, t.toppings)


def demand_change_points(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return levels.demand_change_points(t.pizza_lines, t.pizza_kinds)


def runner_wait_ranking(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save the error on held-out orders and return the ranking."""
    t = Tables(spark, base)
    found = waits.runner_wait_ranking(t.pizza_lines, t.deliveries)
    found.errors.write.parquet(f"{root or new_run_dir(spark, 'runner_wait_ranking')}/errors")
    return found.ranking


def fleet_peak_by_day(spark: SparkSession, base: str) -> DataFrame:
    return delivery.fleet_peak_by_day(Tables(spark, base).deliveries)


def runner_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.runner_hourly_load(t.pizza_lines, t.deliveries)


def dish_performance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.dish_performance(t.diner_purchases, t.dishes, t.loyalty_members)


def repeat_order_gap(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeat_order_gap(Tables(spark, base).pizza_lines)


def feed_lateness(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reports.feed_lateness(t.pizza_lines)


def promo_week_uplift(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return uplift.promo_week_uplift(t.diner_purchases, t.dishes, t.loyalty_members)


def customer_loyalty_summary(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the loyalty summary at ``out``, replacing any previous version whole,
    and return it as stored."""
    t = Tables(spark, base)
    path = out or new_run_dir(spark, "customer_loyalty_summary")
    summary = reports.customer_loyalty_summary(t.diner_purchases, t.dishes, t.loyalty_members)
    replace_table(summary, path)
    return spark.read.parquet(path)


# Data quality ---------------------------------------------------------------


def table_key_checks(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.table_key_checks({name: getattr(t, name) for name in KEYS})


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.orphan_references(t.diner_purchases, t.dishes, t.loyalty_members,
                                     t.pizza_lines, t.pizza_kinds, t.deliveries, t.runners)


def _require_valid_keys(t: Tables, *names: str) -> None:
    """Stop a load when a table it depends on has NULL, conflicting or (where not
    allowed) repeated keys."""
    quality.require_valid(quality.table_key_checks({name: getattr(t, name) for name in names}))


def conform_pizza_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write checked order lines (conformed and quarantined parts) at ``out`` and
    return the conformed part as stored."""
    t = Tables(spark, base)
    _require_valid_keys(t, "pizza_kinds", "toppings")
    path = out or new_run_dir(spark, "pizza_lines_checked")
    quality.write_checked(quality.flag_pizza_lines(t.pizza_lines, t.pizza_kinds, t.toppings),
                          path)
    return quality.read_part(spark, path, quality.CONFORMED, CONFORMED_PIZZA_LINES)


def conform_deliveries(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write conformed deliveries at ``out`` (failing on a bad key) and return them as stored."""
    t = Tables(spark, base)
    path = out or new_run_dir(spark, "deliveries_conformed")
    quality.write_conformed_deliveries(quality.conform_deliveries(t.deliveries), path)
    return spark.read.schema(CONFORMED_DELIVERIES).parquet(path)


def conform_plan_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write checked plan changes at ``out`` and return the conformed part as stored."""
    t = Tables(spark, base)
    quality.require_valid(quality.table_key_checks({"plan_changes": t.plan_changes.where("seq is not null")}))
    path = out or new_run_dir(spark, "plan_changes_checked")
    quality.write_checked(quality.flag_plan_changes(t.plan_changes), path)
    return quality.read_part(spark, path, quality.CONFORMED, PLAN_CHANGES)


def priced_purchases(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write priced purchases (and the quarantine) at ``out``; return the priced part."""
    t = Tables(spark, base)
    _require_valid_keys(t, "dishes", "loyalty_members")
    path = out or new_run_dir(spark, "purchases_checked")
    flagged = quality.flag_purchases(t.diner_purchases, t.dishes, t.loyalty_members)
    quality.write_checked(flagged, path)
    return quality.priced_purchases(
        quality.read_part(spark, path, quality.CONFORMED, flagged.drop("status").schema).withColumn("status", F.lit("conformed")))


# Streaming and incremental -------------------------------------------------------


def daily_order_summary(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the daily order table under ``root`` up to date with the line feed
    (default root: a new folder under the shared folder) and return it."""
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "daily_order_summary")
    return feeds.daily_order_summary(spark, t.stream("pizza_lines"), t.deliveries, root)


def stream_volume_by_hour(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "volume_by_hour_stream")
    return feeds.stream_volume_by_hour(spark, t.stream("pizza_lines"), root)


def stream_order_sessions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "order_sessions_stream")
    return feeds.stream_order_sessions(spark, t.stream("pizza_lines"), root)


def stream_plan_transitions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "plan_transitions_stream")
    return feeds.stream_plan_transitions(spark, t.stream("plan_changes"), root)


def current_plans_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "current_plans_stream")
    return feeds.current_plans(spark, t.stream("plan_changes"), root)


def rolling_active_customers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    root = root or new_run_dir(spark, "rolling_active_customers")
    return feeds.rolling_active_customers(spark, Tables(spark, base).stream("pizza_lines"), root)


def order_status_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    root = root or new_run_dir(spark, "order_status_stream")
    return feeds.order_status_stream(spark, t.stream("pizza_lines"), t.stream("deliveries"), root)


# Approximate aggregates ----------------------------------------------------------


def approx_daily_customers(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_daily_customers(Tables(spark, base).pizza_lines)


def approx_wait_quantiles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx.approx_wait_quantiles(t.pizza_lines, t.deliveries)


def approx_spend_deciles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return approx.approx_spend_deciles(t.diner_purchases, t.dishes)


# Models ------------------------------------------------------------------------


def _publish(spark: SparkSession, fitted: models.FittedModel, root: str | None,
             label: str) -> DataFrame:
    """Save the fitted model and its held-out metrics under ``root``; return the predictions."""
    root = root or new_run_dir(spark, label)
    fitted.model.write().overwrite().save(f"{root}/model")
    fitted.metrics.write.mode("errorifexists").parquet(f"{root}/metrics")
    return fitted.predictions


def duration_model(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fit the duration model, save it and its held-out error, return predictions."""
    return _publish(spark, models.duration_model(Tables(spark, base).deliveries), root,
                    "duration_model")


def pizza_demand_forecast(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save the error on held-out dates and return the forecast of the next four weeks."""
    t = Tables(spark, base)
    found = demand.pizza_demand_forecast(t.pizza_lines, t.pizza_kinds)
    found.errors.write.parquet(f"{root or new_run_dir(spark, 'pizza_demand_forecast')}/errors")
    return found.forecast


def customer_order_forecast(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Save the error on held-out dates and return the orders expected of every customer."""
    found = returning.customer_order_forecast(Tables(spark, base).pizza_lines)
    found.errors.write.parquet(f"{root or new_run_dir(spark, 'customer_order_forecast')}/errors")
    return found.forecast


def churn_model(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fit the churn model, save it and its held-out AUC, return scored subscribers."""
    return _publish(spark, models.churn_model(Tables(spark, base).plan_changes), root,
                    "churn_model")


def customer_segments(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Fit the segments, save them and their profile, return each customer's segment."""
    t = Tables(spark, base)
    return _publish(spark, models.customer_segments(t.diner_purchases, t.dishes), root,
                    "customer_segments")
