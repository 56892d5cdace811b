"""Forecast of pizzas ordered per day, from each pizza's recent level and the week's shape."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import calendar_date
from orderlens.session import shared_dir

HORIZON_DAYS = 28
#: Whole weeks, so that every weekday weighs the same in the level.
LEVEL_DAYS = 28


@dataclass
class DemandForecast:
    forecast: DataFrame
    errors: DataFrame


def daily_demand(lines: DataFrame) -> DataFrame:
    """Lines per date and pizza, one pass over the feed; lines without a pizza keep their dates."""
    return lines.groupBy(calendar_date("order_time").alias("date"), "pizza_id").agg(F.count(F.lit(1)).alias("n"))


def _forecast(daily: DataFrame, kinds: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected demand of the dates after ``last``, learned from ``first`` to ``last``.

    ``level`` is the pizza's mean daily demand over the latest dates. A
    weekday's factor comes from all whole weeks of the history and is drawn
    towards 1 by the weight of one week, so short histories stay near the level.
    """
    span = (last - first).days + 1
    weeks, recent = span // 7, max(1, min(LEVEL_DAYS, span))
    known = daily.where((F.col("date") <= last) & F.col("pizza_id").isNotNull())
    levels = (known.where(F.col("date") > last - dt.timedelta(days=recent))
              .groupBy("pizza_id").agg((F.sum("n") / recent).alias("level")))
    shape = (known.where(F.col("date") > last - dt.timedelta(days=7 * weeks))
             .groupBy(F.dayofweek("date").alias("weekday")).agg(F.sum("n").alias("n")))
    share = shape.select("weekday", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    ahead = F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=HORIZON_DAYS)))
    dates = kinds.select("pizza_id", "pizza_name", F.explode(ahead).alias("forecast_date"))
    factor = (7 * weeks * F.coalesce("share", F.lit(0.0)) + 1) / (weeks + 1)
    level = F.coalesce("level", F.lit(0.0))
    return (dates.withColumn("weekday", F.dayofweek("forecast_date"))
            .join(levels, "pizza_id", "left").join(share, "weekday", "left")
            .select("pizza_id", "pizza_name", "forecast_date", (level * factor).alias("forecast"), level.alias("level")))


def pizza_demand_forecast(lines: DataFrame, kinds: DataFrame) -> DemandForecast:
    """Demand of every pizza on each of the next 28 dates, and the error on held-out dates.

    The latest 28 dates are forecast from the ones before them first. ``errors``
    has one row: the sum of absolute errors there, beside that of repeating each
    pizza's mean. The forecast itself learns from all dates. An empty feed
    gives no rows.
    """
    shared_dir(lines.sparkSession)
    daily = daily_demand(lines).checkpoint()
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    empty = last is None
    first, last = (dt.date(1970, 1, 1),) * 2 if empty else (first, last)
    before = last - dt.timedelta(days=HORIZON_DAYS)
    tried = _forecast(daily, kinds, min(first, before), before).join(
        daily.withColumnRenamed("date", "forecast_date"), ["pizza_id", "forecast_date"], "left")
    real = F.coalesce("n", F.lit(0))
    errors = tried.agg(F.sum(F.abs(F.col("forecast") - real)).alias("forecast_error"),
                       F.sum(F.abs(F.col("level") - real)).alias("repeated_mean_error"))
    forecast = _forecast(daily, kinds, first, last).drop("level")
    return DemandForecast(forecast.where(F.lit(not empty)), errors)
