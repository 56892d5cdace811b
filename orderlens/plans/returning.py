"""Forecast of the orders that each pizza customer will place, from their average and their latest orders."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.clock import calendar_date
from orderlens.plans.feed import order_rollup
from orderlens.session import shared_dir

HORIZON_DAYS = 90


@dataclass
class OrderForecast:
    forecast: DataFrame
    errors: DataFrame


def _customers(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per customer with an order by ``last``: ``orders`` so far and what two rates promise for the next dates.

    ``average`` continues the whole history, ``latest`` its last 90 dates; both
    count from ``first`` for everyone. ``real`` is what came in the next 90 dates.
    """
    days = max(1, (last - first).days + 1)
    horizon = dt.timedelta(days=HORIZON_DAYS)

    def total(dates: Column) -> Column:
        return F.coalesce(F.sum(F.when(dates, F.col("n"))), F.lit(0))

    date = F.col("date")
    return (daily.groupBy("customer_id").agg(
        total(date <= last).alias("orders"), total((date <= last) & (date > last - horizon)).alias("recent"),
        total((date > last) & (date <= last + horizon)).alias("real")).where("orders > 0")
        .withColumn("average", F.col("orders") * HORIZON_DAYS / days)
        .withColumn("latest", F.col("recent") * HORIZON_DAYS / min(days, HORIZON_DAYS)))


def _forecast(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The customers at ``last`` with ``forecast``, learned from no date after it.

    The forecast lies between a customer's two rates. How near to the latest one
    is the weighted least squares answer for the last 90 dates, as seen from the
    dates before them. Orders of busy customers vary more, so their errors weigh
    less. Without dates to learn from, the average is continued.
    """
    past = _customers(daily, first, last - dt.timedelta(days=HORIZON_DAYS))
    change, missed = F.col("latest") - F.col("average"), F.col("real") - F.col("average")
    trust = past.agg(F.try_divide(F.sum(change * missed / F.col("average")), F.sum(change * change / F.col("average"))).alias("trust")).scalar()
    trust = F.least(F.greatest(F.coalesce(trust, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return _customers(daily, first, last).withColumn("forecast", F.col("average") + trust * (F.col("latest") - F.col("average")))


def customer_order_forecast(lines: DataFrame) -> OrderForecast:
    """Orders to expect of every customer in the 90 days after the latest order, and the error on held-out dates.

    An order counts once, for its smallest customer_id and on the date of its
    earliest line; orders without a customer or a time are left out. ``errors``
    has one row: the sum of squared errors over the latest 90 dates, forecast from
    the ones before them, beside that of continuing each customer's average. The
    forecast itself learns from all dates. An empty feed gives no rows.
    """
    shared_dir(lines.sparkSession)
    daily = (order_rollup(lines).where("customer_id is not null and order_time is not null")
             .groupBy("customer_id", calendar_date("order_time").alias("date")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if last is None:
        first = last = dt.date(1970, 1, 1)
    tried = _forecast(daily, first, last - dt.timedelta(days=HORIZON_DAYS))
    errors = tried.agg(F.sum((F.col("forecast") - F.col("real")) ** 2).alias("forecast_error"),
                       F.sum((F.col("average") - F.col("real")) ** 2).alias("continued_average_error"))
    return OrderForecast(_forecast(daily, first, last).select("customer_id", "orders", "forecast"), errors)
