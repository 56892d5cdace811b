"""Periods in which the daily demand for a pizza kept its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.demand import daily_demand

LEAST_DAYS = 7
#: Cost of a further period, in units of the noise from day to day times the logarithm of the number of days.
PERIOD_COST = 3


def steady_periods(demand: np.ndarray, least: int = LEAST_DAYS, cost: float = PERIOD_COST) -> list[tuple[int, int]]:
    """Cut a series into periods of ``least`` days or more: first and last day of each.

    The sum of squared deviations from the periods' means, plus a price for every
    period, is as small as possible. ``best[t]`` holds the least cost of the first
    ``t`` days; each day needs one array operation over all starts of its period.
    Ties go to fewer periods, then to the earliest starts.
    """
    days = len(demand)
    if days < 2 * least:
        return [(0, days - 1)]
    price = cost * np.mean(np.diff(demand.astype(np.float64)) ** 2) / 2 * np.log(days)
    sums = np.concatenate([[0.0], np.cumsum(demand, dtype=np.float64)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(demand, dtype=np.float64))])
    best, starts = np.full(days + 1, np.inf), [()] * (days + 1)
    best[0] = 0.0
    for end in range(least, days + 1):
        begin = np.arange(0, end - least + 1)
        total = best[begin] + squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin) + price
        lowest = total.min()
        equal = np.flatnonzero(total <= lowest + 1e-9 * (1 + abs(lowest)))
        starts[end] = min((starts[b] + (int(b),) for b in equal.tolist()), key=lambda s: (len(s), s))
        best[end] = lowest
    return [(a, b - 1) for a, b in zip(starts[days], [*starts[days][1:], days])]


def demand_change_points(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    """Periods of steady daily demand of every pizza, over all dates of the feed.

    Lines are counted per date and pizza first; a pizza's series then has one
    number per date, however many orders there are. An empty feed gives no rows.
    """
    daily = daily_demand(lines)
    span = daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    series = (kinds.join(daily.where("pizza_id is not null"), "pizza_id", "left")
              .groupBy("pizza_id", "pizza_name").agg(F.collect_list(F.struct("date", "n")).alias("counts"))
              .join(F.broadcast(span)))

    def cut(batches):
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                demand = np.zeros((row.last - row.first).days + 1, dtype=np.int64)
                for count in row.counts:
                    if count["date"] is not None:
                        demand[(count["date"] - row.first).days] = count["n"]
                rows += [(row.pizza_id, row.pizza_name, row.first + pd.Timedelta(days=a), row.first + pd.Timedelta(days=b), float(demand[a:b + 1].mean()))
                         for a, b in steady_periods(demand)]
            yield pd.DataFrame(rows, columns=["pizza_id", "pizza_name", "start_date", "end_date", "mean_demand"])

    return series.mapInPandas(cut, "pizza_id int, pizza_name string, start_date date, end_date date, mean_demand double")
