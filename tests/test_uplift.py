"""Extra spend in the promotion week, on purchases made up for the tests."""

import datetime as dt
import os

import numpy as np

from orderlens import jobs
from orderlens.plans import uplift
from orderlens.sources.schemas import SCHEMAS

FIRST = dt.date(2024, 1, 1)
DISHES = [(1, "soup", 10), (2, "rice", 4)]


def day(n):
    return FIRST + dt.timedelta(days=n)


def found(spark, purchases, members):
    frames = (spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in (
        (purchases, "diner_purchases"), (DISHES, "dishes"), (members, "loyalty_members")))
    return uplift.promo_week_uplift(*frames).first()


def test_days_and_members_that_count(spark):
    purchases = [(9, day(0), 1), (9, day(60), 1), (1, day(11), 1), (1, day(12), 1), (1, day(19), 2), (1, day(20), 1), (1, day(27), 1),
                 (1, day(27), 1), (1, day(27), 7), (1, day(28), 1)]
    members = [(1, day(20)), (2, day(30)), (3, None), (4, day(7)), (5, day(54)), (6, day(8)), (7, day(53))]
    row = found(spark, purchases, members)
    # Members 1, 2, 6 and 7; only the days 12 to 27 of the first have purchases that count, and one of member 9 doesn't.
    assert tuple(row)[:4] == (4, 14, 30, 4.0)
    assert tuple(found(spark, purchases, members[2:5])) == (0, 0, 0, None, None, None)
    assert tuple(found(spark, [], members)) == (0, 0, 0, None, None, None)


def test_bounds_enclose_the_middle_of_resampled_means():
    rng = np.random.default_rng(3)
    extra = rng.poisson(3, 400) * 4 - 8
    low, high = uplift.resampled_bounds(*np.unique(extra, return_counts=True))
    means = rng.choice(extra, (20_000, len(extra))).mean(axis=1)
    assert 0.01 <= (means <= low).mean() and (means < low).mean() <= 0.04
    assert 0.01 <= (means >= high).mean() and (means > high).mean() <= 0.04


def test_purchases_are_priced_once_they_arrive(spark, tmp_path):
    base = str(tmp_path)
    for name, rows in (("dishes", DISHES), ("loyalty_members", [(1, day(0))]), ("diner_purchases", [])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    assert jobs.priced_purchases(spark, base).collect() == []
    spark.createDataFrame([(1, day(1), 1)], SCHEMAS["diner_purchases"]).write.parquet(os.path.join(base, "diner_purchases-2.parquet"))
    assert [r["price"] for r in jobs.priced_purchases(spark, base).collect()] == [10]
