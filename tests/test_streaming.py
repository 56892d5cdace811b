"""Streaming jobs: late and repeated arrivals, restarts, and equality with batch results.

Feeds are made up for the tests and land as numbered Parquet files; a second
file brings late lines (for an earlier order date) and a late plan change
that slots in before an event already seen, plus a resend.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.plans import journeys, orders, reports
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import read_stream
from orderlens.streaming import feeds
from orderlens.streaming.recompute import PartitionRecompute

T = dt.datetime

FIRST_LINES = [
    (1, 42, 1, None, None, T(2024, 3, 1, 12, 0), T(2024, 3, 1, 12, 0, 5)),
    (1, 42, 2, "4", None, T(2024, 3, 1, 12, 0), T(2024, 3, 1, 12, 0, 5)),
    (2, 42, 1, None, "1", T(2024, 3, 1, 12, 40), T(2024, 3, 1, 12, 40, 9)),
    (3, 7, 1, None, None, T(2024, 3, 2, 9, 0), T(2024, 3, 2, 9, 0, 1)),
]
LATE_LINES = [
    # Arrives days late; bridges orders 1 and 2 of customer 42 into one session.
    (4, 42, 2, None, None, T(2024, 3, 1, 12, 20), T(2024, 3, 4, 8, 0)),
    (4, 42, 2, None, None, T(2024, 3, 1, 12, 20), T(2024, 3, 4, 8, 0)),
    (5, 7, None, None, None, T(2024, 3, 2, 9, 10), T(2024, 3, 4, 8, 0)),
]
DELIVERIES = [(1, 1, T(2024, 3, 1, 12, 30), Decimal("3.0"), 10, None),
              (2, 1, None, None, None, "restaurant cancellation"),
              (4, 2, T(2024, 3, 1, 12, 45), Decimal("2.0"), 5, None)]
FIRST_CHANGES = [(9, T(2024, 1, 1), 1, "trial", T(2024, 1, 1)),
                 (9, T(2024, 3, 1), 3, "CHURN ", T(2024, 3, 1)),
                 (8, T(2024, 1, 5), 4, "trial", T(2024, 1, 5))]
LATE_CHANGES = [(9, T(2024, 1, 8), 2, "pro monthly", T(2024, 3, 9)),
                (9, T(2024, 1, 1), 1, "trial", T(2024, 3, 9))]


def land(spark, folder, name, index, rows):
    path = os.path.join(folder, f"{name}-{index:03d}.parquet")
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(path)


@pytest.fixture()
def landing(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(spark, folder, "pizza_lines", 1, FIRST_LINES)
    land(spark, folder, "plan_changes", 1, FIRST_CHANGES)
    return folder


def stream(spark, folder, name):
    return read_stream(spark, os.path.join(folder, f"{name}-*.parquet"), name,
                       max_files_per_trigger=1)


def batch(spark, folder, name):
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(folder, f"{name}-*.parquet"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_summary_rewrites_only_touched_dates(spark, landing, tmp_path):
    deliveries = spark.createDataFrame(DELIVERIES, SCHEMAS["deliveries"])
    root = str(tmp_path / "daily")
    feeds.daily_order_summary(spark, stream(spark, landing, "pizza_lines"), deliveries, root)
    untouched = os.path.join(root, "result", "order_date=2024-03-02")
    before = sorted(os.listdir(untouched))
    land(spark, landing, "pizza_lines", 2, LATE_LINES[:2])
    result = feeds.daily_order_summary(spark, stream(spark, landing, "pizza_lines"), deliveries,
                                       root)
    expected = reports.daily_order_summary(batch(spark, landing, "pizza_lines"), deliveries)
    assert rows(result) == rows(expected)
    assert sorted(os.listdir(untouched)) == before
    # A restart with nothing new changes nothing.
    again = feeds.daily_order_summary(spark, stream(spark, landing, "pizza_lines"), deliveries,
                                      root)
    assert rows(again) == rows(expected)


def test_daily_summary_follows_changed_deliveries(spark, landing, tmp_path):
    root, untouched = str(tmp_path / "daily"), str(tmp_path / "daily/result/order_date=2024-03-01")
    deliveries = spark.createDataFrame(DELIVERIES[:2] + [(3, 1, None, None, None, None)], SCHEMAS["deliveries"])
    first = feeds.daily_order_summary(spark, stream(spark, landing, "pizza_lines"), deliveries, root)
    assert rows(first.where("order_date = '2024-03-02'")) == [(T(2024, 3, 2).date(), 1, 1, 0, 1, 0)]
    before = sorted(os.listdir(untouched))
    picked_up = DELIVERIES[:2] + [(3, 1, T(2024, 3, 2, 9, 20), None, None, None)]
    deliveries = spark.createDataFrame(picked_up, SCHEMAS["deliveries"])
    result = feeds.daily_order_summary(spark, stream(spark, landing, "pizza_lines"), deliveries, root)
    assert rows(result) == rows(reports.daily_order_summary(batch(spark, landing, "pizza_lines"), deliveries))
    assert rows(result.where("order_date = '2024-03-02'")) == [(T(2024, 3, 2).date(), 1, 1, 1, 0, 12)]
    assert sorted(os.listdir(untouched)) == before


def test_volume_and_sessions_absorb_late_lines(spark, landing, tmp_path):
    hours, sessions = str(tmp_path / "hours"), str(tmp_path / "sessions")
    feeds.stream_volume_by_hour(spark, stream(spark, landing, "pizza_lines"), hours)
    first = feeds.stream_order_sessions(spark, stream(spark, landing, "pizza_lines"), sessions)
    assert len(rows(first.where("customer_id = 42"))) == 2
    land(spark, landing, "pizza_lines", 2, LATE_LINES)
    volume = feeds.stream_volume_by_hour(spark, stream(spark, landing, "pizza_lines"), hours)
    merged = feeds.stream_order_sessions(spark, stream(spark, landing, "pizza_lines"), sessions)
    all_lines = batch(spark, landing, "pizza_lines")
    assert rows(volume.select("window_start", "orders", "pizzas")) == [
        (T(2024, 3, 1, 12), 3, 5), (T(2024, 3, 2, 9), 2, 1)]
    assert rows(merged) == [
        (7, T(2024, 3, 2, 9, 0), T(2024, 3, 2, 9, 40), 2, 1),
        (42, T(2024, 3, 1, 12, 0), T(2024, 3, 1, 13, 10), 3, 5)]
    assert orders.pizzas_ordered(all_lines).first()[0] == 6


def test_plan_streams_reorder_late_events(spark, landing, tmp_path):
    trans, current = str(tmp_path / "trans"), str(tmp_path / "current")
    feeds.stream_plan_transitions(spark, stream(spark, landing, "plan_changes"), trans)
    feeds.current_plans(spark, stream(spark, landing, "plan_changes"), current)
    land(spark, landing, "plan_changes", 2, LATE_CHANGES)
    got = feeds.stream_plan_transitions(spark, stream(spark, landing, "plan_changes"), trans)
    latest = feeds.current_plans(spark, stream(spark, landing, "plan_changes"), current)
    changes = batch(spark, landing, "plan_changes")
    assert rows(got) == rows(journeys.plan_transitions(changes))
    assert ("churn", "pro monthly", 1, 1) in rows(got)
    assert ("churn", "trial", 1, 1) not in rows(got)
    assert rows(latest) == [(8, "trial", T(2024, 1, 5), 4), (9, "churn", T(2024, 3, 1), 3)]


def test_stream_takes_files_much_older_than_the_newest(spark, scratch_dir):
    runners = spark.createDataFrame([(1, None)], "runner_id long, registration_date date")

    def run() -> int:
        (read_stream(spark, f"{scratch_dir}/feed/*.parquet", "runners").writeStream.trigger(availableNow=True)
         .option("checkpointLocation", f"{scratch_dir}/state").start(f"{scratch_dir}/out").awaitTermination())
        return spark.read.parquet(f"{scratch_dir}/out").count()

    runners.toPandas().to_parquet(_made(f"{scratch_dir}/feed") + "/new.parquet")
    assert run() == 1
    runners.toPandas().to_parquet(f"{scratch_dir}/feed/old.parquet")
    ten_days_ago = time.time() - 10 * 86_400
    os.utime(f"{scratch_dir}/feed/old.parquet", (ten_days_ago, ten_days_ago))
    assert run() == 2


def _made(folder: str) -> str:
    os.makedirs(folder)
    return folder


EVERY_STREAM = {
    "daily_order_summary": lambda spark, folder, root: feeds.daily_order_summary(
        spark, stream(spark, folder, "pizza_lines"), spark.createDataFrame(DELIVERIES, SCHEMAS["deliveries"]), root),
    "volume_by_hour": lambda spark, folder, root: feeds.stream_volume_by_hour(spark, stream(spark, folder, "pizza_lines"), root),
    "order_sessions": lambda spark, folder, root: feeds.stream_order_sessions(spark, stream(spark, folder, "pizza_lines"), root),
    "plan_transitions": lambda spark, folder, root: feeds.stream_plan_transitions(spark, stream(spark, folder, "plan_changes"), root),
    "current_plans": lambda spark, folder, root: feeds.current_plans(spark, stream(spark, folder, "plan_changes"), root),
    "order_status": lambda spark, folder, root: feeds.order_status_stream(
        spark, stream(spark, folder, "pizza_lines"), stream(spark, folder, "deliveries"), root),
}


@pytest.mark.parametrize("name", EVERY_STREAM)
def test_streams_start_before_anything_arrives(spark, tmp_path, name):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "state")
    for table in ("pizza_lines", "plan_changes", "deliveries"):
        land(spark, folder, table, 0, [])
    early = EVERY_STREAM[name](spark, folder, root)
    assert early.collect() == []
    land(spark, folder, "pizza_lines", 1, FIRST_LINES)
    land(spark, folder, "plan_changes", 1, FIRST_CHANGES)
    land(spark, folder, "deliveries", 1, DELIVERIES)
    later = EVERY_STREAM[name](spark, folder, root)
    assert later.schema.simpleString() == early.schema.simpleString() and later.count() > 0


ORDER_BOARD = [
    (1, "picked up", T(2024, 3, 1, 12, 0), 2, 1, T(2024, 3, 1, 12, 30)),
    (2, "cancelled", T(2024, 3, 1, 12, 40), 1, 1, None),
    (3, "waiting", T(2024, 3, 2, 9, 0), 1, None, None),
    (4, "picked up", T(2024, 3, 1, 12, 20), 2, 2, T(2024, 3, 1, 12, 45)),
    (5, "waiting", T(2024, 3, 2, 9, 10), 0, None, None),
    (9, "picked up", None, 0, 3, T(2024, 3, 3, 8, 0)),
]
ORDER_BOARD_DELIVERIES = [*DELIVERIES, (9, 3, T(2024, 3, 3, 8, 0), None, None, None)]


@pytest.mark.parametrize("deliveries_first", [True, False])
def test_order_board_takes_feeds_in_any_order(spark, tmp_path, deliveries_first, monkeypatch):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "board")
    arrivals = [("pizza_lines", FIRST_LINES), ("pizza_lines", LATE_LINES), ("deliveries", ORDER_BOARD_DELIVERIES)]
    land(spark, folder, "pizza_lines", 0, [])
    land(spark, folder, "deliveries", 0, [])

    def board():
        return feeds.order_status_stream(spark, stream(spark, folder, "pizza_lines"), stream(spark, folder, "deliveries"), root, 2)

    for number, (name, new) in enumerate(reversed(arrivals) if deliveries_first else arrivals, 1):
        land(spark, folder, name, number, new)
        # The job stops after it has stored the new rows and before it has written the result.
        with monkeypatch.context() as patch:
            patch.setattr(PartitionRecompute, "_write", _stopped)
            with pytest.raises(StreamingQueryException):
                board()
        got = board()
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == ORDER_BOARD


def _stopped(self, result):
    raise RuntimeError("stopped between two writes")


def test_stored_state_does_not_grow_with_the_number_of_batches(spark, tmp_path):
    folder, root = str(tmp_path / "landing"), str(tmp_path / "hours")
    counts = []
    for number in range(12):
        land(spark, folder, "pizza_lines", number, FIRST_LINES)
        got = feeds.stream_volume_by_hour(spark, stream(spark, folder, "pizza_lines"), root)
        counts.append(sum(len(folders) for _, folders, _ in os.walk(f"{root}/partials")))
    assert rows(got.select("window_start", "orders", "pizzas")) == [(T(2024, 3, 1, 12), 2, 36), (T(2024, 3, 2, 9), 1, 12)]
    assert len(set(counts[1:])) == 1
