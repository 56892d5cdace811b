"""Conform jobs, key checks and orphan references."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans import quality
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.sinks import OPEN_FILES, KeyViolation
from orderlens.sources.tables import Tables


def test_conform_pizza_lines_accounts_for_every_line(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "lines")
    conformed = jobs.conform_pizza_lines(spark, odd_dir, out)
    quarantine = quality.read_part(spark, out, quality.QUARANTINE)
    total = Tables(spark, odd_dir).pizza_lines.count()
    assert conformed.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    known = {r[0] for r in Tables(spark, odd_dir).toppings.collect()}
    ids = conformed.select(F.explode(F.concat(F.coalesce("exclusion_ids", F.array()),
                                              F.coalesce("extra_ids", F.array()))))
    assert {r[0] for r in ids.distinct().collect()} <= known


def test_id_list_parsing(spark):
    # Lists typed as customers do: made up for the test.
    raw = [("4, 1",), (" 3 ",), ("4,",), ("",), (" NULL ",), (None,), ("6 , 10",), ("4;1",)]
    df = spark.createDataFrame(raw, "v string").select(quality.parse_id_list("v").alias("ids"))
    assert [r[0] for r in df.collect()] == [[4, 1], [3], [4], [], [], None, [6, 10], [None]]


def test_conform_deliveries(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "deliveries")
    conformed = jobs.conform_deliveries(spark, odd_dir, out)
    reasons = {r[0] for r in conformed.select("cancellation").distinct().collect()}
    assert reasons <= {None, "customer", "restaurant"}
    assert conformed.where(F.col("delivered") != F.col("pickup_time").isNotNull()).count() == 0


def test_conform_deliveries_rejects_repeated_order(spark, scratch_dir):
    rows = [(1, 1, None, Decimal("1.0"), 3, None), (1, 2, None, None, None, "")]
    df = spark.createDataFrame(rows, SCHEMAS["deliveries"])
    with pytest.raises(KeyViolation):
        quality.write_conformed_deliveries(quality.conform_deliveries(df),
                                           os.path.join(scratch_dir, "bad"))


def test_conform_plan_changes(spark, odd_dir, scratch_dir):
    conformed = jobs.conform_plan_changes(spark, odd_dir, os.path.join(scratch_dir, "plans"))
    assert conformed.count() == conformed.select("seq").distinct().count()
    names = {r[0] for r in conformed.select("plan_name").distinct().collect()}
    assert names <= {"trial", "basic monthly", "pro monthly", "pro annual", "churn"}


def test_priced_purchases_split(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "priced")
    priced = jobs.priced_purchases(spark, odd_dir, out)
    quarantine = quality.read_part(spark, out, quality.QUARANTINE)
    assert priced.count() + quarantine.count() == Tables(spark, odd_dir).diner_purchases.count()
    bad = priced.where(F.col("after_join") & (F.col("order_date") < F.col("join_date")))
    assert bad.count() == 0


def test_loyalty_summary_replaces_previous_version(spark, odd_dir, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    first = jobs.customer_loyalty_summary(spark, odd_dir, out).count()
    assert jobs.customer_loyalty_summary(spark, odd_dir, out).count() == first


def test_key_checks_allow_resends_only_for_plan_changes(spark, odd_dir):
    checks = {r["table_name"]: r for r in jobs.table_key_checks(spark, odd_dir).collect()}
    assert set(checks) == set(quality.KEYS)
    plans = checks["plan_changes"]
    assert plans["duplicate_keys"] > 0 and plans["conflicting_keys"] == 0 and plans["valid"]
    quality.require_valid(jobs.table_key_checks(spark, odd_dir))


def test_key_report_counts_by_hand(spark):
    """Keys 2 and 3 repeat; only the rows of 3 differ, by the place of a NULL."""
    df = spark.createDataFrame([(1, 5, 5), (2, None, 7), (2, None, 7), (3, None, 7), (3, 7, None), (None, 1, 1), (None, 2, 2)],
                               "k int, a int, b int")
    assert tuple(quality.key_report(df, "t", "k", True).first()) == ("t", 7, 2, 2, 1, False)
    assert tuple(quality.key_report(df.where("k < 3"), "t", "k", True).first()) == ("t", 3, 0, 1, 0, True)
    assert tuple(quality.key_report(df.limit(0), "t", "k", False).first()) == ("t", 0, 0, 0, 0, True)


def test_key_report_flags_conflicts(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    df = spark.createDataFrame(rows, "pizza_id int, pizza_name string")
    report = quality.key_report(df, "pizza_kinds", "pizza_id", resends_allowed=False).first()
    assert (report["row_count"], report["null_keys"], report["duplicate_keys"],
            report["conflicting_keys"], report["valid"]) == (5, 1, 2, 1, False)
    with pytest.raises(KeyViolation):
        quality.require_valid(quality.key_report(df, "pizza_kinds", "pizza_id", False))


def test_orphan_checks_cover_every_reference(spark, odd_dir):
    checks = {r["check_name"]: (r["bad_rows"], r["total_rows"])
              for r in jobs.orphan_references(spark, odd_dir).collect()}
    assert set(checks) == {"purchase_product", "member_without_purchase", "line_pizza",
                           "line_without_delivery", "delivery_without_lines", "delivery_runner"}
    assert all(0 <= bad <= total for bad, total in checks.values())
    assert checks["purchase_product"][0] > 0


def test_member_dates_are_kept(spark):
    members = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, None)],
                                    SCHEMAS["loyalty_members"])
    purchases = spark.createDataFrame([(1, dt.date(2024, 1, 2), 1), (2, dt.date(2024, 1, 2), 1),
                                       (3, dt.date(2024, 1, 2), None)],
                                      SCHEMAS["diner_purchases"])
    dishes = spark.createDataFrame([(1, "a", 5)], SCHEMAS["dishes"])
    flagged = quality.flag_purchases(purchases, dishes, members)
    priced = {r["customer_id"]: (r["member"], r["after_join"])
              for r in quality.priced_purchases(flagged).collect()}
    assert priced == {1: (True, True), 2: (True, False)}
    assert flagged.where(F.col("status") == quality.QUARANTINE).count() == 1


def test_loads_stop_on_invalid_lookup_keys(spark, tmp_path):
    from tests.fixtures import write_dataset
    base = write_dataset(spark, str(tmp_path / "data"))
    # A second, different topping under an existing id: made up for the test.
    extra = spark.createDataFrame([(4, "Goat Cheese")], SCHEMAS["toppings"])
    extra.write.mode("append").parquet(os.path.join(base, "toppings.parquet"))
    with pytest.raises(KeyViolation):
        jobs.conform_pizza_lines(spark, base, str(tmp_path / "out"))


def test_events_without_a_number_all_reach_quarantine(spark, scratch_dir):
    rows = [(1, None, None, "trial", None), (2, None, None, "trial", None), (2, None, None, "trial", None)]
    flagged = quality.flag_plan_changes(spark.createDataFrame(rows, SCHEMAS["plan_changes"]))
    out = f"{scratch_dir}/checked"
    quality.write_checked(flagged, out)
    assert quality.read_part(spark, out, quality.QUARANTINE).count() == 3
    assert quality.read_part(spark, out, quality.CONFORMED).count() == 0


def test_checked_rows_are_written_without_sorting_them(spark, scratch_dir, monkeypatch):
    before, during = spark.conf.get(OPEN_FILES), []
    write = DataFrameWriter.parquet

    def parquet(self, path):
        during.append(int(spark.conf.get(OPEN_FILES)))
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    flagged = spark.range(1000).select("id", F.when(F.col("id") % 3 == 0, quality.QUARANTINE).otherwise(quality.CONFORMED).alias("status"))
    quality.write_checked(flagged, f"{scratch_dir}/checked")
    assert during == [2] and spark.conf.get(OPEN_FILES) == before
    assert quality.read_part(spark, f"{scratch_dir}/checked", quality.QUARANTINE).count() == 334
    assert quality.read_part(spark, f"{scratch_dir}/checked", quality.CONFORMED).count() == 666
