"""Column functions: week numbers, wall-clock arithmetic, list tokens, hash buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.clock import (days_between, hour_label, hour_start, minutes_between,
                                       sunday_week, weekday_label, weeks_from)
from orderlens.functions.hashing import hash_bucket
from orderlens.functions.lists import clean_ids, is_blank, occurrences, token_ids, tokens


def test_sunday_week_matches_strftime_u(spark):
    days = spark.range(0, 365 * 31).select(
        F.date_add(F.lit(dt.date(2000, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = days.select("d", sunday_week("d").alias("w")).collect()
    assert all(r["w"] == int(r["d"].strftime("%U")) for r in got)


def test_weeks_from_anchor(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 8),),
                                (dt.date(2020, 12, 31),), (dt.date(2020, 12, 24),)], "d date")
    assert [r[0] for r in df.select(weeks_from("d", dt.date(2021, 1, 1))).collect()] == [1, 2, 0, -1]


def test_minutes_truncate_toward_zero_and_ignore_the_zone(spark):
    rows = [(dt.datetime(2021, 1, 1, 10, 0, 50), dt.datetime(2021, 1, 1, 10, 2, 10)),
            (dt.datetime(2021, 1, 1, 10, 1, 30), dt.datetime(2021, 1, 1, 10, 0, 0)),
            (dt.datetime(2021, 3, 14, 1, 50), dt.datetime(2021, 3, 14, 2, 30))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(minutes_between("a", "b"), days_between("a", "b"), hour_label("b"),
                        weekday_label("b"), hour_start("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == [1, -1, 40]
    assert [r[1] for r in got] == [0, 0, 0]
    assert [r[2] for r in got] == ["10", "10", "02"]
    assert [r[3] for r in got] == ["Fri", "Fri", "Sun"]
    assert got[2][4] == dt.datetime(2021, 3, 14, 2, 0)


def test_list_tokens(spark):
    # Lists as customers type them: made up for the test.
    raw = [("4, 1",), ("4,",), ("",), ("null",), (None,), ("6 , 10, 6",), ("4;1",), ("07",)]
    df = spark.createDataFrame(raw, "v string")
    got = df.select(tokens("v"), token_ids("v"), clean_ids("v"), is_blank("v"),
                    occurrences(token_ids("v"), F.lit(6))).collect()
    assert [r[0] for r in got] == [["4", "1"], ["4", ""], [""], ["null"], None, ["6", "10", "6"],
                                   ["4;1"], ["07"]]
    assert [r[1] for r in got] == [[4, 1], [4, None], [None], [None], None, [6, 10, 6], [None],
                                   [7]]
    assert [r[2] for r in got] == [[4, 1], [4], [], [], [], [6, 10, 6], [], [7]]
    assert [r[3] for r in got] == [False, False, True, False, True, False, False, False]
    assert [r[4] for r in got] == [0, 0, 0, 0, 0, 2, 0, 0]


def test_hash_bucket_is_stable_and_in_range(spark):
    ids = spark.range(1, 5000).select(hash_bucket("id", 4).alias("b"))
    values = {r[0] for r in ids.distinct().collect()}
    assert values == {1, 2, 3, 4}
    again = spark.range(1, 5000).repartition(7).select(hash_bucket("id", 4).alias("b"))
    assert sorted(r[0] for r in ids.collect()) == sorted(r[0] for r in again.collect())


def test_neighbours_match_a_plain_ordering(spark):
    from orderlens.operators.sessions import with_neighbours
    # A made-up history: one busy key over several days, with equal times broken by seq.
    start = dt.datetime(2024, 1, 1, 22)
    rows = [(1, start + dt.timedelta(hours=3 * (i // 2)), i, f"p{i}") for i in range(40)]
    rows += [(2, start, 100, "only")]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, seq long, v string")
    got = {(r["k"], r["seq"]): (r["previous_v"], r["next_v"])
           for r in with_neighbours(df, "k", "t", "seq", ["v"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    for i, r in enumerate(ordered):
        prev = ordered[i - 1][3] if i > 0 and ordered[i - 1][0] == r[0] else None
        nxt = ordered[i + 1][3] if i + 1 < len(ordered) and ordered[i + 1][0] == r[0] else None
        assert got[(r[0], r[2])] == (prev, nxt)
