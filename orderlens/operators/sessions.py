"""Gap-based sessions that stay parallel when one key holds a large share of events.

A plain solution orders each key's events in one window, so a key holding a
third of all events is sorted by a single task. Here each key's timeline is
cut into day buckets:

1. within a (key, day) bucket, each event finds its predecessor by ``lag``;
2. the first event of a bucket takes the last event time of the key's
   previous non-empty bucket, from a per-bucket summary (one row per key
   and day: at most a few hundred rows per key per year);
3. session numbers are a running count of session starts: a prefix sum over
   the per-bucket start counts plus a running sum inside the bucket.

Only the per-bucket summaries are ordered per key, and they are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.clock import minutes_between


def with_previous(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add ``previous``: the time of the key's preceding event (NULL for its first).

    ``events`` must have one row per (key, time). Steps 1 and 2 above: a
    ``lag`` inside each (key, day) bucket, and the last time of the previous
    non-empty bucket for each bucket's first event.
    """
    rows = events.withColumn("_day", F.to_date(F.col(time_col)))
    in_bucket = Window.partitionBy(key, "_day").orderBy(time_col)
    rows = rows.withColumn("_prev", F.lag(time_col).over(in_bucket))
    buckets = rows.groupBy(key, "_day").agg(F.max(time_col).alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_day")
    buckets = buckets.withColumn("_prev_bucket_last", F.lag("_last").over(per_key))
    rows = rows.join(buckets.select(key, "_day", "_prev_bucket_last"), [key, "_day"], "inner")
    return (rows.withColumn("previous", F.coalesce(F.col("_prev"), F.col("_prev_bucket_last")))
            .drop("_day", "_prev", "_prev_bucket_last"))


def with_neighbours(events: DataFrame, key: str, time_col: str, tiebreak: str,
                    carry: list[str]) -> DataFrame:
    """Add ``previous_<c>`` and ``next_<c>`` for each column ``c`` in ``carry``:
    its value on the key's preceding and following event, ordered by
    ``time_col`` then ``tiebreak`` (NULL at either end of the history).

    The same two-level scheme as ``with_previous``: ``lag`` and ``lead``
    inside (key, day) buckets, and the last or first event of the neighbouring
    non-empty bucket from the per-bucket summary, so no task orders a key's
    whole history.
    """
    order = [time_col, tiebreak]
    rows = (events.withColumn("_day", F.to_date(F.col(time_col)))
            .withColumn("_e", F.struct(*[F.col(c) for c in carry])))
    in_bucket = Window.partitionBy(key, "_day").orderBy(*order)
    rows = (rows.withColumn("_p", F.lag("_e").over(in_bucket))
            .withColumn("_n", F.lead("_e").over(in_bucket)))
    buckets = rows.groupBy(key, "_day").agg(
        F.max(F.struct(*order, "_e")).alias("_last"), F.min(F.struct(*order, "_e")).alias("_first"))
    per_key = Window.partitionBy(key).orderBy("_day")
    buckets = (buckets.withColumn("_pb", F.lag("_last").over(per_key))
               .withColumn("_nb", F.lead("_first").over(per_key))
               .select(key, "_day", F.col("_pb._e").alias("_pb"), F.col("_nb._e").alias("_nb")))
    rows = rows.join(buckets, [key, "_day"], "inner")
    previous = F.coalesce(F.col("_p"), F.col("_pb"))
    following = F.coalesce(F.col("_n"), F.col("_nb"))
    for c in carry:
        rows = rows.withColumn(f"previous_{c}", previous[c]).withColumn(f"next_{c}", following[c])
    return rows.drop("_day", "_e", "_p", "_n", "_pb", "_nb")


def sessionize(events: DataFrame, key: str, time_col: str, gap_minutes: int) -> DataFrame:
    """Add ``session_no`` (1, 2, ... per key in time order) to ``events``.

    ``events`` must have one row per (key, time); a new session starts when an
    event comes ``gap_minutes`` or more after the previous event of its key.
    """
    rows = with_previous(events, key, time_col)
    previous = F.col("previous")
    starts = previous.isNull() | (minutes_between(previous, F.col(time_col)) >= gap_minutes)
    rows = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_day", F.to_date(F.col(time_col)))
    per_key = Window.partitionBy(key).orderBy("_day")
    counts = rows.groupBy(key, "_day").agg(F.sum("_start").alias("_starts"))
    counts = counts.withColumn(
        "_before", F.coalesce(F.sum("_starts").over(
            per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    rows = rows.join(counts.select(key, "_day", "_before"), [key, "_day"], "inner")
    in_bucket = Window.partitionBy(key, "_day").orderBy(time_col)
    running = F.sum("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("session_no", (F.col("_before") + running).cast("long"))
            .drop("_day", "previous", "_start", "_before"))
