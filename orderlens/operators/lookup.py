"""Joins against small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked with a ``limit`` job that stops reading after
    ``max_rows + 1`` rows. Beyond the bound the frame is returned unmarked, so
    Spark falls back to a shuffled join (or to AQE's own runtime choice)
    instead of shipping an unbounded table to every executor.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
