"""Top rows, per group and overall, without windows over whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    values: Sequence[str]) -> DataFrame:
    """For each group of ``keys``, the ``values`` of its first row by ``order``.

    ``order`` lists ascending sort keys (negate a number to sort it
    descending); later keys break ties of earlier ones. The pick is the
    minimum of a struct, an aggregate that Spark computes partially in every
    task before the shuffle, so a group holding a third of all rows still
    ships one row per task. A window would instead send the whole group to
    one task and sort it there.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(v) for v in values]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def top_row(df: DataFrame, *order: Column) -> DataFrame:
    """The single first row of ``df`` by ``order`` (``TakeOrderedAndProject``:
    each task keeps its own first row, so nothing large is gathered)."""
    return df.orderBy(*order).limit(1)
