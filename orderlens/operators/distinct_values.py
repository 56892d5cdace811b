"""Evaluate costly per-row expressions once per distinct input value.

Array lambdas (``transform``, ``filter``, ``forall``) run interpreted, row by
row. Where their inputs repeat (order lines carry a few thousand distinct
(pizza, exclusions, extras) combinations among millions of lines), computing
them once per distinct combination and joining the results back is far
cheaper. The join is null-safe, keeps every input row with its duplicates,
and broadcasts the per-value table only below a checked size; beyond it Spark
shuffles both sides, and AQE splits a combination that holds many rows. The table
is stored in the shared folder first, so the input is read twice in all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from orderlens.operators.lookup import bounded_broadcast
from orderlens.session import shared_dir

MAX_BROADCAST_VALUES = 1_000_000


def with_per_value(df: DataFrame, keys: Sequence[str],
                   compute: Callable[[DataFrame], DataFrame],
                   max_broadcast: int = MAX_BROADCAST_VALUES) -> DataFrame:
    """``df`` joined with ``compute(distinct keys of df)`` on ``keys``, null-safely.

    ``compute`` receives one row per distinct key combination and must return
    the key columns plus the derived columns.
    """
    shared_dir(df.sparkSession)
    values = compute(df.select(*keys).distinct()).checkpoint()
    right = bounded_broadcast(values.select(*[values[k].alias(f"_v_{k}") for k in keys],
                                            *[c for c in values.columns if c not in keys]),
                              max_broadcast)
    cond = [df[k].eqNullSafe(right[f"_v_{k}"]) for k in keys]
    joined = df.join(right, cond, "inner")
    return joined.drop(*[f"_v_{k}" for k in keys])
