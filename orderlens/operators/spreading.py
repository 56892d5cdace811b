"""Deal large tables out by key, in parts that one task can sort and group in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 2_000_000


def spread(key: str, *frames: DataFrame) -> list[DataFrame]:
    """``frames``, dealt out alike by ``key`` if they have many rows for each core.

    Spark merges shuffled parts until there are about as many as cores, or until
    they have 64 MB compressed. Ids compress so well that tens of millions of rows
    can then meet in one task. With many rows, the number of parts therefore follows
    from the number of rows, and joins and groups by ``key`` need no other shuffle.
    The frames should be tables as read, whose rows are counted without reading them.
    """
    parts = -(-sum(df.count() for df in frames) // ROWS_PER_TASK)
    if parts <= frames[0].sparkSession.sparkContext.defaultParallelism:
        return list(frames)
    return [df.repartition(parts, key) for df in frames]
