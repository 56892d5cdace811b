"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import gc
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_run_dir


# Workspaces that were opened inside the ``temporary_tables`` blocks that are running now.
_opened: list[list[Workspace]] = []


@contextmanager
def temporary_tables():
    """Delete all tables that operators write inside this block when it ends.

    What they return reads those tables, so write or collect it inside the block too.
    """
    _opened.append([])
    try:
        yield
    finally:
        for work in _opened.pop():
            work.drop()


class Workspace:
    """Parquet tables that one run of an operator writes and reads again.

    A written table cuts the lineage: when an executor is lost, later steps
    read the table again instead of repeating the steps before it. ``drop``
    deletes a table of this workspace as soon as no later step reads it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)
        self._made: list[str] = []
        self._next = 0
        if _opened:
            _opened[-1].append(self)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return a frame that reads the written table."""
        path = f"{self.root}/{self._next}-{name}"
        self._next += 1
        self._made.append(path)
        df.write.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        return kept

    def release(self) -> None:
        """Free the disk that finished steps hold.

        Spark deletes the shuffle files of a step once the driver's garbage
        collection finds that nothing refers to it, by default every half hour.
        The first collection lets go of what Python held, the second finds it.
        """
        for _ in range(2):
            gc.collect()
            self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str | None = None) -> None:
        """Delete the tables that this workspace wrote, or only those under ``name``."""
        jvm = self.spark.sparkContext._jvm
        for path in [p for p in self._made if name is None or p.removeprefix(f"{self.root}/").split("-", 1)[1] == name]:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self._made.remove(path)


def text_bytes(column: str = "text"):
    """UTF-8 bytes of a text column; null counts as an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def to_planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones.

    Small or sorted numbers then have long runs of equal bytes, which the codecs
    of shuffles and tables shrink to almost nothing.
    """
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind=np.uint64) -> np.ndarray:
    """The numbers that ``to_planes`` has written."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()
