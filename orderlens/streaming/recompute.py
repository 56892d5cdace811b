"""Exactly-once incremental tables fed by Structured Streaming.

``PartitionRecompute`` is a ``foreachBatch`` handler. For each micro-batch it

1. turns the batch into partial rows (``to_partials``);
2. merges them with the stored ones of the coarse partitions that they belong to
   (``merge``) and writes those partitions of ``<root>/partials`` anew;
3. recomputes the result rows of the touched partitions (``finish``) and
   overwrites just those partitions of ``<root>/result``.

Every coarse partition has two slots: a batch reads the newest version that was
written before it and writes to the other slot. So a replayed batch starts from
the same version and writes the same rows again, and the number of folders stays
the same however many batches arrive. A late row re-derives its whole result
partition, so the result always equals a recomputation over everything received,
whatever the arrival order and however often the job is stopped and restarted.
The stream's checkpoint lives in ``<root>/checkpoint``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from orderlens.session import shared_dir

BATCH, SLOT = "batch_id", "slot"


def _with_field_last(schema: StructType, name: str) -> StructType:
    """``schema`` with the partition column ``name`` moved to the end, as stored."""
    fields = [f for f in schema.fields if f.name != name]
    moved = [f for f in schema.fields if f.name == name]
    return StructType(fields + moved)


class PartitionRecompute:
    """Incremental table ``<root>/result`` partitioned by ``result_col``.

    ``to_partials`` maps rows of the feed to partial rows holding ``result_col``
    and ``partials_col`` (a coarser grouping of the result partitions, by
    default the same column). ``merge`` maps partial rows, old and new ones, to
    as few as can stand for them. ``finish`` maps all merged rows of some coarse
    partitions to their result rows. ``feed`` is the schema of the feed.
    """

    def __init__(self, spark: SparkSession, root: str, feed: StructType, result_col: str,
                 to_partials: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 finish: Callable[[DataFrame], DataFrame], partials_col: str | None = None):
        self.spark = spark
        self.root = root
        self.result_col = result_col
        self.partials_col = partials_col or result_col
        self.to_partials = to_partials
        self.merge = merge
        self.finish = finish
        nothing = merge(to_partials(spark.createDataFrame([], feed)))
        self._partials_schema = _with_field_last(nothing.schema, self.partials_col)
        self._result_schema = _with_field_last(finish(nothing).schema, result_col)

    @property
    def partials_path(self) -> str:
        return os.path.join(self.root, "partials")

    @property
    def result_path(self) -> str:
        return os.path.join(self.root, "result")

    @property
    def checkpoint_path(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        shared_dir(self.spark)
        columns = self._partials_schema.names
        fresh = self.merge(self.to_partials(batch)).select(columns).checkpoint()
        coarse = fresh.select(self.partials_col).distinct()
        stored = self._stored().where(F.col(BATCH) < batch_id).join(coarse, self.partials_col, "left_semi")
        newest = self._newest(stored)
        history = stored.join(newest, [self.partials_col, BATCH, SLOT], "left_semi").select(columns)
        slots = newest.select(self.partials_col, (1 - F.col(SLOT)).alias(SLOT))
        (self.merge(history.unionByName(fresh)).join(slots, self.partials_col, "left")
         .select(*columns[:-1], F.lit(batch_id).cast("long").alias(BATCH), self.partials_col, F.coalesce(SLOT, F.lit(0)).alias(SLOT))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.partials_col, SLOT).parquet(self.partials_path))
        merged = self._stored().where(F.col(BATCH) == batch_id).select(columns)
        touched = fresh.select(self.result_col).distinct()
        self._write(self.finish(merged).join(touched, self.result_col, "left_semi"))

    def _stored(self) -> DataFrame:
        """Partial rows of both slots."""
        schema = StructType([*self._partials_schema.fields[:-1], StructField(BATCH, LongType()),
                             self._partials_schema.fields[-1], StructField(SLOT, IntegerType())])
        if not self._exists(self.partials_path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.partials_path)

    def _newest(self, stored: DataFrame) -> DataFrame:
        """The newest batch of each coarse partition, and its slot."""
        return (stored.groupBy(self.partials_col).agg(F.max(F.struct(BATCH, SLOT)).alias("_newest"))
                .select(self.partials_col, "_newest.*"))

    def _write(self, result: DataFrame) -> None:
        """Replace just the result partitions that ``result`` has rows of."""
        writers = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (result.repartition(writers, self.result_col)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.result_col).parquet(self.result_path))

    def run(self, stream: DataFrame, available_now: bool = True):
        """Process the stream into the result table.

        With ``available_now`` the query handles everything that has arrived
        and stops; otherwise it keeps running and the query handle is returned.
        """
        writer = (stream.writeStream.foreachBatch(self)
                  .option("checkpointLocation", self.checkpoint_path))
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.start()

    def _exists(self, path: str) -> bool:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(target)

    def has_result(self) -> bool:
        return self._exists(self.result_path)

    def refresh(self) -> None:
        """Rewrite the partitions whose rows differ from what ``finish`` now gives.

        For results that also depend on a table outside the stream. It reads the
        merged rows, keeps no state of its own and can be repeated after a stop.
        """
        shared_dir(self.spark)
        stored = self._stored()
        merged = stored.join(self._newest(stored), [self.partials_col, BATCH, SLOT], "left_semi")
        fresh = self.finish(merged.select(self._partials_schema.names))
        changed = fresh.exceptAll(self.result().select(fresh.columns)).select(self.result_col).distinct().checkpoint()
        if not changed.isEmpty():
            self._write(fresh.join(changed, self.result_col, "left_semi"))

    def result(self) -> DataFrame:
        """The result as stored; without rows as long as nothing has arrived."""
        if not self.has_result():
            return self.spark.createDataFrame([], self._result_schema)
        return self.spark.read.schema(self._result_schema).parquet(self.result_path)
