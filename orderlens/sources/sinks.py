"""Validated writes of result tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.session import shared_dir


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class KeyViolation(ValueError):
    """A table's declared key is NULL or repeated."""


@contextmanager
def open_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Let each task of a partitioned write keep the files of ``count`` partitions open.

    Spark otherwise sorts all rows of a task by partition first, to write one file
    after the other, and holds them in memory for that.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(count, int(before))))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: same column order and declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def key_violations(df: DataFrame, key: list[str] | str) -> DataFrame:
    """One row with ``null_keys`` and ``duplicate_keys`` of ``df`` on ``key``.

    A partial aggregate per key value runs before the shuffle, so a hot key
    costs no more than a cold one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    any_null: Column = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = (df.select(*keys).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_null", any_null))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), F.lit(0)).cast("long")
        .alias("null_keys"),
        F.count_if(~F.col("_null") & (F.col("_rows") > 1)).cast("long").alias("duplicate_keys"),
    )


def check_key(df: DataFrame, key: list[str] | str) -> None:
    """Raise ``KeyViolation`` if ``key`` is NULL on some row or repeated."""
    row = key_violations(df, key).first()
    if row["null_keys"] or row["duplicate_keys"]:
        raise KeyViolation(f"key {key}: {row['null_keys']} NULL rows, "
                           f"{row['duplicate_keys']} repeated values")


def write_keyed_table(df: DataFrame, path: str, key: list[str] | str,
                      schema: StructType | None = None) -> None:
    """Create a keyed Parquet table; fail on a bad key or if ``path`` exists.

    The check reads the key columns alone, so the table is written once.
    """
    if schema is not None:
        df = conform(df, schema)
    check_key(df, key)
    df.write.mode("errorifexists").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new whole version of the table at ``path``.

    It is computed and stored in the shared folder first: if that fails, the old
    version is still there.
    """
    shared_dir(df.sparkSession)
    df.checkpoint().write.mode("overwrite").parquet(path)


def append_missing(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add the rows whose key the table at ``path`` doesn't have yet, and return the table."""
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(df.columns)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
