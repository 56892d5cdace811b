"""Reading the source tables of one dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.schemas import SCHEMAS


def table_pattern(base: str, name: str) -> str:
    """File pattern of table ``name`` under the dataset folder ``base``.

    A table is ``<name>.parquet`` and every other file or folder whose name starts
    and ends like that. New arrivals land as such files.
    """
    return os.path.join(base, f"{name}*.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one source table, late arrivals included, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_pattern(base, name))


class Tables:
    """Lazy access to the tables of one dataset folder: ``Tables(spark, base).deliveries``.

    Each attribute is a fresh scan; Catalyst prunes it to the columns and
    rows the report needs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read table ``name`` as a stream of arriving files.

        The feed has the files that batch reports read too: each new file is a new
        arrival, picked up once (the stream's checkpoint remembers which files
        were processed).
        """
        return read_stream(self.spark, table_pattern(self.base, name), name,
                           max_files_per_trigger)


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files of table ``name`` from a folder or file pattern.

    A file counts however old it is. By default Spark skips files that are more
    than a week older than the newest one it has seen.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
