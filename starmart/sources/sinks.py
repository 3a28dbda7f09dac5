"""Writers for lake tables: full refresh, per-partition refresh and publication."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart.session import fresh_work_path, settings

# A task that writes a partitioned table keeps a file open for each of so many partitions.  Without this it would first
# sort all its rows by partition, which takes many times the memory that they take on disk.
OPEN_PARTITIONS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Whole rows are compared in memory, where they take up to thirty times their size on disk: a task then reads this much at once.
SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Snappy Parquet; by default the table at ``path`` is replaced as a whole."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions of the table stay untouched."""
    with settings(df.sparkSession, OPEN_PARTITIONS):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
         .partitionBy(*partition_by).parquet(path))


def publish_table(spark: SparkSession, staged_path: str, published_path: str) -> DataFrame:
    """Copy a staged table to its published location, replacing the previous published copy."""
    staged = spark.read.parquet(staged_path)
    write_parquet(staged, published_path)
    return spark.read.parquet(published_path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate result once to a new folder in the shared work area and read it back.

    Later steps that use it several times read the stored rows instead of
    recomputing them, and its lineage is cut.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_table(spark: SparkSession, name: str) -> Iterator[str]:
    """A new name for a table of the session's catalogue; what is stored under it is removed after the block."""
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
