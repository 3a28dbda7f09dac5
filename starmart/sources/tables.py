"""Input tables stored as Parquet, one file or folder per table below a root folder."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.transforms import conform_schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet`` or ``<root>/<name>``)."""
    root = root.rstrip("/")
    path = posixpath.join(root, f"{name}.parquet")
    try:
        return spark.read.parquet(path)
    except AnalysisException as first:
        if "PATH_NOT_FOUND" not in str(first):
            raise
        try:
            return spark.read.parquet(posixpath.join(root, name))
        except AnalysisException:
            raise first from None


# The monthly batches: eleven batches in one table and the June batch, delivered with a drifted layout.
ARRIVAL_TABLES = ("arrivals", "arrivals_jun")


def arrival_batches(spark: SparkSession, root: str) -> list[DataFrame]:
    """Each delivered arrival table as stored, drifted layout included."""
    return [read_table(spark, root, name) for name in ARRIVAL_TABLES]


def raw_records(spark: SparkSession, root: str, with_source_file: bool = False) -> DataFrame:
    """All arrival records over the 28 record columns, conformed by name (absent columns are NULL)."""
    schema = schemas.BATCH_SCHEMA if with_source_file else schemas.RECORD_SCHEMA
    parts = [conform_schema(df, schema) for df in arrival_batches(spark, root)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fact(spark: SparkSession, root: str, with_source_file: bool = False) -> DataFrame:
    """The arrival fact: every delivered record over the 25 fact columns, repeats kept."""
    fields = schemas.FACT_FIELDS + ([(schemas.SOURCE_FILE, schemas.S)] if with_source_file else [])
    parts = [conform_schema(df, schemas.struct(fields)) for df in arrival_batches(spark, root)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
