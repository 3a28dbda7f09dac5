"""Arrival records dealt out by the monthly batch that delivered them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart import schemas
from starmart.functions.dates import batch_date_from_file
from starmart.sources.sinks import write_partitions

BATCH = "batch"
MONTHLY_SCHEMA = StructType([*schemas.FACT_SCHEMA.fields, StructField(BATCH, DateType(), True)])


def write_monthly(records: DataFrame, path: str) -> None:
    """Write the fact columns of ``records`` with one partition per batch month, from one pass over them.

    The month comes from the delivered file name; files without one share the
    NULL partition.
    """
    months = records.select(*schemas.FACT_COLUMNS, batch_date_from_file(schemas.SOURCE_FILE).alias(BATCH))
    write_partitions(months.hint("rebalance", BATCH), path, [BATCH])


def read_month(spark: SparkSession, path: str, month: dt.date | None) -> DataFrame:
    """The fact columns of one batch; only its partition is read."""
    monthly = spark.read.schema(MONTHLY_SCHEMA).parquet(path)
    return monthly.where(F.col(BATCH).eqNullSafe(F.lit(month).cast("date"))).drop(BATCH)


def batch_months(spark: SparkSession, path: str) -> list[dt.date | None]:
    """The months below ``path`` in calendar order, None last (one entry per monthly delivery)."""
    months = spark.read.schema(MONTHLY_SCHEMA).parquet(path).select(BATCH).distinct().collect()
    return sorted((row[0] for row in months), key=lambda month: (month is None, month or dt.date.min))
