"""The history of arrival records: every delivered version with the period in which it was the latest.

The table is partitioned by the month in which a version begins.  Merging a
batch rewrites its own month and those earlier months in which it ends a
version, mostly the one before; all others stay as they are.  A version's
period only depends on which batches hold its client, so batches may be merged
in any order and more than once, and a merge that stopped is simply run again.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from starmart import schemas
from starmart.plans.sqltext import FACT_WITH_FILE_SQL, batch_date_sql
from starmart.session import fresh_work_path
from starmart.sources.monthly import batch_months, read_month, write_monthly
from starmart.sources.sinks import materialize, write_partitions
from starmart.sources.tables import fact as read_fact

HISTORY_SCHEMA = StructType([*schemas.FACT_SCHEMA.fields, StructField("valid_to", DateType(), True),
                             StructField("valid_from", DateType(), True)])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions below ``path``: the fact columns, ``valid_from``, ``valid_to`` and ``is_current``."""
    versions = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return versions.select(*schemas.FACT_COLUMNS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def records_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The records that were the latest on ``day``, as the fact columns."""
    begun = F.col("valid_from") <= F.lit(day)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))).select(*schemas.FACT_COLUMNS)


def merge_into_history(spark: SparkSession, path: str, batch: DataFrame, month: dt.date) -> None:
    """Merge the records that the batch of ``month`` delivered into the history at ``path``, created if missing.

    Equal rows of one batch are one version (NULL equals NULL, NaN equals NaN);
    different rows of a client stand side by side.  Rows without a client id
    are left out.
    """
    delivered = batch.where(F.col("cicid").isNotNull()).select(*schemas.FACT_COLUMNS)
    begins = F.lit(month)
    try:
        history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        history = spark.createDataFrame([], HISTORY_SCHEMA)

    clients = delivered.select("cicid")
    open_then = (F.col("valid_from") < begins) & (F.col("valid_to").isNull() | (F.col("valid_to") > begins))
    # Few clients come back: their ids are stored once, so that no join below has to move whole records.
    again = materialize(history.where(open_then).select("cicid", "valid_from").join(clients, "cicid", "left_semi").distinct(), "returned_clients")
    next_month = materialize(history.where(F.col("valid_from") > begins).select("cicid", "valid_from").join(clients, "cicid", "left_semi")
                             .groupBy("cicid").agg(F.min("valid_from").alias("valid_to")), "later_versions")
    ended = [row[0] for row in again.select("valid_from").distinct().collect()]

    own = history.where(F.col("valid_from") == begins).select(*schemas.FACT_COLUMNS)
    versions = own.unionByName(delivered).distinct().join(next_month, "cicid", "left").withColumn("valid_from", begins)
    write_partitions(versions, path, ["valid_from"])
    if ended:
        # Until these are written too, the versions they end stay open, and merging the batch again finds them.
        earlier = history.where(F.col("valid_from").isin(ended))
        replaced = earlier.join(again.select("cicid", F.lit(True).alias("again")).distinct(), "cicid", "left")
        valid_to = F.when(F.col("again") & open_then, begins).otherwise(F.col("valid_to"))
        write_partitions(replaced.withColumn("valid_to", valid_to).drop("again"), path, ["valid_from"])


def arrival_record_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every delivered version of each client's arrival record, with the period in which it was the latest.

    The batches are merged one after the other into the history table at
    ``out``.  A record whose file name gives no month has no place in time and
    stops the job.
    """
    path = out or fresh_work_path(spark, "record_history")
    monthly = posixpath.join(fresh_work_path(spark, "record_history_input"), "months")
    write_monthly(read_fact(spark, root, with_source_file=True), monthly)
    months = batch_months(spark, monthly)
    if None in months:
        raise ValueError("some arrival records come from a file whose name gives no month")
    for month in months:
        merge_into_history(spark, path, read_month(spark, monthly, month), month)
    return read_history(spark, path)


ARRIVAL_RECORD_HISTORY_SQL = f"""
WITH delivered AS (
  SELECT DISTINCT * EXCLUDE (source_file), {batch_date_sql('source_file')} AS valid_from
  FROM ({FACT_WITH_FILE_SQL}) WHERE cicid IS NOT NULL),
held AS (
  SELECT cicid, valid_from, lead(valid_from) OVER (PARTITION BY cicid ORDER BY valid_from) AS valid_to
  FROM (SELECT DISTINCT cicid, valid_from FROM delivered))
SELECT d.*, h.valid_to, h.valid_to IS NULL AS is_current
FROM delivered d JOIN held h ON d.cicid = h.cicid AND d.valid_from = h.valid_from
"""
