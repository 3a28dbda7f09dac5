"""Records that a daily window would drop as late, kept up to date while monthly batches stream in.

A record is late when its arrival lies more than the allowance before the
latest arrival of all earlier batches.  Each micro-batch stores the latest
arrival per monthly batch beside its late records, under the micro-batch's
number.  A restart repeats at most the last micro-batch, which then writes the
same two parts again, so nothing is counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.dates import batch_date_from_file, sas_date
from starmart.plans.sqltext import FACT_WITH_FILE_SQL, batch_date_sql, sas_date_sql
from starmart.session import fresh_work_path
from starmart.sources.sinks import write_parquet
from starmart.streaming.arrivals import delivered_tables, landed_batches

LATEST_SCHEMA = "batch date, latest date, part int"
LATE_SCHEMA = "i94port string, arrival_date date, late_records bigint, days_behind int, part int"


def _part(path: str, number: int) -> str:
    return posixpath.join(path, f"part={number}")


def find_late(records: DataFrame, latest: DataFrame, allowance: int) -> DataFrame:
    """Late records per port and arrival day among ``records`` (``i94port``, ``batch``, ``arrival_date``).

    ``latest`` has the latest arrival of each monthly batch (``batch``, ``latest``): one row per batch and part.
    """
    earlier = Window.orderBy(F.col("batch").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = (latest.groupBy("batch").agg(F.max("latest").alias("latest"))
              .select(F.col("batch").alias("own_batch"), F.max("latest").over(earlier).alias("before")))
    behind = F.datediff("before", "arrival_date")
    return (records.join(F.broadcast(before), F.col("batch").eqNullSafe(F.col("own_batch"))).where(behind > allowance)
            .groupBy("i94port", "arrival_date").agg(F.count("*").alias("late_records"), F.max(behind).alias("days_behind")))


def track_late_records(stream: DataFrame, work: str, allowance: int) -> StreamingQuery:
    """Process all files that have landed since the last run; progress and results are kept below ``work``."""
    latest_path, late_path = posixpath.join(work, "latest"), posixpath.join(work, "late")

    def process(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        write_parquet(batch.groupBy("batch").agg(F.max("arrival_date").alias("latest")), _part(latest_path, number))
        latest = spark.read.schema(LATEST_SCHEMA).parquet(latest_path).where(F.col("part") <= number)
        write_parquet(find_late(batch, latest, allowance), _part(late_path, number))

    records = stream.select("i94port", batch_date_from_file(schemas.SOURCE_FILE).alias("batch"), sas_date("arrdate").alias("arrival_date"))
    return (records.writeStream.foreachBatch(process).option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(availableNow=True).start())


def read_late_records(spark: SparkSession, work: str) -> DataFrame:
    """Per port and arrival day: the late records so far, and the most days any of them was behind."""
    late = spark.read.schema(LATE_SCHEMA).parquet(posixpath.join(work, "late"))
    return late.groupBy("i94port", "arrival_date").agg(F.sum("late_records").alias("late_records"), F.max("days_behind").alias("days_behind"))


def windowed_late_records(spark: SparkSession, root: str, allowance: int = 7, work: str | None = None) -> DataFrame:
    """Per port and arrival day, the records that a daily window with ``allowance`` days would drop as late.

    The arrival tables below ``root`` are read as streams.  With the same
    ``work`` folder, a later run only reads files that are new.
    """
    work = work or fresh_work_path(spark, "late_records")
    query = track_late_records(landed_batches(spark, delivered_tables(root)), work, allowance)
    query.awaitTermination()
    return read_late_records(spark, work)


WINDOWED_LATE_RECORDS_SQL = f"""
WITH fact AS (
  SELECT i94port, {batch_date_sql('source_file')} AS batch, {sas_date_sql('arrdate')} AS arrival_date FROM ({FACT_WITH_FILE_SQL})),
latest AS (
  SELECT batch, max(max(arrival_date)) OVER (ORDER BY batch NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM fact GROUP BY batch)
SELECT i94port, arrival_date, count(*) AS late_records, max(before - arrival_date) AS days_behind
FROM fact JOIN latest ON fact.batch IS NOT DISTINCT FROM latest.batch WHERE before - arrival_date > 7
GROUP BY i94port, arrival_date
"""
