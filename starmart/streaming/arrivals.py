"""Streaming ingestion and running counts of arrival batches.

Batches land as Parquet files below a landing folder (one folder per
delivered file, as written by the staging job).  The stream reads them with
one declared schema, matched by column name, so a drifted batch conforms on
read.  Every query keeps its progress and state in a checkpoint folder: after
a stop, restarting with the same checkpoint resumes where it left off and no
file is read twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from starmart import schemas
from starmart.functions.dates import batch_month_from_file, batch_year_from_file, month_label, sas_date
from starmart.plans.lake import FACT_BY_BATCH_SCHEMA, LOAD_ARRIVALS_INCREMENTAL_SQL
from starmart.plans.reports import ARRIVALS_BY_MONTH_SQL
from starmart.plans.sqltext import FACT_SQL, sas_date_sql
from starmart.session import fresh_work_path, settings
from starmart.sources.sinks import OPEN_PARTITIONS
from starmart.sources.tables import ARRIVAL_TABLES

# Columns a landed batch file is read with: the fact columns and the delivered file name.
LANDED_SCHEMA = StructType(list(schemas.FACT_SCHEMA.fields) + [StructField(schemas.SOURCE_FILE, schemas.S, True)])
MONTHLY_COUNTS_SCHEMA = "month_num int, month_name string, travelers bigint"
DAILY_PORT_SCHEMA = "i94port string, arrival_date date, records bigint"


# Reference SQL: once every batch has been read, each stream's table equals a batch query.
STREAM_ARRIVALS_BATCHES_SQL = LOAD_ARRIVALS_INCREMENTAL_SQL
STREAMING_ARRIVALS_BY_MONTH_SQL = ARRIVALS_BY_MONTH_SQL
STREAMING_DAILY_PORT_COUNTS_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT i94port, {sas_date_sql('arrdate')} AS arrival_date, count(cicid) AS records FROM fact GROUP BY ALL
"""


def landed_batches(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the batch files below ``landing``, conformed by name to the fact columns."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def with_batch_keys(stream: DataFrame) -> DataFrame:
    """The fact columns plus batch year and month sliced from the delivered file name."""
    return stream.select(*schemas.FACT_COLUMNS, batch_year_from_file(schemas.SOURCE_FILE).alias("batch_year"),
                         batch_month_from_file(schemas.SOURCE_FILE).alias("batch_month"))


def ingest(spark: SparkSession, landing: str, fact_path: str, checkpoint: str) -> StreamingQuery:
    """Append every newly landed batch to the fact partitioned by batch year and month.

    The file sink commits each micro-batch atomically in its own log, so a
    restart from ``checkpoint`` neither loses nor repeats a file.  Runs until
    the files present at start are processed.
    """
    return (with_batch_keys(landed_batches(spark, landing)).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint).partitionBy("batch_year", "batch_month")
            .outputMode("append").trigger(availableNow=True).start(fact_path))


def read_ingested(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact written by :func:`ingest` (only committed micro-batches are visible)."""
    return spark.read.schema(FACT_BY_BATCH_SCHEMA).parquet(fact_path)


def _replace_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def monthly_arrival_counts(stream: DataFrame) -> DataFrame:
    """Running records per calendar month of arrival (years pooled, undated rows in one NULL row)."""
    d = sas_date("arrdate")
    return stream.groupBy(F.month(d).cast("int").alias("month_num"), month_label(d).alias("month_name")) \
        .agg(F.count("cicid").alias("travelers"))


def daily_port_counts(stream: DataFrame) -> DataFrame:
    """Running records per port (as written) and arrival day, late records included."""
    return stream.groupBy("i94port", sas_date("arrdate").alias("arrival_date")).agg(F.count("cicid").alias("records"))


def maintain(agg: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table_path`` equal to the full running aggregate.

    The aggregate's state lives in the checkpoint; each micro-batch rewrites
    the small result table as a whole, so replaying a micro-batch after a
    failure writes the same table again.
    """
    return (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_replace_table(table_path)).trigger(availableNow=True).start())


def windowed_port_arrivals(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily records per port, each day closed once the watermark passes it; later records are dropped.

    Days are placed at midnight UTC, as windows are, so the session's time zone does not move them.
    """
    arrival = F.timestamp_seconds(F.unix_date(sas_date("arrdate")).cast("long") * 86400)
    counted = (stream.select("i94port", "cicid", arrival.alias("arrival_ts")).withWatermark("arrival_ts", lateness)
               .groupBy(F.window("arrival_ts", "1 day").alias("day"), "i94port")
               .agg(F.count("cicid").alias("records")))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("day.start") / 86400).cast("int"))
    return counted.select("i94port", day.alias("arrival_date"), "records")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def delivered_tables(root: str) -> str:
    """The arrival tables below ``root`` as a stream's input; a stream takes single files only by a pattern."""
    return posixpath.join(root, "{" + ",".join(ARRIVAL_TABLES) + "}.parquet")


def stream_arrivals_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ingest the delivered batches as a file stream into the partitioned fact.

    With the same ``work`` folder a later run resumes from its checkpoint and
    only reads files that are new; this holds for all jobs of this module.
    """
    work = work or fresh_work_path(spark, "stream_ingest")
    fact = posixpath.join(work, "fact")
    # The file sink looks at these settings for every micro-batch, so they hold until the stream has ended.
    with settings(spark, OPEN_PARTITIONS):
        _run(ingest(spark, delivered_tables(root), fact, posixpath.join(work, "checkpoint")))
    return read_ingested(spark, fact)


def streaming_arrivals_by_month(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep the monthly arrival counts up to date as batches stream in."""
    work = work or fresh_work_path(spark, "stream_monthly")
    table = posixpath.join(work, "counts")
    _run(maintain(monthly_arrival_counts(landed_batches(spark, delivered_tables(root))), table, posixpath.join(work, "ckpt")))
    return spark.read.schema(MONTHLY_COUNTS_SCHEMA).parquet(table)


def streaming_daily_port_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Maintain arrival records per port and arrival day while batches stream in, late records included."""
    work = work or fresh_work_path(spark, "stream_daily_port")
    table = posixpath.join(work, "counts")
    _run(maintain(daily_port_counts(landed_batches(spark, delivered_tables(root))), table, posixpath.join(work, "ckpt")))
    return spark.read.schema(DAILY_PORT_SCHEMA).parquet(table)


def close_port_days(spark: SparkSession, landing: str, work: str, lateness: str = "3 days") -> DataFrame:
    """Daily arrivals per port over the batches landed so far, each day closed after a lateness allowance.

    Records whose day has already closed when their batch lands are dropped.
    """
    table = posixpath.join(work, "daily")
    _run(windowed_port_arrivals(landed_batches(spark, landing), lateness).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", posixpath.join(work, "ckpt")).trigger(availableNow=True).start(table))
    return spark.read.schema(DAILY_PORT_SCHEMA).parquet(table)
