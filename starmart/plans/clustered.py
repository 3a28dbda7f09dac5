"""The fact stored in order of arrival, so that a question about one month reads only a small part of it.

Rows are dealt out by ranges of arrival days and sorted within each file.
Every file holds one Parquet row group, whose smallest and largest arrival day
let readers skip it.  Undated rows, which would spoil those figures, have
files of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import sas_date
from starmart.session import fresh_work_path
from starmart.sources.tables import fact as read_fact

# A file holds at most so many rows, and at most one part in MIN_FILES of all.
FILE_ROWS = 1_000_000
MIN_FILES = 64
# Larger than a file of FILE_ROWS rows ever gets, so that its rows form one row group.
ROW_GROUP_BYTES = 2 ** 30


def write_date_ordered(fact: DataFrame, path: str) -> None:
    """Write the fact columns to ``path`` in order of arrival, replacing an earlier copy."""
    columns = fact.select(*schemas.FACT_COLUMNS)
    dated = sas_date("arrdate").isNotNull()
    ordered = columns.where(dated)
    files = max(MIN_FILES, -(-ordered.count() // FILE_ROWS))
    # The client id splits days with very many arrivals.
    ranges = ordered.repartitionByRange(files, "arrdate", "cicid").sortWithinPartitions("arrdate")
    for mode, rows in (("overwrite", ranges), ("append", columns.where(~dated))):
        (rows.write.mode(mode).option("maxRecordsPerFile", FILE_ROWS).option("parquet.block.size", ROW_GROUP_BYTES)
         .option("compression", "snappy").parquet(path))


def month_reads(stored: DataFrame) -> DataFrame:
    """Per month of arrival: its ``records``, and ``records_read``, the rows of all files that may hold some of them."""
    day = sas_date("arrdate")
    month = F.trunc("day", "month").alias("arrival_month")
    dated = stored.select(F.col("_metadata.file_path").alias("file"), day.alias("day")).where("day IS NOT NULL")
    per_month = dated.groupBy("file", month).agg(F.count("*").alias("n"))
    records = per_month.groupBy("arrival_month").agg(F.sum("n").alias("records"))
    files = per_month.groupBy("file").agg(F.min("arrival_month").alias("first"), F.max("arrival_month").alias("last"), F.sum("n").alias("n"))
    spanned = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("arrival_month")
    reads = files.select("n", spanned).groupBy("arrival_month").agg(F.sum("n").alias("records_read"))
    return records.join(reads, "arrival_month").select("arrival_month", "records", "records_read")


def date_ordered_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the fact in order of arrival and report how many rows a reader of each month has to go through."""
    path = out or fresh_work_path(spark, "date_ordered_arrivals")
    write_date_ordered(read_fact(spark, root), path)
    return month_reads(spark.read.schema(schemas.FACT_SCHEMA).parquet(path))
