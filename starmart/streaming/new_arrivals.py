"""Passes each arrival record on once as monthly batches stream in, remembering only recent batches.

The memory holds the client and admission ids of the last few batches, with
the number of the last batch that held them.  Every micro-batch reads the
memory its predecessor left and writes its own to the other of two places, so
a restart repeats at most one micro-batch, from the same memory and with the
same result, and ids older than the memory are gone.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.dates import batch_date_from_file
from starmart.plans.sqltext import FACT_WITH_FILE_SQL, batch_date_sql
from starmart.session import fresh_work_path, settings
from starmart.sources.sinks import SMALL_SPLITS, materialize, write_parquet
from starmart.streaming.arrivals import delivered_tables, landed_batches

KEY = ["cicid", "admnum"]
PASSED_SCHEMA = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.FACT_SCHEMA.fields) + ", batch_month date, part int"
MEMORY_SCHEMA = "cicid double, admnum double, number int"
BATCHES_SCHEMA = "batch_month date, number int, part int"


def number_batches(known: list, new: list) -> dict:
    """Batch months with their numbers in order of delivery: known ones keep theirs, new ones follow in calendar order."""
    numbers = dict(known)
    for month in sorted(set(new) - set(numbers), key=lambda month: (month is None, str(month))):
        numbers[month] = len(numbers) + 1
    return numbers


def pass_on(rows: DataFrame, remembered: DataFrame, memory: int) -> tuple[DataFrame, DataFrame]:
    """Split off what is new: the rows to pass on, and every id with the numbers of the batches that held it.

    ``rows`` are different rows with their batch's ``number``.  A row is left
    out if one of the ``memory`` batches before its own held its ids.
    """
    ids = materialize(rows.select(*KEY, "number").unionByName(remembered).distinct(), "delivered_ids")
    before = F.lag("number").over(Window.partitionBy(*KEY).orderBy("number"))
    returned = materialize(ids.withColumn("before", before).where(F.col("number") - F.col("before") <= memory).drop("before"), "returned_ids")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in (*KEY, "number")]
    return rows.alias("r").join(returned.alias("o"), same, "left_anti"), ids


def stream_new(stream: DataFrame, work: str, memory: int) -> StreamingQuery:
    """Process all files that have landed since the last run; memory, progress and the rows passed on lie below ``work``."""
    passed_path, batches_path = posixpath.join(work, "passed"), posixpath.join(work, "batches")

    def process(batch: DataFrame, part: int) -> None:
        spark = batch.sparkSession
        known, remembered = [], spark.createDataFrame([], MEMORY_SCHEMA)
        rows = batch.distinct()
        months = [row[0] for row in batch.select("batch_month").distinct().collect()]
        if part:
            known = [tuple(row) for row in spark.read.schema(BATCHES_SCHEMA).parquet(batches_path)
                     .where(F.col("part") < part).select("batch_month", "number").collect()]
            remembered = spark.read.schema(MEMORY_SCHEMA).parquet(posixpath.join(work, f"memory-{(part - 1) % 2}"))
            if {month for month, _ in known} & set(months):
                # More of a batch that came before: what it passed on then is not new.
                rows = rows.subtract(read_new_arrivals(spark, work, part))
        numbers = number_batches(known, months)
        added = [(month, number) for month, number in numbers.items() if month not in dict(known)]
        of_month = spark.createDataFrame(list(numbers.items()), "own_month date, number int")
        # The different rows are found once and stored: ids, memory and the rows passed on all come from them.
        numbered = materialize(rows.join(F.broadcast(of_month), F.col("batch_month").eqNullSafe(F.col("own_month"))).drop("own_month"), "different_rows")
        new, ids = pass_on(numbered, remembered, memory)
        write_parquet(new.drop("number"), posixpath.join(passed_path, f"part={part}"))
        write_parquet(ids.where(F.col("number") > len(numbers) - memory), posixpath.join(work, f"memory-{part % 2}"))
        write_parquet(spark.createDataFrame(added, "batch_month date, number int"), posixpath.join(batches_path, f"part={part}"))

    records = stream.select(*schemas.FACT_COLUMNS, batch_date_from_file(schemas.SOURCE_FILE).alias("batch_month"))
    return (records.writeStream.foreachBatch(process).option("checkpointLocation", posixpath.join(work, "checkpoint"))
            .trigger(availableNow=True).start())


def read_new_arrivals(spark: SparkSession, work: str, before_part: int | None = None) -> DataFrame:
    """The rows passed on so far (or before a micro-batch), with their batch's month."""
    passed = spark.read.schema(PASSED_SCHEMA).parquet(posixpath.join(work, "passed"))
    return (passed if before_part is None else passed.where(F.col("part") < before_part)).drop("part")


def stream_new_arrivals(spark: SparkSession, root: str, memory: int = 2, work: str | None = None) -> DataFrame:
    """Each arrival record once, leaving out clients' records that one of the last ``memory`` batches delivered too."""
    work = work or fresh_work_path(spark, "new_arrivals")
    with settings(spark, SMALL_SPLITS):
        stream_new(landed_batches(spark, delivered_tables(root)), work, memory).awaitTermination()
    return read_new_arrivals(spark, work)


STREAM_NEW_ARRIVALS_SQL = f"""
WITH delivered AS (
  SELECT DISTINCT * EXCLUDE (source_file), {batch_date_sql('source_file')} AS batch_month FROM ({FACT_WITH_FILE_SQL})),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY batch_month NULLS LAST) AS number FROM delivered),
ids AS (SELECT DISTINCT cicid, admnum, number FROM numbered)
SELECT * EXCLUDE (number) FROM numbered n WHERE NOT EXISTS (
  SELECT 1 FROM ids i WHERE i.cicid IS NOT DISTINCT FROM n.cicid AND i.admnum IS NOT DISTINCT FROM n.admnum
  AND i.number BETWEEN n.number - 2 AND n.number - 1)
"""
