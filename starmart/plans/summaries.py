"""Distinct travellers from stored summaries: one small sketch per port and arrival month.

Sketches of several months merge into that of their union, in which a
traveller seen in many months counts once.  Any range of months is therefore
answered from the summary table, without another look at the fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.session import fresh_work_path
from starmart.sources.sinks import write_parquet
from starmart.sources.tables import fact as read_fact

# Base-2 logarithm of a sketch's buckets: a standard error of 0.8% and at most 16 kB per port and month.
SKETCH_SIZE = 14


def summarize_travellers(fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """``i94port``, ``arrival_month`` (its first day) and the ``travellers`` sketch of the client ids that arrived there.

    Undated records and those without a client id are left out.
    """
    month = F.trunc(sas_date("arrdate"), "month")
    dated = fact.select("i94port", month.alias("arrival_month"), "cicid").where("arrival_month IS NOT NULL AND cicid IS NOT NULL")
    return dated.groupBy("i94port", "arrival_month").agg(F.hll_sketch_agg(F.xxhash64("cicid"), F.lit(size)).alias("travellers"))


def travellers_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct ``travelers`` per port over the months from ``first`` to ``last``, both included."""
    within = summaries.where(F.col("arrival_month").between(F.trunc(F.lit(first), "month"), F.lit(last)))
    return within.groupBy("i94port").agg(F.hll_sketch_estimate(F.hll_union_agg("travellers")).cast("double").alias("travelers"))


def year_to_date(summaries: DataFrame, year: int) -> DataFrame:
    """Per port and month of ``year``: estimated distinct travellers of the month and of the year up to it."""
    months = summaries.where(F.year("arrival_month") == year).withColumn("month_num", F.month("arrival_month"))
    # Each month's sketch counts towards every later month of the year: at most twelve small rows.
    later = months.select("i94port", "travellers", F.col("month_num").alias("own"), F.explode(F.sequence("month_num", F.lit(12))).alias("month_num"))
    own = F.max(F.when(F.col("own") == F.col("month_num"), F.hll_sketch_estimate("travellers")))
    return (later.groupBy("i94port", "month_num")
            .agg(own.cast("double").alias("travelers_month"),
                 F.hll_sketch_estimate(F.hll_union_agg("travellers")).cast("double").alias("travelers_to_date"))
            .where("travelers_month IS NOT NULL"))


def travelers_year_to_date(spark: SparkSession, root: str, year: int = 2016, out: str | None = None) -> DataFrame:
    """Distinct travellers per port for each month and the year so far, from summaries written to ``out``."""
    path = out or fresh_work_path(spark, "traveller_summaries")
    write_parquet(summarize_travellers(read_fact(spark, root)), path)
    return year_to_date(spark.read.parquet(path), year)
