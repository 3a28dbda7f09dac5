"""Screening of arrival records before they enter the lake: unusable codes and dates are set aside with reasons."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.operators.joins import lookup
from starmart.plans.sqltext import FACT_WITH_FILE_SQL, sas_date_sql
from starmart.session import fresh_work_path
from starmart.sources.sinks import write_parquet
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# Labels of country codes that stand for no country begin with one of these.
INVALID_COUNTRY_PREFIXES = ("INVALID", "No Country Code")
CHECKS = ["unknown_port", "invalid_origin", "invalid_residence", "undated", "left_before_arrival"]


def with_checks(records: DataFrame, ports: DataFrame, countries: DataFrame) -> DataFrame:
    """``records`` with one flag per check, true where the record fails it; never NULL."""
    known_ports = ports.select(F.col("code").alias("i94port"), F.lit(False).alias("unknown_port")).distinct()
    valid = countries
    for prefix in INVALID_COUNTRY_PREFIXES:
        valid = valid.filter(~F.col("country").startswith(prefix))
    out = lookup(records, known_ports, "i94port", "left")
    for column, flag in (("i94cit", "invalid_origin"), ("i94res", "invalid_residence")):
        codes = valid.select(F.col("code").cast("double").alias(column), F.lit(False).alias(flag)).distinct()
        out = lookup(out, codes, column, "left")
    arrival, departure = sas_date("arrdate"), sas_date("depdate")
    flags = {name: F.coalesce(name, F.lit(True)) for name in CHECKS[:3]}
    flags |= {"undated": arrival.isNull(), "left_before_arrival": F.coalesce(departure < arrival, F.lit(False))}
    return out.select(*records.columns, *[flags[name].alias(name) for name in CHECKS])


def screen(records: DataFrame, ports: DataFrame, countries: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write the records that pass every check to one table, and the others, with the reasons, to another."""
    checked = with_checks(records, ports, countries)
    failed = F.greatest(*CHECKS)
    write_parquet(checked.filter(~failed).drop(*CHECKS), accepted_path)
    write_parquet(checked.filter(failed), quarantine_path)


def screen_arrivals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Set aside arrival records with unusable codes or dates; returns these with one flag per check."""
    path = out or fresh_work_path(spark, "screening")
    quarantine = posixpath.join(path, "quarantine")
    screen(read_fact(spark, root, with_source_file=True), read_table(spark, root, "ports"),
           read_table(spark, root, "countries"), posixpath.join(path, "accepted"), quarantine)
    return spark.read.parquet(quarantine).select("cicid", "admnum", "source_file", *CHECKS)


SCREEN_ARRIVALS_SQL = f"""
WITH fact AS ({FACT_WITH_FILE_SQL}),
ok AS (SELECT code FROM countries WHERE NOT starts_with(country, 'INVALID') AND NOT starts_with(country, 'No Country Code')),
f AS (
  SELECT cicid, admnum, source_file, NOT EXISTS (SELECT 1 FROM ports p WHERE p.code = i94port) AS unknown_port,
         NOT EXISTS (SELECT 1 FROM ok WHERE ok.code = i94cit) AS invalid_origin,
         NOT EXISTS (SELECT 1 FROM ok WHERE ok.code = i94res) AS invalid_residence,
         {sas_date_sql('arrdate')} IS NULL AS undated,
         coalesce({sas_date_sql('depdate')} < {sas_date_sql('arrdate')}, false) AS left_before_arrival
  FROM fact)
SELECT * FROM f WHERE unknown_port OR invalid_origin OR invalid_residence OR undated OR left_before_arrival
"""
