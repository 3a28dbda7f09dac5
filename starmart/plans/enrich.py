"""The fact with derived, typed columns: calendar dates, parsed text dates and integer codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import parse_mmddyyyy, parse_yyyymmdd, sas_date
from starmart.functions.numeric import exact_bigint, exact_int
from starmart.plans.sqltext import FACT_SQL, sas_date_sql
from starmart.sources.tables import fact as read_fact

# Fact columns held as 64-bit and 32-bit integers in the typed fact.
BIGINT_COLUMNS = ("cicid", "admnum")
INT_COLUMNS = ("i94yr", "i94mon", "i94cit", "i94res", "i94mode", "i94bir", "i94visa", "biryear", "count",
               "arrdate", "depdate")
# Admitted-until text of a duration-of-status admission.
DURATION_OF_STATUS = "D/S"


def arrivals_with_dates_of(fact: DataFrame) -> DataFrame:
    """Arrival and departure day numbers beside their calendar dates."""
    return fact.select("cicid", "admnum", "arrdate", sas_date("arrdate").alias("arrival_date"),
                       "depdate", sas_date("depdate").alias("departure_date"))


def arrivals_with_dates(spark: SparkSession, root: str) -> DataFrame:
    """The fact with arrival and departure day numbers turned into calendar dates."""
    return arrivals_with_dates_of(read_fact(spark, root))


ARRIVALS_WITH_DATES_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT cicid, admnum, arrdate, {sas_date_sql('arrdate')} AS arrival_date,
       depdate, {sas_date_sql('depdate')} AS departure_date FROM fact
"""


def parse_text_dates_of(fact: DataFrame) -> DataFrame:
    """Filed date (yyyyMMdd) and admitted-until date (MMddyyyy) parsed; D/S admissions flagged."""
    return fact.select(
        "cicid", "dtadfile", parse_yyyymmdd("dtadfile").alias("date_filed"),
        "dtaddto", parse_mmddyyyy("dtaddto").alias("admitted_until"),
        (F.col("dtaddto") == F.lit(DURATION_OF_STATUS)).alias("duration_of_status"))


def parse_text_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parse the filed and admitted-until text dates; flag duration-of-status admissions."""
    return parse_text_dates_of(read_fact(spark, root))


PARSE_TEXT_DATES_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT cicid, dtadfile,
  CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END
    AS date_filed,
  dtaddto,
  CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END
    AS admitted_until,
  dtaddto = 'D/S' AS duration_of_status
FROM fact
"""


def typed_arrivals_of(fact: DataFrame) -> DataFrame:
    """The fact with ids as 64-bit and codes, years and day numbers as 32-bit integers.

    A value converts only when it is a whole number in range; anything else is NULL.
    """
    cols = []
    for name in schemas.FACT_COLUMNS:
        if name in BIGINT_COLUMNS:
            cols.append(exact_bigint(name).alias(name))
        elif name in INT_COLUMNS:
            cols.append(exact_int(name).alias(name))
        else:
            cols.append(F.col(name))
    return fact.select(*cols)


def typed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The fact with numeric ids, codes and years held as integers instead of floating point."""
    return typed_arrivals_of(read_fact(spark, root))


def _typed_sql() -> str:
    cols = []
    for name in schemas.FACT_COLUMNS:
        if name in BIGINT_COLUMNS:
            cols.append(f"CASE WHEN NOT isnan({name}) AND {name} = floor({name}) AND {name} >= -9223372036854775808.0 "
                        f"AND {name} < 9223372036854775808.0 THEN CAST({name} AS BIGINT) END AS {name}")
        elif name in INT_COLUMNS:
            cols.append(f"CASE WHEN NOT isnan({name}) AND {name} = floor({name}) AND {name} >= -2147483648.0 "
                        f"AND {name} < 2147483648.0 THEN CAST({name} AS INTEGER) END AS \"{name}\"")
        else:
            cols.append(f'"{name}"')
    return f"WITH fact AS ({FACT_SQL}) SELECT {', '.join(cols)} FROM fact"


TYPED_ARRIVALS_SQL = _typed_sql()
