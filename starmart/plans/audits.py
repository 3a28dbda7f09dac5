"""Audits of the delivered batches and the fact: load counts, late and re-delivered records,
junk and orphan codes, duplicates, and carrier-code collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import (batch_month_from_file, batch_year_from_file, extract_name_from_file,
                                      month_abbr_from_file, sas_date)
from starmart.functions.numeric import number_text
from starmart.operators import quality
from starmart.operators.aggregates import running_total
from starmart.operators.joins import bounded_broadcast
from starmart.plans.dimensions import build_carrier
from starmart.plans.sqltext import FACT_SQL, FACT_WITH_FILE_SQL, batch_month_sql, carrier_dim_sql, sas_date_sql
from starmart.sources.tables import fact as read_fact
from starmart.sources.tables import read_table

# A well-formed carrier code: two or three upper-case letters or digits.
VALID_AIRLINE = r"^[A-Z0-9]{2,3}\z"
# A well-formed flight number: one to five digits.
VALID_FLTNO = r"^[0-9]{1,5}\z"


# ---------------------------------------------------------------- batches

def batch_file_months_of(records: DataFrame) -> DataFrame:
    """Per delivered file: extract name, month and year sliced from the name, and its row count."""
    per_file = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    f = F.col("source_file")
    return per_file.select("source_file", extract_name_from_file(f).alias("extract_name"),
                           month_abbr_from_file(f).alias("month_abbr"), batch_year_from_file(f).alias("batch_year"),
                           batch_month_from_file(f).alias("batch_month"), "rows")


def batch_file_months(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered batch file with the month, year and extract name from its name, and its row count."""
    return batch_file_months_of(read_fact(spark, root, with_source_file=True))


BATCH_FILE_MONTHS_SQL = f"""
WITH fact AS ({FACT_WITH_FILE_SQL}),
f AS (SELECT source_file, count(*) AS rows FROM fact GROUP BY source_file),
p AS (SELECT *, regexp_extract(source_file, '^([^_]*)_([A-Za-z]{{3}})([0-9]{{2}})', 2) AS abbr,
             regexp_extract(source_file, '^([^_]*)_([A-Za-z]{{3}})([0-9]{{2}})', 3) AS yy FROM f)
SELECT source_file, nullif(regexp_extract(source_file, '^([^.]+)', 1), '') AS extract_name,
       nullif(lower(abbr), '') AS month_abbr,
       CASE WHEN yy <> '' THEN CAST(2000 + CAST(yy AS INTEGER) AS INTEGER) END AS batch_year,
       CAST({batch_month_sql('source_file')} AS INTEGER) AS batch_month, rows
FROM p
"""


def audit_load_counts_of(records: DataFrame) -> DataFrame:
    """Rows per batch in load (month) order with the running total after each batch.

    Counting is one aggregate over all batches; the running total then runs
    over one row per batch.
    """
    per_file = records.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    with_month = per_file.withColumn("batch_month", batch_month_from_file("source_file"))
    out = running_total(with_month, [F.col("batch_month").asc_nulls_last(), F.col("source_file")], "rows",
                        "cumulative_rows")
    return out.select("source_file", "batch_month", "rows", "cumulative_rows")


def audit_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each monthly batch in load order, with the running total after each batch."""
    return audit_load_counts_of(read_fact(spark, root, with_source_file=True))


AUDIT_LOAD_COUNTS_SQL = f"""
WITH fact AS ({FACT_WITH_FILE_SQL}),
f AS (SELECT source_file, CAST({batch_month_sql('source_file')} AS INTEGER) AS batch_month, count(*) AS rows
      FROM fact GROUP BY source_file)
SELECT source_file, batch_month, rows,
       CAST(sum(rows) OVER (ORDER BY batch_month NULLS LAST, source_file
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_rows
FROM f
"""


def late_filed_records_of(records: DataFrame) -> DataFrame:
    """Per batch file: all rows, rows arriving before or after the batch's month, and undated rows."""
    arrival = sas_date("arrdate")
    year, month = batch_year_from_file("source_file"), batch_month_from_file("source_file")
    first = F.make_date(year, month, F.lit(1))
    last = F.last_day(first)
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(arrival < first).alias("earlier_rows"),
        F.count_if(arrival > last).alias("later_rows"),
        F.count_if(arrival.isNull()).alias("undated_rows"))


def late_filed_records(spark: SparkSession, root: str) -> DataFrame:
    """For each monthly batch, records arriving before or after the batch's month, or undated."""
    return late_filed_records_of(read_fact(spark, root, with_source_file=True))


LATE_FILED_RECORDS_SQL = f"""
WITH fact AS ({FACT_WITH_FILE_SQL}),
d AS (SELECT source_file, {sas_date_sql('arrdate')} AS a,
        make_date(2000 + CAST(regexp_extract(source_file, '^([^_]*)_([A-Za-z]{{3}})([0-9]{{2}})', 3) AS INTEGER),
                  {batch_month_sql('source_file')}, 1) AS first FROM fact)
SELECT source_file, count(*) AS rows, count(CASE WHEN a < first THEN 1 END) AS earlier_rows,
       count(CASE WHEN a > last_day(first) THEN 1 END) AS later_rows,
       count(CASE WHEN a IS NULL THEN 1 END) AS undated_rows
FROM d GROUP BY source_file
"""


def redelivered_records_of(records: DataFrame) -> DataFrame:
    """Client ids found in two or more delivered files, with their first and last batch month.

    Rows are first counted per (id, file), which collapses a hot id in every
    task before the shuffle; the files are then counted per id.
    """
    per_file = (records.filter(F.col("cicid").isNotNull())
                .groupBy("cicid", "source_file").agg(F.count(F.lit(1)).alias("n"))
                .withColumn("batch_month", batch_month_from_file("source_file")))
    per_id = per_file.groupBy("cicid").agg(F.count("source_file").cast("int").alias("batches"),
                                           F.min("batch_month").alias("first_batch_month"),
                                           F.max("batch_month").alias("last_batch_month"),
                                           F.sum("n").cast("bigint").alias("rows"))
    return per_id.filter(F.col("batches") >= 2)


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Client ids delivered in more than one monthly batch, with the first and last batch holding them."""
    return redelivered_records_of(read_fact(spark, root, with_source_file=True))


REDELIVERED_RECORDS_SQL = f"""
WITH fact AS ({FACT_WITH_FILE_SQL})
SELECT cicid, CAST(count(DISTINCT source_file) AS INTEGER) AS batches,
       CAST(min({batch_month_sql('source_file')}) AS INTEGER) AS first_batch_month,
       CAST(max({batch_month_sql('source_file')}) AS INTEGER) AS last_batch_month, count(*) AS rows
FROM fact WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(DISTINCT source_file) >= 2
"""


# ---------------------------------------------------------------- code checks

def junk_carrier_codes_of(fact: DataFrame) -> DataFrame:
    """Distinct ill-formed carrier codes and flight numbers with their row counts (no trimming); one scan."""
    checks = F.array(
        F.struct(F.lit("airline").alias("column_name"), F.col("airline").alias("value"),
                 F.col("airline").rlike(VALID_AIRLINE).alias("valid")),
        F.struct(F.lit("fltno").alias("column_name"), F.col("fltno").alias("value"),
                 F.col("fltno").rlike(VALID_FLTNO).alias("valid")))
    values = fact.select(F.inline(checks)).filter(F.col("value").isNotNull() & ~F.col("valid"))
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records"))


def junk_carrier_codes(spark: SparkSession, root: str) -> DataFrame:
    """Carrier codes and flight numbers in the fact that do not look like valid codes, with record counts."""
    return junk_carrier_codes_of(read_fact(spark, root))


JUNK_CARRIER_CODES_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT 'airline' AS column_name, airline AS value, count(*) AS records FROM fact
WHERE airline IS NOT NULL AND NOT regexp_full_match(airline, '[A-Z0-9]{{2,3}}') GROUP BY airline
UNION ALL
SELECT 'fltno', fltno, count(*) FROM fact
WHERE fltno IS NOT NULL AND NOT regexp_full_match(fltno, '[0-9]{{1,5}}') GROUP BY fltno
"""


def max_text_length_of(fact: DataFrame) -> DataFrame:
    """Longest value, in characters, of each text column of the fact; one scan."""
    cols = schemas.TEXT_FACT_COLUMNS
    one = fact.agg(*[F.max(F.char_length(c)).cast("int").alias(c) for c in cols])
    return one.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("max_length"))
                                         for c in cols])))


def max_text_length(spark: SparkSession, root: str) -> DataFrame:
    """The longest value, in characters, of each text column of the fact."""
    return max_text_length_of(read_fact(spark, root))


MAX_TEXT_LENGTH_SQL = f"WITH fact AS ({FACT_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length FROM fact"
    for c in schemas.TEXT_FACT_COLUMNS)


# Coded fact columns, their dimension and key, and whether they compare as text or as numbers.
CODED_COLUMNS = (
    ("i94port", "ports", "code", "text"),
    ("i94addr", "addr_states", "statecode", "text"),
    ("airline", "carrier", "code", "text"),
    ("i94cit", "countries", "code", "number"),
    ("i94res", "countries", "code", "number"),
    ("i94visa", "visa_purposes", "code", "number"),
    ("i94mode", "entry_modes", "mode", "number"),
)


def orphan_codes_report_of(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per coded column, each distinct non-NULL value without a match in its dimension, with row counts.

    One scan: every fact row yields a (column, value) pair per coded column,
    counted per pair in each task before the shuffle, so the anti-join runs
    over distinct values only.  Numbers are compared through their text
    (whole numbers without a fraction), which equals numeric equality for the
    integer codes of the dimensions; NaN matches nothing.
    """
    pairs = F.array(*[
        F.struct(F.lit(col).alias("column_name"),
                 (number_text(col) if kind == "number" else F.col(col)).alias("value"))
        for col, _, _, kind in CODED_COLUMNS])
    counted = (fact.select(F.inline(pairs)).filter(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("records")))
    keys = None
    for col, dim_name, key, kind in CODED_COLUMNS:
        k = dims[dim_name].select(F.lit(col).alias("column_name"),
                                  (number_text(F.col(key).cast("double")) if kind == "number"
                                   else F.col(key)).alias("value"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.filter(F.col("value").isNotNull() & (F.col("value") != F.lit("NaN")))
    return counted.join(bounded_broadcast(keys), ["column_name", "value"], "left_anti")


def orphan_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes in the fact that match no row of their dimension, per coded column, with record counts."""
    dims = {name: read_table(spark, root, name) for name in ("ports", "addr_states", "countries", "visa_purposes",
                                                              "entry_modes")}
    dims["carrier"] = build_carrier(read_table(spark, root, "airlines"))
    return orphan_codes_report_of(read_fact(spark, root), dims)


def _orphan_sql() -> str:
    parts = []
    for col, dim, key, kind in CODED_COLUMNS:
        value = (f"CASE WHEN isnan({col}) THEN 'NaN' WHEN {col} = floor({col}) AND abs({col}) < 9.2e18 "
                 f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
                 if kind == "number" else col)
        dim_rel = "carrier" if dim == "carrier" else dim
        parts.append(f"SELECT '{col}' AS column_name, {value} AS value, count(*) AS records FROM fact f "
                     f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dim_rel} d WHERE d.{key} = f.{col}) "
                     f"GROUP BY {col}")
    return f"WITH fact AS ({FACT_SQL}), carrier AS ({carrier_dim_sql()}) " + " UNION ALL ".join(parts)


ORPHAN_CODES_REPORT_SQL = _orphan_sql()


# ---------------------------------------------------------------- duplicates

def audit_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row duplicates in the fact: rows before and after de-duplication and the difference."""
    return quality.audit_duplicate_rows(read_fact(spark, root))


AUDIT_DUPLICATE_ROWS_SQL = f"""
WITH fact AS ({FACT_SQL})
SELECT (SELECT count(*) FROM fact) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM fact)) AS rows_after,
       (SELECT count(*) FROM fact) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact)) AS duplicates
"""


def _carriers(spark: SparkSession, root: str) -> DataFrame:
    return build_carrier(read_table(spark, root, "airlines"))


def duplicate_carrier_codes(spark: SparkSession, root: str) -> DataFrame:
    """Carrier codes shared by more than one carrier row, most frequent first."""
    return quality.duplicate_keys(_carriers(spark, root), "code")


DUPLICATE_CARRIER_CODES_SQL = f"""
WITH carrier AS ({carrier_dim_sql()})
SELECT code, count(*) AS n FROM carrier WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
ORDER BY n DESC, code
"""


def duplicate_carrier_code_rows_of(carriers: DataFrame) -> DataFrame:
    """The carrier rows behind shared codes, in code order, for review."""
    cols = ["id", "carrier", "code", "country", "callsign", "icao"]
    return quality.duplicate_key_rows(carriers, "code", cols).orderBy("code", "id")


def duplicate_carrier_code_rows(spark: SparkSession, root: str) -> DataFrame:
    """The carrier rows behind codes shared by several carriers, in code order."""
    return duplicate_carrier_code_rows_of(_carriers(spark, root))


DUPLICATE_CARRIER_CODE_ROWS_SQL = f"""
WITH carrier AS ({carrier_dim_sql()})
SELECT id, carrier, code, country, callsign, icao FROM carrier
WHERE code IN (SELECT code FROM carrier WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1)
ORDER BY code, id
"""


def shared_code_icao_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Among carriers whose code is shared, the ICAO codes that also collide."""
    return quality.duplicate_keys(duplicate_carrier_code_rows_of(_carriers(spark, root)), "icao")


SHARED_CODE_ICAO_COLLISIONS_SQL = f"""
SELECT icao, count(*) AS n FROM ({DUPLICATE_CARRIER_CODE_ROWS_SQL})
WHERE icao IS NOT NULL GROUP BY icao HAVING count(*) > 1 ORDER BY n DESC, icao
"""


def ambiguous_carrier_impact_of(fact: DataFrame, carriers: DataFrame) -> DataFrame:
    """Records per shared carrier code found in the fact, where more than one."""
    shared = quality.duplicate_keys(carriers, "code").select("code")
    out = quality.ambiguous_key_impact(fact, "airline", shared, "code", "cicid", 1)
    return out.orderBy(F.col("records").desc(), F.col("code"))


def ambiguous_carrier_impact(spark: SparkSession, root: str) -> DataFrame:
    """How many arrival records carry a carrier code that several carriers share."""
    return ambiguous_carrier_impact_of(read_fact(spark, root), _carriers(spark, root))


AMBIGUOUS_CARRIER_IMPACT_SQL = f"""
WITH fact AS ({FACT_SQL}), d AS ({DUPLICATE_CARRIER_CODES_SQL})
SELECT airline AS code, count(cicid) AS records FROM fact WHERE airline IN (SELECT code FROM d)
GROUP BY airline HAVING count(cicid) > 1 ORDER BY records DESC, code
"""
