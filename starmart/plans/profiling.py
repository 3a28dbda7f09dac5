"""Profiles of the raw arrival records and descriptions of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators import quality
from starmart.plans.sqltext import RAW_SQL
from starmart.sources.tables import raw_records, read_table

# The input tables a description covers, in delivery order.
INPUT_TABLES = ("arrivals", "arrivals_jun", "ports", "countries", "addr_states", "visa_purposes", "entry_modes",
                "label_lines", "airlines", "city_demographics", "airports", "weather_obs")


def describe_tables(spark: SparkSession, root: str, tables: Iterable[str] = INPUT_TABLES) -> DataFrame:
    """Every input table's columns in order, their types and its row count."""
    out = None
    for name in tables:
        part = quality.describe_table(read_table(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def schema_drift_report(spark: SparkSession, root: str, batch: str = "arrivals_jun",
                        template: str = "arrivals") -> DataFrame:
    """Columns of the drifted batch beyond the template's ('extra') and template columns it lacks ('missing')."""
    return quality.schema_diff(spark, read_table(spark, root, batch).schema, read_table(spark, root, template).schema)


def profile_nan(spark: SparkSession, root: str) -> DataFrame:
    """Percent of NaN values per column of the raw arrival records."""
    return quality.profile_nan(raw_records(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Percent of NULL values per column of the raw arrival records."""
    return quality.profile_nulls(raw_records(spark, root))


def profile_summary(spark: SparkSession, root: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Sum of NaN percents and mean of NULL percents over the raw arrival columns, optionally ignoring some."""
    return quality.profile_summary(raw_records(spark, root), exclude)


def prune_sparse_columns(spark: SparkSession, root: str, max_pct: float = 80.0,
                         keep: Iterable[str] = ()) -> DataFrame:
    """Which raw arrival columns are sparse enough to drop, by percent NULL against a threshold."""
    return quality.prune_sparse_columns(raw_records(spark, root), max_pct, keep)


def _unpivot_sql(expr_of, cols) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {expr_of(c)} FROM raw" for c in cols)


_DOUBLE_COLS = {n for n, t in schemas.RECORD_FIELDS if t == schemas.D}

PROFILE_NAN_SQL = f"""
WITH raw AS ({RAW_SQL})
{_unpivot_sql(lambda c: (f'CAST(count(CASE WHEN isnan("{c}") THEN 1 END) AS DOUBLE) / count(*) * 100.0::DOUBLE '
                          f'AS nan_pct' if c in _DOUBLE_COLS else '0.0::DOUBLE * count(*) AS nan_pct'),
               schemas.RECORD_COLUMNS)}
"""

PROFILE_NULLS_SQL = f"""
WITH raw AS ({RAW_SQL})
{_unpivot_sql(lambda c: (f'count(*) - count("{c}") AS null_count, '
                          f'CAST(count(*) - count("{c}") AS DOUBLE) / count(*) * 100.0::DOUBLE AS null_pct'),
               schemas.RECORD_COLUMNS)}
"""

PROFILE_SUMMARY_SQL = f"""
WITH n AS ({PROFILE_NAN_SQL}), u AS ({PROFILE_NULLS_SQL})
SELECT CAST(count(*) AS INTEGER) AS columns_used, sum(n.nan_pct) AS nan_pct_sum, avg(u.null_pct) AS null_pct_mean
FROM n JOIN u USING (column_name)
"""

PRUNE_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, null_pct, null_pct <= 80 AS kept FROM ({PROFILE_NULLS_SQL})
"""


def _duck_type(expr: str) -> str:
    return (f"CASE {expr} WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' "
            f"WHEN 'INTEGER' THEN 'int' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date' "
            f"WHEN 'BOOLEAN' THEN 'boolean' ELSE lower({expr}) END")


DESCRIBE_TABLES_SQL = f"""
WITH counts AS ({' UNION ALL '.join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in INPUT_TABLES)})
SELECT c.table_name, CAST(c.ordinal_position AS INTEGER) AS position, lower(c.column_name) AS column_name,
       {_duck_type('c.data_type')} AS data_type, n.rows
FROM information_schema.columns c JOIN counts n ON c.table_name = n.table_name
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH b AS (SELECT lower(column_name) AS column_name, ordinal_position FROM information_schema.columns
           WHERE table_name = 'arrivals_jun'),
     t AS (SELECT lower(column_name) AS column_name FROM information_schema.columns WHERE table_name = 'arrivals')
SELECT column_name, 'extra' AS status, CAST(ordinal_position AS INTEGER) AS batch_position FROM b
WHERE column_name NOT IN (SELECT column_name FROM t)
UNION ALL
SELECT column_name, 'missing', NULL FROM t WHERE column_name NOT IN (SELECT column_name FROM b)
"""
