"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations

from starmart import schemas
from starmart.functions.dates import MAX_SAS_DAY, MIN_SAS_DAY

_FACT_LIST = ", ".join(f'"{c}"' for c in schemas.FACT_COLUMNS)
_RECORD_LIST_JUN = ", ".join('NULL::VARCHAR AS "occup"' if c == "occup" else f'"{c}"'
                             for c in schemas.RECORD_COLUMNS)
_RECORD_LIST = ", ".join(f'"{c}"' for c in schemas.RECORD_COLUMNS)

# Every delivered record over the 25 fact columns.
FACT_SQL = f"SELECT {_FACT_LIST} FROM arrivals UNION ALL SELECT {_FACT_LIST} FROM arrivals_jun"

# Every delivered record over the 25 fact columns, with the delivered file name.
FACT_WITH_FILE_SQL = (f"SELECT {_FACT_LIST}, source_file FROM arrivals "
                      f"UNION ALL SELECT {_FACT_LIST}, source_file FROM arrivals_jun")

# Every delivered record over the 28 record columns; the June batch lacks occup.
RAW_SQL = f"SELECT {_RECORD_LIST} FROM arrivals UNION ALL SELECT {_RECORD_LIST_JUN} FROM arrivals_jun"


def sas_date_sql(col: str) -> str:
    """1960-01-01 plus floor(col) days, NULL for NULL, NaN and days outside years 1 to 9999."""
    return (f"(CASE WHEN NOT isnan({col}) AND {col} >= {MIN_SAS_DAY} AND {col} < {MAX_SAS_DAY + 1} "
            f"THEN DATE '1960-01-01' + CAST(floor({col}) AS INTEGER) END)")


def batch_month_sql(col: str) -> str:
    """Month number of a batch file name such as i94_apr16_sub.sas7bdat."""
    abbr = f"lower(regexp_extract({col}, '^([^_]*)_([A-Za-z]{{3}})([0-9]{{2}})', 2))"
    return (f"(CASE {abbr} WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 "
            f"WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 WHEN 'sep' THEN 9 "
            f"WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END)")


def carrier_dim_sql(excluded_name: str = "Zelvaro Cargo", excluded_prefix: str = "Kanmori Airlines Do") -> str:
    """The carrier dimension built from the raw carrier list."""
    def clean(c: str) -> str:
        return f"CASE WHEN {c} IN ('', '\\N') THEN NULL ELSE {c} END"
    return f"""SELECT DISTINCT id, carrier, alias, code, icao, callsign, country, active FROM (
      SELECT id, {clean('name')} AS carrier, {clean('alias')} AS alias, {clean('iata')} AS code,
             {clean('icao')} AS icao, {clean('callsign')} AS callsign, {clean('country')} AS country,
             {clean('active')} AS active FROM airlines)
    WHERE code IS NOT NULL AND code <> 'null' AND active = 'Y'
      AND carrier <> '{excluded_name}' AND NOT starts_with(carrier, '{excluded_prefix}')"""


def batch_date_sql(col: str) -> str:
    """First day of the month in a batch file name."""
    year = f"2000 + CAST(regexp_extract({col}, '^([^_]*)_([A-Za-z]{{3}})([0-9]{{2}})', 3) AS INTEGER)"
    return f"make_date({year}, CAST({batch_month_sql(col)} AS INTEGER), 1)"
