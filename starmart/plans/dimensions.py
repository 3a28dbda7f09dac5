"""Dimension tables of the lake, built from the delivered code lists and lookup files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart import schemas
from starmart.functions.text import blank_to_null, coordinate_pair, hemisphere_degrees
from starmart.operators.transforms import conform_schema
from starmart.plans.sqltext import carrier_dim_sql
from starmart.session import fresh_work_path
from starmart.sources import files
from starmart.sources.sinks import write_parquet
from starmart.sources.tables import read_table

# Carrier names removed from the carrier list because they duplicate another carrier's code.
EXCLUDED_CARRIER_NAME = "Zelvaro Cargo"
EXCLUDED_CARRIER_PREFIX = "Kanmori Airlines Do"
# The only country whose weather the lake keeps.
WEATHER_COUNTRY = "United States"


def _write_and_read(df: DataFrame, out: str | None) -> DataFrame:
    if out is None:
        return df
    write_parquet(df, out)
    return df.sparkSession.read.parquet(out)


# ---------------------------------------------------------------- carrier

def build_carrier(raw: DataFrame, excluded_name: str = EXCLUDED_CARRIER_NAME,
                  excluded_prefix: str = EXCLUDED_CARRIER_PREFIX, excluded_codes: tuple[str, ...] = ()) -> DataFrame:
    """Carrier dimension from the raw carrier list (id, name, alias, iata, icao, callsign, country, active).

    Empty strings and the marker \\N become NULL; active carriers with a code
    (not the text ``null``) are kept, two known duplicates are removed by name,
    then whole-row repeats.  Code ``-`` stays unless listed in
    ``excluded_codes``; codes may still be shared.
    """
    r = conform_schema(raw, schemas.AIRLINE_RAW_SCHEMA)
    cleaned = r.select(*[blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, StringType)
                         else F.col(f.name) for f in schemas.AIRLINE_RAW_SCHEMA.fields])
    kept = cleaned.filter(
        F.col("iata").isNotNull() & (F.col("iata") != F.lit("null")) & (F.col("active") == F.lit("Y"))
        & (F.col("name") != F.lit(excluded_name)) & ~F.col("name").startswith(excluded_prefix)
        & ~F.col("iata").isin(*excluded_codes))
    named = kept.select("id", F.col("name").alias("carrier"), "alias", F.col("iata").alias("code"), "icao",
                        "callsign", "country", "active")
    return named.dropDuplicates()


def build_carrier_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the carrier dimension from the raw carrier list; written to ``out`` when given."""
    return _write_and_read(build_carrier(read_table(spark, root, "airlines")), out)


BUILD_CARRIER_DIM_SQL = carrier_dim_sql()


# ---------------------------------------------------------------- weather

def build_weather(raw: DataFrame, country: str = WEATHER_COUNTRY) -> DataFrame:
    """Weather dimension: typed monthly city temperatures of one country, whole-row repeats removed."""
    typed = conform_schema(raw, schemas.WEATHER_SCHEMA)
    return typed.filter(F.col("country") == F.lit(country)).dropDuplicates()


def build_weather_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the weather dimension: United States rows, de-duplicated, missing temperatures kept."""
    return _write_and_read(build_weather(read_table(spark, root, "weather_obs")), out)


BUILD_WEATHER_DIM_SQL = "SELECT DISTINCT * FROM weather_obs WHERE country = 'United States'"


def weather_coordinates_of(weather: DataFrame) -> DataFrame:
    """The weather rows with latitude and longitude as signed degrees (N and E positive)."""
    return weather.select("*", hemisphere_degrees("latitude").alias("latitude_deg"),
                          hemisphere_degrees("longitude").alias("longitude_deg"))


def weather_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """The weather dimension with hemisphere text turned into signed numbers."""
    return weather_coordinates_of(build_weather(read_table(spark, root, "weather_obs")))


def _hemisphere_sql(c: str) -> str:
    pattern = "^([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([NSEW])$"
    return (f"CASE WHEN regexp_matches({c}, '{pattern}') THEN "
            f"CAST(regexp_extract({c}, '{pattern}', 1) AS DOUBLE) * "
            f"(CASE WHEN regexp_extract({c}, '{pattern}', 3) IN ('S', 'W') THEN -1.0 ELSE 1.0 END) END")


WEATHER_COORDINATES_SQL = f"""
SELECT *, {_hemisphere_sql('latitude')} AS latitude_deg, {_hemisphere_sql('longitude')} AS longitude_deg
FROM ({BUILD_WEATHER_DIM_SQL})
"""


# ---------------------------------------------------------------- city demographics, airports

def build_city_demographics(raw: DataFrame) -> DataFrame:
    """City demographics with named, typed columns; every row kept."""
    return conform_schema(raw, schemas.CITY_DEMOGRAPHICS_SCHEMA)


def build_city_demographics_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the city demographics dimension; every row kept."""
    return _write_and_read(build_city_demographics(read_table(spark, root, "city_demographics")), out)


BUILD_CITY_DEMOGRAPHICS_DIM_SQL = "SELECT * FROM city_demographics"


def build_airport(raw: DataFrame) -> DataFrame:
    """Airport list with typed columns; all countries and rows kept, continent NA kept as text."""
    return conform_schema(raw, schemas.AIRPORT_SCHEMA)


def build_airport_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the airport dimension with typed columns, keeping all rows."""
    return _write_and_read(build_airport(read_table(spark, root, "airports")), out)


BUILD_AIRPORT_DIM_SQL = "SELECT * FROM airports"


def airport_coordinates_of(airports: DataFrame) -> DataFrame:
    """Airport longitude and latitude split from the combined coordinates text."""
    lon, lat = coordinate_pair("coordinates")
    return airports.select("ident", lon.alias("longitude"), lat.alias("latitude"))


def airport_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Airport positions as numeric longitude and latitude."""
    return airport_coordinates_of(read_table(spark, root, "airports"))


_COORD = "^([-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?),[ ]*([-+]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][-+]?[0-9]+)?)$"
AIRPORT_COORDINATES_SQL = f"""
SELECT ident,
  CASE WHEN regexp_matches(coordinates, '{_COORD}') THEN CAST(regexp_extract(coordinates, '{_COORD}', 1) AS DOUBLE) END
    AS longitude,
  CASE WHEN regexp_matches(coordinates, '{_COORD}') THEN CAST(regexp_extract(coordinates, '{_COORD}', 5) AS DOUBLE) END
    AS latitude
FROM airports
"""


# ---------------------------------------------------------------- code lists

def build_port(raw: DataFrame) -> DataFrame:
    """Port-of-entry dimension (code, city, state); values unchanged, trailing spaces kept."""
    return conform_schema(raw, schemas.PORT_SCHEMA)


def build_port_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the port-of-entry dimension from the port code list."""
    return _write_and_read(build_port(read_table(spark, root, "ports")), out)


BUILD_PORT_DIM_SQL = "SELECT code, city, state FROM ports"


def build_country(raw: DataFrame) -> DataFrame:
    """Country dimension: 64-bit code and label; labels shared by two codes stay on both."""
    return conform_schema(raw, schemas.COUNTRY_SCHEMA)


def build_country_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the country dimension from the country code list."""
    return _write_and_read(build_country(read_table(spark, root, "countries")), out)


BUILD_COUNTRY_DIM_SQL = "SELECT CAST(code AS BIGINT) AS code, country FROM countries"


def build_addr_state(raw: DataFrame) -> DataFrame:
    """State-of-stay dimension with the code as text (the catch-all code is the text 99)."""
    return conform_schema(raw, schemas.ADDR_STATE_SCHEMA)


def build_addr_state_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the state-of-stay dimension from the state code list."""
    return _write_and_read(build_addr_state(read_table(spark, root, "addr_states")), out)


BUILD_ADDR_STATE_DIM_SQL = "SELECT CAST(statecode AS VARCHAR) AS statecode, statename FROM addr_states"


def build_purpose(raw: DataFrame) -> DataFrame:
    """Visa purpose dimension (code, purpose)."""
    return conform_schema(raw, schemas.PURPOSE_SCHEMA)


def build_purpose_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the visa purpose dimension (Business, Pleasure, Student)."""
    return _write_and_read(build_purpose(read_table(spark, root, "visa_purposes")),
                           out or fresh_work_path(spark, "purpose"))


BUILD_PURPOSE_DIM_SQL = "SELECT CAST(code AS BIGINT) AS code, purpose FROM visa_purposes"


def build_entry_mode(raw: DataFrame) -> DataFrame:
    """Mode-of-entry dimension (mode, modetype)."""
    return conform_schema(raw, schemas.ENTRY_MODE_SCHEMA)


def build_entry_mode_dim(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the mode-of-entry dimension."""
    return _write_and_read(build_entry_mode(read_table(spark, root, "entry_modes")),
                           out or fresh_work_path(spark, "entry_mode"))


BUILD_ENTRY_MODE_DIM_SQL = "SELECT CAST(mode AS BIGINT) AS mode, modetype FROM entry_modes"


# ---------------------------------------------------------------- builds from delivered files

def _code_list(schema):
    return lambda spark, path: files.read_code_list_json(spark, path, schema)


# How each dimension's delivered file is read, by lake table.
FILE_READERS = {
    "port": _code_list(schemas.PORT_RAW_SCHEMA),
    "country": files.read_json_array,
    "purpose": _code_list(schemas.PURPOSE_SCHEMA),
    "carrier": lambda spark, path: files.read_csv_headerless(spark, path, schemas.AIRLINE_RAW_SCHEMA),
    "entry_mode": _code_list(schemas.ENTRY_MODE_SCHEMA),
    "addr_state": _code_list(schemas.ADDR_STATE_SCHEMA),
    "city_demographics": lambda spark, path: files.read_csv_delimited(spark, path, schemas.CITY_DEMOGRAPHICS_SCHEMA),
    "airport": lambda spark, path: files.read_csv_quoted(spark, path, schemas.AIRPORT_SCHEMA),
    "weather": lambda spark, path: files.read_csv_typed(spark, path, schemas.WEATHER_SCHEMA),
}

# How each dimension is built from its raw list, by lake table.
BUILDS = {
    "port": build_port,
    "country": build_country,
    "purpose": build_purpose,
    "carrier": build_carrier,
    "entry_mode": build_entry_mode,
    "addr_state": build_addr_state,
    "city_demographics": build_city_demographics,
    "airport": build_airport,
    "weather": build_weather,
}


def build_from_file(spark: SparkSession, table: str, path: str, out: str) -> DataFrame:
    """Build the lake table ``table`` from its delivered file and write it to ``out``."""
    return _write_and_read(BUILDS[table](FILE_READERS[table](spark, path)), out)
