"""Declared layouts of the arrival records and the lake tables."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)

D, S, F32, I32, I64 = DoubleType(), StringType(), FloatType(), IntegerType(), LongType()


def struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The 28 columns of a monthly arrival batch, in delivery order.  Every SAS
# numeric arrives as a double; day numbers count days since 1960-01-01.
RECORD_FIELDS = [
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S), ("entdepa", S), ("entdepd", S),
    ("entdepu", S), ("matflag", S), ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S),
    ("airline", S), ("admnum", D), ("fltno", S), ("visatype", S),
]
RECORD_SCHEMA = struct(RECORD_FIELDS)

# Columns too sparse to keep in the published fact.
SPARSE_COLUMNS = ("occup", "entdepu", "insnum")

FACT_FIELDS = [(n, t) for n, t in RECORD_FIELDS if n not in SPARSE_COLUMNS]
FACT_SCHEMA = struct(FACT_FIELDS)
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]
RECORD_COLUMNS = [n for n, _ in RECORD_FIELDS]

# The delivered file name travels with every record.
SOURCE_FILE = "source_file"
BATCH_SCHEMA = struct(RECORD_FIELDS + [(SOURCE_FILE, S)])

TEXT_FACT_COLUMNS = [n for n, t in FACT_FIELDS if t == S]

# Dimension layouts as delivered (positional for headerless files).
AIRLINE_RAW_SCHEMA = struct([("id", I64), ("name", S), ("alias", S), ("iata", S), ("icao", S),
                             ("callsign", S), ("country", S), ("active", S)])
CARRIER_SCHEMA = struct([("id", I64), ("carrier", S), ("alias", S), ("code", S), ("icao", S),
                         ("callsign", S), ("country", S), ("active", S)])
WEATHER_SCHEMA = struct([("dt", DateType()), ("averagetemperature", F32), ("averagetemperatureuncertainty", F32),
                         ("city", S), ("country", S), ("latitude", S), ("longitude", S)])
CITY_DEMOGRAPHICS_SCHEMA = struct([("city", S), ("state", S), ("medianage", F32), ("male", F32), ("female", F32),
                                   ("totalpop", I32), ("veterans", F32), ("foreign_born", F32),
                                   ("avg_hshld_size", F32), ("st_cd", S), ("race", S), ("count", I32)])
AIRPORT_SCHEMA = struct([("ident", S), ("type", S), ("name", S), ("elevation_ft", F32), ("continent", S),
                         ("iso_country", S), ("iso_region", S), ("municipality", S), ("gps_code", S),
                         ("iata_code", S), ("local_code", S), ("coordinates", S)])
PORT_SCHEMA = struct([("code", S), ("city", S), ("state", S)])
PORT_RAW_SCHEMA = struct([("city", S), ("code", S), ("state", S)])
COUNTRY_SCHEMA = struct([("code", I64), ("country", S)])
ADDR_STATE_SCHEMA = struct([("statecode", S), ("statename", S)])
PURPOSE_SCHEMA = struct([("code", I64), ("purpose", S)])
ENTRY_MODE_SCHEMA = struct([("mode", I64), ("modetype", S)])

# The ten tables of the lake, in publication order.
LAKE_TABLES = ("arrivals", "port", "country", "purpose", "carrier", "entry_mode", "addr_state",
               "city_demographics", "airport", "weather")
