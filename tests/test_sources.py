"""Readers for the delivered formats, round-tripped through files the test writes itself."""

import os
import tempfile

from starmart import schemas
from starmart.plans import dimensions
from starmart.sources import files


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_text(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_headerless_carrier_list_with_markers(spark):
    # Made-up carrier rows in the raw list's layout: \N markers, empty fields, a quoted comma.
    text = ('1,"Alpha Air","\\N","AA","AAL","ALPHA","Land","Y"\n'
            '2,"Beta, Cargo","","BB",\\N,"","Land","Y"\n'
            '3,"Gamma","\\N","","GGG","","Land","Y"\n'
            '4,"Delta","\\N","null","DDD","","Land","Y"\n'
            '5,"Eps","\\N","-","EEE","","Land","Y"\n'
            '6,"Zeta","\\N","ZZ","ZZZ","","Land","N"\n')
    path = write_text(os.path.join(scratch(), "airlines.dat"), text)
    raw = files.read_csv_headerless(spark, path, schemas.AIRLINE_RAW_SCHEMA)
    rows = {r.id: r for r in raw.collect()}
    assert rows[1].alias is None and rows[2].alias is None and rows[2].icao is None
    assert rows[2].name == "Beta, Cargo"
    carriers = dimensions.build_carrier(raw).orderBy("id").collect()
    assert [(r.id, r.code) for r in carriers] == [(1, "AA"), (2, "BB"), (5, "-")]


def test_json_array_with_numeric_code(spark):
    # A made-up state list whose catch-all code is a JSON number, as delivered.
    text = '[\n  {"statecode": "AL", "statename": "ALABAMA"},\n  {"statecode": 99, "statename": "All Other Codes"}\n]'
    path = write_text(os.path.join(scratch(), "states.json"), text)
    df = files.read_code_list_json(spark, path, schemas.ADDR_STATE_SCHEMA)
    assert sorted(tuple(r) for r in df.collect()) == [("99", "All Other Codes"), ("AL", "ALABAMA")]


def test_json_array_inferred(spark):
    text = '[\n  {"code": 101, "country": "ALBANIA"},\n  {"code": 582, "country": "MEXICO Air Sea, and Not Reported"}\n]'
    path = write_text(os.path.join(scratch(), "countries.json"), text)
    df = dimensions.build_country(files.read_json_array(spark, path))
    assert df.schema["code"].dataType.simpleString() == "bigint"
    assert df.count() == 2


def test_quoted_csv_keeps_commas_and_na(spark):
    # Made-up airport rows: a comma inside a name, a missing field and the continent code NA.
    header = "ident,type,name,elevation_ft,continent,iso_country,iso_region,municipality,gps_code,iata_code,local_code,coordinates\n"
    body = ('00A,heliport,"Total Rf, Heliport",11,NA,US,US-PA,Bensalem,00A,,00A,"-74.93, 40.07"\n'
            '00B,small_airport,Plain,,EU,FR,FR-X,,,,,"1.0, 2.0"\n')
    path = write_text(os.path.join(scratch(), "airports.csv"), header + body)
    rows = files.read_csv_quoted(spark, path, schemas.AIRPORT_SCHEMA).orderBy("ident").collect()
    assert rows[0].name == "Total Rf, Heliport" and rows[0].continent == "NA" and rows[0].iata_code is None
    assert rows[1].elevation_ft is None and rows[1].municipality is None


def test_semicolon_csv_and_typed_csv(spark):
    # Made-up demographics and temperature rows, including a non-ASCII city name and a NULL temperature.
    demo = ("City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;"
            "Foreign-born;Average Household Size;State Code;Race;Count\n"
            "São Paulo Town;Texas;33.1;100;110;210;;12;2.5;TX;White;50\n")
    path = write_text(os.path.join(scratch(), "demo.csv"), demo)
    row = files.read_csv_delimited(spark, path, schemas.CITY_DEMOGRAPHICS_SCHEMA).first()
    assert row.city == "São Paulo Town" and row.veterans is None and row.totalpop == 210
    weather = "dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude\n" \
              "1743-11-01,,,Árhus,United States,57.05N,10.33E\n1900-01-01,1.5,0.2,Abilene,United States,32.95N,100.53W\n"
    path = write_text(os.path.join(scratch(), "weather.csv"), weather)
    rows = dimensions.build_weather(files.read_csv_typed(spark, path, schemas.WEATHER_SCHEMA)).orderBy("dt").collect()
    assert str(rows[0].dt) == "1743-11-01" and rows[0].averagetemperature is None and rows[0].city == "Árhus"


def test_monthly_batches_conform_on_read(spark):
    folder = scratch()
    a = spark.createDataFrame([(1.0, "P1", "i94_jan16_sub.sas7bdat")], "cicid double, i94port string, source_file string")
    b = spark.createDataFrame([("P2", 2.0, 7.0, "i94_jun16_sub.sas7bdat")],
                              "I94PORT string, cicid double, chk_valid double, source_file string")
    a.write.parquet(os.path.join(folder, "jan"))
    b.write.parquet(os.path.join(folder, "jun"))
    df = files.read_monthly_batches(spark, folder)
    rows = sorted((r.cicid, r.i94port, r.occup, r.source_file) for r in df.collect())
    assert rows == [(1.0, "P1", None, "i94_jan16_sub.sas7bdat"), (2.0, "P2", None, "i94_jun16_sub.sas7bdat")]


def test_carrier_code_dash_can_be_excluded(spark):
    # Made-up carrier rows: one with the code '-'.
    raw = spark.createDataFrame([(1, "A", None, "-", "X", None, None, "Y"), (2, "B", None, "BB", "Y", None, None, "Y")],
                                schemas.AIRLINE_RAW_SCHEMA)
    assert dimensions.build_carrier(raw).count() == 2
    assert [r.code for r in dimensions.build_carrier(raw, excluded_codes=("-",)).collect()] == ["BB"]
