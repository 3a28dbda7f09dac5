"""Column functions against hand-checked values and against Python's own date arithmetic."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions import (batch_month_from_file, batch_year_from_file, clean_code, clean_label,
                                coordinate_pair, exact_bigint, exact_int, extract_name_from_file,
                                hemisphere_degrees, month_abbr_from_file, month_label, number_text, parse_mmddyyyy,
                                parse_yyyymmdd, sas_date, split_city_state)


def one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sas_date_vectors(spark):
    values = [20454.0, 20674.0, 20819.0, 1.9, -0.5, None, float("nan"), 1e12, -1e12, -715509.0, 2936549.9]
    got = one_column(spark, values, "double", sas_date)
    assert got == [dt.date(2016, 1, 1), dt.date(2016, 8, 8), dt.date(2016, 12, 31), dt.date(1960, 1, 2),
                   dt.date(1959, 12, 31), None, None, None, None, dt.date(1, 1, 1), dt.date(9999, 12, 31)]


@settings(max_examples=30, deadline=None)
@given(st.floats(min_value=-700000, max_value=2900000, allow_nan=False))
def test_sas_date_agrees_with_python(spark, day):
    expected = dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(day))
    assert one_column(spark, [day], "double", sas_date) == [expected]


def test_month_label(spark):
    got = one_column(spark, [20454.0, 20500.0, None], "double", lambda c: month_label(sas_date(c)))
    assert got == ["Jan", "Feb", None]


def test_text_dates_never_fail(spark):
    filed = ["20160101", "20160230", " 20160101", "2016010", "abcdefgh", None, "20161231"]
    assert one_column(spark, filed, "string", parse_yyyymmdd) == [
        dt.date(2016, 1, 1), None, None, None, None, None, dt.date(2016, 12, 31)]
    until = ["07112016", "D/S", "13012016", "02292016", "02292015", None]
    assert one_column(spark, until, "string", parse_mmddyyyy) == [
        dt.date(2016, 7, 11), None, None, dt.date(2016, 2, 29), None, None]


def test_exact_integers(spark):
    values = [1.0, 1.5, float("nan"), None, 2147483647.0, 2147483648.0, -2147483648.0, float("inf")]
    assert one_column(spark, values, "double", exact_int) == [1, None, None, None, 2147483647, None, -2147483648,
                                                             None]
    big = [5000000000.0, 9.3e18, -1.0]
    assert one_column(spark, big, "double", exact_bigint) == [5000000000, None, -1]


def test_number_text(spark):
    values = [999.0, 1.5, float("nan"), None, -3.0]
    assert one_column(spark, values, "double", number_text) == ["999", "1.5", "NaN", None, "-3"]


def test_labels_and_codes(spark):
    # Made-up code-list entries, written the irregular ways the label text has them.
    assert one_column(spark, ["'ABC'", "\t'0M' ", "'XY '", "100"], "string", clean_code) == ["ABC", "0M", "XY",
                                                                                             "100"]
    labels = ["'BAVE''S'", "'HOLURPA, SD          '", "  'Air'  ", "'Ünïcode name'"]
    assert one_column(spark, labels, "string", clean_label) == ["BAVE'S", "HOLURPA, SD", "Air", "Ünïcode name"]


def test_split_city_state(spark):
    # Made-up port labels covering each label form.
    labels = ["ALBANY, NY", "CALAIS, ME (BPS)", "RANOLBEL,PW", "DELVENMON, YAR, ND", "ASHZOR", "BRIMONTA, ZORKAOL",
              "PORT, N1"]
    df = spark.createDataFrame([(v,) for v in labels], "label string")
    city, state = split_city_state("label")
    got = [(r[0], r[1]) for r in df.select(city, state).collect()]
    assert got == [("ALBANY", "NY"), ("CALAIS", "ME"), ("RANOLBEL", "PW"), ("DELVENMON, YAR", "ND"),
                   ("ASHZOR", None), ("BRIMONTA, ZORKAOL", None), ("PORT, N1", None)]


def test_coordinates(spark):
    got = one_column(spark, ["39.38N", "95.23W", "0.5S", "12.0E", "39.38", "N", None], "string", hemisphere_degrees)
    assert got == [39.38, -95.23, -0.5, 12.0, None, None, None]
    df = spark.createDataFrame([("-97.5, 35.2",), ("10,20",), ("x, 1",), (None,)], "c string")
    lon, lat = coordinate_pair("c")
    assert [(r[0], r[1]) for r in df.select(lon, lat).collect()] == [(-97.5, 35.2), (10.0, 20.0), (None, None),
                                                                     (None, None)]


@pytest.mark.parametrize("name, parts", [
    ("i94_apr16_sub.sas7bdat", ("i94_apr16_sub", "apr", 2016, 4)),
    ("i94_DEC15_sub.sas7bdat", ("i94_DEC15_sub", "dec", 2015, 12)),
    ("odd_name.csv", ("odd_name", None, None, None)),
    ("i94_xyz16_sub.sas7bdat", ("i94_xyz16_sub", "xyz", 2016, None)),
])
def test_batch_file_parts(spark, name, parts):
    df = spark.createDataFrame([(name,)], "f string")
    row = df.select(extract_name_from_file("f"), month_abbr_from_file("f"), batch_year_from_file("f"),
                    batch_month_from_file("f")).first()
    assert tuple(row) == parts
