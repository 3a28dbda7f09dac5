"""Proposed column types against plain Python, on made-up fields."""

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans.column_types import is_whole, propose_types
from starmart.sources import files

FIELDS = ["1", "-0012", "12.0", "1.5e1", "15e-1", ".5", "5.", ".", "", "+", "1e", "1,5", " 1", "1\n", "NaN", "\\N", "null", "9223372036854775807",
          "9223372036854775808", "-9223372036854775808", "-9223372036854775809", "0e999999999999", "1e999999999999", "1e-999999999999",
          "0.00000000000000000000000000000000000000001", "1.00000000000000000000000000000000000000000", "١", "2016-02-29", "2015-02-29",
          "2016-2-9", "0.000", "1e18", "1e19", "100e-2", "120e-2", None]


def whole(text):
    mantissa, _, exponent = text.lower().partition("e")
    value = Decimal(mantissa)
    if value == 0:
        return True
    if abs(int(exponent or 0)) > 1000:
        return False
    value = Decimal(mantissa).scaleb(int(exponent or 0))
    return value == value.to_integral_value() and -2 ** 63 <= value < 2 ** 63


def expected(fields):
    filled = [f for f in fields if f not in (None, "", "\\N", "NaN")]
    numbers = [f for f in filled if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", f)]
    dates = []
    for f in filled:
        try:
            dates += [f] if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", f) and dt.date.fromisoformat(f) else []
        except ValueError:
            pass
    counts = len(filled), len(numbers), len([n for n in numbers if whole(n)]), len(dates)
    kinds = {"string": not filled, "bigint": counts[2] == counts[0], "double": counts[1] == counts[0], "date": counts[3] == counts[0]}
    return (*counts, next((kind for kind, fits in kinds.items() if fits), "string"))


def test_each_field_and_all_together(spark):
    columns = {f"c.{i}": [f] for i, f in enumerate(FIELDS)}
    single = spark.createDataFrame([tuple(FIELDS)], ", ".join(f"`{c}` string" for c in columns))
    together = spark.createDataFrame([(f,) for f in FIELDS], "all string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in propose_types({"single": single, "together": together}).collect()}
    assert found == {("together", 1): expected(FIELDS)} | {("single", i): expected([f]) for i, f in enumerate(FIELDS, 1)}


def test_whole_numbers(spark):
    rng = random.Random(1)
    numbers = [f"{rng.choice(['', '+', '-'])}{rng.randrange(10 ** rng.randint(1, 21))}{rng.choice(['', '.', '.0', '.50', '.25'])}"
               f"{rng.choice(['', '', 'e1', 'e-1', 'E+2', 'e-17'])}" for _ in range(2000)]
    found = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", is_whole(F.col("n"))).collect()
    assert [r[0] for r in found if r[1] != whole(r[0])] == []


def test_text_file(spark, tmp_path):
    (tmp_path / "list.csv").write_text('id,name,since\n1,"Smith, A",2016-01-01\n2,,\n')
    found = propose_types({"list": files.read_csv_untyped(spark, str(tmp_path / "list.csv"))})
    assert [r["proposed_type"] for r in found.orderBy("position").collect()] == ["bigint", "string", "date"]
