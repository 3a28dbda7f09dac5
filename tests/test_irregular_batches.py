"""Rows that earlier loads and lists lost: batches without a usable file name, shared labels, markers in quotes.

All rows are made up for the tests.
"""

import posixpath

from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.numeric import number_text
from starmart.plans import analytics, lake

FILES = ["i94_jan16_sub.sas7bdat", "i94_dec15_sub.sas7bdat", None, None, ".sas7bdat", "notes.txt", "i94_jan16_sub.sas7bdat"]


def raw_folder(spark, folder: str, files: list) -> str:
    records = spark.createDataFrame([(float(i), name) for i, name in enumerate(files)], "cicid double, source_file string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RECORD_SCHEMA.fields if f.name != "cicid"]
    whole = records.select("cicid", *others, "source_file")
    whole.write.parquet(posixpath.join(folder, "arrivals.parquet"))
    whole.limit(0).drop("occup").withColumn("chk_valid", F.lit(1.0)).write.parquet(posixpath.join(folder, "arrivals_jun.parquet"))
    return folder


def test_batches_without_a_usable_name_are_loaded(spark, tmp_path):
    root, out = raw_folder(spark, str(tmp_path / "raw"), FILES), str(tmp_path / "out")
    for _ in range(2):
        assert lake.load_arrivals_incremental(spark, root, out).count() == len(FILES)
    assert lake.upsert_arrival_records(spark, root).count() == len(FILES)
    records = [spark.read.parquet(posixpath.join(root, "arrivals.parquet"))]
    report = lake.load_deliveries(spark, [records, records]).collect()
    assert sum(r["final_rows"] for r in report) == sum(r["first_rows"] for r in report) == len(FILES)
    assert not any(r["reloaded"] for r in report)


def test_staged_extracts_keep_their_own_columns(spark, tmp_path):
    rows = spark.createDataFrame([("i94_jan16_sub.sas7bdat",)], "source_file string")
    june = spark.createDataFrame([("i94_jun16_sub.sas7bdat", 1.0)], "source_file string, chk_valid double")
    lake.stage_extracts([rows, june], str(tmp_path))
    columns = {name: spark.read.parquet(str(tmp_path / f"extract_name={name}")).columns for name in ("i94_jan16_sub", "i94_jun16_sub")}
    assert columns == {"i94_jan16_sub": ["source_file"], "i94_jun16_sub": ["source_file", "chk_valid"]}


def test_purposes_that_share_a_label_share_quantiles(spark):
    fact = spark.createDataFrame([(1.0, float(age)) for age in range(100)] + [(2.0, 500.0)] * 101, "i94visa double, i94bir double")
    purposes = spark.createDataFrame([(1, "Work"), (2, "Work")], "code long, purpose string")
    assert list(map(tuple, analytics.approx_age_quantiles_by_purpose_of(fact, purposes).collect())) == [("Work", 201, 500.0, 500.0)]


def test_large_whole_numbers(spark):
    values = spark.createDataFrame([(1e20,), (-3e25,), (2.5,), (12.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in values.select(number_text("x")).collect()] == [
        "100000000000000000000", "-30000000000000000000000000", "2.5", "12", "NaN", "Infinity", None]
