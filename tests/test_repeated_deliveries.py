"""Deliveries that overlap or repeat keep every row once.  The rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import batch_month_from_file
from starmart.plans import lake, reports


def delivery(spark, files: list[str]):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.RECORD_SCHEMA.fields if f.name != "cicid"]
    rows = spark.createDataFrame([(float(i), name) for i, name in enumerate(files)], f"cicid double, {schemas.SOURCE_FILE} string")
    return rows.select("cicid", *columns, schemas.SOURCE_FILE)


def test_one_file_in_two_tables_is_staged_whole(spark, tmp_path):
    name = "i94_jan16_sub.sas7bdat"
    lake.stage_extracts([delivery(spark, [name]), delivery(spark, [name, name])], str(tmp_path / "stage"))
    assert lake.read_staged_extracts(spark, str(tmp_path / "stage")).count() == 3


def test_two_files_of_one_month_keep_their_rows(spark, tmp_path):
    stage, fact, ledger = (str(tmp_path / x) for x in ("stage", "fact", "ledger"))
    lake.stage_extracts([delivery(spark, ["i94_jan16_sub.sas7bdat", "i94_jan16_late.sas7bdat", "i94_jan16_late.sas7bdat"])], stage)
    for _ in range(2):
        assert lake.load_incremental(spark, stage, fact, ledger).count() == 3


def test_any_number_of_purposes(spark):
    purposes = spark.range(1001).select(F.concat(F.lit("p"), "id").alias("purpose"))
    assert len(reports._purpose_labels(purposes)) == 1001


@pytest.mark.parametrize("name,month", [("i94_jan_sub", 1), ("i94_apr16_sub", 4), ("i94_sub", None)])
def test_month_without_a_year(spark, name, month):
    assert spark.range(1).select(batch_month_from_file(F.lit(name))).first()[0] == month
