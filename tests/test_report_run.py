"""All reports in one run: the same bars as SQL, the same tables as the single reports, and two passes over the fact."""

import posixpath

from pyspark.sql import functions as F

from starmart.plans import report_run, reports
from starmart.session import fresh_work_path
from starmart.sources.tables import fact, read_table
from tests.compare import assert_same_rows, plan_text, rows_of_duck, rows_of_spark


def test_bars_and_tables(spark, duck, root):
    out = fresh_work_path(spark, "reports_test")
    bars = report_run.publish_reports(spark, root, out)
    assert_same_rows(rows_of_spark(bars), rows_of_duck(duck, report_run.PUBLISH_REPORTS_SQL))
    for name in {row["report"] for row in bars.select("report").distinct().collect()}:
        single = getattr(reports, name)(spark, root)
        written = spark.read.parquet(posixpath.join(out, name))
        assert written.columns == single.columns
        assert_same_rows(rows_of_spark(written), rows_of_spark(single))
    listed = [row["travelers"] for row in spark.read.parquet(posixpath.join(out, "top_carriers")).collect()]
    assert listed == sorted(listed)


def test_bars_on_irregular_rows(spark, odd_duck, odd_root):
    assert_same_rows(rows_of_spark(report_run.publish_reports(spark, odd_root)), rows_of_duck(odd_duck, report_run.PUBLISH_REPORTS_SQL))


def test_each_pass_scans_the_fact_once(spark, root):
    lists = [read_table(spark, root, name) for name in ("ports", "countries", "visa_purposes")]
    for counts in (report_run.count_records(fact(spark, root)), report_run.count_travellers(fact(spark, root), *lists, ["B2", None])):
        # The fact lies in two tables.
        assert plan_text(counts, "simple").count("cicid:double") == 2


def test_travellers_are_told_apart_in_small_tasks(spark, root, monkeypatch):
    used = []
    count = report_run.materialize
    monkeypatch.setattr(report_run, "materialize", lambda df, name: used.append((name, *(spark.conf.get(key) for key in report_run.SMALL_PARTS))) or count(df, name))
    before = [spark.conf.get(key) for key in report_run.SMALL_PARTS]
    report_run.publish_reports(spark, root)
    assert ("report_traveller_counts", *report_run.SMALL_PARTS.values()) in used
    assert [spark.conf.get(key) for key in report_run.SMALL_PARTS] == before


def test_repeated_and_missing_travellers(spark, root):
    ports, countries, purposes = (read_table(spark, root, name) for name in ("ports", "countries", "visa_purposes"))
    values = {"cicid": 1.0, "i94port": ports.first()["code"], "visatype": "B2", "visapost": "MEX"}
    one = fact(spark, root).limit(1).withColumns({name: F.lit(value) for name, value in values.items()})
    rows = one.union(one).union(one.withColumn("cicid", F.lit(None).cast("double"))).union(one.withColumn("visapost", F.lit(None).cast("string")))
    found = report_run.count_travellers(rows, ports, countries, purposes, ["B2"]).where("report IN ('top_destinations', 'top_visa_posts')").collect()
    assert sorted((r["report"], r["travelers"]) for r in found) == [("top_destinations", 1), ("top_visa_posts", 1)]
