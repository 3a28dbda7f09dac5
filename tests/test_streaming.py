"""Streams resume from their checkpoints without losing or repeating a batch."""

import posixpath
import tempfile
from collections import Counter

import pytest

from starmart.plans import reports
from starmart.sources.monthly import batch_months, read_month, write_monthly
from starmart.sources.tables import fact
from starmart.streaming import arrivals as streams
from tests.compare import rows_of_spark
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_ingest_restart_counts_each_batch_once(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    monthly, landing, out, ckpt = (posixpath.join(work, p) for p in ("months", "landing", "fact", "ckpt"))
    write_monthly(fact(spark, SMALL, with_source_file=True), monthly)
    months = batch_months(spark, monthly)
    # Batches arrive out of month order; each arrival is followed by a (re)started run.
    order = months[len(months) // 2:] + months[:len(months) // 2]
    for part in (order[:4], [], order[4:]):
        for month in part:
            read_month(spark, monthly, month).write.parquet(posixpath.join(landing, str(month)))
        streams._run(streams.ingest(spark, landing, out, ckpt))
    expected = Counter(rows_of_spark(fact(spark, SMALL)))
    assert Counter(r[:-2] for r in rows_of_spark(streams.read_ingested(spark, out))) == expected


def test_a_second_run_reads_nothing_again(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for _ in range(2):
        assert streams.stream_arrivals_batches(spark, SMALL, work).count() == fact(spark, SMALL).count()


def test_ingest_writes_partitions_without_sorting_whole_rows(spark, monkeypatch):
    """Sorting a large input split by month would take many times the memory of writing it."""
    open_files, run = [], streams._run

    def watched(query):
        run(query)
        open_files.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))

    monkeypatch.setattr(streams, "_run", watched)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    streams.stream_arrivals_batches(spark, SMALL)
    assert open_files[0] >= 12
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_running_monthly_counts_equal_batch_report(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = streams.streaming_arrivals_by_month(spark, SMALL, work)
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(reports.arrivals_by_month(spark, SMALL)))


def test_watermark_drops_only_records_beyond_the_allowance(spark):
    from starmart import schemas
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = posixpath.join(work, "landing")
    schema = schemas.struct(schemas.FACT_FIELDS + [(schemas.SOURCE_FILE, schemas.S)])

    def land(name, rows):
        # Invented records: (cicid, port, arrival day number).
        full = []
        for cicid, port, day in rows:
            values = {c: None for c in schemas.FACT_COLUMNS}
            values.update(cicid=cicid, i94port=port, arrdate=day)
            full.append(tuple(values[c] for c in schemas.FACT_COLUMNS) + (name,))
        spark.createDataFrame(full, schema).write.parquet(posixpath.join(landing, name))

    def run():
        return streams.close_port_days(spark, landing, work)

    land("i94_jan16_sub.sas7bdat", [(1.0, "P1", 20454.0), (2.0, "P1", 20454.0), (3.0, "P1", 20484.0)])
    run()
    # 20454 is 2016-01-01, long closed by now; 20483 is within three days of the latest day seen.
    land("i94_feb16_sub.sas7bdat", [(4.0, "P1", 20454.0), (5.0, "P1", 20483.0), (6.0, "P1", 20500.0)])
    got = {str(r.arrival_date): r.records for r in run().collect()}
    assert got["2016-01-01"] == 2
    assert got["2016-01-30"] == 1
    assert "2016-02-16" not in got


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Paris"])
def test_daily_windows_ignore_the_time_zone(spark, zone):
    # One made-up record that arrives on 2016-01-01.
    one = spark.createDataFrame([("P1", 1.0, 20454.0)], "i94port string, cicid double, arrdate double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert [str(r.arrival_date) for r in streams.windowed_port_arrivals(one).collect()] == ["2016-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
