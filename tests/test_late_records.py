"""Late records over a stream: agreement with SQL, and restarts between and inside micro-batches."""

import datetime as dt

from starmart.session import fresh_work_path
from starmart.streaming import late_records
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def test_matches_sql(spark, duck, root):
    found = late_records.windowed_late_records(spark, root)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck, late_records.WINDOWED_LATE_RECORDS_SQL))


def day(text):
    return float((dt.date.fromisoformat(text) - dt.date(1960, 1, 1)).days)


def test_restarts_count_nothing_twice(spark, monkeypatch):
    landing, work = fresh_work_path(spark, "late_landing"), fresh_work_path(spark, "late_work")

    def land(name, *rows):
        (spark.createDataFrame([(port, at, f"i94_{name}_sub.sas7bdat") for port, at in rows], "i94port string, arrdate double, source_file string")
         .coalesce(1).write.mode("append").parquet(landing))

    def run():
        stream = late_records.landed_batches(spark, landing)
        query = late_records.track_late_records(stream, work, 7)
        query.awaitTermination()
        return {tuple(r) for r in late_records.read_late_records(spark, work).collect()}

    # Made-up batches; the second lands in two files, of which only the first holds its latest day.
    land("dec15", ("NYC", day("2015-12-20")), ("NYC", day("2015-11-01")))
    assert run() == set()
    land("jan16", ("NYC", day("2016-01-31")), ("NYC", day("2015-12-12")), (None, day("2015-12-01")), ("LAX", None))
    first = {("NYC", dt.date(2015, 12, 12), 1, 8), (None, dt.date(2015, 12, 1), 1, 19)}
    assert run() == first
    assert run() == first

    # The results of this micro-batch are written, but it stops before it is recorded as done.
    land("jan16", ("NYC", day("2015-12-12")), ("NYC", day("2015-12-13")))
    whole = late_records.write_parquet

    def stops(df, path):
        whole(df, path)
        if "/late/" in path:
            raise RuntimeError("stopped")

    monkeypatch.setattr(late_records, "write_parquet", stops)
    try:
        run()
    except Exception as error:
        assert "stopped" in str(error)
    monkeypatch.setattr(late_records, "write_parquet", whole)
    land("feb16", ("NYC", day("2016-01-20")), ("NYC", day("2016-02-20")))
    assert run() == {("NYC", dt.date(2015, 12, 12), 2, 8), (None, dt.date(2015, 12, 1), 1, 19), ("NYC", dt.date(2016, 1, 20), 1, 11)}
