"""New arrivals over a stream: agreement with SQL, and the same rows however the batches are cut into runs."""

import posixpath

from starmart import schemas
from starmart.session import fresh_work_path
from starmart.streaming import new_arrivals
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

# Made-up deliveries by month: (client id, admission id, port).
BATCHES = {
    "dec15": [(1.0, 1.0, "A"), (1.0, 1.0, "A"), (1.0, 1.0, "B"), (2.0, 1.0, "A"), (None, None, "A")],
    "jan16": [(1.0, 1.0, "C"), (3.0, 1.0, "A"), (None, None, "A"), (None, 5.0, "A")],
    "feb16": [(1.0, 1.0, "C"), (2.0, 2.0, "A")],
    "mar16": [(2.0, 1.0, "A"), (3.0, 1.0, None)],
    "may16": [(3.0, 1.0, "A"), (None, None, "Z")],
}
PASSED = [("2015-12-01", 1.0, "A"), ("2015-12-01", 1.0, "B"), ("2015-12-01", 2.0, "A"), ("2015-12-01", None, "A"), ("2016-01-01", 3.0, "A"),
          ("2016-01-01", None, "A"), ("2016-02-01", 2.0, "A"), ("2016-03-01", 2.0, "A"), ("2016-05-01", None, "Z")]


def test_matches_sql(spark, duck, root):
    assert_same_rows(rows_of_spark(new_arrivals.stream_new_arrivals(spark, root)), rows_of_duck(duck, new_arrivals.STREAM_NEW_ARRIVALS_SQL))


def run(spark, cuts, stop_after=None, monkeypatch=None):
    base = fresh_work_path(spark, "new_arrivals_test")
    landing, work, whole = posixpath.join(base, "landing"), posixpath.join(base, "work"), new_arrivals.write_parquet

    def stops(df, path):
        whole(df, path)
        if stop_after in path:
            raise RuntimeError("stopped")

    for months in cuts:
        rows = [(*r, f"i94_{month}_sub.sas7bdat") for month in months for r in BATCHES[month]]
        spark.createDataFrame(rows, "cicid double, admnum double, i94port string, source_file string").write.mode("append").parquet(landing)
        for attempt in range(2 if stop_after else 1):
            if stop_after:
                monkeypatch.setattr(new_arrivals, "write_parquet", whole if attempt else stops)
            try:
                new_arrivals.stream_new(new_arrivals.landed_batches(spark, landing), work, 2).awaitTermination()
            except Exception as error:
                assert "stopped" in str(error) and not attempt
    found = new_arrivals.read_new_arrivals(spark, work)
    assert found.columns == [*schemas.FACT_COLUMNS, "batch_month"]
    return sorted(((str(r["batch_month"]), r["cicid"], r["i94port"]) for r in found.collect()), key=repr)


def test_one_run_or_many(spark):
    months = list(BATCHES)
    assert run(spark, [months]) == sorted(PASSED, key=repr)
    assert run(spark, [[m] for m in months]) == sorted(PASSED, key=repr)
    assert run(spark, [months[:2], months[1:3], months[3:]]) == sorted(PASSED, key=repr)


def test_stops_inside_micro_batches(spark, monkeypatch):
    assert run(spark, [list(BATCHES)[:2], list(BATCHES)[2:]], "/memory-", monkeypatch) == sorted(PASSED, key=repr)


def test_ids_are_found_once(spark):
    rows = spark.createDataFrame([(1.0, 1.0, 1), (1.0, 1.0, 2), (2.0, 1.0, 2)], new_arrivals.MEMORY_SCHEMA)
    new, ids = new_arrivals.pass_on(rows, rows.limit(0), 2)
    assert (new.count(), ids.count()) == (2, 3)
    assert "Aggregate" not in ids._jdf.queryExecution().toString()
