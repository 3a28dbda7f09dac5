"""The record history: batches in order, shuffled and repeated give the same versions as a plain rebuild."""

import datetime as dt
import math
import random

import pytest

from starmart import schemas
from starmart.plans import history as history_jobs
from starmart.plans.history import ARRIVAL_RECORD_HISTORY_SQL, arrival_record_history, merge_into_history, read_history, records_as_of
from starmart.session import fresh_work_path
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_over

MONTHS = [dt.date(2015, 12, 1), dt.date(2016, 1, 1), dt.date(2016, 3, 1), dt.date(2016, 10, 1)]


def record(cicid, port="NYC", age=30.0):
    return tuple({"cicid": cicid, "i94port": port, "i94bir": age}.get(c) for c in schemas.FACT_COLUMNS)


# Made-up deliveries: clients that come back after a gap, change, repeat, share a batch, or lack an id or an age.
DELIVERIES = {
    MONTHS[0]: [record(1.0), record(2.0), record(2.0), record(None), record(5.0, None, math.nan)],
    MONTHS[1]: [record(1.0, "LAX"), record(3.0), record(3.0, "BOS"), record(math.nan)],
    MONTHS[2]: [record(1.0, "LAX"), record(2.0, "SFR"), record(5.0, None, math.nan), record(5.0, None, math.nan)],
    MONTHS[3]: [record(3.0), record(4.0, None, None), record(1.0)],
}


def expected():
    key = repr
    held = {m: {key(r[0]) for r in rows if r[0] is not None} for m, rows in DELIVERIES.items()}
    out = set()
    for month, rows in DELIVERIES.items():
        for r in rows:
            if r[0] is not None:
                later = [m for m in MONTHS if m > month and key(r[0]) in held[m]]
                out.add((*map(key, r), key(month), key(min(later, default=None)), key(not later)))
    return out


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 1, 0, 2], [2, 0, 2, 3, 1, 0, 3]], ids=["in order", "shuffled", "repeated"])
def test_order_and_repeats_change_nothing(spark, order):
    path = fresh_work_path(spark, "history_test")
    for at in order:
        rows = DELIVERIES[MONTHS[at]][:]
        random.Random(at).shuffle(rows)
        merge_into_history(spark, path, spark.createDataFrame(rows, schemas.FACT_SCHEMA), MONTHS[at])
    history = read_history(spark, path)
    found = [tuple(map(repr, row)) for row in history.collect()]
    assert len(found) == len(set(found)) and set(found) == expected()
    then = records_as_of(history, dt.date(2016, 2, 15)).select("cicid", "i94port").collect()
    assert sorted(map(repr, map(tuple, then))) == sorted(map(repr, [
        (1.0, "LAX"), (2.0, "NYC"), (3.0, "NYC"), (3.0, "BOS"), (5.0, None), (math.nan, "NYC")]))


def test_matches_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(rows_of_spark(arrival_record_history(spark, folder)), rows_of_duck(duck_over(folder), ARRIVAL_RECORD_HISTORY_SQL))


def test_a_merge_moves_only_ids_to_end_versions(spark, monkeypatch):
    plans, write = [], history_jobs.write_partitions
    monkeypatch.setattr(history_jobs, "write_partitions", lambda df, *rest: plans.append(df._jdf.queryExecution().toString()) or write(df, *rest))
    path = fresh_work_path(spark, "history_test")
    for month in MONTHS[:2]:
        merge_into_history(spark, path, spark.createDataFrame(DELIVERIES[month], schemas.FACT_SCHEMA), month)
    assert "RebalancePartitions" not in plans[-1] and "SortMergeJoin" not in plans[-1]
