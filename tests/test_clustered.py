"""The date-ordered fact: nothing lost, and the reported reads equal those that the files' own statistics allow."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.plans.clustered import date_ordered_arrivals
from starmart.session import fresh_work_path
from starmart.sources.tables import fact
from tests.compare import rows_of_spark

EPOCH = dt.date(1960, 1, 1)


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_months_read_little(spark, request, folder):
    root, out = request.getfixturevalue(folder), fresh_work_path(spark, "ordered_test")
    found = {r["arrival_month"]: (r["records"], r["records_read"]) for r in date_ordered_arrivals(spark, root, out).collect()}
    stored = spark.read.parquet(out)
    assert Counter(rows_of_spark(stored)) == Counter(rows_of_spark(fact(spark, root)))

    groups, months = [], Counter()
    for file in Path(out.removeprefix("file:")).glob("*.parquet"):
        footer = pq.ParquetFile(file).metadata
        for i in range(footer.num_row_groups):
            column = next(c for c in (footer.row_group(i).column(j) for j in range(footer.num_columns)) if c.path_in_schema == "arrdate")
            groups.append((footer.row_group(i).num_rows, column.statistics))
    for (day,) in stored.select("arrdate").collect():
        if day is not None and day == day and abs(day) < 700_000:
            months[(EPOCH + dt.timedelta(int(day // 1))).replace(day=1)] += 1
    assert {m: n for m, (n, _) in found.items()} == months
    for month, (records, read) in found.items():
        first = (month - EPOCH).days
        after = ((month + dt.timedelta(31)).replace(day=1) - EPOCH).days
        can_hold = [n for n, s in groups if s is None or (s.has_min_max and s.max >= first and s.min < after)]
        assert sum(can_hold) == read and records <= read <= records + 0.1 * sum(n for n, _ in groups)
