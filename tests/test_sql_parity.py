"""Each job with reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_over
from tests.queries import SLOW, jobs_with_sql

JOBS = jobs_with_sql()
FAST = sorted(n for n in JOBS if n not in SLOW)


def test_enough_jobs_have_sql():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name", FAST)
def test_matches_sql_at_sf001(spark, duck, root, name):
    job, sql = JOBS[name]
    assert_same_rows(rows_of_spark(job(spark, root)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("name", FAST)
def test_matches_sql_on_odd_tables(spark, odd_duck, odd_root, name):
    job, sql = JOBS[name]
    assert_same_rows(rows_of_spark(job(spark, odd_root)), rows_of_duck(odd_duck, sql))


@pytest.mark.parametrize("name", sorted(SLOW & set(JOBS)))
def test_writing_jobs_match_sql(spark, name):
    folder = data_dir("sf0.001")
    job, sql = JOBS[name]
    assert_same_rows(rows_of_spark(job(spark, folder)), rows_of_duck(duck_over(folder), sql))
