"""Stored traveller summaries against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import sas_date
from starmart.plans import summaries
from starmart.session import fresh_work_path
from starmart.sources.tables import fact

EXACT_SQL = """
SELECT a.i94port, a.m, count(DISTINCT b.cicid) FILTER (b.m = a.m), count(DISTINCT b.cicid)
FROM (SELECT DISTINCT i94port, m FROM dated) a JOIN dated b ON a.i94port IS NOT DISTINCT FROM b.i94port AND b.m <= a.m GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_estimates_are_close(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = fresh_work_path(spark, "summaries_test")
    found = {(r[0], r[1]): r[2:] for r in summaries.travelers_year_to_date(spark, root, 2016, out).collect()}
    dated = fact(spark, root).select("i94port", "cicid", sas_date("arrdate").alias("d")).where("cicid IS NOT NULL AND year(d) = 2016")
    import duckdb
    con = duckdb.connect()
    con.register("dated", dated.select("i94port", "cicid", F.month("d").alias("m")).toPandas())
    exact = {(r[0], r[1]): r[2:] for r in con.execute(EXACT_SQL).fetchall()}
    assert found.keys() == exact.keys()
    for key, counts in exact.items():
        assert found[key] == pytest.approx(counts, rel=0.05)

    spring = summaries.travellers_between(spark.read.parquet(out), dt.date(2016, 3, 1), dt.date(2016, 5, 1)).collect()
    wanted = {r[0]: r[1] for r in dated.where("month(d) BETWEEN 3 AND 5").groupBy("i94port").agg(F.count_distinct("cicid")).collect()}
    assert {r[0]: r[1] for r in spring} == pytest.approx(wanted, rel=0.05)


def test_repeated_rows_change_nothing(spark):
    once = spark.createDataFrame([("NYC", 20454.0, float(i)) for i in range(3000)] + [(None, 20454.0, 1.0)], "i94port string, arrdate double, cicid double")
    twice = once.unionByName(once).unionByName(once.limit(500))
    rows = [sorted(map(str, summaries.year_to_date(summaries.summarize_travellers(f), 2016).collect())) for f in (once, twice)]
    assert rows[0] == rows[1]
