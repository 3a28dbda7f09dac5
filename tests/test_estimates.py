"""Estimates against brute-force exact answers."""

from pyspark.sql import functions as F

from starmart.plans import analytics
from starmart.sources.tables import fact, read_table


def test_distinct_estimate_within_five_percent(spark, root):
    est = {r.i94port: r.travelers_est for r in analytics.approx_distinct_travelers_by_port(spark, root).collect()}
    exact = {r.i94port: r.n for r in fact(spark, root).groupBy("i94port")
             .agg(F.count_distinct("cicid").alias("n")).collect()}
    assert set(est) == set(exact)
    for port, n in exact.items():
        assert abs(est[port] - n) <= 0.05 * n, (port, est[port], n)


def test_age_quantiles_within_rank_tolerance(spark, root):
    got = {r.purpose: r for r in analytics.approx_age_quantiles_by_purpose(spark, root).collect()}
    purposes = {r.code: r.purpose for r in read_table(spark, root, "visa_purposes").collect()}
    ages = (fact(spark, root).filter(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))
            .select("i94visa", "i94bir").collect())
    by_purpose = {}
    for r in ages:
        if r.i94visa in purposes:
            by_purpose.setdefault(purposes[r.i94visa], []).append(r.i94bir)
    assert set(got) == set(by_purpose)
    for purpose, values in by_purpose.items():
        values.sort()
        n = len(values)
        assert got[purpose].n == n
        for q, value in ((0.5, got[purpose].age_p50), (0.9, got[purpose].age_p90)):
            lo = sum(1 for v in values if v < value)
            hi = sum(1 for v in values if v <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (purpose, q, value)
