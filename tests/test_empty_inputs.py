"""Reports over an empty fact give empty results, or zero rows where every code gets a row."""

from starmart import schemas
from starmart.plans import analytics, audits, reports
from starmart.sources.tables import read_table


def empty_fact(spark):
    return spark.createDataFrame([], schemas.FACT_SCHEMA)


def test_empty_fact(spark, root):
    fact = empty_fact(spark)
    purposes = read_table(spark, root, "visa_purposes")
    assert reports.top_destinations_of(fact, read_table(spark, root, "ports")).count() == 0
    assert reports.arrivals_by_month_of(fact).count() == 0
    assert reports.arrival_traffic_by_purpose_of(fact, purposes).count() == 0
    assert reports.peak_months_of(fact, purposes).count() == 0
    zeros = {r.purpose: (r.men, r.women) for r in reports.gender_by_purpose_of(fact, purposes).collect()}
    assert zeros == {"Business": (0, 0), "Pleasure": (0, 0), "Student": (0, 0)}
    ratios = [r.ratio for r in reports.gender_ratio_by_purpose_of(fact, purposes).collect()]
    assert ratios == [None, None, None]
    stays = {r.purpose: (r.stays, r.avg_stay_days, r.bad_stays) for r in
             analytics.stay_length_by_purpose_of(fact, purposes).collect()}
    assert stays == {"Business": (0, None, 0), "Pleasure": (0, None, 0), "Student": (0, None, 0)}
    assert audits.max_text_length_of(fact).filter("max_length IS NOT NULL").count() == 0
    assert audits.junk_carrier_codes_of(fact).count() == 0


def test_fact_column_named_count_does_not_collide(spark, root):
    # The fact has a column called count; every aggregate is aliased, so profiles and audits still run.
    from starmart.operators import quality
    from starmart.sources.tables import fact
    f = fact(spark, root)
    assert "count" in f.columns
    row = quality.audit_duplicate_rows(f).first()
    assert row.rows_before == f.count() and row.duplicates >= 0
