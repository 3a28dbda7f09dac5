"""Reports whose order is part of their meaning come out in that order."""

import pytest

from starmart.plans import audits, reports


def months(rows):
    return [r.month_num for r in rows]


def test_monthly_series_in_month_order(spark, root):
    got = months(reports.arrivals_by_month(spark, root).collect())
    assert got == sorted(got, key=lambda m: (m is None, m))
    got = months(reports.departures_by_month(spark, root).collect())
    assert got == sorted(got)


@pytest.mark.parametrize("job, keys", [
    (reports.top_destinations, ["city", "state"]), (reports.top_origin_countries, ["country"]),
    (reports.top_carriers, ["carrier"]), (reports.top_visa_types, ["visatype"]),
    (reports.top_visa_posts, ["visapost"]), (reports.popular_flights, ["airline", "fltno"]),
], ids=lambda x: getattr(x, "__name__", "keys"))
def test_top_lists_largest_first_with_ties_by_key(spark, root, job, keys):
    rows = job(spark, root).collect()
    assert len(rows) == 10
    order = [(-r.travelers, *[(r[k] is None, r[k] or "") for k in keys]) for r in rows]
    assert order == sorted(order)


def test_review_lists_in_their_order(spark, root):
    codes = audits.duplicate_carrier_codes(spark, root).collect()
    assert [(-r.n, r.code) for r in codes] == sorted((-r.n, r.code) for r in codes)
    rows = audits.duplicate_carrier_code_rows(spark, root).collect()
    assert [(r.code, r.id) for r in rows] == sorted((r.code, r.id) for r in rows)
    loads = audits.audit_load_counts(spark, root).orderBy("batch_month").collect()
    running = 0
    for r in loads:
        running += r.rows
        assert r.cumulative_rows == running
