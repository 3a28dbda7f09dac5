"""Physical plans: no Python in report plans, code lists broadcast, day ranges pushed to the scan."""

import pytest

from starmart.plans import analytics, audits, reports
from tests.compare import plan_text

REPORTS = [reports.top_destinations, reports.top_destinations_by_purpose, reports.top_origin_countries,
           reports.top_carriers, reports.gender_by_purpose, reports.top_visa_posts, reports.arrivals_by_month,
           reports.departure_traffic_by_purpose, analytics.port_monthly_traffic, audits.orphan_codes_report]


@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, root, job):
    plan = plan_text(job(spark, root))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_code_list_is_broadcast(spark, root):
    plan = plan_text(reports.top_destinations(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_day_range_reaches_the_scan(spark, root):
    plan = plan_text(reports.departures_by_month(spark, root))
    assert "GreaterThanOrEqual(arrdate,20454.0)" in plan and "LessThan(depdate,20820.0)" in plan


def test_scan_reads_only_needed_columns(spark, root):
    plan = plan_text(reports.top_visa_types(spark, root))
    assert "ReadSchema: struct<cicid:double,visatype:string>" in plan
