"""The per-purpose forms of the destination and monthly reports against DuckDB."""

import pytest

from starmart.plans import reports
from starmart.plans.sqltext import FACT_SQL, sas_date_sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

PURPOSES = ["Business", "Pleasure", "Student"]


def arrivals_sql(purpose):
    return f"""
    WITH fact AS ({FACT_SQL}),
    d AS (SELECT {sas_date_sql('arrdate')} AS a, cicid FROM fact f JOIN visa_purposes v ON f.i94visa = v.code
          WHERE v.purpose = '{purpose}')
    SELECT CAST(month(a) AS INTEGER), strftime(a, '%b'), count(cicid) FROM d GROUP BY ALL"""


def departures_sql(purpose, year=2016):
    return f"""
    WITH fact AS ({FACT_SQL}),
    d AS (SELECT {sas_date_sql('arrdate')} AS a, {sas_date_sql('depdate')} AS dd, cicid
          FROM fact f JOIN visa_purposes v ON f.i94visa = v.code WHERE v.purpose = '{purpose}')
    SELECT CAST(month(dd) AS INTEGER), strftime(dd, '%b'), count(cicid) FROM d
    WHERE year(a) = {year} AND year(dd) = {year} GROUP BY ALL"""


@pytest.mark.parametrize("purpose", PURPOSES)
def test_purpose_variants(spark, duck, root, purpose):
    assert_same_rows(rows_of_spark(reports.arrivals_by_month(spark, root, purpose)),
                     rows_of_duck(duck, arrivals_sql(purpose)))
    assert_same_rows(rows_of_spark(reports.departures_by_month(spark, root, 2016, purpose)),
                     rows_of_duck(duck, departures_sql(purpose)))
    dest_sql = f"SELECT * FROM ({reports.TOP_DESTINATIONS_BY_PURPOSE_SQL}) WHERE purpose = '{purpose}'"
    assert_same_rows(rows_of_spark(reports.top_destinations_by_purpose(spark, root, purpose=purpose)),
                     rows_of_duck(duck, dest_sql))


def test_default_purposes(spark, duck, root):
    assert_same_rows(rows_of_spark(reports.arrivals_by_month_for_purpose(spark, root)), rows_of_duck(duck, arrivals_sql("Business")))
    assert_same_rows(rows_of_spark(reports.departures_by_month_for_purpose(spark, root)), rows_of_duck(duck, departures_sql("Business")))
    found = reports.top_destinations_for_purpose(spark, root)
    assert found.columns == ["city", "state", "travelers"]
    dest_sql = f"SELECT city, state, travelers FROM ({reports.TOP_DESTINATIONS_BY_PURPOSE_SQL}) WHERE purpose = 'Pleasure'"
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck, dest_sql))
