"""Lake versions: stopped and repeated publications, returns to earlier versions, and agreement with SQL."""

import pytest

from starmart.plans import versions
from starmart.session import fresh_work_path
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck_over


def contents(spark, lake, version=None):
    return {name: sorted(r[0] for r in table.collect()) for name, table in versions.open_lake(spark, lake, version).items()}


def test_readers_see_whole_versions_only(spark):
    lake = fresh_work_path(spark, "versions_test")
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "v int")
    with pytest.raises(ValueError):
        versions.open_lake(spark, lake)
    assert versions.publish_version(spark, lake, "first", {"port": rows(1)}, {"arrivals": rows(10, 11)}) == 1
    in_use = versions.open_lake(spark, lake)

    # The new port table is written, then the arrivals fail: readers keep both old tables.
    broken = rows(12).selectExpr("CAST(raise_error('stopped halfway') AS int) AS v")
    with pytest.raises(Exception, match="stopped halfway"):
        versions.publish_version(spark, lake, "second", {"port": rows(2)}, {"arrivals": broken})
    assert contents(spark, lake) == {"port": [1], "arrivals": [10, 11]}

    for _ in range(2):
        assert versions.publish_version(spark, lake, "second", {"port": rows(2)}, {"arrivals": rows(12)}) == 2
    assert contents(spark, lake) == {"port": [2], "arrivals": [10, 11, 12]}
    assert contents(spark, lake, 1) == {"port": [1], "arrivals": [10, 11]}
    assert in_use["port"].collect()[0][0] == 1

    versions.restore_version(spark, lake, 1)
    assert contents(spark, lake) == {"port": [1], "arrivals": [10, 11]}
    found = {(r["version"], r["table_name"]): (r["rows"], r["is_current"]) for r in versions.version_contents(spark, lake).collect()}
    assert found == {(1, "port"): (1, True), (1, "arrivals"): (2, True), (2, "port"): (1, False), (2, "arrivals"): (3, False)}
    assert versions.publish_version(spark, lake, "third", {}, {"arrivals": rows()}) == 3
    assert contents(spark, lake) == {"port": [1], "arrivals": [10, 11]}


def test_matches_sql(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(rows_of_spark(versions.publish_lake_versions(spark, folder)),
                     rows_of_duck(duck_over(folder), versions.PUBLISH_LAKE_VERSIONS_SQL))
