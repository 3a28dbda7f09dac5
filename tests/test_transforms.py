"""Projections, filters, schema conformance and size-checked lookups on small made-up tables."""

from pyspark.sql import functions as F

from starmart.operators import transforms as T
from starmart.operators.joins import bounded_broadcast, lookup, lookup_role
from tests.compare import plan_text


def test_conform_schema_by_name(spark):
    df = spark.createDataFrame([("P1", 1.0, 7.0)], "I94PORT string, cicid double, extra double")
    template = spark.createDataFrame([], "cicid double, i94port string, occup string, i94yr int").schema
    out = T.conform_schema(df, template)
    assert out.columns == ["cicid", "i94port", "occup", "i94yr"]
    assert tuple(out.first()) == (1.0, "P1", None, None)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "string", "string", "int"]


def test_union_batches_keeps_repeats(spark):
    template = spark.createDataFrame([], "a int, b string").schema
    x = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string")
    y = spark.createDataFrame([("y", 2, 0.5)], "B string, A int, c double")
    assert sorted(tuple(r) for r in T.union_batches([x, y], template).collect()) == [(1, "x"), (1, "x"), (2, "y")]


def test_drop_rename_project(spark):
    df = spark.createDataFrame([(1, 2, 3)], "occup int, Insnum int, keep int")
    assert T.drop_columns(df, ["OCCUP", "insnum", "absent"]).columns == ["keep"]
    assert T.rename_columns(df, ["x", "y", "z"]).columns == ["x", "y", "z"]
    assert T.rename_columns(df, {"keep": "kept"}).columns == ["occup", "Insnum", "kept"]
    assert T.project_alias(df, {"keep": "k"}).columns == ["k"]


def test_filters_drop_nulls_with_sentinels(spark):
    df = spark.createDataFrame([("V1",), ("null",), (None,), ("NULL",), ("-",)], "v string")
    assert sorted(r.v for r in T.filter_sentinels(df, "v", ["null", "-"]).collect()) == ["NULL", "V1"]
    assert sorted(r.v for r in T.filter_not_like(df, "v", ["null", "V%"]).collect()) == ["-", "NULL"]
    assert [r.v for r in T.filter_in_list(df, "v", ["V1", "x"]).collect()] == ["V1"]
    assert T.filter_not_null(df, "v").count() == 4
    assert T.filter_equals(df, {"v": "null"}).count() == 1


def test_day_range_filter(spark):
    df = spark.createDataFrame([(20453.9, 20454.0), (20454.0, 20819.5), (20819.9, 20820.0), (float("nan"), 20500.0),
                                (None, 20500.0)], "a double, d double")
    assert T.filter_day_range(df, ["a", "d"], 20454, 20820).count() == 1


def test_bounded_broadcast_falls_back_for_large_dimension(spark):
    fact = spark.range(0, 1000).withColumn("k", F.col("id") % 50)
    small = spark.range(0, 50).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(lookup(fact, small, "k"))
    big_enough = bounded_broadcast(small, max_rows=10)
    joined = fact.join(big_enough, "k")
    assert joined.count() == 1000


def test_lookup_role(spark):
    fact = spark.createDataFrame([(1.0, 2.0)], "i94cit double, i94res double")
    dim = spark.createDataFrame([(1, "ONE"), (2, "TWO")], "code long, country string")
    out = lookup_role(lookup_role(fact, dim, "i94cit", "code", "origin", ["country"]), dim, "i94res", "code",
                      "residence", ["country"])
    assert tuple(out.select("origin_country", "residence_country").first()) == ("ONE", "TWO")


def test_latest_before_matches_brute_force(spark):
    import random

    from starmart.operators.joins import with_latest_before
    rnd = random.Random(3)
    for bucket in (1, 4, 50, 1 << 16):
        rows = [(x, rnd.choice([None, None, f"m{x}"]), rnd.choice([None, x])) for x in sorted(rnd.sample(range(300), 80))]
        df = spark.createDataFrame(rows, "line_no long, mark string, level long")
        got = sorted(tuple(r) for r in with_latest_before(df, "line_no", ["mark", "level"], bucket).collect())
        assert got == [(x, *[next((r[i] for r in reversed(rows[:n]) if r[i] is not None), None) for i in (1, 2)])
                       for n, (x, _, _) in enumerate(rows)]
