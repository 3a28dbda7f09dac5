"""Generic quality operators on small made-up tables, including empty ones."""

from starmart.operators import quality
from starmart.operators.aggregates import crosstab, stack_offsets, top_k


def test_profiles_count_nan_and_null_apart(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "null"), (2.0, "b")], "x double, t string")
    nan = {r.column_name: r.nan_pct for r in quality.profile_nan(df).collect()}
    nulls = {r.column_name: (r.null_count, r.null_pct) for r in quality.profile_nulls(df).collect()}
    assert nan == {"x": 25.0, "t": 0.0}
    assert nulls == {"x": (1, 25.0), "t": (1, 25.0)}
    summary = quality.profile_summary(df, exclude=["t"]).first()
    assert summary.columns_used == 1 and summary.nan_pct_sum == 25.0 and summary.null_pct_mean == 25.0
    pruned = {r.column_name: r.kept for r in quality.prune_sparse_columns(df, 20.0, keep=["t"]).collect()}
    assert pruned == {"x": False, "t": True}


def test_profiles_of_empty_table(spark):
    df = spark.createDataFrame([], "x double, t string")
    assert all(r.nan_pct is None for r in quality.profile_nan(df).collect())
    audit = quality.audit_duplicate_rows(df).first()
    assert (audit.rows_before, audit.rows_after, audit.duplicates) == (0, 0, 0)


def test_duplicate_audit_treats_nan_and_null_as_equal(spark):
    rows = [(float("nan"), None), (float("nan"), None), (1.0, "a"), (1.0, "A"), (1.0, "a")]
    df = spark.createDataFrame(rows, "x double, t string")
    audit = quality.audit_duplicate_rows(df).first()
    assert (audit.rows_before, audit.rows_after, audit.duplicates) == (5, 3, 2)


def test_duplicate_keys_and_rows(spark):
    df = spark.createDataFrame([(1, "AA", "X"), (2, "AA", "X"), (3, "BB", "Y"), (4, None, "Z"), (5, None, "Z")],
                               "id int, code string, icao string")
    assert [tuple(r) for r in quality.duplicate_keys(df, "code").collect()] == [("AA", 2)]
    rows = quality.duplicate_key_rows(df, "code", ["id", "code"]).orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2]


def test_schema_diff(spark):
    a = spark.createDataFrame([], "A int, b int, c int").schema
    b = spark.createDataFrame([], "b int, a int, extra int").schema
    got = sorted(tuple(r) for r in quality.schema_diff(spark, b, a).collect())
    assert got == [("c", "missing", None), ("extra", "extra", 3)]


def test_crosstab_zero_fills_and_stack_offsets(spark):
    df = spark.createDataFrame([(1, "M"), (1, "F"), (1, "M"), (2, None)], "k int, g string")
    got = sorted(tuple(r) for r in crosstab(df, "k", "g", ["M", "F"], ["men", "women"]).collect())
    assert got == [(1, 2, 1), (2, 0, 0)]
    s = spark.createDataFrame([(1, 0, 5), (1, 1, 3), (1, 2, 2), (2, 0, 1)], "m int, pos int, v long")
    bases = sorted(tuple(r) for r in stack_offsets(s, "m", "pos", "v").collect())
    assert bases == [(1, 0, 5, 0), (1, 1, 3, 5), (1, 2, 2, 8), (2, 0, 1, 0)]


def test_top_k_breaks_ties_with_nulls_last(spark):
    df = spark.createDataFrame([("b", 5), (None, 5), ("a", 5), ("c", 1)], "k string, n long")
    assert [r.k for r in top_k(df, "n", ["k"], 3).collect()] == ["a", "b", None]


def test_counting_operators(spark):
    from pyspark.sql import functions as F

    from starmart.operators.aggregates import (count_rows, count_where, distinct_rows, group_count, preview_rows,
                                               reaggregate, top_k_ascending, unpivot_metrics)
    df = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0), (2, None, 2.5), (2, "b", None)], "d int, k string, v double")
    assert count_rows(df).first().rows == 4
    assert count_where(df, "k", F.col("d") == 2).first().n == 1
    assert sorted(tuple(r) for r in group_count(df, ["d"], "k").collect()) == [(1, 2), (2, 1)]
    assert distinct_rows(df).count() == 3
    assert preview_rows(df, 2, ["d", "k"]).count() == 2
    fine = reaggregate(df, ["d", "k"], [F.col("d")], "v", "n")
    assert sorted(tuple(r) for r in fine.collect()) == [(1, 2), (2, 1)]
    counts = spark.createDataFrame([("x", 5), ("y", 9), ("z", 7), ("w", 1)], "k string, n long")
    assert [r.k for r in top_k_ascending(counts, "n", ["k"], 3).collect()] == ["x", "z", "y"]
    one = spark.createDataFrame([(1.5, 2.5)], "a double, b double")
    assert sorted(tuple(r) for r in unpivot_metrics(one, ["a", "b"], "name", "value").collect()) == [("a", 1.5),
                                                                                                     ("b", 2.5)]


def test_semi_and_anti_joins(spark):
    from starmart.operators.joins import anti_join_keys, semi_join_keys
    df = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z"), (3, "w")], "k int, v string")
    keys = spark.createDataFrame([(2,), (2,), (4,)], "k int")
    assert sorted(r.v for r in semi_join_keys(df, keys, "k").collect()) == ["y", "z"]
    assert sorted(r.v for r in anti_join_keys(df, keys, "k").collect()) == ["w", "x"]
