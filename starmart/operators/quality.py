"""Profiling and validation: table descriptions, schema drift, missing values, duplicates and key collisions.

Every profile is one aggregate over the table, however many columns it covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from starmart.functions.numeric import percent_of
from starmart.operators.joins import bounded_broadcast


def describe_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column: table name, 1-based position, lower-case name, Spark SQL type and the row count."""
    cols = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"))
                     for i, f in enumerate(df.schema.fields)])
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(name).alias("table_name"), F.inline(cols), "rows").select(
        "table_name", "position", "column_name", "data_type", "rows")


def schema_diff(spark: SparkSession, batch: StructType, template: StructType) -> DataFrame:
    """Names found in only one of two layouts, compared ignoring case: 'extra' (batch only) or 'missing'."""
    batch_names = [f.name.lower() for f in batch.fields]
    template_names = {f.name.lower() for f in template.fields}
    rows = [(n, "extra", i + 1) for i, n in enumerate(batch_names) if n not in template_names]
    rows += [(n, "missing", None) for n in sorted(template_names - set(batch_names))]
    return spark.createDataFrame(rows, "column_name string, status string, batch_position int")


def _is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its NaN count, NULL count and the table's row count; one scan."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        nan = F.count_if(F.isnan(c)) if _is_floating(df, c) else F.lit(0).cast("bigint")
        aggs += [nan.alias(f"nan_{i}"), F.count_if(F.col(c).isNull()).alias(f"null_{i}")]
    one = df.agg(*aggs)
    per_col = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                                 F.col(f"nan_{i}").cast("bigint").alias("nan_count"),
                                 F.col(f"null_{i}").cast("bigint").alias("null_count"))
                        for i, c in enumerate(cols)])
    return one.select(F.inline(per_col), F.col("__rows").alias("rows"))


def profile_nan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Percent of NaN values per column; NULL is not NaN and text columns have 0."""
    m = missing_counts(df, columns)
    return m.select("column_name", percent_of("nan_count", "rows").alias("nan_pct"))


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count and percent per column; NaN and the text 'null' are values, not NULL."""
    m = missing_counts(df, columns)
    return m.select("column_name", "null_count", percent_of("null_count", "rows").alias("null_pct"))


def profile_summary(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """One row: columns counted, the sum of NaN percents and the mean of NULL percents."""
    skip = {c.lower() for c in exclude}
    cols = [c for c in df.columns if c.lower() not in skip]
    m = missing_counts(df, cols)
    per = m.select(percent_of("nan_count", "rows").alias("nan_pct"), percent_of("null_count", "rows").alias("null_pct"))
    return per.agg(F.count(F.lit(1)).cast("int").alias("columns_used"),
                   F.sum("nan_pct").alias("nan_pct_sum"), F.avg("null_pct").alias("null_pct_mean"))


def prune_sparse_columns(df: DataFrame, max_pct: float = 80.0, keep: Iterable[str] = ()) -> DataFrame:
    """Per column: its NULL percent and whether it is kept (at most ``max_pct`` NULL, or listed in ``keep``)."""
    keep_set = [c.lower() for c in keep]
    p = profile_nulls(df)
    kept = (F.col("null_pct") <= F.lit(float(max_pct))) | F.lower("column_name").isin(*keep_set) \
        if keep_set else (F.col("null_pct") <= F.lit(float(max_pct)))
    return p.select("column_name", "null_pct", F.coalesce(kept, F.lit(False)).alias("kept"))


def audit_duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows before and after whole-row de-duplication, and the difference.

    Grouping by every column is aggregated partially in each task first, so a
    value repeated in a third of all rows is collapsed before it is shuffled.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    out = groups.agg(F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint").alias("rows_before"),
                     F.count(F.lit(1)).cast("bigint").alias("rows_after"))
    return out.withColumn("duplicates", F.col("rows_before") - F.col("rows_after"))


def duplicate_keys(df: DataFrame, key: str, alias: str = "n") -> DataFrame:
    """Keys held by more than one row, most frequent first; NULL keys never appear."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return counts.filter(F.col(alias) > 1).orderBy(F.col(alias).desc(), F.col(key).asc())


def duplicate_key_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows behind keys held by several rows, in key order."""
    dup = duplicate_keys(df, key).select(key)
    return df.join(dup, key, "left_semi").select(*columns)


def ambiguous_key_impact(fact: DataFrame, fact_key: str, keys: DataFrame, key: str, measure: str,
                         min_records: int = 1) -> DataFrame:
    """Fact rows per ambiguous key (non-NULL ``measure``), kept where the count exceeds ``min_records``."""
    per_key = fact.groupBy(F.col(fact_key).alias(key)).agg(F.count(measure).alias("records"))
    hit = per_key.join(bounded_broadcast(keys.select(key)), key, "left_semi")
    return hit.filter(F.col("records") > min_records)


def column_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: its rows, its filled values (neither NULL nor empty text) and the different ones among them.

    All columns are counted in one pass: equal values of a column are counted
    together within each task before anything is shuffled.
    """
    listed = [(table, column, 0) for table, df in tables.items() for column in df.columns]
    values = None
    for table, df in tables.items():
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                    for c in df.columns])).alias("cell")
        part = df.select(cells).select(F.lit(table).alias("table_name"), "cell.*", F.lit(1).cast("long").alias("n"))
        values = part if values is None else values.unionByName(part)
    spark = values.sparkSession
    columns = spark.createDataFrame(listed, "table_name string, column_name string, n bigint")
    counted = (values.unionByName(columns, allowMissingColumns=True)
               .groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n")))
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    return counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if(filled).alias("distinct_values"))
