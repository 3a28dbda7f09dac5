"""Counting, distinct counts, top-k, cross tabs, stacking offsets and running totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row holding the table's row count."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_where(df: DataFrame, col: str, cond: Column, alias: str = "n") -> DataFrame:
    """One row: the non-NULL values of ``col`` among rows meeting ``cond`` (0 when none)."""
    return df.agg(F.count(F.when(cond, F.col(col))).alias(alias))


def group_count(df: DataFrame, keys: Sequence[str | Column], col: str, alias: str = "n") -> DataFrame:
    """Non-NULL values of ``col`` per group; aggregated partially before the shuffle."""
    return df.groupBy(*keys).agg(F.count(col).alias(alias))


def group_count_distinct(df: DataFrame, keys: Sequence[str | Column], col: str, alias: str = "n") -> DataFrame:
    """Exact number of distinct non-NULL values of ``col`` per group.

    Spark first de-duplicates (group, value) pairs, shuffled on both, so a hot
    group is spread over many tasks before the per-group count.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).alias(alias))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL and NaN equals NaN."""
    return df.dropDuplicates()


def order_keys(measure: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """Sort order: the measure, then the keys ascending with NULLs last, so ties are broken the same every run."""
    first = F.col(measure).desc() if descending else F.col(measure).asc()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The k rows with the largest measure, ties to the smaller keys (NULLs last).

    Planned as a bounded top-k per task and one merge of k rows per task, never a full sort.
    """
    return df.orderBy(*order_keys(measure, keys)).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, keys: Sequence[str],
                    k: int = 10) -> DataFrame:
    """Within each group, the k rows with the largest measure (same tie rule as :func:`top_k`)."""
    w = Window.partitionBy(*group).orderBy(*order_keys(measure, keys))
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= k).drop("__rank")


def rows_with_max(df: DataFrame, group: Sequence[str], measure: str) -> DataFrame:
    """Rows holding the largest non-NULL measure of their group; tied rows all stay."""
    w = Window.partitionBy(*group)
    return (df.filter(F.col(measure).isNotNull())
            .withColumn("__max", F.max(measure).over(w))
            .filter(F.col(measure) == F.col("__max")).drop("__max"))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[object], alias: Sequence[str] | None = None,
             measure: Column | None = None) -> DataFrame:
    """One row per ``row`` value and one count column per listed ``col`` value; empty cells are 0.

    Conditional counts in a single aggregate: one scan, no pivot discovery job.
    """
    names = list(alias) if alias is not None else [str(v) for v in values]
    counted = measure if measure is not None else F.lit(1)
    aggs = [F.count(F.when(F.col(col) == F.lit(v), counted)).alias(n) for v, n in zip(values, names)]
    return df.groupBy(row).agg(*aggs)


def stack_offsets(df: DataFrame, x: str, order: str, value: str, alias: str = "base") -> DataFrame:
    """Per ``x``, each series' base: the sum of ``value`` of the series stacked below it (the first gets 0)."""
    w = Window.partitionBy(x).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(alias, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def running_total(df: DataFrame, order: Sequence[str | Column], value: str, alias: str = "cumulative") -> DataFrame:
    """Running sum of ``value`` in the given order.

    Meant for already-aggregated rows (one per batch, one per month): the
    window has no partition key, so all rows meet in one task.
    """
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(alias, F.sum(value).over(w))


def unpivot_metrics(df: DataFrame, columns: Iterable[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row table of per-column metrics into (name, value) rows."""
    cols = list(columns)
    return df.unpivot([], cols, name_col, value_col)


def top_k_ascending(df: DataFrame, measure: str, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The top ``k`` rows (as :func:`top_k`), listed smallest first for a horizontal bar chart."""
    return top_k(df, measure, keys, k).orderBy(F.col(measure).asc(), *[F.col(c).desc_nulls_first() for c in keys])


def preview_rows(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """Any ``n`` rows for a reader, or the first ``n`` in ``order`` when a stable sample is needed."""
    return (df.orderBy(*order) if order else df).limit(n)


def reaggregate(df: DataFrame, fine: Sequence[str | Column], coarse: Sequence[str | Column], col: str,
                alias: str = "n") -> DataFrame:
    """Counts per fine group (for example per day), then summed per coarse group (for example per month).

    ``coarse`` expressions may only use the ``fine`` columns.
    """
    per_fine = df.groupBy(*fine).agg(F.count(col).alias("__n"))
    return per_fine.groupBy(*coarse).agg(F.sum("__n").cast("bigint").alias(alias))
