"""Lookups from a large table into small dimensions.

Dimensions are broadcast only after their size has been checked against a row
bound; a larger dimension is left to the planner, which shuffles both sides on
the key (and adaptive execution may still switch to a broadcast at run time).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.  Code lists hold
# hundreds to a few thousand short rows, far below this bound.
BROADCAST_MAX_ROWS = 250_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the dimension turns out to be large.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def lookup(fact: DataFrame, dim: DataFrame, on: Column | str | list[str], how: str = "inner",
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a large table to a dimension, broadcasting the dimension when its size allows."""
    return fact.join(bounded_broadcast(dim, max_rows), on, how)


def lookup_role(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, role: str,
                keep: Iterable[str], how: str = "inner") -> DataFrame:
    """Join one dimension in a named role (for example country of origin or of residence).

    The dimension's columns in ``keep`` come out prefixed by ``role_``.
    """
    d = dim.select(F.col(dim_key).alias(f"{role}__key"), *[F.col(c).alias(f"{role}_{c}") for c in keep])
    joined = lookup(fact, d, F.col(fact_key) == F.col(f"{role}__key"), how)
    return joined.drop(f"{role}__key")


def semi_join_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (each row at most once)."""
    return df.join(bounded_broadcast(keys), on, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame, on: Column | str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys``."""
    return df.join(bounded_broadcast(keys), on, "left_anti")


# Positions per bucket in :func:`with_latest_before`; one bucket's rows meet in one task.
POSITION_BUCKET = 1 << 16


def with_latest_before(rows: DataFrame, pos: str, columns: list[str], bucket: int = POSITION_BUCKET) -> DataFrame:
    """``rows`` with each of ``columns`` replaced by its latest non-NULL value at an earlier position (or NULL).

    Positions are unique (line numbers, for example).  They are cut into
    buckets of ``bucket`` consecutive values: a window carries values forward
    inside each bucket, and one row per bucket carries them across buckets, so
    rows are neither gathered into one task nor compared in pairs.
    """
    keyed = rows.withColumn("__bucket", F.floor(F.col(pos) / F.lit(bucket)))
    last_of_bucket = keyed.groupBy("__bucket").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(pos))).alias(f"__{c}") for c in columns])
    earlier_buckets = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_bucket.select(
        "__bucket", *[F.last(f"__{c}", ignorenulls=True).over(earlier_buckets).alias(f"__{c}") for c in columns])
    earlier_rows = Window.partitionBy("__bucket").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    inside = keyed.withColumns({c: F.last(c, ignorenulls=True).over(earlier_rows) for c in columns})
    joined = inside.join(carried, "__bucket")
    return joined.select(*[F.coalesce(c, f"__{c}").alias(c) if c in columns else F.col(c) for c in rows.columns])
