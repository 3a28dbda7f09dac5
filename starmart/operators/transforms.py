"""Projections, renames, schema conformance, filters and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project_alias(df: DataFrame, columns: Mapping[str, str] | Iterable[str] | None = None) -> DataFrame:
    """Select all columns, a list of columns, or columns renamed by a {source: alias} mapping."""
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns, matched case-insensitively; absent names are ignored."""
    wanted = {c.lower() for c in columns}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def rename_columns(df: DataFrame, names: Mapping[str, str] | list[str]) -> DataFrame:
    """Rename by a mapping, or give positional columns the listed names."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def conform_schema(df: DataFrame, template: StructType) -> DataFrame:
    """Exactly the template's columns, in template order, matched by name ignoring case.

    A column the input lacks is NULL of the template type; extra input columns
    are dropped; a column of another type is cast to the template type.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in template.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif types[source] == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def union_batches(batches: Iterable[DataFrame], template: StructType) -> DataFrame:
    """Conform every batch to ``template`` and stack them by column name, repeats kept."""
    out = None
    for batch in batches:
        part = conform_schema(batch, template)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no batches to combine")
    return out


def filter_equals(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value (case-sensitive, NULL never matches)."""
    cond = F.lit(True)
    for col, value in values.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)


def filter_sentinels(df: DataFrame, col: str, values: Iterable[str] = ("null",)) -> DataFrame:
    """Rows whose value is present and not one of the sentinel texts."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def not_like_any(col: Column | str, patterns: Iterable[str]) -> Column:
    """True when the value matches none of the LIKE patterns; NULL values give NULL (dropped by a filter)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = F.lit(True)
    for pattern in patterns:
        cond = cond & ~c.like(pattern)
    return cond & c.isNotNull()


def filter_not_like(df: DataFrame, col: str, patterns: Iterable[str]) -> DataFrame:
    """Rows whose value matches none of the LIKE patterns; NULL values are removed too."""
    return df.filter(not_like_any(col, patterns))


def filter_in_list(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Rows whose value is one of ``values``."""
    return df.filter(F.col(col).isin(*list(values)))


def filter_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column has a value."""
    cond = F.lit(True)
    for col in cols:
        cond = cond & F.col(col).isNotNull()
    return df.filter(cond)


def filter_day_range(df: DataFrame, day_cols: Iterable[str], first: int, after: int) -> DataFrame:
    """Rows whose day-number columns all lie in [first, after), written so the scan can skip row groups."""
    cond = F.lit(True)
    for col in day_cols:
        cond = cond & (F.col(col) >= F.lit(float(first))) & (F.col(col) < F.lit(float(after)))
    return df.filter(cond)
