"""Numeric conversions that never fail and never guess."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole_between(c: Column, low: float, high_exclusive: float) -> Column:
    return ~F.isnan(c) & (c == F.floor(c)) & (c >= F.lit(low)) & (c < F.lit(high_exclusive))


def exact_int(c: Column | str) -> Column:
    """A double as a 32-bit integer when it is a whole number in range; otherwise NULL."""
    c = _col(c)
    return F.when(_whole_between(c, -2.0 ** 31, 2.0 ** 31), c.cast("int"))


def exact_bigint(c: Column | str) -> Column:
    """A double as a 64-bit integer when it is a whole number in range; otherwise NULL."""
    c = _col(c)
    return F.when(_whole_between(c, -2.0 ** 63, 2.0 ** 63), c.cast("bigint"))


def number_text(c: Column | str) -> Column:
    """A double written as text: whole numbers without a fraction (999), NaN as NaN, others in decimal form."""
    c = _col(c)
    whole = exact_bigint(c)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(whole.isNotNull(), whole.cast("string"))
            .when(c == c.try_cast("decimal(38,0)").cast("double"), c.try_cast("decimal(38,0)").cast("string"))
            .otherwise(c.cast("string")))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """100 * part / total as a double; NULL when total is 0."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
