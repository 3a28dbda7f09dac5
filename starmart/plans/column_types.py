"""A first look at delivered text files: what each column holds, and the type it could take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that stands for a missing value.
MISSING = ("", "\\N", "NaN")
NUMBER = r"^([+-]?)(?=\.?[0-9])([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_whole(text: Column) -> Column:
    """Whether a decimal number, given as text, has no fraction and fits 64 bits; 12.0 and 1.5e1 do.

    The digits are compared as text, so no precision is lost.
    """
    sign, before, after, exponent = (F.regexp_extract(text, NUMBER, i) for i in range(1, 5))
    digits = F.rtrim(F.concat(before, after), F.lit("0"))
    zeros = F.length(before) - F.length(digits) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    leading = F.ltrim(digits, F.lit("0"))
    long_exponent = (exponent != "") & exponent.try_cast("int").isNull()
    # Beyond 19 digits no number fits; up to there it fits a decimal.
    value = F.concat(sign, leading, F.repeat(F.lit("0"), zeros)).try_cast("decimal(38,0)")
    fits = value.between(F.lit(-2 ** 63).cast("decimal(38,0)"), F.lit(2 ** 63 - 1).cast("decimal(38,0)"))
    return F.when(leading == "", True).when(long_exponent | (zeros < 0) | (F.length(leading) + zeros > 19), False).otherwise(fits)


def propose_types(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: how many fields are filled, numbers, whole numbers and dates, and a type for all.

    ``tables`` hold text columns only.  Each is read once, whatever its number
    of columns.  A column takes the narrowest of bigint, double and date that
    every filled field fits, else string.
    """
    out = None
    for name, table in tables.items():
        tests = []
        for position, column in enumerate(table.columns, 1):
            text = F.col(f"`{column}`")
            filled = text.isNotNull() & ~text.isin(*MISSING)
            number = filled & text.rlike(NUMBER)
            date = filled & text.rlike(DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
            tests.append(F.struct(F.lit(position).alias("position"), *[
                F.count(F.when(test, 1)).alias(kind) for kind, test in (
                    ("filled", filled), ("numbers", number), ("whole_numbers", number & is_whole(text)), ("dates", date))]))
        found = table.agg(F.array(*tests).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))
        out = found if out is None else out.unionByName(found)
    holds = [(F.col(kind) == F.col("filled"), F.lit(proposed)) for kind, proposed in (
        ("whole_numbers", "bigint"), ("numbers", "double"), ("dates", "date"))]
    proposal = F.when(F.col("filled") == 0, "string")
    for every, proposed in holds:
        proposal = proposal.when(every, proposed)
    return out.withColumn("proposed_type", proposal.otherwise("string"))
