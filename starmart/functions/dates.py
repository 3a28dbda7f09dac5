"""Dates held as SAS day numbers, as text, or inside delivered file names."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS counts days from this date.
SAS_EPOCH = _dt.date(1960, 1, 1)
# Day numbers of 0001-01-01 and 9999-12-31, the range a Spark date can hold.
MIN_SAS_DAY = (_dt.date(1, 1, 1) - SAS_EPOCH).days
MAX_SAS_DAY = (_dt.date(9999, 12, 31) - SAS_EPOCH).days

# Three-letter month abbreviations, January first, as used in batch file names.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Batch files are named like i94_apr16_sub.sas7bdat: extract name, month and two-digit year.
BATCH_FILE_PATTERN = r"^(([^_]*)_([A-Za-z]{3})([0-9]{2})[^.]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(c: Column | str) -> Column:
    """1960-01-01 plus floor(c) days; NULL, NaN or a day outside years 1..9999 give NULL."""
    c = _col(c)
    in_range = ~F.isnan(c) & (c >= F.lit(float(MIN_SAS_DAY))) & (c < F.lit(float(MAX_SAS_DAY + 1)))
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), F.floor(c).cast("int")))


def sas_day_range(year: int) -> tuple[int, int]:
    """Half-open day-number range [first, last + 1) of a calendar year.

    A predicate on the raw day number reaches the Parquet scan as a pushed
    filter, where a predicate on the derived date would not.
    """
    first = (_dt.date(year, 1, 1) - SAS_EPOCH).days
    after = (_dt.date(year + 1, 1, 1) - SAS_EPOCH).days
    return first, after


def month_label(d: Column | str) -> Column:
    """English three-letter month name with a capital first letter (Jan ... Dec)."""
    return F.date_format(_col(d), "MMM")


def month_name(number: Column | str) -> Column:
    """English three-letter name of a month number (1 gives Jan)."""
    return month_label(F.make_date(F.lit(2000), _col(number), F.lit(1)))


def parse_yyyymmdd(c: Column | str) -> Column:
    """Text of exactly eight digits forming a real date, read as yyyyMMdd; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def parse_mmddyyyy(c: Column | str) -> Column:
    """Text of exactly eight digits forming a real date, read as MMddyyyy; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "MMddyyyy"))


def extract_name_from_file(c: Column | str) -> Column:
    """The file name without its extension (i94_apr16_sub); NULL if the name has no such part."""
    part = F.regexp_extract(_col(c), r"^([^.]+)", 1)
    return F.when(part != "", part)


def month_abbr_from_file(c: Column | str) -> Column:
    """The month's three letters after the first underscore, lower-cased, with or without a year; else NULL."""
    dated = F.lower(F.regexp_extract(_col(c), BATCH_FILE_PATTERN, 3))
    undated = F.lower(F.regexp_extract(_col(c), r"^[^_]*_([A-Za-z]{3})(?![A-Za-z0-9])", 1))
    return F.when(dated != "", dated).when(undated.isin(MONTH_ABBREVIATIONS), undated)


def batch_month_from_file(c: Column | str) -> Column:
    """Month number (jan=1 ... dec=12) of a batch file name; NULL when the name does not fit."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.nullif(F.array_position(months, month_abbr_from_file(c)), F.lit(0)).cast("int")


def batch_year_from_file(c: Column | str) -> Column:
    """2000 plus the two digits after the month of a batch file name; NULL when the name does not fit."""
    part = F.regexp_extract(_col(c), BATCH_FILE_PATTERN, 4)
    return F.when(part != "", (F.lit(2000) + part.cast("int")).cast("int"))


def batch_date_from_file(c: Column | str) -> Column:
    """First day of the month in a batch file name; NULL when the name does not fit."""
    return F.make_date(batch_year_from_file(c), batch_month_from_file(c), F.lit(1))
