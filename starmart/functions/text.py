"""Text clean-up: code-list labels, port labels, null markers and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and tab, the padding found around codes and labels.
PADDING = " \t"

# A port label ends with a comma, a two-letter state and an optional (BPS) suffix.
PORT_STATE_PATTERN = r"^(.*),[ \t]*([A-Za-z]{2})[ \t]*(\(BPS\))?[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str, markers: tuple[str, ...] = ("", "\\N")) -> Column:
    """NULL for the empty string and the null marker \\N; other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*markers), c)


def clean_code(c: Column | str) -> Column:
    """A code with its quotes removed and surrounding spaces and tabs trimmed; leading zeros kept."""
    return F.btrim(F.regexp_replace(_col(c), "'", ""), F.lit(PADDING))


def clean_label(c: Column | str) -> Column:
    """A quoted label: outer quotes removed, a doubled quote read as one, surrounding spaces trimmed."""
    c = F.btrim(_col(c), F.lit(PADDING))
    unquoted = F.regexp_replace(c, r"^'(.*)'$", "$1")
    return F.btrim(F.replace(unquoted, F.lit("''"), F.lit("'")), F.lit(PADDING))


def split_city_state(label: Column | str) -> tuple[Column, Column]:
    """(city, state) of a port label such as 'ALBANY, NY' or 'CALAIS, ME (BPS)'.

    Labels that do not end in a comma and a two-letter state keep the whole
    label as the city and get a NULL state.
    """
    label = _col(label)
    fits = label.rlike(PORT_STATE_PATTERN)
    city = F.when(fits, F.btrim(F.regexp_extract(label, PORT_STATE_PATTERN, 1), F.lit(PADDING))).otherwise(label)
    state = F.when(fits, F.regexp_extract(label, PORT_STATE_PATTERN, 2))
    return city, state


def hemisphere_degrees(c: Column | str) -> Column:
    """Text like 39.38N or 95.23W as signed degrees (N and E positive); other text gives NULL."""
    c = _col(c)
    pattern = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)([NSEW])\z"
    magnitude = F.regexp_extract(c, pattern, 1).try_cast("double")
    hemi = F.regexp_extract(c, pattern, 3)
    sign = F.when(hemi.isin("S", "W"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(c.rlike(pattern), magnitude * sign)


def coordinate_pair(c: Column | str) -> tuple[Column, Column]:
    """(first, second) numbers of text like '-97.5, 35.2'; NULL for both unless it has that form."""
    c = _col(c)
    number = r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?"
    pattern = rf"^({number}),[ ]*({number})\z"
    fits = c.rlike(pattern)
    first = F.when(fits, F.regexp_extract(c, pattern, 1).try_cast("double"))
    second = F.when(fits, F.regexp_extract(c, pattern, 5).try_cast("double"))
    return first, second
