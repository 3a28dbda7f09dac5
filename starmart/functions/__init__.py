"""Column expressions: SAS day numbers, text dates, codes, labels and coordinates.

All are built from Spark's own functions, so they run inside whole-stage code
generation and reach no Python worker.
"""

from starmart.functions.dates import (batch_date_from_file, batch_month_from_file, batch_year_from_file,
                                      extract_name_from_file, month_abbr_from_file, month_label, parse_mmddyyyy, parse_yyyymmdd, sas_date,
                                      sas_day_range)
from starmart.functions.numeric import exact_bigint, exact_int, number_text, percent_of
from starmart.functions.text import (blank_to_null, clean_code, clean_label, coordinate_pair, hemisphere_degrees,
                                     split_city_state)

__all__ = [
    "batch_date_from_file", "batch_month_from_file", "batch_year_from_file", "extract_name_from_file", "month_abbr_from_file",
    "month_label", "parse_mmddyyyy", "parse_yyyymmdd", "sas_date", "sas_day_range", "exact_bigint", "exact_int",
    "number_text", "percent_of", "blank_to_null", "clean_code", "clean_label", "coordinate_pair",
    "hemisphere_degrees", "split_city_state",
]
