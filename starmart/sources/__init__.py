"""Readers for delivered inputs and writers for lake tables."""

from starmart.sources.files import (read_code_list_json, read_csv_delimited, read_csv_headerless, read_csv_quoted,
                                    read_csv_typed, read_csv_untyped, read_json_array, read_label_text,
                                    read_monthly_batches)
from starmart.sources.sas import read_sas_batches
from starmart.sources.sinks import materialize, publish_table, write_parquet, write_partitions
from starmart.sources.tables import arrival_batches, fact, raw_records, read_table

__all__ = [
    "read_code_list_json", "read_csv_delimited", "read_csv_headerless", "read_csv_quoted", "read_csv_typed",
    "read_csv_untyped", "read_json_array", "read_label_text", "read_monthly_batches", "read_sas_batches",
    "materialize", "publish_table",
    "write_parquet", "write_partitions", "arrival_batches", "fact", "raw_records", "read_table",
]
