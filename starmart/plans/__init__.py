"""Jobs of the arrivals lake: table builds, loads, profiles, audits and reports.

Each job has a DataFrame-level form, which takes the input tables as
DataFrames, and a form taking ``(spark, root)``, which reads the inputs from a
folder of Parquet tables.  Jobs whose result SQL can state exactly carry that
SQL as a constant beside the code; it is written for DuckDB over views named
after the input tables and serves as an independent check.
"""
