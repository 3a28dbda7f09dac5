"""starmart: a PySpark analytics library for star-schema travel-arrival data lakes.

The library ingests monthly arrival batches and their code lists, conforms
drifting batch layouts, builds fact and dimension tables in Parquet, profiles
and validates them, and answers traffic reports.  Everything is expressed with
the DataFrame API so that Catalyst plans the work and it scales out with the
cluster.
"""

__all__ = ["session", "schemas"]
