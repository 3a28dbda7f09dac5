"""Generic DataFrame operators: projections, filters, joins, aggregates, ordering and quality checks.

Operators take DataFrames and column names and know nothing about travel.
"""
