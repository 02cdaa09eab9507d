"""Predefined queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in ``reelrank.sources.tables``. Intermediate output is written to the
shared workspace. Queries that can be expressed in SQL have a matching ``*_SQL`` constant with the DuckDB
equivalent, and the tests compare the two results.
"""
