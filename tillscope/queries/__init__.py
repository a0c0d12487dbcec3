"""Built-in queries over a directory of the shop's raw Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a flat DataFrame with monetary values as doubles. Where equivalent
SQL exists, it is defined next to the function as a DuckDB statement named ``<FUNCTION>_SQL``, and the tests
compare the two. Queries that run a job, stream or model write its output to scratch storage.
"""
