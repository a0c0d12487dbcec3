"""Batch jobs: each reads its input, writes its tables, and returns its reports keyed by name.

A job's entry point is its ``run`` function, which takes directory paths. The other functions in its module apply
the same logic to DataFrames from any source. Every job can be safely rerun after an interruption.
"""

from pyspark.sql import DataFrame

Reports = dict[str, DataFrame]
