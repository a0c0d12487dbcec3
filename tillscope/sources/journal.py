"""A crash-safe commit log for recording completed work.

A journal is a directory of JSON entries numbered from 0, where the last entry holds the current state. It is
append-only because overwriting a file is not atomic on most file systems.
"""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tillscope.sources import filesystem


def read_last_entry(spark: SparkSession, journal_dir: str) -> Any:
    """Return the value of the last entry, or None if the journal is empty."""
    entry_count = _count_entries(spark, journal_dir)
    return (
        json.loads(
            filesystem.read_text(spark, journal_dir + _entry_path(entry_count - 1))
        )
        if entry_count
        else None
    )


def append_entry(spark: SparkSession, journal_dir: str, value: Any) -> None:
    """Append ``value`` to the journal as a JSON entry."""
    filesystem.create_text_atomically(
        spark,
        journal_dir + _entry_path(_count_entries(spark, journal_dir)),
        json.dumps(value),
    )


def _entry_path(index: int) -> str:
    return f"/{index:012d}.json"


def _count_entries(spark: SparkSession, journal_dir: str) -> int:
    """Count entries by exponential search to avoid listing the large directory of a long-running stream."""
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, journal_dir)

    def is_missing(index: int) -> bool:
        return not fs.exists(hadoop_path.suffix(_entry_path(index)))

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
    )
