"""Find obsolete table and model directories that are eligible for cleanup."""

from pyspark.sql import SparkSession

from tillscope.jobs import Reports
from tillscope.sources import filesystem, journal, keyed_table, versions


def run(spark: SparkSession, store_dir: str) -> Reports:
    """List superseded and uncommitted table and model directories without deleting them.

    They are safe to delete only when no job is writing to ``store_dir`` and no job that started before the last
    write is still running.
    """
    paths = []
    for journal_path in filesystem.glob_paths(
        spark, f"{store_dir}/{{*,*/model,*/scores}}/_journal"
    ):
        storage_module = (
            keyed_table
            if isinstance(journal.read_last_entry(spark, journal_path), list)
            else versions
        )
        paths += storage_module.superseded_paths(
            spark, journal_path.removesuffix("/_journal")
        )
    return {
        "superseded": spark.createDataFrame([(path,) for path in paths], "path string")
    }
