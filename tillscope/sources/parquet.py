"""Read and write plain, versioned and clustered Parquet tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscope.plans.concurrency import run_concurrently
from tillscope.plans.ordered import even_ranges
from tillscope.sources import versions
from tillscope.sources.versions import Publisher


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back. To replace a table, use `publish_table`."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    publish: Publisher = versions.publish,
) -> DataFrame:
    """Publish and return a new table version. If the write fails, the previous version stays current."""
    writer = rows.write.option("compression", "zstd").partitionBy(*partition_by)
    version_path = publish(rows.sparkSession, path, writer.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(version_path)


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the latest published version of a table. Raises FileNotFoundError if there is none."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        versions.get_current_version_path(spark, path)
    )


def publish_tables(
    tables: Mapping[str, DataFrame], folder: str, publish: Publisher
) -> dict[str, DataFrame]:
    """Publish several tables concurrently with `publish_table`, each to ``<folder>/<name>``."""
    publish_fn = partial(publish_table, publish=publish)
    return run_concurrently(
        {
            name: partial(publish_fn, rows, f"{folder}/{name}")
            for name, rows in tables.items()
        }
    )


def replace_tables(
    tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Like `publish_tables`, but commit the new versions only if every write succeeds."""
    with versions.together() as publish:
        return publish_tables(tables, folder, publish)


def write_clustered(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    publish: Publisher = versions.publish,
) -> DataFrame:
    """Publish a table clustered by ``keys`` for lookups without an index. The input is read twice, once for sampling.

    Filters on ``partition_by`` prune partitions, and filters on ``keys`` skip files and row groups using
    Parquet statistics.
    """
    sort_cols = [*partition_by, *keys]
    return publish_table(
        even_ranges(rows, sort_cols).sortWithinPartitions(*sort_cols),
        path,
        partition_by,
        publish,
    )
