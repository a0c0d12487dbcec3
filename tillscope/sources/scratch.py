"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet tables rather than cached. A table outlives any executor, cuts the lineage of
iterative jobs, and gives the optimizer a true size to choose the next join by.

This module removes only the uniquely named folders that it made itself.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillscope.sources.filesystem import resolve_hadoop_path

MaterializedResult = tuple[DataFrame, dict[str, Any]]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    fs, hadoop_path = resolve_hadoop_path(spark, tempfile.mkdtemp(prefix="tillscope-"))
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


class _ScratchFolder:
    """A temporary folder in shared storage, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, label: str):
        self.path = f"{_get_checkpoint_dir(spark).rstrip('/')}/tillscope-{label}-{uuid.uuid4().hex}"
        self._spark = spark
        self._system, self._location = resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def fill(
        self,
        rows: DataFrame,
        metrics: dict[str, Column],
        compression: str | None = None,
    ) -> MaterializedResult:
        observation = Observation()
        table_path = f"{self.path}/rows"
        if metrics:
            rows = rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        rows.write.parquet(table_path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(table_path), (
            observation.get if metrics else {}
        )

    def fill_buckets(
        self, rows: DataFrame, table_name: str, num_buckets: int, key: str
    ) -> DataFrame:
        # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
        path = f"{self._system.makeQualified(self._location).toString()}/rows"
        rows.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )
        return self._spark.table(table_name)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder in shared storage that is deleted on application exit."""
    return _ScratchFolder(spark, label).path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the rows to shared storage and return a DataFrame that reads them back."""
    return materialize_with_metrics(rows, label)[0]


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> MaterializedResult:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    return _ScratchFolder(rows.sparkSession, label).fill(rows, metrics)


class IterationCheckpointer:
    """Checkpoints an iterative job, keeping only the latest iteration to limit storage use."""

    def __init__(self, label: str):
        self._label = label
        self._folder: _ScratchFolder | None = None

    def store(self, rows: DataFrame, **metrics: Column) -> MaterializedResult:
        """Like `materialize_with_metrics`, but delete the previous checkpoint, making its DataFrame unreadable."""
        previous_folder, self._folder = self._folder, _ScratchFolder(
            rows.sparkSession, self._label
        )
        result = self._folder.fill(rows, metrics)
        if previous_folder:
            previous_folder.remove()
        return result


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like `materialize`, for long-running jobs: read the table with ``spark`` and delete it when the block exits."""
    folder = _ScratchFolder(spark, "batch")
    try:
        yield folder.fill(rows, {}, compression="zstd")[0]
    finally:
        folder.remove()


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like `staged`, with one bucket per shuffle partition so that a join on ``key`` shuffles only the other side.

    Each task writes a file for every bucket it has rows for, so this suits a small number of large rows. Spark reads
    bucketing metadata only from the catalog, so the table is registered there until the block exits.
    """
    spark = rows.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    folder = _ScratchFolder(spark, "buckets")
    table_name = f"tillscope_staged_{uuid.uuid4().hex}"
    try:
        yield folder.fill_buckets(rows, table_name, num_buckets, key)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()
