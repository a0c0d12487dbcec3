"""Shared streaming utilities: file sources, triggers, checkpointing and the upsert sink.

Each job checkpoints to ``_checkpoint`` inside its output table, so restarting it with the same folder resumes
the query. Writes are idempotent: each batch is committed with its ID, and a batch replayed after an interruption
overwrites the earlier attempt, so nothing is lost or double counted.

By default there is no watermark, so historical data can be backfilled like any other files. State is then never
evicted, and is stored on disk in RocksDB.
"""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.functions.times import epoch_seconds
from tillscope.schemas import SCHEMAS
from tillscope.session import temporary_settings
from tillscope.sources.json_files import read_json_lines, read_whole_files
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.scratch import staged

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_STREAMED = "streamed"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    dataset: str,
    file_format: str = "json",
    files_per_batch: int = 1000,
    indented: bool = False,
) -> DataFrame:
    """Stream ``*.<file_format>`` files from ``folder`` using the dataset's declared schema.

    JSON is read by `read_json_lines`, or by `read_whole_files` if ``indented`` is set. Malformed JSON fails the query
    until the file is fixed.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{file_format}",
    )
    if file_format == "json":
        return (read_whole_files if indented else read_json_lines)(
            reader, folder, dataset
        )
    return reader.schema(SCHEMAS[dataset]).format(file_format).load(folder)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each distinct row in the first batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, causing skew if a producer is stuck in a
    retry loop. Partial aggregation combines them before the shuffle. ``current_timestamp`` returns the batch
    timestamp, which stays the same when a batch is replayed.
    """
    timestamped = df.withColumn("_batch_time", current_timestamp())
    flagged = timestamped.groupBy(*df.columns).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_first")
    )
    return flagged.filter("_first").drop("_first")


def with_event_time(
    df: DataFrame, time_col: Column | str, lateness: str | None
) -> DataFrame:
    """Add ``event_time``, a timezone-aware copy of ``time_col``, watermarked if ``lateness`` (e.g. '7 days') is set."""
    df = df.withColumn("event_time", timestamp_seconds(epoch_seconds(time_col)))
    return df.withWatermark("event_time", lateness) if lateness else df


def start(
    spark: SparkSession, writer: DataStreamWriter, path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or uses the ``availableNow`` trigger if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    # A query copies the session config on start, so the original settings can be restored afterwards.
    with _QUERY_START_LOCK, temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", f"{path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


def upsert_batch(
    table: KeyedTable, batch_id: int, df: DataFrame, remove_where: Column | None = None
) -> None:
    """Upsert a micro-batch idempotently, overwriting any earlier attempt with the same batch ID.

    Tables loaded by a batch job are rejected: a stream aggregates only the rows it has read, so its totals would
    overwrite those of any other writer.
    """
    if table.last_note() != _STREAMED and table.next_load():
        raise ValueError(
            f"{table.path} was loaded by a batch job. Give the stream a folder of its own."
        )
    table.upsert(df, remove_where=remove_where, load=batch_id, note=_STREAMED)


def start_foreach_batch(
    stream: DataFrame,
    table: KeyedTable,
    interval: str | None,
    batch_fn: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that maintains ``table`` by calling ``batch_fn`` with each batch's new or updated rows and ID."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Staging evaluates the source and any stateful operators once, and enables adaptive execution downstream.
        with staged(batch, table.spark) as staged_batch:
            batch_fn(staged_batch, batch_id)

    return start(
        table.spark,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        table.path,
        interval,
    )


def start_upserts(
    stream: DataFrame,
    table: KeyedTable,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each batch's updated rows and upserts the result into ``table``."""
    return start_foreach_batch(
        stream,
        table,
        interval,
        lambda df, batch_id: upsert_batch(table, batch_id, transform(df)),
    )
