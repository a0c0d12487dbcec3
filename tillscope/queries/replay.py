"""Helpers that replay stored tables, with rows unchanged, as job inputs: JSON files, incremental loads and streams."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tillscope.jobs.export import export_entities
from tillscope.sources.filesystem import count_glob_matches
from tillscope.sources.json_files import RECORDS_PER_FILE
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop
from tillscope.streaming.runtime import read_file_stream

REPLAY_BATCHES = 3


def export_json_folder(spark: SparkSession, data_dir: str, *entities: str) -> str:
    """Export the given entities (default: all five) as gzipped JSON to a scratch folder, chunking the sessions."""
    shop = parquet_shop(spark, data_dir)
    json_dir = create_scratch_folder(spark, "json")
    chunk_size = min(shop.sessions.count() // REPLAY_BATCHES + 1, RECORDS_PER_FILE)
    export_entities(shop.entities(*entities), json_dir, chunk_size, compression="gzip")
    return json_dir


def split_into_loads(
    df: DataFrame, num_loads: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into incremental loads by ascending ``chunk_no`` range, keeping each delivery in a single load."""
    min_chunk, max_chunk = df.agg(F.min("chunk_no"), F.max("chunk_no")).first()
    if min_chunk is None:
        return
    chunks_per_load = ceil((max_chunk - min_chunk + 1) / num_loads)
    for start in range(
        min_chunk, min_chunk + num_loads * chunks_per_load, chunks_per_load
    ):
        yield df.filter(col("chunk_no").between(start, start + chunks_per_load - 1))


def replay_as_stream(
    spark: SparkSession, data_dir: str, dataset: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all rows of a table as a file stream with multiple micro-batches.

    Rows are assigned to batches regardless of event time, so every batch contains late-arriving data.
    """
    df = parquet_shop(spark, data_dir).dataset(dataset)
    stream_dir = f"{create_scratch_folder(spark, 'stream')}/{dataset}"
    arrival_col = "chunk_no" if "chunk_no" in df.columns else "event_id"
    df.withColumn("batch", pmod(arrival_col, lit(num_batches))).write.partitionBy(
        "batch"
    ).parquet(stream_dir)
    num_files = count_glob_matches(spark, f"{stream_dir}/*/*.parquet")
    return read_file_stream(
        spark,
        stream_dir,
        dataset,
        "parquet",
        files_per_batch=max(ceil(num_files / num_batches), 1),
    )
