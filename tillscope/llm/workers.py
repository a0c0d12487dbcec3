"""Helpers for running Python on executors over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillscope.llm.documents import expand_struct
from tillscope.sources.filesystem import resolve_hadoop_path
from tillscope.sources.scratch import create_scratch_folder

BATCH_BYTES = 4 << 20

BatchFunction = Callable[[pa.Array], dict[str, pa.Array]]


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def ship_library(spark: SparkSession) -> None:
    """Zip this package and add it to the Python workers' path, once per application."""
    shipped = _shipped_archives(spark.sparkContext)
    if shipped:
        return
    package_dir = Path(__file__).resolve().parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, archive_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(archive_path)
    shipped.append(archive_path)


def with_arrow_columns(
    docs: DataFrame,
    input_col: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema: str,
) -> DataFrame:
    """Add the columns in the DDL ``schema``, computed by an Arrow UDF from a non-null string or binary ``input_col``.

    Each task calls ``make_batch_fn`` once and applies the returned function to batches of about `BATCH_BYTES`.
    Only ``input_col`` is serialised to Python, so the other columns may be of any type.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for values in slice_by_bytes(batch, BATCH_BYTES):
                fields = batch_fn(values)
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    ship_library(docs.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return expand_struct(
        docs, arrow_udf(process_batches, schema).asNondeterministic()(input_col)
    )


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes of a string or binary array and its offsets (each value's start, then the final end)."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )[values.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets as returned by `buffers`, without copying the data."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split a string or binary array into slices that exceed ``target_bytes`` by at most one value."""
    starts = np.flatnonzero(
        np.diff(buffers(values)[1][:-1] // target_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.empty(len(values), bool)
    is_start[:1] = True
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start
