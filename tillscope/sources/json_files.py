"""JSON readers and writers for the five entities.

A directory may store an entity in either of two layouts:

* Source layout: ``<entity>.json``, or numbered chunks ``<entity>_<n>.json``. Each file can independently be a JSON
  array or JSON Lines. A single task parses each file, so a large entity must be split into chunks.
* Export layout, written by `write_json_chunks`: an ``<entity>/`` directory of JSON Lines, which Spark can split
  across tasks. The export job publishes versions in that directory, and only the current version is read.

Either every record is read or the job fails. A file with no records must contain ``[]``; a blank or truncated
file is an error.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    input_file_name,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import AtomicType, StructType

from tillscope.functions.columns import any_of, all_not_null
from tillscope.schemas import ENTITY_TIMES, SCHEMAS
from tillscope.sources import filesystem, json_text, versions
from tillscope.sources.tables import Shop

RECORDS_PER_FILE = 100_000

Reader = DataFrameReader | DataStreamReader


def read_json_lines(reader: Reader, path: str | list[str], dataset: str) -> DataFrame:
    """Read files with a record, or an array of records, on each line. A value of the wrong type becomes null."""
    schema = StructType.fromDDL(SCHEMAS[dataset])
    records = reader.schema(json_text.relax_type(schema)).json(path)
    # Spark parses malformed JSON into an all-null row. Using input_file_name blocks predicate pushdown past this
    # filter, so a downstream filter cannot silently drop that row before it is checked.
    is_parsed = any_of(
        all_not_null(field.name)
        for field in schema
        if isinstance(field.dataType, AtomicType)
    )
    validated_records = records.filter(
        assert_true(is_parsed, _unreadable_json_message(input_file_name())).isNull()
    )
    return json_text.cast_to_schema(validated_records, schema)


def read_whole_files(reader: Reader, path: str | list[str], dataset: str) -> DataFrame:
    """Read each file whole, as either a single JSON array (possibly multiline) or JSON Lines.

    Orders and sessions keep their position in the file as ``record_no``. A missing ``chunk_no`` defaults to the
    number in the file name, or 0, so versions of a record are ordered by file and then by position.
    """
    files = reader.text(path, wholetext=True).select("value", "_metadata.file_path")
    lines_as_array = concat(
        lit("["), regexp_replace("value", r"\}[ \t\r]*\n\s*(?=\{)", "},"), lit("]")
    )
    files = files.withColumn(
        "value",
        when(col("value").rlike(r"^\s*\{"), lines_as_array).otherwise(col("value")),
    )
    is_valid_array = all_not_null(json_text.record_count(col("value")))
    array_text = when(is_valid_array, col("value")).otherwise(
        raise_error(_unreadable_json_message(col("file_path")))
    )
    records = json_text.parse_records(
        files, array_text, StructType.fromDDL(SCHEMAS[dataset]), "file_path"
    )
    if dataset not in ENTITY_TIMES:
        return records.drop("file_path", "record_no")
    file_no = regexp_extract("file_path", r"(\d+)\.json$", 1).try_cast("int")
    return records.withColumn("chunk_no", coalesce("chunk_no", file_no, lit(0))).drop(
        "file_path"
    )


def _unreadable_json_message(file_path: Column) -> Column:
    return concat(lit("Unreadable JSON in "), file_path)


def read_entity_json(spark: SparkSession, pattern: str, entity: str) -> DataFrame:
    """Read the files matching a glob pattern with `read_whole_files`, failing on zero-byte files."""
    # Spark silently skips zero-byte files.
    if spark.read.format("binaryFile").load(
        pattern
    ).count() < filesystem.count_glob_matches(spark, pattern):
        raise ValueError(
            f"A file among {pattern} has 0 bytes; one without records must hold []."
        )
    return read_whole_files(spark.read, pattern, entity)


def resolve_entity_path(spark: SparkSession, folder: str, entity: str) -> str:
    """Return the directory or glob pattern for an entity's files in ``folder``."""
    export_dir = f"{folder}/{entity}"
    source_glob = f"{folder}/{{{entity}.json,{entity}_*.json}}"
    matched_layouts = [
        layout
        for layout in (export_dir, source_glob)
        if filesystem.count_glob_matches(spark, layout)
    ]
    if not matched_layouts:
        raise FileNotFoundError(f"Found neither {export_dir}/ nor {source_glob}.")
    if len(matched_layouts) > 1:
        raise ValueError(
            f"The {entity} are there twice, as {export_dir}/ and as {source_glob}; keep one."
        )
    return (
        versions.get_current_version_path(spark, export_dir)
        if versions.is_versioned(spark, export_dir)
        else matched_layouts[0]
    )


def read_entity(spark: SparkSession, folder: str, entity: str) -> DataFrame:
    """Read all of an entity's files in ``folder`` into one DataFrame, detecting the layout."""
    entity_path = resolve_entity_path(spark, folder, entity)
    if entity_path.startswith(f"{folder}/{entity}"):
        return read_json_lines(spark.read, entity_path, entity)
    return read_entity_json(spark, entity_path, entity)


def read_session_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all session files in ``folder`` into one DataFrame."""
    return read_entity(spark, folder, "sessions")


def load_json_shop(spark: SparkSession, folder: str) -> Shop:
    """Return a `Shop` backed by the JSON files in ``folder``."""
    return Shop(partial(read_entity, spark, folder))


def write_json_chunks(
    rows: DataFrame,
    path: str,
    rows_per_file: int = RECORDS_PER_FILE,
    compression: str | None = None,
) -> None:
    """Write a new directory of JSON Lines files of at most ``rows_per_file`` records, with ISO-8601 timestamps.

    ``compression`` names a codec such as gzip. Readers detect it from the file extension.
    """
    writer = rows.write.options(
        maxRecordsPerFile=rows_per_file,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )
    writer.json(path, compression=compression)
