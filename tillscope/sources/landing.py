"""Read and validate landing files, which may include truncated uploads, error pages and unrelated backups.

The landing area is a table with one row per file: ``file_path``, ``landed_at`` and the text ``content``.
A file is ingested only if it is a single complete JSON array of objects. Invalid files never fail the job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import StructType

from tillscope.functions.times import to_utc
from tillscope.plans.combine import union_by_name
from tillscope.schemas import ENTITY_IDS, SCHEMAS
from tillscope.sources.json_text import parse_records, record_count


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as a landing table. Spark does not list zero-byte files.

    Only ``.json`` files are opened, so large unrelated archives add no read cost.
    """

    def read_files(pattern: str) -> DataFrame:
        files = spark.read.load(
            folder,
            format="binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=pattern,
        )
        landed_at = to_utc("modificationTime").alias("landed_at")
        return files.select(
            col("path").alias("file_path"), landed_at, col("content").cast("string")
        )

    return union_by_name(
        [
            read_files("*.json"),
            read_files("*").filter(~col("file_path").endswith(".json")).drop("content"),
        ]
    )


def _entity_from_file_name() -> Column:
    """Infer the entity from the file name, or return null if the name is not recognized."""
    file_name = substring_index("file_path", "/", -1)
    entity_file_names = [
        f"{entity}.json" for entity in ENTITY_IDS if entity != "sessions"
    ]
    return when(
        file_name.isin(entity_file_names), substring_index(file_name, ".", 1)
    ).when(file_name.startswith("sessions_") & file_name.endswith(".json"), "sessions")


def audit_files(files: DataFrame) -> DataFrame:
    """Add each file's ``entity``, ``record_count`` and ``verdict``: ignored, malformed, empty or ok."""
    with_entity = files.withColumn("entity", _entity_from_file_name())
    with_count = with_entity.withColumn(
        "record_count", record_count(when(col("entity").isNotNull(), col("content")))
    )
    return with_count.withColumn(
        "verdict",
        when(col("entity").isNull(), "ignored")
        .when(col("record_count").isNull(), "malformed")
        .when(col("record_count") == 0, "empty")
        .otherwise("ok"),
    )


def parse_landed_records(files: DataFrame, entity: str) -> DataFrame:
    """Parse an entity's valid files into typed records with ``file_path``, ``landed_at`` and ``position``.

    A value of the wrong type becomes null without affecting the rest of the record.
    """
    is_entity_file = (
        _entity_from_file_name() == entity
        if entity == "sessions"
        else col("file_path").endswith(f"/{entity}.json")
    )
    valid_json = when(record_count(col("content")) > 0, col("content"))
    records = parse_records(
        files.filter(is_entity_file),
        valid_json,
        StructType.fromDDL(SCHEMAS[entity]),
        "file_path",
        "landed_at",
    )
    return records.withColumnRenamed("record_no", "position")
