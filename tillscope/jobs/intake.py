"""Ingestion jobs: audit landed files, quarantine invalid orders, and merge profile updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, size, when

from tillscope.functions.columns import all_not_null
from tillscope.jobs import Reports
from tillscope.operators.deliveries import latest_orders
from tillscope.operators.quality import validate_orders
from tillscope.plans.ranking import first_per_key
from tillscope.schemas import USERS
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.landing import (
    audit_files,
    parse_landed_records,
    read_landing_folder,
)
from tillscope.sources.parquet import replace_tables
from tillscope.sources.scratch import materialize

_UPDATE_ORDER = ("landed_at", "file_path", "position")


def quarantine_files(files: DataFrame, output_dir: str) -> Reports:
    """Write the ``file_audit`` table, and write malformed files with their full content to ``quarantined_files``."""
    is_malformed = col("verdict") == "malformed"
    audit_df = materialize(
        audit_files(files).withColumn("content", when(is_malformed, col("content"))),
        "audit",
    )
    tables = {
        "file_audit": audit_df.select("file_path", "entity", "verdict", "record_count"),
        "quarantined_files": audit_df.filter(is_malformed).select(
            "file_path", "landed_at", "content"
        ),
    }
    return replace_tables(tables, output_dir)


def quarantine_orders(orders: DataFrame, output_dir: str) -> Reports:
    """Validate each order's latest version and write the full record to ``sound_orders`` or ``quarantined_orders``."""
    validated_df = materialize(validate_orders(latest_orders(orders)), "checked")
    is_valid = size("broken_rules") == 0
    tables = {
        "sound_orders": validated_df.filter(is_valid).drop("broken_rules"),
        "quarantined_orders": validated_df.filter(~is_valid),
    }
    return replace_tables(tables, output_dir)


def profiles_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``user_profiles`` table. Rows carry source metadata so older records never overwrite newer ones."""
    schema = f"{USERS}, origin string, landed_at timestamp_ntz, file_path string, position int"
    return KeyedTable(
        spark, f"{folder}/user_profiles", schema, ["user_id"], _UPDATE_ORDER
    )


def merge_profiles(
    initial_users: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert landed profiles into ``user_profiles``, seeding it with ``initial_users`` on the first load.

    A user's latest update replaces the whole profile. Returns the merged table, where ``origin`` gives
    each user's status relative to the initial load: kept, updated or inserted.
    """
    table = profiles_table(files.sparkSession, output_dir)
    if not table.next_load():
        table.upsert(
            initial_users.withColumns(
                {"origin": lit("kept")} | dict.fromkeys(_UPDATE_ORDER, lit(None))
            )
        )
    records_df = parse_landed_records(files, "users").filter(all_not_null("user_id"))
    updates_df = first_per_key(records_df, ["user_id"], *map(desc, _UPDATE_ORDER))
    initial_df = (
        table.read()
        .filter(col("origin") != "inserted")
        .select("user_id", lit("updated").alias("origin"))
    )
    table.upsert(
        updates_df.join(initial_df, "user_id", "left").fillna({"origin": "inserted"})
    )
    return table.read().drop(*_UPDATE_ORDER)


def run_file_audit(spark: SparkSession, landing_dir: str, output_dir: str) -> Reports:
    """Validate every file in the landing directory before loading, and quarantine malformed files."""
    return quarantine_files(read_landing_folder(spark, landing_dir), output_dir)


def run_order_validation(
    spark: SparkSession, input_dir: str, output_dir: str
) -> Reports:
    """Validate orders against the shop's arithmetic and completeness rules, and quarantine invalid orders."""
    return quarantine_orders(load_json_shop(spark, input_dir).orders, output_dir)


def run_profile_merge(
    spark: SparkSession, input_dir: str, landing_dir: str, output_dir: str
) -> Reports:
    """Upsert landed profiles into the user profiles table, seeding it from the input directory on the first load."""
    users = load_json_shop(spark, input_dir).users
    files = read_landing_folder(spark, landing_dir)
    return {"user_profiles": merge_profiles(users, files, output_dir)}
