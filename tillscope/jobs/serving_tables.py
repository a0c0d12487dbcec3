"""Load and query the two keyed serving tables: user sessions (newest first) and daily product metrics."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.jobs import Reports
from tillscope.operators.products import product_daily_metrics
from tillscope.operators.serving import (
    SESSION_PRECEDENCE,
    keyed_sessions,
    product_metrics_range,
    recent_sessions,
)
from tillscope.plans.concurrency import run_concurrently
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.scratch import materialize_with_metrics


def sessions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``user_sessions`` table. Its key includes ``user_id`` so lookups by user can skip files."""
    schema = f"""
        row_key string, user_id string, session_id string, start_time string, end_time string,
        duration_seconds bigint, device_type string, referrer string, city string, state string,
        country string, ip_address string, conversion_status string, cart_item_count int, chunk_no int,
        cart_value {MONEY_SUM_TYPE}
    """
    return KeyedTable(
        spark,
        f"{folder}/user_sessions",
        schema,
        ["row_key", "user_id"],
        SESSION_PRECEDENCE,
    )


def metrics_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``product_daily_metrics`` table, keyed so lookups by product and date range can skip files."""
    schema = f"""
        row_key string, product_id string, day date,
        views bigint, cart_adds bigint, purchases bigint, revenue {MONEY_SUM_TYPE}
    """
    return KeyedTable(
        spark,
        f"{folder}/product_daily_metrics",
        schema,
        ["row_key", "product_id", "day"],
    )


def upsert_sessions(sessions: DataFrame, folder: str) -> int:
    """Upsert into ``user_sessions`` and return the number of keys written. Sessions without a key are skipped."""
    return sessions_table(sessions.sparkSession, folder).upsert(
        keyed_sessions(sessions)
    )


def replace_sessions(stored_sessions: DataFrame, folder: str) -> int:
    """Overwrite ``user_sessions`` with the entity store's sessions and return the number of keys written.

    A single ranking deduplicates both sessions that share a key and versions of a session within one file.
    """
    table = sessions_table(stored_sessions.sparkSession, folder)
    table = dataclasses.replace(table, precedence=[*table.precedence, "record_no"])
    return table.replace(keyed_sessions(stored_sessions, all_versions=True))


def upsert_metrics(sessions: DataFrame, orders: DataFrame, folder: str) -> int:
    """Upsert the metrics for each product and day in the input, and return the number of rows written.

    Counters are overwritten rather than incremented, so reruns are idempotent. The input must therefore
    contain all activity for the days it covers.
    """
    return metrics_table(sessions.sparkSession, folder).upsert(
        product_daily_metrics(sessions, orders)
    )


def upsert_serving_tables(
    sessions: DataFrame, orders: DataFrame, folder: str
) -> dict[str, int]:
    """Create or update both tables, and return the number of rows written to each."""
    return run_concurrently(
        {
            "session_rows_written": lambda: upsert_sessions(sessions, folder),
            "metric_rows_written": lambda: upsert_metrics(sessions, orders, folder),
        }
    )


def run_load(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Upsert sessions and daily product metrics from JSON files into the serving tables."""
    shop = load_json_shop(spark, input_dir)
    # Both tables need the sessions, but neither needs page_views, which is most of the JSON to parse.
    sessions, counts = materialize_with_metrics(
        shop.sessions.drop("page_views"), "sessions", sessions_read=F.count("*")
    )
    counts |= upsert_serving_tables(sessions, shop.orders, output_dir)
    report_df = spark.range(1, numPartitions=1).select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items())
    )
    return {
        "load_counts": report_df,
        "product_daily_metrics": metrics_table(spark, output_dir).read(),
    }


def run_lookups(
    spark: SparkSession,
    tables_dir: str,
    user_id: str = "user_000001",
    product_id: str = "prod_00000",
    start: str = "2026-03-01",
    end: str = "2026-03-31",
) -> Reports:
    """Look up a user's most recent sessions and a product's daily metrics from start (inclusive) to end (exclusive)."""
    sessions = sessions_table(spark, tables_dir)
    metrics = metrics_table(spark, tables_dir)
    for table in (sessions, metrics):
        if not table.next_load():
            raise FileNotFoundError(f"Nothing has been loaded into {table.path}.")
    return {
        "recent_sessions": recent_sessions(sessions.read(), user_id).orderBy("place"),
        "product_metrics": product_metrics_range(
            metrics.read(), product_id, start, end
        ),
    }
