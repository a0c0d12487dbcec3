"""Streaming order ingestion and order-to-session matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.columns import all_not_null
from tillscope.functions.shop import device_type
from tillscope.functions.times import (
    HOUR,
    parse_timestamp,
    interval_seconds,
    time_bucket,
    whole_seconds_between,
)
from tillscope.operators.cleaning import is_well_formed_order, standardize_orders
from tillscope.plans.combine import union_by_name
from tillscope.schemas import TRANSACTIONS
from tillscope.sources.keyed_table import KeyedTable
from tillscope.sources.scratch import staged
from tillscope.streaming.runtime import start_foreach_batch, start_upserts, upsert_batch

_MATCH_COLUMNS = {
    "session_id": "string",
    "transaction_id": "string",
    "order_ts": "timestamp_ntz",
    "start_ts": "timestamp_ntz",
    "device_type": "string",
    "referrer": "string",
}


def ingested_orders_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``ingested_orders`` table, which holds each order's latest full record and its ``destination``.

    Clean and quarantined orders share the table, so a correction reclassifies an order in a single write.
    """
    schema = f"{TRANSACTIONS}, event_ts timestamp_ntz, destination string"
    return KeyedTable(
        spark,
        f"{folder}/ingested_orders",
        schema,
        ["transaction_id"],
        precedence=["chunk_no"],
    )


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested orders that passed validation."""
    return (
        ingested_orders_table(spark, folder)
        .read()
        .filter(col("destination") == "clean")
    )


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingested orders that failed validation."""
    return (
        ingested_orders_table(spark, folder)
        .read()
        .filter(col("destination") == "quarantine")
    )


def start_order_ingest(
    orders: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Standardize and upsert incoming orders. The table keeps the latest version, so the query is stateless."""
    table = ingested_orders_table(orders.sparkSession, folder)
    routed_orders = standardize_orders(orders).withColumn(
        "destination", when(is_well_formed_order(), "clean").otherwise("quarantine")
    )
    return start_upserts(routed_orders, table, interval)


def _open_match_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Return a table keyed on all of its columns, so that identical rows are deduplicated across loads."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _MATCH_COLUMNS.items()
    )
    return KeyedTable(spark, f"{folder}/{name}", schema, list(_MATCH_COLUMNS))


def session_order_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the matches written by `start_session_order_match`."""
    time_to_order = whole_seconds_between("start_ts", "order_ts").alias(
        "seconds_to_order"
    )
    matches = _open_match_table(spark, folder, "session_order_matches").read()
    return matches.select(
        "transaction_id",
        "session_id",
        "order_ts",
        "start_ts",
        time_to_order,
        "device_type",
        "referrer",
    )


def start_session_order_match(
    orders: DataFrame,
    sessions: DataFrame,
    folder: str,
    interval: str | None = None,
    within_hours: int = 2,
) -> StreamingQuery:
    """Enrich each order placed within ``within_hours`` after its session start with the session's device and referrer.

    Either side may arrive first, with unbounded delay, so both are buffered in a table instead of Spark's state store.
    Each batch is joined with the buffered rows for its sessions. This is a batch join, so Spark can split partitions
    skewed by a hot session ID.
    """
    spark = orders.sparkSession
    buffer_table, match_table = (
        _open_match_table(spark, folder, name)
        for name in ("session_order_sides", "session_order_matches")
    )
    order_events = orders.select(
        "session_id", "transaction_id", parse_timestamp("timestamp").alias("order_ts")
    )
    session_starts = sessions.select(
        "session_id",
        parse_timestamp("start_time").alias("start_ts"),
        device_type(),
        "referrer",
    )
    events = union_by_name([order_events, session_starts]).filter(
        all_not_null("session_id", coalesce("order_ts", "start_ts"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = batch.distinct()
        buffered_events = buffer_table.read_touched(batch, before_load=batch_id)
        candidates = union_by_name(
            [new_events.withColumn("is_new", lit(True)), buffered_events]
        )
        with staged(
            _find_new_matches(candidates, within_hours * HOUR), spark
        ) as new_matches:
            upsert_batch(match_table, batch_id, new_matches)
        upsert_batch(buffer_table, batch_id, new_events)

    return start_foreach_batch(events, match_table, interval, process_batch)


def _find_new_matches(events: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Return matches where either side ``is_new``. Orders join only to starts in the same or previous time bucket."""
    start_bucket = time_bucket("start_ts", max_gap_seconds)
    order_events = events.filter(all_not_null("order_ts")).select(
        "session_id",
        "transaction_id",
        "order_ts",
        "is_new",
        time_bucket("order_ts", max_gap_seconds).alias("period"),
    )
    session_starts = (
        events.filter(all_not_null("start_ts"))
        .select(
            "session_id",
            "start_ts",
            "device_type",
            "referrer",
            col("is_new").alias("is_new_session"),
        )
        .withColumn("period", explode(array(start_bucket, start_bucket + 1)))
    )
    return (
        order_events.join(session_starts, ["session_id", "period"])
        .filter(
            col("order_ts").between(
                col("start_ts"), col("start_ts") + interval_seconds(max_gap_seconds)
            )
        )
        .filter("is_new OR is_new_session")
        .select(*_MATCH_COLUMNS)
        .distinct()
    )
