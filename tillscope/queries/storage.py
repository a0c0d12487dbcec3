"""Queries that write tables or register views, then read the results back."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillscope.functions.columns import count_elements, sum_or_zero
from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.shop import cart_units
from tillscope.jobs import entity_store, sql_analytics
from tillscope.operators import deliveries
from tillscope.operators.cleaning import clean_transactions
from tillscope.operators.quality import table_counts
from tillscope.operators.sales import order_lines
from tillscope.queries import sql_parts as sql
from tillscope.queries.quality import TABLE_COUNTS_SQL
from tillscope.queries.replay import split_into_loads
from tillscope.sources import json_files, parquet
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned orders as nested Parquet, read them back and return their line items."""
    cleaned_orders = clean_transactions(parquet_shop(spark, data_dir).orders)
    stored_orders = parquet.write_parquet(
        cleaned_orders, f"{create_scratch_folder(spark, 'orders')}/cleaned_transactions"
    )
    return cast_decimals_to_double(
        order_lines(stored_orders, "transaction_id", "event_ts")
    )


WRITE_PARQUET_SQL = f"""
    SELECT transaction_id, order_ts AS event_ts, line_no, product_id, quantity,
           unit_price::double AS unit_price, subtotal::double AS subtotal
    FROM {sql.lines(sql.CLEANED_ORDERS)}
"""


def write_json_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sessions as JSON chunk files, read them back and summarize each session."""
    output_dir = create_scratch_folder(spark, "chunks")
    json_files.write_json_chunks(
        parquet_shop(spark, data_dir).sessions, f"{output_dir}/sessions"
    )
    return json_files.read_session_chunks(spark, output_dir).select(
        "session_id",
        "chunk_no",
        "start_time",
        "geo_data.city",
        count_elements("page_views").alias("page_count"),
        cart_units().alias("cart_units"),
    )


WRITE_JSON_CHUNKS_SQL = """
    SELECT session_id, chunk_no, start_time, geo_data.city, coalesce(len(page_views), 0)::int AS page_count,
           coalesce(list_sum([entry.quantity FOR entry IN map_values(cart_contents)]), 0)::bigint AS cart_units
    FROM shop_sessions
"""


def replace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an unmodified copy of the five entity tables and return the stored row counts."""
    entities = parquet_shop(spark, data_dir).entities()
    return table_counts(
        parquet.replace_tables(entities, create_scratch_folder(spark, "copy"))
    )


REPLACE_TABLES_SQL = TABLE_COUNTS_SQL


def write_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders partitioned by month and sorted by user and time, and return statistics per partition."""
    stored_orders = entity_store.store_entity(
        parquet_shop(spark, data_dir),
        "transactions",
        create_scratch_folder(spark, "store"),
    )
    return cast_decimals_to_double(
        stored_orders.groupBy("month").agg(
            count("*").alias("row_count"),
            F.sum(count_elements("items.quantity")).alias("line_count"),
            sum_or_zero("total").alias("revenue"),
            F.min("user_id").alias("first_user"),
            F.max("user_id").alias("last_user"),
            count_distinct("_metadata.file_name").alias("file_count"),
        )
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert successive loads by order ID (last write wins) and return the resulting orders table."""
    orders = parquet_shop(spark, data_dir).orders.select(
        "transaction_id", "chunk_no", "user_id", "total", "status"
    )
    upsert_load = partial(
        deliveries.upsert_by_key, keys=["transaction_id"], order=["chunk_no"]
    )
    return cast_decimals_to_double(
        reduce(upsert_load, split_into_loads(orders), orders.filter(lit(False)))
    )


UPSERT_BY_KEY_SQL = f"""
    SELECT transaction_id, chunk_no, user_id, total::double AS total, status FROM {sql.LATEST_ORDERS}
"""


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables as SQL views and return the row count of each view."""
    views = sql_analytics.register_views(parquet_shop(spark, data_dir))
    return table_counts({view: spark.table(view) for view in views})


REGISTER_VIEWS_SQL = f"{TABLE_COUNTS_SQL} UNION ALL SELECT 'transaction_items', count(*) FROM {sql.lines()}"
