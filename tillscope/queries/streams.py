"""Queries that replay the tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs.serving_tables import metrics_table
from tillscope.queries import customers, products
from tillscope.queries import sql_parts as sql
from tillscope.queries.replay import replay_as_stream
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop
from tillscope.streaming import counters, orders, visits


def stream_product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily product metrics incrementally from the session and order streams."""
    output_dir = create_scratch_folder(spark, "live")
    streams = replay_as_stream(spark, data_dir, "sessions"), replay_as_stream(
        spark, data_dir, "transactions"
    )
    counters.start_product_daily_metrics(*streams, output_dir).awaitTermination()
    return cast_decimals_to_double(metrics_table(spark, output_dir).read())


STREAM_PRODUCT_DAILY_METRICS_SQL = products.PRODUCT_DAILY_METRICS_SQL


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate category revenue from the order stream over one-hour windows that slide every 15 minutes."""
    shop = parquet_shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "live")
    stream = replay_as_stream(spark, data_dir, "transactions")
    counters.start_category_revenue(
        stream, shop.products, shop.categories, output_dir
    ).awaitTermination()
    return cast_decimals_to_double(
        counters.category_revenue_table(spark, output_dir).read()
    )


STREAM_CATEGORY_REVENUE_SQL = f"""
    SELECT time_bucket(INTERVAL 15 MINUTE, order_ts) - to_minutes(minutes_back) AS window_start, category_name,
           {sql.total("subtotal")} AS revenue, {sql.total("quantity", "bigint")} AS units_sold
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {sql.CATEGORY_LINES})
    WHERE order_ts IS NOT NULL GROUP BY ALL
"""


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active user's annual value incrementally from the order and session streams."""
    output_dir = create_scratch_folder(spark, "live")
    streams = replay_as_stream(spark, data_dir, "transactions"), replay_as_stream(
        spark, data_dir, "sessions"
    )
    counters.start_customer_value(
        *streams, parquet_shop(spark, data_dir).users, output_dir
    ).awaitTermination()
    return cast_decimals_to_double(
        counters.customer_value_table(spark, output_dir).read()
    )


STREAM_CUSTOMER_VALUE_SQL = f"""
    SELECT user_id, order_count, session_count, total_spent, avg_order_value, estimated_annual_clv
    FROM ({customers.CUSTOMER_LIFETIME_VALUE_SQL}) WHERE order_count + session_count > 0
"""


def stream_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order stream and return each order's latest version, marked as clean or quarantined."""
    output_dir = create_scratch_folder(spark, "live")
    orders.start_order_ingest(
        replay_as_stream(spark, data_dir, "transactions"), output_dir
    ).awaitTermination()
    ingested_orders = orders.ingested_orders_table(spark, output_dir).read()
    return cast_decimals_to_double(
        ingested_orders.select(
            "transaction_id",
            "chunk_no",
            "destination",
            "user_id",
            "event_ts",
            "discount",
            "total",
            "status",
        )
    )


STREAM_ORDER_INGEST_SQL = f"""
    SELECT transaction_id, chunk_no, if(total >= 0 AND len(items) > 0, 'clean', 'quarantine') AS destination,
           user_id, {sql.time("timestamp")} AS event_ts, coalesce(discount, 0)::double AS discount,
           total::double AS total, coalesce(status, 'unknown') AS status
    FROM {sql.LATEST_ORDERS}
"""


def stream_session_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order and session streams to get each order's device, referrer and time to purchase."""
    output_dir = create_scratch_folder(spark, "live")
    streams = replay_as_stream(spark, data_dir, "transactions"), replay_as_stream(
        spark, data_dir, "sessions"
    )
    orders.start_session_order_match(*streams, output_dir).awaitTermination()
    return orders.session_order_matches(spark, output_dir)


STREAM_SESSION_ORDER_MATCH_SQL = f"""
    SELECT DISTINCT transaction_id, session_id, {sql.time("timestamp")} AS order_ts,
           {sql.time("start_time")} AS start_ts,
           (epoch_us(order_ts) - epoch_us(start_ts)) // 1000000 AS seconds_to_order,
           device_profile.type AS device_type, referrer
    FROM shop_transactions JOIN shop_sessions USING (session_id)
    WHERE order_ts BETWEEN start_ts AND start_ts + INTERVAL 2 HOUR
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track visits that added to a cart but have not converted, using the page event stream."""
    output_dir = create_scratch_folder(spark, "live")
    stream = replay_as_stream(spark, data_dir, "page_events")
    visits.start_abandoned_carts(
        stream, parquet_shop(spark, data_dir).products, output_dir
    ).awaitTermination()
    return cast_decimals_to_double(
        visits.abandoned_carts_table(spark, output_dir).read()
    )


STREAM_ABANDONED_CARTS_SQL = f"""
    SELECT session_id, first(user_id ORDER BY ts, event_id) FILTER (user_id IS NOT NULL) AS user_id,
           max(ts) AS last_ts, (sum(cart_quantity) FILTER (product_id IS NOT NULL))::bigint AS cart_units,
           {sql.total("cart_quantity * base_price")} AS cart_value
    FROM {sql.VISIT_EVENTS} LEFT JOIN shop_products USING (product_id)
    GROUP BY session_id
    HAVING cart_units IS NOT NULL
       AND (bool_or(page_type IN ('checkout', 'confirmation')) AND bool_or(paid)) IS NOT TRUE
"""


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the page event stream into visits per user, using a 30-minute inactivity gap."""
    output_dir = create_scratch_folder(spark, "live")
    visits.start_user_visits(
        replay_as_stream(spark, data_dir, "page_events"), output_dir
    ).awaitTermination()
    return visits.user_visits_table(spark, output_dir).read()


STREAM_USER_VISITS_SQL = """
    SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
           count(*) FILTER (page_type = 'product_detail') AS product_views, count(*) FILTER (paid) AS payments
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY ts) AS visit
        FROM (
            SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
            FROM (SELECT DISTINCT * FROM page_events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
        )
    )
    GROUP BY user_id, visit
"""
