"""Queries that build visits from page events and orders from carts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillscope.functions.columns import sum_elements
from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.shop import device_type
from tillscope.functions.times import parse_timestamp
from tillscope.operators import navigation, visits
from tillscope.operators.deliveries import latest_sessions
from tillscope.queries import sql_parts as sql
from tillscope.sources.tables import parquet_shop

_IN_VISIT = "(PARTITION BY session_id ORDER BY ts, event_id)"


def _carts_sql(events: str) -> str:
    return f"""(
        SELECT session_id, product_id, sum(cart_quantity)::bigint AS quantity, base_price::double AS price
        FROM {events} JOIN shop_products USING (product_id)
        WHERE session_id IS NOT NULL GROUP BY ALL HAVING quantity > 0
    )"""


def _outcomes_sql(events: str) -> str:
    return f"""(
        SELECT session_id, count(*) FILTER (product_id IS NOT NULL AND cart_quantity IS NOT NULL) > 0 AS has_cart,
               count(*) FILTER (page_type IN ('checkout', 'confirmation')) > 0 AS reached_checkout,
               count(*) FILTER (paid) > 0 AS has_paid,
               CASE WHEN has_cart AND reached_checkout AND has_paid THEN 'converted'
                    WHEN has_cart THEN 'abandoned' ELSE 'browsed' END AS conversion_status
        FROM {events} WHERE session_id IS NOT NULL GROUP BY session_id
    )"""


def page_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dwell time of each page view in each visit."""
    page_views = visits.page_dwell(parquet_shop(spark, data_dir).page_events)
    return page_views.withColumn("page_no", col("page_no").cast("int"))


PAGE_DWELL_SQL = f"""
    SELECT event_id, session_id, ts, page_type, (row_number() OVER {_IN_VISIT})::int AS page_no,
           coalesce((epoch_us(lead(ts) OVER {_IN_VISIT}) - epoch_us(ts)) // 1000000, 0) AS view_duration
    FROM {sql.VISIT_EVENTS}
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between page types, including entry pages."""
    return navigation.page_transitions(parquet_shop(spark, data_dir).page_events)


PAGE_TRANSITIONS_SQL = f"""
    SELECT from_page, to_page, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
    FROM (
        SELECT lag(page_type, 1, '(start)') OVER {_IN_VISIT} AS from_page, page_type AS to_page
        FROM {sql.VISIT_EVENTS} WHERE page_type IS NOT NULL
    )
    GROUP BY from_page, to_page
"""


def page_success_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching confirmation before exiting, for each page type and product page."""
    return navigation.page_success_probability(
        parquet_shop(spark, data_dir).page_events
    )


def build_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each visit's cart, with one row per product."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(visits.cart_lines(shop.page_events, shop.products))


BUILD_CARTS_SQL = f"""
    SELECT *, (count(*) OVER (PARTITION BY session_id))::int AS cart_item_count
    FROM {_carts_sql("(SELECT DISTINCT * FROM page_events)")}
"""


def classify_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each visit as converted, abandoned or browsed."""
    return visits.classify_conversion(parquet_shop(spark, data_dir).page_events)


CLASSIFY_CONVERSION_SQL = (
    f"SELECT * RENAME (has_paid AS paid) FROM {_outcomes_sql('page_events')}"
)


def assemble_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build session records from page events and return a flattened summary of each."""
    shop = parquet_shop(spark, data_dir)
    return visits.assemble_sessions(shop.page_events, shop.users, shop.products).select(
        "session_id",
        "user_id",
        col("start_time").cast("timestamp_ntz").alias("start_ts"),
        col("end_time").cast("timestamp_ntz").alias("end_ts"),
        "duration_seconds",
        "geo_data.city",
        device_type(),
        "referrer",
        "geo_data.ip_address",
        "page_path",
        "viewed_count",
        "cart_item_count",
        "conversion_status",
    )


ASSEMBLE_SESSIONS_SQL = f"""
    SELECT session_id, user_id, start_ts, end_ts,
           (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS duration_seconds, geo_data.city,
           device_type, referrer, ip_address, page_path, viewed_count,
           coalesce(cart_items, 0)::int AS cart_item_count, conversion_status
    FROM (
        SELECT session_id, min(ts) AS start_ts, max(ts) AS end_ts,
               first(user_id ORDER BY ts, event_id) FILTER (user_id IS NOT NULL) AS user_id,
               first(device_profile.type ORDER BY ts, event_id) AS device_type,
               first(referrer ORDER BY ts, event_id) AS referrer,
               first(ip_address ORDER BY ts, event_id) AS ip_address,
               coalesce(string_agg(page_type, '>' ORDER BY ts, event_id), '') AS page_path,
               (count(DISTINCT product_id) FILTER (page_type = 'product_detail'))::int AS viewed_count
        FROM {sql.VISIT_EVENTS} GROUP BY session_id
    )
    JOIN {_outcomes_sql(sql.VISIT_EVENTS)} USING (session_id)
    LEFT JOIN (
        SELECT session_id, count(*) AS cart_items FROM {_carts_sql(sql.VISIT_EVENTS)} GROUP BY ALL
    ) USING (session_id)
    LEFT JOIN shop_users USING (user_id)
"""


def orders_from_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an order from each converted session's cart, applying a 15% discount."""
    orders = visits.orders_from_carts(
        latest_sessions(parquet_shop(spark, data_dir).sessions), 0.15
    )
    return cast_decimals_to_double(
        orders.select(
            "transaction_id",
            "session_id",
            "user_id",
            parse_timestamp("timestamp").alias("order_ts"),
            size("items").alias("item_count"),
            sum_elements("items.quantity").alias("units"),
            "subtotal",
            "discount",
            "total",
            "status",
        )
    )


ORDERS_FROM_CARTS_SQL = f"""
    SELECT 'txn_' || session_id AS transaction_id, session_id, user_id, {sql.time("end_time")} AS order_ts,
           item_count, units, amount::double AS subtotal, round(amount * 0.15, 2)::double AS discount,
           (amount - round(amount * 0.15, 2))::double AS total, 'completed' AS status
    FROM (
        SELECT session_id, user_id, end_time, count(*)::int AS item_count,
               sum(entry.quantity)::bigint AS units, sum(entry.quantity * entry.price) AS amount
        FROM (SELECT *, unnest(map_values(cart_contents)) AS entry FROM {sql.LATEST_SESSIONS})
        WHERE conversion_status = 'converted' AND entry.quantity > 0 AND entry.price IS NOT NULL
        GROUP BY ALL
    )
"""
