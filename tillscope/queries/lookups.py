"""Serving queries that look up records by user, product or date range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs import serving_tables
from tillscope.operators import serving
from tillscope.operators.products import product_daily_metrics
from tillscope.plans.combine import union_by_name
from tillscope.queries import sql_parts as sql
from tillscope.queries.products import PRODUCT_DAILY_METRICS_SQL
from tillscope.queries.replay import split_into_loads
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop

# Filter values for the predefined lookups.
CUSTOMER = "user_000042"
SHARED_ACCOUNT = "user_000001"
BESTSELLER = "prod_00000"
PERIOD_START = "2026-03-01"
PERIOD_END = "2026-03-31"

_FLAT_SESSIONS = f"""(
    SELECT user_id || '_' || printf('%013d', 9999999999999 - start_ms) AS row_key, user_id, session_id,
           start_time, end_time, duration_seconds, device_profile.type AS device_type, referrer, geo_data.*,
           conversion_status, coalesce(cardinality(cart_contents), 0)::int AS cart_item_count, chunk_no, start_ms
    FROM (SELECT *, floor(epoch_us({sql.time("start_time")}) / 1000)::bigint AS start_ms FROM shop_sessions)
)"""

_SERVED_SESSIONS = f"""(
    SELECT * FROM {_FLAT_SESSIONS} WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY chunk_no DESC, session_id DESC) = 1
)"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every session row and add a row key that sorts each user's sessions newest first."""
    return serving.user_sessions(parquet_shop(spark, data_dir).sessions).drop(
        "chunk_no"
    )


USER_SESSIONS_SQL = f"SELECT * EXCLUDE (chunk_no, start_ms) FROM {_FLAT_SESSIONS}"


def upsert_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all session deliveries in incremental loads and return the resulting serving table."""
    serving_dir = create_scratch_folder(spark, "serving")
    for batch_df in split_into_loads(parquet_shop(spark, data_dir).sessions):
        serving_tables.upsert_sessions(batch_df, serving_dir)
    stored_df = serving_tables.sessions_table(spark, serving_dir).read()
    return stored_df.select(
        "row_key",
        "session_id",
        "chunk_no",
        "end_time",
        "duration_seconds",
        "conversion_status",
    )


UPSERT_USER_SESSIONS_SQL = f"""
    SELECT row_key, session_id, chunk_no, end_time, duration_seconds, conversion_status FROM {_SERVED_SESSIONS}
"""


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent sessions for each user."""
    return serving.recent_sessions(
        serving.served_sessions(parquet_shop(spark, data_dir).sessions)
    )


RECENT_SESSIONS_SQL = f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY start_ms DESC)::int AS place, row_key,
           session_id, start_time, coalesce(device_type, '') AS device_type,
           coalesce(conversion_status, '') AS conversion_status
    FROM {_SERVED_SESSIONS} QUALIFY place <= 10
"""


def product_metrics_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bestseller's daily metrics for a date range directly from sessions and orders."""
    shop = parquet_shop(spark, data_dir)
    metrics_df = product_daily_metrics(shop.sessions, shop.orders)
    return cast_decimals_to_double(
        serving.product_metrics_range(metrics_df, BESTSELLER, PERIOD_START, PERIOD_END)
    )


PRODUCT_METRICS_RANGE_SQL = f"""
    SELECT row_key, views, cart_adds, purchases, revenue FROM ({PRODUCT_DAILY_METRICS_SQL})
    WHERE product_id = '{BESTSELLER}' AND day >= '{PERIOD_START}' AND day < '{PERIOD_END}'
"""


def _union_lookup_results(results: dict[str, DataFrame], *columns: str) -> DataFrame:
    return union_by_name(
        df.select(lit(lookup).alias("lookup"), *columns)
        for lookup, df in results.items()
    )


def find_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up orders by user, by date range and by product, and union the results."""
    orders_df = parquet_shop(spark, data_dir).orders
    results = {
        "user": serving.find_transactions(orders_df, user_id=CUSTOMER),
        "period": serving.find_transactions(
            orders_df, start=PERIOD_START, end=PERIOD_END
        ),
        "product": serving.find_transactions(orders_df, product_id=BESTSELLER),
    }
    return cast_decimals_to_double(
        _union_lookup_results(
            results, "transaction_id", "user_id", "event_ts", "total", "status"
        )
    )


FIND_TRANSACTIONS_SQL = f"""
    SELECT * FROM (
        SELECT unnest([if(user_id = '{CUSTOMER}', 'user', NULL),
                       if(event_ts >= '{PERIOD_START}' AND event_ts < '{PERIOD_END}', 'period', NULL),
                       if(list_contains([i.product_id FOR i IN items], '{BESTSELLER}'), 'product', NULL)]) AS lookup,
               transaction_id, user_id, event_ts, total::double AS total, status
        FROM (SELECT *, {sql.time("timestamp")} AS event_ts FROM shop_transactions)
    )
    WHERE lookup IS NOT NULL
"""


def find_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up sessions by user, by viewed product and by both, and union the results."""
    sessions_df = parquet_shop(spark, data_dir).sessions
    results = {
        "user": serving.find_sessions(sessions_df, user_id=CUSTOMER),
        "viewed": serving.find_sessions(sessions_df, viewed=BESTSELLER),
        "both": serving.find_sessions(
            sessions_df, user_id=SHARED_ACCOUNT, viewed=BESTSELLER
        ),
    }
    return _union_lookup_results(
        results,
        "session_id",
        "user_id",
        "start_time",
        "duration_seconds",
        "conversion_status",
    )


FIND_SESSIONS_SQL = f"""
    SELECT * FROM (
        SELECT unnest([if(user_id = '{CUSTOMER}', 'user', NULL), if(saw_it, 'viewed', NULL),
                       if(saw_it AND user_id = '{SHARED_ACCOUNT}', 'both', NULL)]) AS lookup,
               session_id, user_id, start_time, duration_seconds, conversion_status
        FROM (SELECT *, list_contains(viewed_products, '{BESTSELLER}') AS saw_it FROM shop_sessions)
    )
    WHERE lookup IS NOT NULL
"""
