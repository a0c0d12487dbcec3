"""Queries on traffic and conversion."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs import audience
from tillscope.operators import conversion, traffic
from tillscope.operators.deliveries import latest_orders, latest_sessions
from tillscope.queries import sql_parts as sql
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop


def _latest_sessions_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shop = parquet_shop(spark, data_dir)
    return latest_sessions(shop.sessions), latest_orders(shop.orders)


def conversion_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion rate by device type."""
    return cast_decimals_to_double(
        conversion.conversion_by_device(parquet_shop(spark, data_dir).sessions)
    )


CONVERSION_BY_DEVICE_SQL = f"""
    SELECT *, {sql.rounded_ratio("100 * converted_sessions", "total_sessions")}::double AS conversion_rate_pct
    FROM (
        SELECT device_profile.type AS device_type, count(*) AS total_sessions,
               count(*) FILTER (conversion_status = 'converted') AS converted_sessions
        FROM shop_sessions GROUP BY ALL
    )
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each funnel stage (product page, cart, checkout, confirmation) by device type."""
    return conversion.conversion_funnel(parquet_shop(spark, data_dir).sessions)


CONVERSION_FUNNEL_SQL = f"""
    SELECT device_type, count(*) AS session_count,
           count(*) FILTER (steps LIKE '%1%') AS reached_product,
           count(*) FILTER (steps LIKE '%1%2%') AS reached_cart,
           count(*) FILTER (steps LIKE '%1%2%3%') AS reached_checkout,
           count(*) FILTER (steps LIKE '%1%2%3%4%') AS reached_confirmation
    FROM (
        SELECT device_profile.type AS device_type,
               [list_position(['product_detail', 'cart', 'checkout', 'confirmation'], page.page_type)
                FOR page IN page_views]::varchar AS steps
        FROM {sql.LATEST_SESSIONS}
    )
    GROUP BY ALL
"""


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, count the viewing sessions whose user purchased it within a week."""
    return conversion.viewed_then_bought(*_latest_sessions_and_orders(spark, data_dir))


VIEWED_THEN_BOUGHT_SQL = f"""
    SELECT product_id, count(*) AS viewing_sessions, count(*) FILTER (followed) AS followed_sessions,
           followed_sessions / viewing_sessions AS follow_rate
    FROM (
        SELECT product_id, EXISTS (
            FROM {sql.lines(sql.LATEST_ORDERS)} l
            WHERE l.user_id = v.user_id AND l.product_id = v.product_id AND quantity > 0
              AND order_ts BETWEEN start_ts AND start_ts + INTERVAL 168 HOUR
        ) AS followed
        FROM (
            SELECT user_id, {sql.time("start_time")} AS start_ts,
                   unnest(list_distinct(viewed_products)) AS product_id
            FROM {sql.LATEST_SESSIONS}
        ) v
        WHERE user_id IS NOT NULL AND start_ts IS NOT NULL AND product_id IS NOT NULL
    )
    GROUP BY product_id
"""


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each abandoned cart's value and the user's first order within a week containing any of its products."""
    return cast_decimals_to_double(
        conversion.abandoned_cart_recovery(
            *_latest_sessions_and_orders(spark, data_dir)
        )
    )


ABANDONED_CART_RECOVERY_SQL = f"""
    WITH entries AS (
        SELECT session_id, user_id, {sql.time("end_time")} AS abandoned_ts, entry.key AS product_id,
               sum(entry.value.quantity * coalesce(entry.value.price, 0)) OVER (PARTITION BY session_id) AS worth
        FROM (SELECT *, unnest(map_entries(cart_contents)) AS entry FROM {sql.LATEST_SESSIONS})
        WHERE conversion_status = 'abandoned' AND entry.value.quantity > 0
    )
    SELECT e.session_id, e.user_id, abandoned_ts, worth::double AS cart_value,
           transaction_id AS recovered_by, order_ts AS recovered_ts
    FROM entries e LEFT JOIN {sql.lines(sql.LATEST_ORDERS)} l
      ON l.user_id = e.user_id AND l.product_id = e.product_id
     AND order_ts > abandoned_ts AND order_ts <= abandoned_ts + INTERVAL 168 HOUR
    WHERE e.user_id IS NOT NULL AND abandoned_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.session_id ORDER BY order_ts, transaction_id) = 1
"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to the referrer of each order's session, falling back to the user's most recent session."""
    return cast_decimals_to_double(
        conversion.referrer_attribution(*_latest_sessions_and_orders(spark, data_dir))
    )


REFERRER_ATTRIBUTION_SQL = f"""
    WITH visits AS (
        SELECT session_id, user_id, referrer, {sql.time("start_time")} AS start_ts FROM {sql.LATEST_SESSIONS}
    ), credited AS (
        SELECT CASE WHEN own.session_id IS NOT NULL THEN 'own_session'
                    WHEN earlier.session_id IS NOT NULL THEN 'last_session' ELSE 'none' END AS basis,
               if(own.session_id IS NOT NULL, own.referrer, earlier.referrer) AS referrer, total
        FROM (SELECT *, {sql.time("timestamp")} AS order_ts FROM {sql.LATEST_ORDERS}) o
        LEFT JOIN visits own ON own.session_id = o.session_id
        LEFT JOIN visits earlier
          ON earlier.user_id = o.user_id AND earlier.start_ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY earlier.start_ts DESC, earlier.session_id DESC
        ) = 1
    )
    SELECT basis, referrer, count(*) AS order_count, {sql.total("total")} AS revenue FROM credited GROUP BY ALL
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent sessions and when it was reached."""
    return traffic.peak_concurrent_sessions(
        latest_sessions(parquet_shop(spark, data_dir).sessions)
    )


PEAK_CONCURRENT_SESSIONS_SQL = f"""
    WITH spans AS (
        SELECT {sql.time("start_time")} AS opened, {sql.time("end_time")} AS closed
        FROM {sql.LATEST_SESSIONS} WHERE closed > opened
    ), changes AS (
        SELECT *, sum(change) OVER (ORDER BY ts) AS concurrent
        FROM (SELECT opened AS ts, 1 AS change FROM spans UNION ALL SELECT closed, -1 FROM spans)
    )
    SELECT ts::date AS day, count(*) AS started_sessions, max(concurrent)::bigint AS peak_sessions,
           first(ts ORDER BY concurrent DESC, ts) AS peak_ts
    FROM changes WHERE change = 1 GROUP BY ALL
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing weekly and trailing monthly active users from stored daily sketches."""
    sketches = audience.merge_events_into_sketches(
        parquet_shop(spark, data_dir).page_events,
        create_scratch_folder(spark, "audience"),
    )
    return traffic.approx_active_users(sketches)


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per product, per category and across the whole catalogue."""
    shop = parquet_shop(spark, data_dir)
    return traffic.approx_product_reach(shop.sessions, shop.products)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of dwell time by page type and device type."""
    return traffic.approx_dwell_quantiles(parquet_shop(spark, data_dir).sessions)


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products with at least 0.5% of a week's product page views."""
    return traffic.approx_heavy_products(parquet_shop(spark, data_dir).page_events)
