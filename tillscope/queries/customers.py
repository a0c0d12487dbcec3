"""Queries on customer spend, engagement and lifetime value."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.functions.times import parse_timestamp
from tillscope.operators import cohorts, customers, lifetime_value
from tillscope.operators.cleaning import clean_transactions
from tillscope.operators.deliveries import latest_orders
from tillscope.queries import sql_parts as sql
from tillscope.sources.tables import parquet_shop


def user_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, total spend, average order value and last purchase date for each user with an order."""
    return cast_decimals_to_double(
        customers.user_purchase_stats(parquet_shop(spark, data_dir).orders)
    )


_PURCHASES = f"""(
    SELECT user_id, count(*) AS order_count, sum(total) AS total_spent,
           {sql.rounded_mean("total")} AS avg_order_value, max(timestamp) AS last_purchase_date
    FROM shop_transactions WHERE user_id IS NOT NULL GROUP BY ALL
)"""

USER_PURCHASE_STATS_SQL = f"""
    SELECT * REPLACE (total_spent::double AS total_spent, avg_order_value::double AS avg_order_value)
    FROM {_PURCHASES}
"""


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session count, average duration and converted session count for each user with a session."""
    return cast_decimals_to_double(
        customers.user_engagement(parquet_shop(spark, data_dir).sessions)
    )


USER_ENGAGEMENT_SQL = f"""
    SELECT user_id, count(*) AS session_count,
           {sql.rounded_mean("duration_seconds", 1)}::double AS avg_session_duration_sec,
           count(*) FILTER (conversion_status = 'converted') AS converted_sessions
    FROM shop_sessions WHERE user_id IS NOT NULL GROUP BY ALL
"""


def users_with_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user profile with its nested purchase summary flattened."""
    shop = parquet_shop(spark, data_dir)
    profiles = customers.users_with_purchase_summary(shop.users, shop.orders)
    return cast_decimals_to_double(
        profiles.select(
            "user_id",
            "geo_data.city",
            "registration_date",
            "last_active",
            "purchase_summary.*",
        )
    )


USERS_WITH_PURCHASE_SUMMARY_SQL = f"""
    SELECT user_id, geo_data.city, registration_date, last_active, coalesce(total_spent, 0)::double AS total_spent,
           coalesce(order_count, 0) AS order_count, last_purchase_date
    FROM shop_users LEFT JOIN {_PURCHASES} USING (user_id)
"""


def refresh_last_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last-active timestamp, updated from their orders and sessions."""
    shop = parquet_shop(spark, data_dir)
    profiles = customers.refresh_last_active(shop.users, shop.orders, shop.sessions)
    return profiles.select(
        "user_id", parse_timestamp("last_active").alias("last_active_ts"), "was_stale"
    )


REFRESH_LAST_ACTIVE_SQL = f"""
    SELECT user_id, greatest(stated, ordered, visited) AS last_active_ts,
           last_active_ts IS DISTINCT FROM stated AS was_stale
    FROM (SELECT user_id, {sql.time("last_active")} AS stated FROM shop_users)
    NATURAL LEFT JOIN (SELECT user_id, max({sql.time("timestamp")}) AS ordered FROM shop_transactions GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT user_id, max({sql.time("start_time")}) AS visited FROM shop_sessions GROUP BY ALL)
"""


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count and mean repurchase interval by order number, using the latest order versions, cleaned."""
    return customers.repurchase_intervals(
        clean_transactions(latest_orders(parquet_shop(spark, data_dir).orders))
    )


REPURCHASE_INTERVALS_SQL = f"""
    SELECT least(nth, 10) AS order_no, count(DISTINCT user_id) AS buyer_count, count(*) AS order_count,
           avg(pause) / 86400 AS mean_days_since_previous
    FROM (
        SELECT user_id, row_number() OVER history AS nth,
               (epoch_us(ts) - epoch_us(lag(ts) OVER history)) // 1000000 AS pause
        FROM (SELECT *, {sql.time("timestamp")} AS ts FROM {sql.LATEST_ORDERS})
        WHERE user_id IS NOT NULL AND ts IS NOT NULL AND total >= 0 AND len(items) > 0
        WINDOW history AS (PARTITION BY user_id ORDER BY ts, transaction_id)
    )
    GROUP BY ALL
"""


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 users by total spend."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(customers.top_spenders(shop.users, shop.orders))


TOP_SPENDERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, user_id)::int AS place,
           user_id, geo_data.city, geo_data.state, order_count, total_spent::double AS total_spent
    FROM shop_users JOIN {_PURCHASES} USING (user_id)
    QUALIFY place <= 10
"""


def spend_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per spend bucket, including users with no orders."""
    shop = parquet_shop(spark, data_dir)
    return customers.spend_buckets(
        customers.users_with_purchase_summary(shop.users, shop.orders)
    )


SPEND_BUCKETS_SQL = f"""
    SELECT CASE WHEN total_spent < 0 OR total_spent >= 100000 THEN '100000+'
                ELSE list_max([low FOR low IN [0, 50, 150, 300, 1000] IF low <= total_spent])::varchar
           END AS bucket,
           count(*) AS user_count, avg(order_count) AS avg_orders
    FROM ({USERS_WITH_PURCHASE_SUMMARY_SQL}) GROUP BY ALL
"""


def spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers per spend tier, including empty tiers."""
    return customers.spend_tiers(parquet_shop(spark, data_dir).orders)


SPEND_TIERS_SQL = f"""
    SELECT tier, count(user_id) AS customers
    FROM (VALUES ('$0-50', -1e30, 50), ('$50-150', 50, 150), ('$150-300', 150, 300),
                 ('$300-1000', 300, 1000), ('$1000+', 1000, 1e30)) tiers(tier, low, high)
    LEFT JOIN {_PURCHASES} ON coalesce(total_spent, 0) >= low AND coalesce(total_spent, 0) < high
    GROUP BY ALL
"""


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores per buyer, using the latest order versions, cleaned."""
    orders = clean_transactions(latest_orders(parquet_shop(spark, data_dir).orders))
    return cast_decimals_to_double(customers.rfm_segments(orders))


RFM_SEGMENTS_SQL = f"""
    SELECT user_id, last_order_ts, order_count, spent::double AS total_spent,
           (1 + 5 * (rank() OVER (ORDER BY last_order_ts) - 1) // count(*) OVER ())::int AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::int AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::int AS spend_score
    FROM (
        SELECT user_id, max({sql.time("timestamp")}) AS last_order_ts, count(*) AS order_count, sum(total) AS spent
        FROM {sql.LATEST_ORDERS}
        WHERE user_id IS NOT NULL AND total >= 0 AND len(items) > 0 AND {sql.time("timestamp")} IS NOT NULL
        GROUP BY ALL
    )
"""


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer count, revenue and average order value by registration and order month, using cleaned orders."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        cohorts.cohort_analysis(clean_transactions(shop.orders), shop.users)
    )


COHORT_ANALYSIS_SQL = f"""
    SELECT {sql.month("registration_date")} AS reg_month, {sql.month("timestamp")} AS txn_month,
           count(DISTINCT user_id) AS active_users, sum(total)::double AS cohort_revenue,
           {sql.rounded_mean("total")}::double AS avg_order_value
    FROM {sql.CLEANED_ORDERS} JOIN shop_users USING (user_id) GROUP BY ALL
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention: the fraction of each monthly registration cohort with a session or order."""
    shop = parquet_shop(spark, data_dir)
    return cohorts.cohort_retention(shop.users, shop.sessions, shop.orders)


COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY reg_month) AS cohort_size
        FROM (SELECT user_id, {sql.month("registration_date")} AS reg_month FROM shop_users)
    ), deeds AS (
        SELECT user_id, {sql.time("start_time")} AS ts, 'visit' AS deed FROM shop_sessions
        UNION ALL SELECT user_id, {sql.time("timestamp")}, 'order' FROM shop_transactions
    )
    SELECT reg_month, date_trunc('week', ts)::date AS week_start, cohort_size,
           count(DISTINCT user_id) FILTER (deed = 'visit') AS visitors,
           count(DISTINCT user_id) FILTER (deed = 'order') AS buyers,
           count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention_rate
    FROM members JOIN deeds USING (user_id)
    WHERE reg_month IS NOT NULL AND ts IS NOT NULL
    GROUP BY 1, 2, 3
"""


def _lifetime_values(spark: SparkSession, data_dir: str) -> DataFrame:
    shop = parquet_shop(spark, data_dir)
    return lifetime_value.customer_lifetime_value(
        shop.users, shop.orders, shop.sessions
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's estimated annual CLV and the metrics used to compute it."""
    return cast_decimals_to_double(
        lifetime_value.flatten_clv(_lifetime_values(spark, data_dir))
    )


CUSTOMER_LIFETIME_VALUE_SQL = f"""
    SELECT user_id, registration_date, geo_data.country, orders AS order_count,
           coalesce(total_spent, 0)::double AS total_spent, average::double AS avg_order_value,
           last_purchase_date, visits AS session_count, avg_session_duration_sec,
           coalesce(converted_sessions, 0) AS converted_sessions, orders * 365 / 90 AS annualized_orders,
           1 + least(visits / 20, 0.5) AS engagement_factor,
           {sql.rounded_ratio("average * orders * 365 * (20 + least(visits, 10))", "90 * 20")}::double
               AS estimated_annual_clv
    FROM (
        SELECT *, coalesce(order_count, 0) AS orders, coalesce(session_count, 0) AS visits,
               coalesce(avg_order_value, 0) AS average
        FROM shop_users LEFT JOIN {_PURCHASES} USING (user_id) LEFT JOIN ({USER_ENGAGEMENT_SQL}) USING (user_id)
    )
"""


def top_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 users by estimated annual CLV."""
    return cast_decimals_to_double(
        lifetime_value.top_clv(_lifetime_values(spark, data_dir))
    )


TOP_CLV_SQL = f"""
    SELECT row_number() OVER (ORDER BY estimated_annual_clv DESC, user_id)::int AS place, user_id, order_count,
           total_spent, avg_order_value, session_count, avg_session_duration_sec, estimated_annual_clv
    FROM ({CUSTOMER_LIFETIME_VALUE_SQL})
    QUALIFY place <= 15
"""


def clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, approximate quartiles and mean of estimated annual CLV across all users."""
    return cast_decimals_to_double(
        lifetime_value.clv_summary(_lifetime_values(spark, data_dir))
    )


def value_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend by session count, including its correlation with session duration."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        lifetime_value.value_by_engagement(shop.users, shop.orders, shop.sessions)
    )


VALUE_BY_ENGAGEMENT_SQL = f"""
    SELECT least(coalesce(visits, 0), 10)::int AS engagement_level, count(*) AS user_count,
           count(order_count) AS buyers, avg(spend) AS mean_spend, median(spend) AS median_spend,
           CASE WHEN count(DISTINCT duration) > 1 AND count(DISTINCT spend) FILTER (duration IS NOT NULL) > 1
                THEN corr(spend, duration) END AS duration_correlation
    FROM (
        SELECT user_id, order_count, coalesce(total_spent, 0)::double AS spend
        FROM shop_users LEFT JOIN {_PURCHASES} USING (user_id)
    )
    LEFT JOIN (
        SELECT user_id, count(*) AS visits, avg(duration_seconds) AS duration FROM shop_sessions GROUP BY ALL
    ) USING (user_id)
    GROUP BY 1
"""
