"""Conversion rates, funnels, abandoned cart recovery and revenue attribution.

Sessions are never joined to earlier or later orders with the user as the only join key. That would produce
the Cartesian product of a shared account's sessions and orders.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from tillscope.functions.columns import all_not_null, sum_elements, sum_or_zero
from tillscope.functions.money import MONEY_SUM_TYPE, rounded_ratio
from tillscope.functions.shop import (
    CONFIRMATION_PAGE,
    PRODUCT_PAGE,
    device_type,
    non_empty_cart_entries,
    is_converted,
)
from tillscope.functions.times import (
    HOUR,
    parse_timestamp,
    interval_seconds,
    time_bucket,
)
from tillscope.operators.deliveries import latest_sessions
from tillscope.operators.sales import order_lines
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.ordered import asof_join_forward, asof_join_backward
from tillscope.sources.scratch import materialize

WEEK_HOURS = 7 * 24

FUNNEL_STEPS = {
    "reached_product": PRODUCT_PAGE,
    "reached_cart": "cart",
    "reached_checkout": "checkout",
    "reached_confirmation": CONFIRMATION_PAGE,
}


def conversion_by_device(sessions: DataFrame) -> DataFrame:
    """Compute the session conversion rate per device type, highest first."""
    return (
        sessions.groupBy(device_type())
        .agg(
            count("*").alias("total_sessions"),
            count_if(is_converted()).alias("converted_sessions"),
        )
        .withColumn(
            "conversion_rate_pct",
            rounded_ratio(100 * col("converted_sessions"), "total_sessions"),
        )
        .orderBy(desc("conversion_rate_pct"), "device_type")
    )


def conversion_funnel(
    sessions: DataFrame, steps: Mapping[str, str] = FUNNEL_STEPS
) -> DataFrame:
    """Count sessions per device type that reach the page types in ``steps`` in order, allowing pages in between.

    Sessions are deduplicated to their latest version here, after page views are reduced to a funnel depth, so
    the page view arrays are never shuffled.
    """
    step_pages = lit(list(steps.values()))
    depth = aggregate(
        "page_views.page_type",
        lit(0),
        lambda acc, page: when(page == get(step_pages, acc), acc + 1).otherwise(acc),
    )
    return (
        latest_sessions(sessions, device_type(), depth.alias("depth"))
        .groupBy("device_type")
        .agg(
            count("*").alias("session_count"),
            *(
                count_if(col("depth") > position).alias(name)
                for position, name in enumerate(steps)
            ),
        )
    )


def viewed_then_bought(
    sessions: DataFrame, orders: DataFrame, within_hours: int = WEEK_HOURS
) -> DataFrame:
    """Count the sessions that viewed each product, and those whose user bought it within ``within_hours``.

    Timestamps are bucketed by the length of the conversion window. Only the last purchase in a view's bucket
    and the first in the next need to be checked, so each view joins to at most one row.
    """
    window_seconds = within_hours * HOUR
    purchases = order_lines(
        orders, "user_id", parse_timestamp("timestamp").alias("bought_ts")
    ).filter(all_not_null("user_id", "product_id", "bought_ts") & (col("quantity") > 0))
    purchases_by_bucket = (
        purchases.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "user_id",
            "product_id",
            (time_bucket("bought_ts", window_seconds) - col("ahead")).alias("period"),
        )
        .agg(
            F.max(when(col("ahead") == 0, col("bought_ts"))).alias("last_in_period"),
            F.min(when(col("ahead") == 1, col("bought_ts"))).alias("first_in_next"),
        )
    )
    views = (
        sessions.select(
            "user_id",
            parse_timestamp("start_time").alias("start_ts"),
            "viewed_products",
        )
        .filter(all_not_null("user_id", "start_ts"))
        .withColumn("period", time_bucket("start_ts", window_seconds))
        .withColumn("product_id", explode(array_distinct("viewed_products")))
        .filter(all_not_null("product_id"))
    )
    purchased_in_window = (col("last_in_period") >= col("start_ts")) | (
        col("first_in_next") <= col("start_ts") + interval_seconds(window_seconds)
    )
    return (
        join_dimension(
            views, purchases_by_bucket, ["user_id", "product_id", "period"], "left"
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("viewing_sessions"),
            count_if(purchased_in_window).alias("followed_sessions"),
        )
        .withColumn("follow_rate", col("followed_sessions") / col("viewing_sessions"))
    )


def abandoned_cart_recovery(
    sessions: DataFrame, orders: DataFrame, within_hours: int = WEEK_HOURS
) -> DataFrame:
    """Return each abandoned cart's value and its user's first order for any of its products within ``within_hours``."""
    line_values = transform(
        map_values("cart"), lambda entry: entry["quantity"] * entry["price"]
    )
    cart_entries = (
        sessions.filter(col("conversion_status") == "abandoned")
        .select(
            "session_id",
            "user_id",
            parse_timestamp("end_time").alias("at"),
            non_empty_cart_entries().alias("cart"),
        )
        .filter(all_not_null("user_id", "at"))
        .withColumn("cart_value", sum_elements(line_values, MONEY_SUM_TYPE))
        .select(
            "session_id",
            "user_id",
            "at",
            "cart_value",
            explode(map_keys("cart")).alias("product_id"),
        )
    )
    purchases = order_lines(
        orders, "transaction_id", "user_id", parse_timestamp("timestamp").alias("at")
    )
    matched = asof_join_forward(
        cart_entries,
        purchases.withColumn("purchase", struct("at", "transaction_id")),
        ["user_id", "product_id"],
        "at",
        "purchase",
    )
    in_recovery_window = col("purchase.at") <= col("at") + interval_seconds(
        within_hours * HOUR
    )
    return (
        matched.groupBy(
            "session_id", "user_id", col("at").alias("abandoned_ts"), "cart_value"
        )
        .agg(F.min(when(in_recovery_window, col("purchase"))).alias("recovery"))
        .withColumns(
            {
                "recovered_by": col("recovery.transaction_id"),
                "recovered_ts": col("recovery.at"),
            }
        )
        .drop("recovery")
    )


def referrer_attribution(
    sessions: DataFrame, orders: DataFrame, within_hours: int = WEEK_HOURS
) -> DataFrame:
    """Aggregate orders and revenue by referrer and attribution ``basis``. Session IDs must be unique.

    An order is attributed to its 'own_session' if known, falling back to the buyer's 'last_session' that started
    at most ``within_hours`` before it, and finally to 'none'.
    """
    visits = materialize(
        sessions.select(
            "session_id",
            "user_id",
            parse_timestamp("start_time").alias("at"),
            "referrer",
        ),
        "visits",
    )
    sales = orders.select(
        "session_id", "user_id", parse_timestamp("timestamp").alias("at"), "total"
    )
    session_referrers = visits.select(
        "session_id", lit("own_session").alias("basis"), "referrer"
    )
    sales = materialize(
        join_dimension(sales, session_referrers, "session_id", "left").drop(
            "session_id"
        ),
        "sales",
    )

    unattributed_sales = asof_join_backward(
        sales.filter(col("basis").isNull()).select("user_id", "at", "total"),
        visits.withColumn("visit", struct("at", "session_id", "referrer")),
        ["user_id"],
        "at",
        "visit",
    )
    in_lookback_window = col("at") <= col("visit.at") + interval_seconds(
        within_hours * HOUR
    )
    last_touch_sales = unattributed_sales.select(
        when(in_lookback_window, "last_session").otherwise("none").alias("basis"),
        when(in_lookback_window, col("visit.referrer")).alias("referrer"),
        "total",
    )
    return (
        union_by_name([sales.filter(all_not_null("basis")), last_touch_sales])
        .groupBy("basis", "referrer")
        .agg(count("*").alias("order_count"), sum_or_zero("total").alias("revenue"))
    )
