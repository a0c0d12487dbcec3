"""Customer purchase metrics, engagement metrics and segmentation.

Orders and sessions are aggregated to one row per user before being joined to profiles, so a high-volume
shared account does not skew the joins.
"""

from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    get,
    least,
    lit,
    struct,
    when,
)

from tillscope.functions.columns import (
    null_to_false,
    null_to_zero,
    all_not_null,
    sum_or_zero,
)
from tillscope.functions.money import decimal_lit, rounded_mean
from tillscope.functions.shop import is_converted
from tillscope.functions.times import (
    DAY,
    epoch_seconds,
    parse_timestamp,
    time_text,
    whole_seconds_between,
)
from tillscope.plans.combine import create_label_rows, union_by_name
from tillscope.plans.ordered import exact_quantiles, scan_by_range
from tillscope.plans.ranking import top_n
from tillscope.sources.scratch import materialize

# Spend boundaries for segmentation: buckets cover all users, while tiers cover only buyers.
SPEND_BUCKET_BOUNDS = (0, 50, 150, 300, 1000, 100000)
SPEND_TIER_BOUNDS = (50, 150, 300, 1000)


def user_purchase_stats(orders: DataFrame) -> DataFrame:
    """Compute order count, total spend, average order value and the maximum timestamp string per buyer."""
    return (
        orders.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("total").alias("total_spent"),
            rounded_mean("total").alias("avg_order_value"),
            F.max("timestamp").alias("last_purchase_date"),
        )
    )


def user_engagement(sessions: DataFrame) -> DataFrame:
    """Compute session count, average duration and converted sessions for each user with a session."""
    return (
        sessions.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            rounded_mean("duration_seconds", places=1).alias(
                "avg_session_duration_sec"
            ),
            count_if(is_converted()).alias("converted_sessions"),
        )
    )


def user_activity(
    users: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Join purchase and engagement metrics to every profile. Missing counts and amounts default to 0."""
    zero_fill_cols = [
        "order_count",
        "total_spent",
        "avg_order_value",
        "session_count",
        "converted_sessions",
    ]
    return (
        users.join(user_purchase_stats(orders), "user_id", "left")
        .join(user_engagement(sessions), "user_id", "left")
        .withColumns({name: null_to_zero(name) for name in zero_fill_cols})
    )


def users_with_purchase_summary(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a denormalized ``purchase_summary`` struct to each profile, so user reports need no join."""
    summary = struct(
        null_to_zero("total_spent").alias("total_spent"),
        null_to_zero("order_count").alias("order_count"),
        "last_purchase_date",
    )
    joined = users.join(user_purchase_stats(orders), "user_id", "left")
    return joined.select(
        *users.drop("purchase_summary").columns, summary.alias("purchase_summary")
    )


def refresh_last_active(
    users: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Advance each profile's ``last_active`` to the user's latest order or session start.

    The source system does not keep this field in sync with activity. ``was_stale`` flags the updated rows.
    """
    activity = orders.select("user_id", "timestamp").union(
        sessions.select("user_id", "start_time")
    )
    latest_activity = activity.groupBy("user_id").agg(
        F.max(parse_timestamp("timestamp")).alias("seen")
    )
    is_stale = all_not_null("seen") & ~null_to_false(
        parse_timestamp("last_active") >= col("seen")
    )
    last_active = when(is_stale, time_text("seen")).otherwise(col("last_active"))
    refreshed = users.join(latest_activity, "user_id", "left").withColumns(
        {"last_active": last_active, "was_stale": is_stale}
    )
    return refreshed.drop("seen")


def repurchase_intervals(
    cleaned_orders: DataFrame, max_order_no: int = 10
) -> DataFrame:
    """Count the buyers who place an nth order, and compute the mean days since their previous order.

    Orders numbered ``max_order_no`` or higher are grouped into one row, the only one that can have more orders
    than buyers. Orders with a null user or timestamp are excluded.
    """
    history = scan_by_range(
        cleaned_orders.filter(all_not_null("user_id", "event_ts")).select(
            "user_id", "event_ts", "transaction_id"
        ),
        ["user_id"],
        ["event_ts", "transaction_id"],
        running={"nth": lit(1)},
        previous={"previous_ts": col("event_ts")},
    )
    return history.groupBy(least("nth", lit(max_order_no)).alias("order_no")).agg(
        count_if(col("nth") <= max_order_no).alias("buyer_count"),
        count("*").alias("order_count"),
        (avg(whole_seconds_between("previous_ts", "event_ts")) / DAY).alias(
            "mean_days_since_previous"
        ),
    )


def top_spenders(users: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` known users by total spend, with their city and state."""
    spenders = users.join(user_purchase_stats(orders), "user_id").select(
        "user_id", "geo_data.city", "geo_data.state", "order_count", "total_spent"
    )
    return top_n(spenders, k, desc_nulls_last("total_spent"), "user_id")


def _bucket_index(spend: Column, bounds: Sequence[float]) -> Column:
    return sum(when(spend >= decimal_lit(bound), 1).otherwise(0) for bound in bounds)


def spend_buckets(
    users_with_summary: DataFrame, bounds: Sequence[float] = SPEND_BUCKET_BOUNDS
) -> DataFrame:
    """Compute the user count and mean order count per spend bucket, including non-buyers.

    Each bucket is labelled with its lower bound. Out-of-range spend, whether low or high, goes to the last bucket.
    """
    overflow_label = f"{bounds[-1]}+"
    labels = lit([overflow_label, *map(str, bounds[:-1]), overflow_label])
    bucket = get(labels, _bucket_index(col("total_spent"), bounds))
    return (
        users_with_summary.select(
            "purchase_summary.total_spent", "purchase_summary.order_count"
        )
        .groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("user_count"), avg("order_count").alias("avg_orders"))
        .orderBy(col("bucket").try_cast("double").asc_nulls_last())
    )


def spend_tiers(
    orders: DataFrame, bounds: Sequence[float] = SPEND_TIER_BOUNDS
) -> DataFrame:
    """Count buyers per spend tier, lowest first, including empty tiers. Negative spend falls in the first tier."""
    labels = [
        *(f"${low}-{high}" for low, high in pairwise([0, *bounds])),
        f"${bounds[-1]}+",
    ]
    buyers = user_purchase_stats(orders).select(
        "user_id", _bucket_index(null_to_zero("total_spent"), bounds).alias("level")
    )
    return (
        union_by_name(
            [
                buyers,
                create_label_rows(orders.sparkSession, "level", range(len(labels))),
            ]
        )
        .groupBy("level")
        .agg(count("user_id").alias("customers"))
        .orderBy("level")
        .select(get(lit(labels), "level").alias("tier"), "customers")
    )


def rfm_segments(cleaned_orders: DataFrame, num_bins: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_bins`` on recency, frequency and spend, relative to all buyers.

    A score increases by one for each exact quantile the metric exceeds, so ties get the same score.
    Orders with a null user or timestamp are excluded.
    """
    buyers = materialize(
        cleaned_orders.filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id")
        .agg(
            F.max("event_ts").alias("last_order_ts"),
            count("*").alias("order_count"),
            sum_or_zero("total").alias("total_spent"),
        ),
        "buyers",
    )
    metrics = {
        "recency_score": epoch_seconds("last_order_ts"),
        "frequency_score": col("order_count"),
        "spend_score": col("total_spent"),
    }
    metric_values = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quantiles = exact_quantiles(
        metric_values,
        ["score"],
        "value",
        [Fraction(k, num_bins) for k in range(1, num_bins)],
    )
    cutoffs = {row["score"]: row["lower"] for row in quantiles.take(len(metrics))}
    return buyers.withColumns(
        {
            score_col: sum(
                (
                    (metric > cutoff).cast("int")
                    for cutoff in cutoffs.get(score_col, [])
                ),
                lit(1),
            )
            for score_col, metric in metrics.items()
        }
    )
