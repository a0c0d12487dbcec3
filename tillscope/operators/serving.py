"""Serving table transformations, and lookups by user, product and time.

Lookups filter on stored columns rather than on derived ones, so Parquet statistics can skip files.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, desc

from tillscope.functions.columns import all_of, count_elements, all_not_null
from tillscope.functions.shop import cart_value, device_type, session_row_key
from tillscope.functions.times import (
    to_day,
    moment,
    to_year_month,
    parse_timestamp,
    time_text,
)
from tillscope.plans.ranking import first_per_key, top_per_key

# When sessions share a row key, deduplication keeps the one with the highest values in these columns.
SESSION_PRECEDENCE = ("chunk_no", "session_id")


def user_sessions(sessions: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flatten sessions into rows whose ``row_key`` sorts each user's newest session first.

    No rows are dropped. The key is null without a user id or a valid start time. ``extra_cols`` are appended.
    """
    return sessions.select(
        session_row_key("user_id", parse_timestamp("start_time")).alias("row_key"),
        "user_id",
        "session_id",
        "start_time",
        "end_time",
        "duration_seconds",
        device_type(),
        "referrer",
        "geo_data.*",
        "conversion_status",
        count_elements("cart_contents").alias("cart_item_count"),
        "chunk_no",
        *extra_cols,
    )


def keyed_sessions(sessions: DataFrame, all_versions: bool = False) -> DataFrame:
    """Return the rows of `user_sessions` that have a row key, with their `cart_value`.

    Sessions are deduplicated to their last version within each source file. Callers that rank the rows anyway can set
    ``all_versions`` to keep every version with its ``record_no``, which saves a shuffle.
    """
    extra_cols = [cart_value()]
    if all_versions:
        extra_cols.append(col("record_no"))
    elif "record_no" in sessions.columns:
        sessions = first_per_key(
            sessions,
            ["session_id", "user_id", "start_time", "chunk_no"],
            desc("record_no"),
        )
    return user_sessions(
        sessions.filter(all_not_null("user_id", parse_timestamp("start_time"))),
        *extra_cols,
    )


def served_sessions(sessions: DataFrame) -> DataFrame:
    """Return the rows of `user_sessions` deduplicated to one per row key, as a keyed table would serve them."""
    return first_per_key(
        keyed_sessions(sessions), ["row_key", "user_id"], *map(desc, SESSION_PRECEDENCE)
    )


def recent_sessions(
    serving_df: DataFrame, user_id: str | None = None, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` served sessions for ``user_id``, or for every user. Null strings become empty."""
    if user_id is not None:
        serving_df = serving_df.filter(col("user_id") == user_id)
    latest = top_per_key(
        serving_df, ["user_id"], limit, parse_timestamp("start_time").desc()
    )
    output_cols = ["session_id", "start_time", "device_type", "conversion_status"]
    return latest.select("user_id", "place", "row_key", *output_cols).fillna(
        "", output_cols
    )


def product_metrics_range(
    metrics: DataFrame, product_id: str, start: str | date, end: str | date
) -> DataFrame:
    """Return one product's daily metrics from ``start`` (inclusive) to ``end`` (exclusive), sorted by day."""
    in_range = (col("day") >= to_day(moment(start))) & (
        col("day") < to_day(moment(end))
    )
    filtered = metrics.filter((col("product_id") == product_id) & in_range)
    return filtered.drop("product_id", "day").orderBy("row_key")


def find_transactions(
    orders: DataFrame,
    user_id: str | None = None,
    start: str | date | None = None,
    end: str | date | None = None,
    product_id: str | None = None,
) -> DataFrame:
    """Return the orders that match all given filters, with their parsed timestamp. ``end`` is exclusive.

    Valid timestamp strings sort chronologically, so the time range is also pushed down to the stored strings, and
    to the ``month`` partitions if the table has them.
    """
    has_month_column = "month" in orders.columns
    conditions = []
    if user_id is not None:
        conditions.append(col("user_id") == user_id)
    if product_id is not None:
        conditions.append(array_contains("items.product_id", product_id))
    if start is not None:
        conditions += [
            col("timestamp") >= time_text(moment(start)),
            col("event_ts") >= moment(start),
        ]
        if has_month_column:
            conditions.append(col("month") >= to_year_month(moment(start)))
    if end is not None:
        conditions += [
            col("timestamp") < time_text(moment(end)),
            col("event_ts") < moment(end),
        ]
        if has_month_column:
            conditions.append(col("month") <= to_year_month(moment(end)))
    return orders.withColumn("event_ts", parse_timestamp("timestamp")).filter(
        all_of(conditions)
    )


def find_sessions(
    sessions: DataFrame, user_id: str | None = None, viewed: str | None = None
) -> DataFrame:
    """Filter sessions by user, by viewed product, or by both."""
    if user_id is not None:
        sessions = sessions.filter(col("user_id") == user_id)
    if viewed is not None:
        sessions = sessions.filter(array_contains("viewed_products", viewed))
    return sessions
