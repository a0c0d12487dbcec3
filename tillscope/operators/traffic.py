"""Site traffic metrics: peak concurrency and audience estimates from fixed-size, mergeable sketches."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.columns import null_to_zero, all_not_null, sum_or_zero
from tillscope.functions.shop import PRODUCT_PAGE, device_type
from tillscope.functions.times import to_day, moment, parse_timestamp, to_week_start
from tillscope.plans.combine import roll_up
from tillscope.plans.ordered import scan_by_range

# 2^14 registers give distinct counts a standard error of 0.8%, in about 8 kB.
_HLL_PRECISION = 14


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return each day's number of sessions started, peak concurrency and the time the peak was first reached.

    Concurrency is measured at session starts. A session is open from its start (inclusive) to its end (exclusive).
    """
    intervals = sessions.select(
        parse_timestamp("start_time").alias("start"),
        parse_timestamp("end_time").alias("end"),
    )
    boundary_counts = (
        intervals.filter(col("end") > col("start"))
        .select(posexplode(array("start", "end")).alias("side", "at"))
        .groupBy("at")
        .agg(
            count_if(col("side") == 0).alias("starts"),
            count_if(col("side") == 1).alias("ends"),
        )
    )
    return (
        scan_by_range(
            boundary_counts, [], ["at"], running={"open": col("starts") - col("ends")}
        )
        .filter(col("starts") > 0)
        .groupBy(to_day("at").alias("day"))
        .agg(
            F.sum("starts").alias("started_sessions"),
            F.max("open").alias("peak_sessions"),
            min_by("at", struct(-col("open"), "at")).alias("peak_ts"),
        )
    )


def _user_sketch() -> Column:
    """Aggregate user ids into an HLL sketch. Ids are hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(xxhash64("user_id"), _HLL_PRECISION).alias("users")


def _estimate_distinct_users(sketches: Column | str) -> Column:
    return null_to_zero(
        hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))
    )


def daily_user_sketches(page_events: DataFrame) -> DataFrame:
    """Build one HLL sketch of active users per day. The sketches can be merged to estimate any date range."""
    return (
        page_events.filter(all_not_null("user_id", "ts"))
        .groupBy(to_day("ts").alias("day"))
        .agg(_user_sketch())
    )


def active_users_between(
    sketches: DataFrame, start: str | date, end: str | date
) -> DataFrame:
    """Return one row with the estimated ``active_users`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    in_range = (col("day") >= to_day(moment(start))) & (
        col("day") < to_day(moment(end))
    )
    return sketches.filter(in_range).agg(
        _estimate_distinct_users("users").alias("active_users")
    )


def approx_active_users(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active users over the trailing windows ending on each day in `daily_user_sketches`."""
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("day"))
        .agg(
            F.min(age).alias("age"),
            *(
                _estimate_distinct_users(when(age < n, col("users"))).alias(
                    f"users_{n}d"
                )
                for n in window_days
            ),
        )
        .filter(age == 0)
        .drop("age")
    )


def approx_product_reach(sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Return exact view counts and approximate distinct viewers per product, per category and overall."""
    per_product = (
        sessions.filter(all_not_null("user_id"))
        .select("user_id", explode("viewed_products").alias("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("views"), _user_sketch())
        .join(products.select("product_id", "category_id"), "product_id")
    )
    return roll_up(
        per_product,
        {"category": "category_id", "product": "product_id"},
        sum_or_zero("views").alias("view_count"),
        _estimate_distinct_users("users").alias("viewers"),
    ).select("level", "category_id", "product_id", "view_count", "viewers")


def approx_dwell_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate dwell time percentiles in seconds per page type and device, with rank error at most ``1 / accuracy``."""
    pages = inline(arrays_zip("page_views.page_type", "page_views.view_duration"))
    views = sessions.select(
        device_type(), pages.alias("page_type", "view_duration")
    ).filter("view_duration >= 0")
    quantiles = percentile_approx(
        "view_duration", [percentile / 100 for percentile in percentiles], accuracy
    )
    return views.groupBy("page_type", "device_type").agg(
        count("*").alias("view_count"),
        *(
            quantiles[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
        F.max("view_duration").alias("max_seconds"),
    )


def approx_heavy_products(
    page_events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the products with at least ``min_share`` of a week's product page hits, with estimated hit counts.

    There are no false negatives, and no product below ``min_share - tolerance`` is reported. Each task emits one
    frequent-items sketch per week, so the shuffle does not grow with the catalogue.
    """
    share_threshold = min_share - tolerance / 2
    # A sketch that tracks n items has an error below 3/n of all hits, which must stay within half the tolerance.
    max_items_tracked = ceil(6 / tolerance)
    top_k = ceil(1 / (min_share - tolerance))
    return (
        page_events.filter(
            (col("page_type") == PRODUCT_PAGE) & all_not_null("product_id", "ts")
        )
        .groupBy(to_week_start("ts").alias("week_start"))
        .agg(
            count("*").alias("week_hits"),
            call_function(
                "approx_top_k", "product_id", lit(top_k), lit(max_items_tracked)
            ).alias("leaders"),
        )
        .select(
            "week_start",
            "week_hits",
            inline("leaders").alias("product_id", "estimated_hits"),
        )
        .filter(col("estimated_hits") >= share_threshold * col("week_hits"))
        .select("week_start", "product_id", "week_hits", "estimated_hits")
    )
