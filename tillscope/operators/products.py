"""Product metrics for views, cart adds and purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    map_keys,
    posexplode,
    try_divide,
    unix_date,
    when,
)

from tillscope.functions.columns import (
    count_elements,
    null_to_zero,
    all_not_null,
    sum_or_zero,
)
from tillscope.functions.shop import metric_row_key
from tillscope.functions.times import to_day, parse_timestamp
from tillscope.operators.sales import order_lines
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.ranking import top_n
from tillscope.sources.scratch import materialize

DAILY_METRICS = ("views", "cart_adds", "purchases", "revenue")


def _aggregate_product_sales(orders: DataFrame) -> DataFrame:
    return (
        order_lines(orders)
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("total_quantity_sold"),
            sum_or_zero("subtotal").alias("total_revenue"),
            count("*").alias("times_purchased"),
        )
    )


def _count_product_views(sessions: DataFrame) -> DataFrame:
    views = sessions.select(explode("viewed_products").alias("product_id"))
    return views.groupBy("product_id").agg(count("*").alias("view_count"))


def _get_top_products_with_names(
    metrics: DataFrame, metric_col: str, products: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` products, then join their names. Unknown products are dropped, leaving gaps in the ranks."""
    top_products = top_n(metrics, k, desc(metric_col), asc_nulls_last("product_id"))
    enriched = top_products.join(
        products.select("product_id", col("name").alias("product_name")), "product_id"
    )
    return (
        enriched.select("place", "product_id", "product_name", *metrics.columns[1:])
        .orderBy("place")
        .limit(k)
    )


def top_purchased_products(
    orders: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by units sold, omitting any that are missing from the catalogue."""
    return _get_top_products_with_names(
        _aggregate_product_sales(orders), "total_quantity_sold", products, k
    )


def top_viewed_products(
    sessions: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by view count, omitting any that are missing from the catalogue."""
    return _get_top_products_with_names(
        _count_product_views(sessions), "view_count", products, k
    )


def _rank_in_category(metrics: DataFrame, metric_col: str, rank_col: str) -> DataFrame:
    """Return the rank of each distinct ``metric_col`` value within its category.

    The window runs over distinct values rather than products. Counts that sum to n have at most about
    sqrt(2n) distinct values, so partitions stay small even when one category holds most of the products.
    """
    window = Window.partitionBy("category_id").orderBy(desc(metric_col))
    preceding_count = F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    value_counts = metrics.groupBy("category_id", metric_col).count()
    return value_counts.select(
        "category_id", metric_col, (null_to_zero(preceding_count) + 1).alias(rank_col)
    )


def product_popularity(
    products: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """Rank every catalogue product within its category by views and by units sold. Ties share a rank."""
    metrics = materialize(
        products.join(_count_product_views(sessions), "product_id", "left")
        .join(_aggregate_product_sales(orders), "product_id", "left")
        .select(
            "product_id",
            "category_id",
            null_to_zero("view_count").alias("view_count"),
            null_to_zero("total_quantity_sold").alias("units_sold"),
        ),
        "popularity",
    )
    ranked = metrics.withColumn(
        "units_per_view", try_divide("units_sold", "view_count")
    )
    for metric_col, rank_col in {
        "view_count": "view_rank",
        "units_sold": "sales_rank",
    }.items():
        ranks = _rank_in_category(metrics, metric_col, rank_col)
        ranked = join_dimension(
            ranked, ranks, ["category_id", metric_col], match_nulls=True
        )
    return ranked


def product_activity(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per view, cart entry and order line, with its product, day and metric values.

    Session activity is attributed to the day the session starts. Supports batch and streaming DataFrames.
    """
    viewed = col("viewed_products")
    in_cart = map_keys("cart_contents")
    # Concatenate views and cart entries into one array so that sessions are scanned only once.
    interactions = sessions.select(
        to_day(parse_timestamp("start_time")).alias("day"),
        count_elements(viewed).alias("view_count"),
        concat(coalesce(viewed, array()), coalesce(in_cart, array())).alias("touched"),
    ).select("day", "view_count", posexplode("touched").alias("position", "product_id"))
    is_view = col("position") < col("view_count")
    session_activity = interactions.select(
        "product_id",
        "day",
        when(is_view, 1).alias("views"),
        when(~is_view, 1).alias("cart_adds"),
    )
    order_activity = order_lines(
        orders, to_day(parse_timestamp("timestamp")).alias("day")
    ).select(
        "product_id",
        "day",
        col("quantity").alias("purchases"),
        col("subtotal").alias("revenue"),
    )
    return union_by_name([session_activity, order_activity]).filter(
        all_not_null("product_id", "day")
    )


def daily_metric_aggregates() -> list[Column]:
    """Return expressions that sum the four daily metrics of `product_activity`, defaulting to 0."""
    return [sum_or_zero(metric_col).alias(metric_col) for metric_col in DAILY_METRICS]


def with_metric_key(totals: DataFrame) -> DataFrame:
    """Add ``row_key`` to rows aggregated with `daily_metric_aggregates` and select the serving table's columns."""
    row_key = metric_row_key("product_id", "day").alias("row_key")
    return totals.select(row_key, "product_id", "day", *DAILY_METRICS)


def product_daily_metrics(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate views, cart adds, units sold and revenue per product and day. Days without activity have no row."""
    return with_metric_key(
        product_activity(sessions, orders)
        .groupBy("product_id", "day")
        .agg(*daily_metric_aggregates())
    )


def product_rolling_metrics(
    sessions: DataFrame, orders: DataFrame, days: int = 7
) -> DataFrame:
    """Compute rolling views and revenue for the current and prior periods, per product and day with a view or sale.

    Window frames span calendar days, not rows. Each partition has at most one row per day, regardless of sales volume.
    """
    daily = (
        product_activity(sessions, orders)
        .filter(col("cart_adds").isNull())
        .groupBy("product_id", "day")
        .agg(*daily_metric_aggregates())
    )
    window = Window.partitionBy("product_id").orderBy(unix_date("day"))
    frames = {
        "": window.rangeBetween(1 - days, 0),
        "prior_": window.rangeBetween(1 - 2 * days, -days),
    }
    return daily.select(
        "product_id",
        "day",
        *(
            null_to_zero(F.sum(metric_col).over(frame)).alias(
                f"{prefix}{metric_col}_{days}d"
            )
            for prefix, frame in frames.items()
            for metric_col in ("views", "revenue")
        ),
    )
