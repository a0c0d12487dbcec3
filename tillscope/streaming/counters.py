"""Streaming aggregations of daily product metrics, hourly category revenue and customer value.

Each micro-batch upserts only the aggregates that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.columns import null_to_zero, all_not_null, sum_or_zero
from tillscope.functions.money import MONEY_SUM_TYPE, rounded_mean
from tillscope.functions.times import parse_timestamp
from tillscope.jobs.serving_tables import metrics_table
from tillscope.operators.lifetime_value import DEFAULT_CLV_FORMULA, ClvFormula
from tillscope.operators.products import (
    daily_metric_aggregates,
    product_activity,
    with_metric_key,
)
from tillscope.operators.sales import order_lines, with_category_name
from tillscope.plans.combine import union_by_name
from tillscope.sources.keyed_table import KeyedTable
from tillscope.streaming.runtime import (
    start_foreach_batch,
    start_upserts,
    upsert_batch,
    with_event_time,
)


def start_product_daily_metrics(
    sessions: DataFrame,
    orders: DataFrame,
    folder: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the ``product_daily_metrics`` table.

    ``lateness`` sets a watermark delay, such as '7 days'. State for older days is evicted and their late rows dropped.
    """
    activity = with_event_time(
        product_activity(sessions, orders), col("day").cast("timestamp_ntz"), lateness
    )
    totals = activity.groupBy(F.window("event_time", "1 day"), "product_id", "day").agg(
        *daily_metric_aggregates()
    )
    return start_upserts(
        with_metric_key(totals), metrics_table(orders.sparkSession, folder), interval
    )


def category_revenue_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``category_revenue`` table, keyed by window start and category name."""
    schema = f"window_start timestamp_ntz, category_name string, revenue {MONEY_SUM_TYPE}, units_sold bigint"
    return KeyedTable(
        spark, f"{folder}/category_revenue", schema, ["window_start", "category_name"]
    )


def start_category_revenue(
    orders: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    folder: str,
    interval: str | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Start a query that maintains category revenue over sliding windows. ``window`` must be a multiple of ``slide``.

    The output table is small, so it also holds the state: each batch is added to the stored windows it affects.
    Order lines are pre-aggregated by product and slide interval so that bestsellers do not skew the catalogue join.
    """
    table = category_revenue_table(orders.sparkSession, folder)
    lines = order_lines(orders, parse_timestamp("timestamp").alias("order_ts")).select(
        "order_ts",
        "product_id",
        col("subtotal").alias("revenue"),
        col("quantity").alias("units_sold"),
    )
    aggs = [sum_or_zero(metric).alias(metric) for metric in ("revenue", "units_sold")]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        product_totals = batch.groupBy(
            F.window("order_ts", slide)["start"].alias("slot"), "product_id"
        ).agg(*aggs)
        increments = with_category_name(
            product_totals, products, categories
        ).withColumns(
            {
                "window_start": F.window("slot", window, slide)["start"],
                "is_new": lit(True),
            }
        )
        grouped = union_by_name([increments, table.read(before_load=batch_id)]).groupBy(
            *table.keys
        )
        upsert_batch(
            table,
            batch_id,
            grouped.agg(*aggs, bool_or("is_new").alias("is_new")).filter("is_new"),
        )

    return start_foreach_batch(lines, table, interval, process_batch)


def customer_value_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``customer_value`` table, with one row per known user who has an order or a session."""
    schema = f"""
        user_id string, order_count bigint, session_count bigint,
        total_spent {MONEY_SUM_TYPE}, avg_order_value {MONEY_SUM_TYPE}, estimated_annual_clv {MONEY_SUM_TYPE}
    """
    return KeyedTable(spark, f"{folder}/customer_value", schema, ["user_id"])


def start_customer_value(
    orders: DataFrame,
    sessions: DataFrame,
    users: DataFrame,
    folder: str,
    interval: str | None = None,
    formula: ClvFormula = DEFAULT_CLV_FORMULA,
) -> StreamingQuery:
    """Start a query that maintains each active user's estimated annual CLV. State is a few aggregates per user."""
    activity = union_by_name(
        [
            orders.select("user_id", "total", lit(True).alias("is_order")),
            sessions.select("user_id", lit(False).alias("is_order")),
        ]
    )
    user_metrics = (
        activity.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            count_if("is_order").alias("order_count"),
            count_if(~col("is_order")).alias("session_count"),
            sum_or_zero("total").alias("total_spent"),
            null_to_zero(rounded_mean("total")).alias("avg_order_value"),
        )
        .withColumns(formula.columns())
    )
    table = customer_value_table(orders.sparkSession, folder)
    return start_upserts(
        user_metrics,
        table,
        interval,
        lambda batch: batch.join(users, "user_id", "left_semi"),
    )
