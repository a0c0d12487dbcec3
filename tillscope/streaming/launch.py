"""Entry point for running file-based streaming jobs."""

from functools import partial

from pyspark.sql import SparkSession

from tillscope.jobs import Reports
from tillscope.jobs.entity_store import load_stored_shop
from tillscope.jobs.serving_tables import metrics_table
from tillscope.sources.tables import Shop
from tillscope.streaming import counters, orders, visits
from tillscope.streaming.runtime import read_file_stream


def run(
    spark: SparkSession,
    job: str,
    incoming_dir: str,
    store_dir: str,
    output_dir: str,
    interval: str = "",
    indented: bool = False,
) -> Reports:
    """Run a streaming job on incoming JSON files, resuming from its last checkpoint.

    The jobs are product-metrics, category-revenue, customer-value, order-ingest, session-match,
    abandoned-carts and user-visits. Files are read from the transactions, sessions and page_events subfolders of
    ``incoming_dir``, as JSON Lines or single-line arrays, or with ``indented`` as arrays that may span lines. With a
    trigger ``interval`` such as '1 minute', the job keeps running. Otherwise it processes all available files and
    stops. Users and the catalogue are a snapshot of the entity store at startup, so restart the job after reloading
    the store.
    """
    streams = Shop(
        lambda name: read_file_stream(
            spark, f"{incoming_dir}/{name}", name, indented=indented
        )
    )
    store = load_stored_shop(spark, store_dir)
    match job:
        case "product-metrics":
            start_query = partial(
                counters.start_product_daily_metrics, streams.sessions, streams.orders
            )
            read_output = metrics_table(spark, output_dir).read
        case "category-revenue":
            start_query = partial(
                counters.start_category_revenue,
                streams.orders,
                store.products,
                store.categories,
            )
            read_output = counters.category_revenue_table(spark, output_dir).read
        case "customer-value":
            start_query = partial(
                counters.start_customer_value,
                streams.orders,
                streams.sessions,
                store.users,
            )
            read_output = counters.customer_value_table(spark, output_dir).read
        case "order-ingest":
            start_query = partial(orders.start_order_ingest, streams.orders)
            read_output = orders.ingested_orders_table(spark, output_dir).read
        case "session-match":
            start_query = partial(
                orders.start_session_order_match, streams.orders, streams.sessions
            )
            read_output = partial(orders.session_order_matches, spark, output_dir)
        case "abandoned-carts":
            start_query = partial(
                visits.start_abandoned_carts, streams.page_events, store.products
            )
            read_output = visits.abandoned_carts_table(spark, output_dir).read
        case "user-visits":
            start_query = partial(visits.start_user_visits, streams.page_events)
            read_output = visits.user_visits_table(spark, output_dir).read
        case _:
            raise ValueError(f"Unknown streaming job {job!r}.")
    start_query(output_dir, interval or None).awaitTermination()
    return {job: read_output()}
