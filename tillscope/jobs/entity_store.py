"""The entity store: the five entities as nested Parquet tables, clustered by their common lookup keys."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tillscope.functions.columns import count_elements, all_not_null, sum_or_zero
from tillscope.functions.money import MONEY_SUM_TYPE
from tillscope.jobs import Reports
from tillscope.operators.customers import spend_buckets, users_with_purchase_summary
from tillscope.operators.products import top_purchased_products, top_viewed_products
from tillscope.operators.quality import duplicate_keys
from tillscope.operators.sales import order_month, revenue_by_category_month
from tillscope.operators.serving import find_sessions, find_transactions
from tillscope.plans.combine import union_by_name
from tillscope.plans.concurrency import run_concurrently
from tillscope.schemas import ENTITY_IDS, SCHEMAS
from tillscope.sources import versions
from tillscope.sources.json_files import read_entity
from tillscope.sources.parquet import read_table, write_clustered
from tillscope.sources.scratch import staged
from tillscope.sources.tables import Shop

_LOOKUP_KEYS = {
    "categories": ["category_id"],
    "products": ["category_id", "product_id"],
    "users": ["user_id"],
    "transactions": ["user_id", "timestamp"],
    "sessions": ["user_id", "start_time"],
}

_PURCHASE_SUMMARY = f"struct<total_spent: {MONEY_SUM_TYPE}, order_count: bigint, last_purchase_date: string>"
_STORED_SCHEMAS = SCHEMAS | {
    "users": f"{SCHEMAS['users']}, purchase_summary {_PURCHASE_SUMMARY}",
    "transactions": f"{SCHEMAS['transactions']}, record_no int, month string",
    "sessions": f"{SCHEMAS['sessions']}, record_no int",
}


def load_stored_shop(spark: SparkSession, store_dir: str) -> Shop:
    """Load the entity store, where users include ``purchase_summary`` and orders include ``month``."""
    return Shop(
        lambda entity: read_table(
            spark, f"{store_dir}/{entity}", _STORED_SCHEMAS[entity]
        )
    )


@contextmanager
def parsed_once(spark: SparkSession, input_dir: str) -> Iterator[Shop]:
    """Yield a Shop that stages each JSON entity as Parquet on first use, so repeated reads avoid reparsing."""
    with ExitStack() as stack:
        yield Shop(
            lambda entity: stack.enter_context(
                staged(read_entity(spark, input_dir, entity), spark)
            )
        )


def require_unique_users(users: DataFrame) -> None:
    """Raise ValueError if any non-null user id is duplicated."""
    duplicates = duplicate_keys(
        users.filter(all_not_null("user_id")), ["user_id"]
    ).take(5)
    if duplicates:
        raise ValueError(
            f"User ids must be unique, but some repeat: {[row['user_id'] for row in duplicates]}"
        )


def store_entity(shop: Shop, entity: str, store_dir: str) -> DataFrame:
    """Overwrite one entity table and return it.

    Orders are partitioned by month, with unparseable timestamps in the 'unknown' partition. Purchase summaries
    are computed from the stored orders, so orders must be written before users.
    """
    df = shop.dataset(entity)
    if entity == "users":
        df = users_with_purchase_summary(
            df, load_stored_shop(df.sparkSession, store_dir).orders
        )
    return _write_entity(df, entity, store_dir, versions.publish)


def store_entities(shop: Shop, store_dir: str) -> None:
    """Overwrite all five entity tables, or none if a user id is duplicated, a file is unreadable or a write fails."""
    require_unique_users(shop.users)
    with versions.together() as publish:

        def copy_entity(entity: str) -> DataFrame:
            return _write_entity(shop.dataset(entity), entity, store_dir, publish)

        def write_orders_and_users() -> None:
            _write_entity(
                users_with_purchase_summary(shop.users, copy_entity("transactions")),
                "users",
                store_dir,
                publish,
            )

        copy_tasks = {
            entity: partial(copy_entity, entity)
            for entity in ("sessions", "products", "categories")
        }
        run_concurrently({"users": write_orders_and_users} | copy_tasks)


def _write_entity(
    df: DataFrame, entity: str, store_dir: str, publish: versions.Publisher
) -> DataFrame:
    partition_cols = []
    if entity == "transactions":
        df = df.withColumn("month", coalesce(order_month(), lit("unknown")))
        partition_cols = ["month"]
    return write_clustered(
        df, f"{store_dir}/{entity}", _LOOKUP_KEYS[entity], partition_cols, publish
    )


def load_audit(store: Shop) -> DataFrame:
    """Count the rows, distinct ids and nested records of each entity table.

    For users, the nested count is the number of orders in their purchase summaries.
    """
    nested_counts = {
        "categories": count_elements("subcategories"),
        "products": count_elements("price_history"),
        "users": col("purchase_summary.order_count"),
        "transactions": count_elements("items.quantity"),
        "sessions": count_elements("page_views.view_duration"),
    }
    return union_by_name(
        df.agg(
            lit(entity).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(ENTITY_IDS[entity]).alias("distinct_ids"),
            sum_or_zero(nested_counts[entity]).alias("embedded_count"),
        )
        for entity, df in store.entities().items()
    )


def run_load(spark: SparkSession, input_dir: str, store_dir: str) -> Reports:
    """Fully refresh the entity store from JSON files, without cleaning, and audit the loaded tables."""
    with parsed_once(spark, input_dir) as shop:
        store_entities(shop, store_dir)
    return {"load_audit": load_audit(load_stored_shop(spark, store_dir))}


def run_reports(spark: SparkSession, store_dir: str) -> Reports:
    """Report product popularity, monthly category revenue and spend buckets from the entity store."""
    store = load_stored_shop(spark, store_dir)
    return {
        "top_purchased_products": top_purchased_products(store.orders, store.products),
        "top_viewed_products": top_viewed_products(store.sessions, store.products),
        "revenue_by_category_month": revenue_by_category_month(
            store.orders, store.products, store.categories
        ),
        "spend_buckets": spend_buckets(store.users),
    }


def run_search(
    spark: SparkSession,
    store_dir: str,
    user_id: str = "",
    product_id: str = "",
    start: str = "",
    end: str = "",
) -> Reports:
    """Search the stored orders and sessions by user, product or both.

    ``start`` and ``end`` are ISO-8601 dates or timestamps that filter the orders; ``end`` is exclusive.
    """
    store = load_stored_shop(spark, store_dir)
    user_id = user_id or None
    product_id = product_id or None
    return {
        "orders": find_transactions(
            store.orders, user_id, start or None, end or None, product_id
        ),
        "sessions": find_sessions(store.sessions, user_id, product_id),
    }
