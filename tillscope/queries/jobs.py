"""Queries that run a batch job end to end and return its main output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs import (
    batch,
    chart_data,
    entity_store,
    export,
    lifetime_value,
    purchase_summary,
    refresh,
    serving_tables,
    sql_analytics,
)
from tillscope.operators.lifetime_value import flatten_clv
from tillscope.plans.combine import union_by_name
from tillscope.queries import customers, lookups, products, quality, sales, traffic
from tillscope.queries import sql_parts as sql
from tillscope.queries.replay import export_json_folder, split_into_loads
from tillscope.schemas import ENTITY_IDS
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop


def batch_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on a JSON export of the tables and return its cleaning report."""
    json_dir = export_json_folder(spark, data_dir, "transactions", "sessions", "users")
    return batch.run(spark, json_dir, create_scratch_folder(spark, "batch"))[
        "cleaning_report"
    ]


BATCH_PROCESSING_JOB_SQL = quality.CLEANING_REPORT_SQL


def sql_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL analytics job on a JSON export of the tables and return revenue by category."""
    return cast_decimals_to_double(
        sql_analytics.run(spark, export_json_folder(spark, data_dir))[
            "revenue_by_category"
        ]
    )


SQL_ANALYTICS_JOB_SQL = sales.REVENUE_BY_CATEGORY_SQL


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer lifetime value job on a JSON export of the tables and return its flattened output."""
    json_dir = export_json_folder(spark, data_dir, "transactions", "sessions", "users")
    clv_df = lifetime_value.run(spark, json_dir, create_scratch_folder(spark, "value"))[
        "clv_results"
    ]
    return cast_decimals_to_double(flatten_clv(clv_df))


CUSTOMER_LIFETIME_VALUE_JOB_SQL = customers.CUSTOMER_LIFETIME_VALUE_SQL


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entity store from a JSON export of the tables and return the load audit."""
    json_dir = export_json_folder(spark, data_dir)
    return entity_store.run_load(
        spark, json_dir, create_scratch_folder(spark, "store")
    )["load_audit"]


DOCUMENT_STORE_LOAD_SQL = "UNION ALL".join(
    f"""
    SELECT '{entity}' AS table_name, count(*) AS row_count, count(DISTINCT {ENTITY_IDS[entity]}) AS distinct_ids,
           {sql.total(embedded_count_expr, "bigint")} AS embedded_count
    FROM shop_{entity} own
    """
    for entity, embedded_count_expr in {
        "categories": "len(subcategories)",
        "products": "len(price_history)",
        "users": "(SELECT count(*) FROM shop_transactions t WHERE t.user_id = own.user_id)",
        "transactions": "len(items)",
        "sessions": "len(page_views)",
    }.items()
)


def document_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the entity store, run its reports, and return revenue by category and month."""
    store_dir = create_scratch_folder(spark, "store")
    entity_store.store_entities(parquet_shop(spark, data_dir), store_dir)
    return cast_decimals_to_double(
        entity_store.run_reports(spark, store_dir)["revenue_by_category_month"]
    )


DOCUMENT_REPORTS_JOB_SQL = sales.REVENUE_BY_CATEGORY_MONTH_SQL


def keyed_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables from a JSON export and return the stored daily product metrics."""
    json_dir = export_json_folder(spark, data_dir, "transactions", "sessions")
    reports = serving_tables.run_load(
        spark, json_dir, create_scratch_folder(spark, "serving")
    )
    return cast_decimals_to_double(reports["product_daily_metrics"])


KEYED_TABLES_LOAD_SQL = products.PRODUCT_DAILY_METRICS_SQL


def keyed_lookups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the serving tables, run the default lookups, and return the product's daily metrics."""
    shop = parquet_shop(spark, data_dir)
    serving_dir = create_scratch_folder(spark, "serving")
    serving_tables.upsert_serving_tables(shop.sessions, shop.orders, serving_dir)
    return cast_decimals_to_double(
        serving_tables.run_lookups(spark, serving_dir)["product_metrics"]
    )


KEYED_LOOKUPS_JOB_SQL = lookups.PRODUCT_METRICS_RANGE_SQL


def chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on a JSON export of the tables and return the data points for all four charts."""
    json_dir = export_json_folder(
        spark, data_dir, "transactions", "sessions", "products", "categories"
    )
    charts = chart_data.run(spark, json_dir, create_scratch_folder(spark, "charts"))
    return union_by_name(
        df.select(lit(chart).alias("chart"), "*") for chart, df in charts.items()
    )


CHART_DATA_JOB_SQL = f"""
    SELECT 'category' AS chart, category_name AS label, revenue AS value FROM ({sales.TOP_CATEGORIES_SQL})
    UNION ALL SELECT 'month', month, revenue FROM ({sales.MONTHLY_REVENUE_SQL})
    UNION ALL SELECT 'tier', tier, customers FROM ({customers.SPEND_TIERS_SQL})
    UNION ALL SELECT 'device', device_type, 100 * converted_sessions / total_sessions
    FROM ({traffic.CONVERSION_BY_DEVICE_SQL})
"""


def dataset_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five entities as JSON and return the report built by reading the files back."""
    return cast_decimals_to_double(
        export.run(spark, data_dir, create_scratch_folder(spark, "export"))[
            "export_report"
        ]
    )


def full_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run half of a full refresh, resume it in a second run, and return the derived tables' row counts."""
    json_dir = export_json_folder(spark, data_dir)
    output_dir = create_scratch_folder(spark, "refresh")
    first_run = refresh.Refresh(spark, json_dir, output_dir)
    first_run.advance(max_steps=len(first_run.open_steps()) // 2 + 1)
    return refresh.run(spark, json_dir, output_dir)["table_counts"]


FULL_REFRESH_WITH_RESTART_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in {
        "cleaned_transactions": quality.CLEAN_TRANSACTIONS_SQL,
        "cleaned_sessions": quality.CLEAN_SESSIONS_SQL,
        "users": customers.USERS_WITH_PURCHASE_SUMMARY_SQL,
        "clv_results": customers.CUSTOMER_LIFETIME_VALUE_SQL,
        "user_sessions": lookups.UPSERT_USER_SESSIONS_SQL,
        "product_daily_metrics": products.PRODUCT_DAILY_METRICS_SQL,
    }.items()
)


def incremental_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all order deliveries in incremental loads and return the stored purchase summary."""
    summary_dir = create_scratch_folder(spark, "summary")
    for batch_df in split_into_loads(parquet_shop(spark, data_dir).orders):
        purchase_summary.apply_deliveries(batch_df, summary_dir)
    return cast_decimals_to_double(
        purchase_summary.summary_table(spark, summary_dir).read()
    )


INCREMENTAL_PURCHASE_SUMMARY_SQL = f"""
    SELECT user_id, count(*) AS order_count, {sql.total("total")} AS total_spent,
           max({sql.time("timestamp")}) AS last_purchase_ts
    FROM {sql.LATEST_ORDERS} WHERE user_id IS NOT NULL GROUP BY ALL
"""
