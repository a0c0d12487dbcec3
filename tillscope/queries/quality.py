"""Queries that clean the raw data and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillscope.functions.columns import count_elements
from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs.intake import quarantine_orders
from tillscope.operators import cleaning, deliveries, quality
from tillscope.plans.combine import union_by_name
from tillscope.queries import sql_parts as sql
from tillscope.schemas import ENTITY_IDS, ENTITY_TIMES
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed orders with parsed timestamps and defaults for missing values."""
    return cast_decimals_to_double(
        cleaning.clean_transactions(parquet_shop(spark, data_dir).orders).select(
            "transaction_id",
            "session_id",
            "user_id",
            "event_ts",
            count_elements("items.quantity").alias("item_count"),
            "subtotal",
            "discount",
            "total",
            "payment_method",
            "status",
        )
    )


CLEAN_TRANSACTIONS_SQL = f"""
    SELECT transaction_id, session_id, user_id, {sql.time("timestamp")} AS event_ts, len(items)::int AS item_count,
           subtotal::double AS subtotal, coalesce(discount, 0)::double AS discount, total::double AS total,
           payment_method, coalesce(status, 'unknown') AS status
    FROM {sql.CLEANED_ORDERS}
"""


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with a positive duration, parsing timestamps and defaulting a missing conversion status."""
    return cleaning.clean_sessions(parquet_shop(spark, data_dir).sessions).select(
        "session_id",
        "user_id",
        "start_ts",
        "end_ts",
        "duration_seconds",
        count_elements("page_views.view_duration").alias("page_count"),
        "conversion_status",
        "referrer",
    )


CLEAN_SESSIONS_SQL = f"""
    SELECT session_id, user_id, {sql.time("start_time")} AS start_ts, {sql.time("end_time")} AS end_ts,
           duration_seconds, coalesce(len(page_views), 0)::int AS page_count,
           coalesce(conversion_status, 'browsed') AS conversion_status, referrer
    FROM shop_sessions WHERE duration_seconds > 0
"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cleaning would affect orders and sessions, without writing any output."""
    shop = parquet_shop(spark, data_dir)
    return cleaning.cleaning_report(shop.orders, shop.sessions)


def _cleaning_counts_sql(
    entity: str, kept: str, timestamp_col: str, needs_default: str
) -> str:
    return f"""
        SELECT '{entity}' AS entity, count(*) AS raw_rows, count(*) FILTER ({kept}) AS clean_rows,
               raw_rows - clean_rows AS dropped_rows,
               count(*) FILTER ({kept} AND {sql.time(timestamp_col)} IS NULL) AS untimed_rows,
               count(*) FILTER ({kept} AND ({needs_default})) AS defaulted_rows
        FROM shop_{entity}
    """


CLEANING_REPORT_SQL = "UNION ALL".join(
    [
        _cleaning_counts_sql(
            "transactions",
            "total >= 0 AND len(items) > 0",
            "timestamp",
            "discount IS NULL OR status IS NULL",
        ),
        _cleaning_counts_sql(
            "sessions",
            "duration_seconds > 0",
            "start_time",
            "conversion_status IS NULL",
        ),
    ]
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each entity table."""
    return quality.table_counts(parquet_shop(spark, data_dir).entities())


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{entity}' AS table_name, count(*) AS row_count FROM shop_{entity}"
    for entity in ENTITY_IDS
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in each entity table."""
    return union_by_name(
        quality.duplicate_keys(
            df.withColumnRenamed(ENTITY_IDS[entity], "key_value"), ["key_value"]
        ).select(lit(entity).alias("table_name"), "*")
        for entity, df in parquet_shop(spark, data_dir).entities().items()
    )


DUPLICATE_KEYS_SQL = "UNION ALL".join(f"""
    SELECT '{entity}' AS table_name, {key} AS key_value, count(*) AS row_count,
           {"count(DISTINCT chunk_no)" if entity in ("sessions", "transactions") else "NULL::bigint"}
               AS delivery_count
    FROM shop_{entity} GROUP BY {key} HAVING count(*) > 1
    """ for entity, key in ENTITY_IDS.items())


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid orders and read them back as one row per order and violated rule."""
    outputs = quarantine_orders(
        parquet_shop(spark, data_dir).orders, create_scratch_folder(spark, "validation")
    )
    return outputs["quarantined_orders"].select(
        "transaction_id", explode("broken_rules").alias("rule"), "chunk_no"
    )


VALIDATE_ORDERS_SQL = f"""
    WITH by_line AS (
        SELECT transaction_id, sum(subtotal) AS line_sum,
               bool_or(product_id IS NULL OR quantity IS NULL OR unit_price IS NULL OR subtotal IS NULL
                       OR quantity < 1) AS bad_line,
               bool_or(subtotal <> quantity * unit_price) AS line_amount
        FROM {sql.lines(sql.LATEST_ORDERS)} GROUP BY ALL
    ), checked AS (
        SELECT transaction_id, chunk_no, bad_line, line_amount, coalesce(len(items), 0) = 0 AS no_items,
               total IS NULL OR total < 0 AS bad_total, {sql.time("timestamp")} IS NULL AS bad_time,
               subtotal IS DISTINCT FROM coalesce(line_sum, 0) AS order_subtotal,
               total <> subtotal - coalesce(discount, 0) AS order_total
        FROM {sql.LATEST_ORDERS} LEFT JOIN by_line USING (transaction_id)
    )
    SELECT transaction_id, rule, chunk_no
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (transaction_id, chunk_no)) INTO NAME rule VALUE broken)
    WHERE broken
"""


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys for each relationship between entities."""
    return quality.orphan_references(parquet_shop(spark, data_dir))


ORPHAN_REFERENCES_SQL = "UNION ALL".join(
    f"""
    SELECT '{relation}' AS relation, count(*) AS reference_count, count(*) - count(id) AS null_count,
           count(id) FILTER (known IS NULL) AS orphan_count,
           count(DISTINCT id) FILTER (known IS NULL) AS orphan_keys
    FROM (SELECT {foreign_key_expr} AS id FROM shop_{source})
    LEFT JOIN (SELECT DISTINCT {ENTITY_IDS[target]} AS known FROM shop_{target}) ON id = known
    """
    for relation, source, foreign_key_expr, target in [
        ("order_user", "transactions", "user_id", "users"),
        ("session_user", "sessions", "user_id", "users"),
        ("order_session", "transactions", "session_id", "sessions"),
        ("line_product", "transactions", "unnest(items).product_id", "products"),
        ("viewed_product", "sessions", "unnest(viewed_products)", "products"),
        ("cart_product", "sessions", "unnest(map_keys(cart_contents))", "products"),
        ("product_category", "products", "category_id", "categories"),
    ]
)


def reconcile_sessions_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest versions of sessions and orders, reporting matches and mismatches."""
    shop = parquet_shop(spark, data_dir)
    sessions_df = deliveries.latest_sessions(shop.sessions)
    orders_df = deliveries.latest_orders(shop.orders)
    return quality.reconcile_sessions_orders(sessions_df, orders_df)


RECONCILE_SESSIONS_ORDERS_SQL = f"""
    WITH carted AS (
        SELECT session_id, entry.key AS product_id, entry.value.quantity AS units
        FROM (SELECT session_id, unnest(map_entries(cart_contents)) AS entry FROM {sql.LATEST_SESSIONS})
    ), ordered AS (
        SELECT session_id, product_id, sum(quantity) AS units FROM {sql.lines(sql.LATEST_ORDERS)} GROUP BY ALL
    ), compared AS (
        SELECT coalesce(c.session_id, o.session_id) AS session_id, sum(c.units) AS in_cart, sum(o.units) AS bought,
               bool_or(coalesce(c.units, 0) <> coalesce(o.units, 0)) AS differs
        FROM carted c
        FULL JOIN ordered o ON c.session_id = o.session_id AND c.product_id IS NOT DISTINCT FROM o.product_id
        GROUP BY 1
    )
    SELECT session_id, coalesce(orders, 0) AS order_count, coalesce(in_cart, 0)::bigint AS cart_units,
           coalesce(bought, 0)::bigint AS order_units,
           CASE WHEN chunk_no IS NULL THEN 'no_session' WHEN orders IS NULL THEN 'no_order'
                WHEN conversion_status IS DISTINCT FROM 'converted' THEN 'not_converted'
                WHEN differs THEN 'cart_differs' ELSE 'matched' END AS finding
    FROM {sql.LATEST_SESSIONS}
    FULL JOIN (SELECT session_id, count(*) AS orders FROM {sql.LATEST_ORDERS} GROUP BY ALL) USING (session_id)
    LEFT JOIN compared USING (session_id)
    WHERE session_id IS NOT NULL AND (conversion_status = 'converted' OR orders > 0)
"""


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later delivery that changed an order, and what it changed."""
    return cast_decimals_to_double(
        deliveries.order_corrections(parquet_shop(spark, data_dir).orders)
    )


_CHANGED_FIELDS = ", ".join(
    f"if(new.{field} IS DISTINCT FROM old.{field}, '{field}', NULL)"
    for field in "session_id user_id timestamp items subtotal discount total payment_method status".split()
)

ORDER_CORRECTIONS_SQL = f"""
    WITH versions AS (SELECT DISTINCT * FROM shop_transactions)
    SELECT new.transaction_id, new.chunk_no, old.chunk_no AS previous_chunk_no,
           concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields, old.status AS previous_status, new.status,
           (new.total - old.total)::double AS total_change
    FROM versions new ASOF JOIN versions old ON new.transaction_id = old.transaction_id AND new.chunk_no > old.chunk_no
    WHERE changed_fields <> ''
"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delay in days for orders and sessions, to guide a stream's allowed lateness."""
    shop = parquet_shop(spark, data_dir)
    return union_by_name(
        deliveries.delivery_lateness(shop.dataset(entity), timestamp_col).select(
            lit(entity).alias("entity"), "*"
        )
        for entity, timestamp_col in ENTITY_TIMES.items()
    )


DELIVERY_LATENESS_SQL = "UNION ALL".join(f"""(
    WITH dated AS (SELECT chunk_no, {sql.time(timestamp_col)}::date AS day FROM shop_{entity} WHERE day IS NOT NULL)
    SELECT '{entity}' AS entity, days_late, count(*) AS row_count,
           sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_within
    FROM (
        SELECT greatest((SELECT max(day) FROM dated WHERE chunk_no < own.chunk_no) - day, 0)::int AS days_late
        FROM dated own
    )
    GROUP BY days_late
    )""" for entity, timestamp_col in ENTITY_TIMES.items())
