"""Queries on orders and revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.operators import sales
from tillscope.operators.deliveries import latest_orders
from tillscope.queries import sql_parts as sql
from tillscope.sources.tables import parquet_shop


def transaction_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode orders into one row per line item, without deduplicating order versions."""
    return cast_decimals_to_double(
        sales.transaction_items(parquet_shop(spark, data_dir).orders)
    )


TRANSACTION_ITEMS_SQL = f"""
    SELECT transaction_id, user_id, timestamp, total::double AS total, line_no, product_id, quantity,
           unit_price::double AS unit_price, subtotal::double AS subtotal
    FROM {sql.lines()}
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item revenue and units sold by category name."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        sales.revenue_by_category(shop.orders, shop.products, shop.categories)
    )


REVENUE_BY_CATEGORY_SQL = f"""
    SELECT category_name, sum(subtotal)::double AS total_revenue, sum(quantity)::bigint AS units_sold
    FROM {sql.CATEGORY_LINES} GROUP BY ALL
"""


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item revenue and units sold by category name and month."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        sales.revenue_by_category_month(shop.orders, shop.products, shop.categories)
    )


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
    SELECT category_name, strftime(order_ts, '%Y-%m') AS year_month,
           {sql.total("subtotal")} AS revenue, {sql.total("quantity", "bigint")} AS units_sold
    FROM {sql.CATEGORY_LINES} GROUP BY ALL
"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten category names by line item revenue."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        sales.top_categories(shop.orders, shop.products, shop.categories)
    )


TOP_CATEGORIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY revenue DESC, category_name NULLS LAST)::int AS place, *
    FROM (SELECT category_name, {sql.total("subtotal")} AS revenue FROM {sql.CATEGORY_LINES} GROUP BY ALL)
    QUALIFY place <= 10
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order totals by month."""
    return cast_decimals_to_double(
        sales.monthly_revenue(parquet_shop(spark, data_dir).orders)
    )


MONTHLY_REVENUE_SQL = f"""
    SELECT {sql.month("timestamp")} AS month, {sql.total("total")} AS revenue
    FROM shop_transactions GROUP BY ALL
"""


def aov_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value and order count by month and payment method."""
    return cast_decimals_to_double(
        sales.aov_by_payment_month(parquet_shop(spark, data_dir).orders)
    )


AOV_BY_PAYMENT_MONTH_SQL = f"""
    SELECT {sql.month("timestamp")} AS month, payment_method,
           {sql.rounded_mean("total")}::double AS avg_order_value, count(*) AS num_orders
    FROM shop_transactions GROUP BY ALL
"""


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up estimated gross profit by subcategory, category and grand total, using each order's latest version."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        sales.margin_rollup(latest_orders(shop.orders), shop.products, shop.categories)
    )


MARGIN_ROLLUP_SQL = f"""
    SELECT ['subcategory', 'category', NULL, 'all'][grouping(category_id, subcategory_id) + 1] AS level,
           category_id, subcategory_id, {sql.total("subtotal")} AS revenue,
           {sql.total("subtotal * margin")} AS gross_profit,
           {sql.total("CASE WHEN margin IS NULL THEN subtotal END")} AS revenue_without_margin
    FROM (
        SELECT category_id, subcategory_id, subtotal,
               [s.profit_margin FOR s IN c.subcategories IF s.subcategory_id = p.subcategory_id][1] AS margin
        FROM {sql.lines(sql.LATEST_ORDERS)}
        JOIN shop_products p USING (product_id) JOIN shop_categories c USING (category_id)
        WHERE subtotal IS NOT NULL
    )
    GROUP BY ROLLUP (category_id, subcategory_id)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products with positive revenue and compute their cumulative share, using each order's latest version."""
    return cast_decimals_to_double(
        sales.revenue_concentration(latest_orders(parquet_shop(spark, data_dir).orders))
    )


REVENUE_CONCENTRATION_SQL = f"""
    SELECT product_id, earned::double AS revenue, row_number() OVER best AS place,
           (sum(earned) OVER best)::double AS running_revenue,
           (sum(earned) OVER best)::double / (sum(earned) OVER ())::double AS running_share
    FROM (SELECT product_id, sum(subtotal) AS earned FROM {sql.lines(sql.LATEST_ORDERS)} GROUP BY ALL)
    WHERE product_id IS NOT NULL AND earned > 0
    WINDOW best AS (ORDER BY earned DESC, product_id)
"""
