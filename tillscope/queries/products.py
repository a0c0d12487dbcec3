"""Queries on the catalogue: popularity, prices and stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.money import cast_decimals_to_double
from tillscope.operators import catalogue, inventory, products
from tillscope.operators.deliveries import latest_orders
from tillscope.queries import sql_parts as sql
from tillscope.sources.tables import parquet_shop

STOCKTAKING_DAY = date(2026, 4, 15)

_SALES = f"""(
    SELECT product_id, {sql.total("quantity", "bigint")} AS total_quantity_sold,
           {sql.total("subtotal")} AS total_revenue, count(*) AS times_purchased
    FROM {sql.lines()} GROUP BY ALL
)"""

_VIEW_COUNTS = (
    f"(SELECT product_id, count(*) AS view_count FROM {sql.PRODUCT_VIEWS} GROUP BY ALL)"
)

_PRICES = f"""(
    SELECT product_id, position, entry.price, {sql.time("entry.date")} AS since
    FROM (
        SELECT product_id, unnest(price_history) AS entry, generate_subscripts(price_history, 1) AS position
        FROM shop_products
    )
    WHERE entry.price IS NOT NULL AND since IS NOT NULL
)"""


def top_purchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten products by units sold, then drop any that are missing from the catalogue."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        products.top_purchased_products(shop.orders, shop.products)
    )


TOP_PURCHASED_PRODUCTS_SQL = f"""
    SELECT place, product_id, name AS product_name, total_quantity_sold, total_revenue, times_purchased
    FROM (
        SELECT *, row_number() OVER (ORDER BY total_quantity_sold DESC, product_id NULLS LAST)::int AS place
        FROM {_SALES}
    ) JOIN shop_products USING (product_id)
    WHERE place <= 10
"""


def top_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top ten products by view count, then drop any that are missing from the catalogue."""
    shop = parquet_shop(spark, data_dir)
    return products.top_viewed_products(shop.sessions, shop.products)


TOP_VIEWED_PRODUCTS_SQL = f"""
    SELECT place, product_id, name AS product_name, view_count
    FROM (
        SELECT *, row_number() OVER (ORDER BY view_count DESC, product_id NULLS LAST)::int AS place
        FROM {_VIEW_COUNTS}
    ) JOIN shop_products USING (product_id)
    WHERE place <= 10
"""


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's views and sales, ranked within its category."""
    shop = parquet_shop(spark, data_dir)
    return products.product_popularity(shop.products, shop.sessions, shop.orders)


PRODUCT_POPULARITY_SQL = f"""
    SELECT *, units_sold / nullif(view_count, 0) AS units_per_view,
           rank() OVER (PARTITION BY category_id ORDER BY view_count DESC) AS view_rank,
           rank() OVER (PARTITION BY category_id ORDER BY units_sold DESC) AS sales_rank
    FROM (
        SELECT product_id, category_id, coalesce(view_count, 0) AS view_count,
               coalesce(total_quantity_sold, 0) AS units_sold
        FROM shop_products LEFT JOIN {_VIEW_COUNTS} USING (product_id) LEFT JOIN {_SALES} USING (product_id)
    )
"""


def product_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, cart adds, units sold and revenue by product and day."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        products.product_daily_metrics(shop.sessions, shop.orders)
    )


PRODUCT_DAILY_METRICS_SQL = f"""
    SELECT product_id || '_' || strftime(day, '%Y%m%d') AS row_key, product_id, day,
           count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'cart') AS cart_adds,
           {sql.total("quantity", "bigint")} AS purchases, {sql.total("subtotal")} AS revenue
    FROM {sql.PRODUCT_ACTIVITY} GROUP BY product_id, day
"""


def product_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rolling seven-day views and revenue alongside the prior seven-day totals."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        products.product_rolling_metrics(shop.sessions, shop.orders)
    )


PRODUCT_ROLLING_METRICS_SQL = f"""
    WITH daily AS (
        SELECT product_id, day, count(*) FILTER (kind = 'view') AS views, sum(subtotal) AS revenue
        FROM {sql.PRODUCT_ACTIVITY} WHERE kind <> 'cart' GROUP BY ALL
    )
    SELECT today.product_id, today.day,
           {sql.total("CASE WHEN today.day - past.day < 7 THEN past.views END", "bigint")} AS views_7d,
           {sql.total("CASE WHEN today.day - past.day < 7 THEN past.revenue END")} AS revenue_7d,
           {sql.total("CASE WHEN today.day - past.day >= 7 THEN past.views END", "bigint")} AS prior_views_7d,
           {sql.total("CASE WHEN today.day - past.day >= 7 THEN past.revenue END")} AS prior_revenue_7d
    FROM daily today
    JOIN daily past ON today.product_id = past.product_id AND today.day - past.day BETWEEN 0 AND 13
    GROUP BY ALL
"""


def available_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, in-stock products with their category."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        catalogue.available_products(shop.products, shop.categories)
    )


AVAILABLE_PRODUCTS_SQL = """
    SELECT product_id, p.name AS product_name, category_id, c.name AS category_name,
           base_price::double AS base_price, current_stock
    FROM shop_products p LEFT JOIN shop_categories c USING (category_id)
    WHERE is_active AND current_stock > 0
"""


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's current price and creation date from its price history."""
    return cast_decimals_to_double(
        catalogue.current_prices(parquet_shop(spark, data_dir).products)
    )


CURRENT_PRICES_SQL = f"""
    SELECT product_id, entry_count, latest::double AS current_price, created_ts,
           latest IS NOT NULL AND latest IS DISTINCT FROM base_price AS listed_price_stale
    FROM (
        SELECT product_id, base_price, count(since)::int AS entry_count, min(since) AS created_ts,
               last(price ORDER BY since, position) AS latest
        FROM shop_products LEFT JOIN {_PRICES} USING (product_id) GROUP BY ALL
    )
"""


def price_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue price as of the order time for each line in the latest version of each order."""
    shop = parquet_shop(spark, data_dir)
    return cast_decimals_to_double(
        catalogue.price_at_purchase(latest_orders(shop.orders), shop.products)
    )


PRICE_AT_PURCHASE_SQL = f"""
    SELECT transaction_id, line_no, l.product_id, unit_price::double AS unit_price, price::double AS list_price,
           since AS price_since, (unit_price - price)::double AS price_difference
    FROM {sql.lines(sql.LATEST_ORDERS)} l
    LEFT JOIN {_PRICES} p ON l.product_id = p.product_id AND since <= order_ts
    QUALIFY row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY since DESC, position DESC) = 1
"""


def allocate_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate stock to order lines chronologically and flag whether each line can be fulfilled."""
    shop = parquet_shop(spark, data_dir)
    return inventory.allocate_stock(
        inventory.stock_requests(shop.orders), inventory.opening_stock(shop.products)
    )


ALLOCATE_STOCK_SQL = f"""
    WITH RECURSIVE queue AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY product_id ORDER BY order_ts, transaction_id, line_no, quantity
        ) AS turn
        FROM (
            SELECT DISTINCT transaction_id, order_ts, line_no, product_id, quantity FROM {sql.lines()}
            WHERE product_id IS NOT NULL AND quantity > 0 AND order_ts IS NOT NULL
        )
    ), served(product_id, turn, accepted, stock) AS (
        SELECT product_id, 0::bigint, false, current_stock FROM shop_products WHERE is_active
        UNION ALL
        SELECT q.product_id, q.turn, quantity <= stock, stock - if(quantity <= stock, quantity, 0)
        FROM served s JOIN queue q ON q.product_id = s.product_id AND q.turn = s.turn + 1
    )
    SELECT transaction_id, order_ts, line_no, product_id, quantity,
           coalesce(accepted, false) AS accepted, stock AS stock_after
    FROM queue LEFT JOIN served USING (product_id, turn)
"""


def remaining_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock and unmet demand per product after `allocate_stock`, with a grand total."""
    opening_stock_df = inventory.opening_stock(parquet_shop(spark, data_dir).products)
    return inventory.remaining_stock(allocate_stock(spark, data_dir), opening_stock_df)


REMAINING_STOCK_SQL = f"""
    SELECT product_id, {sql.total("current_stock", "bigint")} AS opening_stock,
           {sql.total("allocated", "bigint")} AS allocated_units,
           {sql.total("rejected", "bigint")} AS rejected_units, opening_stock - allocated_units AS closing_stock
    FROM shop_products LEFT JOIN (
        SELECT product_id, sum(quantity) FILTER (accepted) AS allocated,
               sum(quantity) FILTER (NOT accepted) AS rejected
        FROM ({ALLOCATE_STOCK_SQL}) GROUP BY ALL
    ) USING (product_id)
    WHERE is_active AND current_stock IS NOT NULL
    GROUP BY ROLLUP (product_id)
"""


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's days of cover from its sales rate over the four weeks before stocktaking."""
    shop = parquet_shop(spark, data_dir)
    return inventory.stock_cover(
        latest_orders(shop.orders),
        inventory.opening_stock(shop.products),
        STOCKTAKING_DAY,
    )


STOCK_COVER_SQL = f"""
    WITH sold AS (
        SELECT *, DATE '{STOCKTAKING_DAY}' - order_ts::date AS age, if(age <= 28, quantity, NULL) AS recent
        FROM {sql.lines(sql.LATEST_ORDERS)} WHERE quantity > 0 AND age > 0
    )
    SELECT product_id, current_stock AS stock, {sql.total("recent", "bigint")} AS recent_units,
           greatest(current_stock, 0) / sum(recent) * least(max(age), 28) AS days_of_cover
    FROM shop_products LEFT JOIN sold USING (product_id)
    WHERE is_active AND current_stock IS NOT NULL GROUP BY product_id, current_stock
"""
