"""Product availability, current prices and price history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, struct, transform

from tillscope.functions.columns import count_elements, all_not_null
from tillscope.functions.times import parse_timestamp
from tillscope.operators.sales import order_lines
from tillscope.plans.combine import join_dimension


def available_products(
    products: DataFrame, categories: DataFrame, category_id: str | None = None
) -> DataFrame:
    """Return active, in-stock products, optionally filtered by category. Unknown categories get a null name."""
    available = products.filter(col("is_active") & (col("current_stock") > 0))
    if category_id is not None:
        available = available.filter(col("category_id") == category_id)
    category_names = categories.select(
        "category_id", col("name").alias("category_name")
    )
    return join_dimension(available, category_names, "category_id", "left").select(
        "product_id",
        col("name").alias("product_name"),
        "category_id",
        "category_name",
        "base_price",
        "current_stock",
    )


def _valid_price_history() -> Column:
    """Return history entries with a price and a parseable date, as structs that compare by date, then array index."""
    entries = transform(
        "price_history",
        lambda entry, position: struct(
            parse_timestamp(entry["date"]).alias("since"),
            position.alias("position"),
            entry["price"].alias("price"),
        ),
    )
    return F.filter(entries, lambda entry: all_not_null(entry["since"], entry["price"]))


def current_prices(products: DataFrame) -> DataFrame:
    """Return each product's latest price and earliest date from its price history, and flag a stale ``base_price``."""
    latest_price = array_max("prices")["price"]
    return products.withColumn("prices", _valid_price_history()).select(
        "product_id",
        count_elements("prices").alias("entry_count"),
        latest_price.alias("current_price"),
        array_min("prices.since").alias("created_ts"),
        (latest_price.isNotNull() & ~latest_price.eqNullSafe(col("base_price"))).alias(
            "listed_price_stale"
        ),
    )


def price_at_purchase(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order line with the list price as of the order time, and the charged price's difference from it."""
    lines = order_lines(
        orders, "transaction_id", parse_timestamp("timestamp").alias("at")
    ).select("transaction_id", "line_no", "product_id", "unit_price", "at")
    price_histories = products.select(
        "product_id", _valid_price_history().alias("prices")
    )
    effective_entry = array_max(
        F.filter("prices", lambda entry: entry["since"] <= col("at"))
    )
    priced_lines = join_dimension(
        lines, price_histories, "product_id", "left"
    ).withColumn("listed", effective_entry)
    return priced_lines.select(
        "transaction_id",
        "line_no",
        "product_id",
        "unit_price",
        col("listed.price").alias("list_price"),
        col("listed.since").alias("price_since"),
        (col("unit_price") - col("listed.price")).alias("price_difference"),
    )
