"""Revenue reports.

Revenue has two definitions. Product and category reports sum line subtotals, before any order
discount. Monthly, payment method and customer reports sum order totals, after the discount.

Lines are aggregated per product before joining the catalogue, so bestsellers do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    lit,
    posexplode,
    when,
)

from tillscope.functions.columns import null_to_zero, all_not_null, sum_or_zero
from tillscope.functions.money import rounded_mean
from tillscope.functions.times import to_year_month, parse_timestamp
from tillscope.plans.combine import join_dimension, roll_up
from tillscope.plans.ordered import scan_by_range
from tillscope.plans.ranking import top_n


def order_month() -> Column:
    """Return the month in which an order was placed, or null if its timestamp cannot be parsed."""
    return to_year_month(parse_timestamp("timestamp"))


def order_lines(orders: DataFrame, *order_columns: Column | str) -> DataFrame:
    """Explode orders into one row per line, with the given order columns and a 1-based ``line_no``."""
    # Exploding the item structs would read every field. One array per field lets the scan prune unused ones.
    array_cols = {
        name: f"_{name}_list"
        for name in ("product_id", "quantity", "unit_price", "subtotal")
    }
    df = orders.select(
        *order_columns,
        *(col(f"items.{name}").alias(alias) for name, alias in array_cols.items()),
    )
    lines = df.select(
        "*", posexplode(array_cols["product_id"]).alias("_position", "product_id")
    )
    position = col("_position")
    amounts = [
        col(alias)[position].alias(name)
        for name, alias in array_cols.items()
        if name != "product_id"
    ]
    return lines.select(
        *df.columns[: -len(array_cols)],
        (position + 1).alias("line_no"),
        "product_id",
        *amounts,
    )


def transaction_items(orders: DataFrame) -> DataFrame:
    """Return order lines with their order's id, user, timestamp and total, for joins and ad-hoc SQL."""
    return order_lines(orders, "transaction_id", "user_id", "timestamp", "total")


def with_category_name(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the ``category_name`` of each row's product. Rows with an unknown product or category are dropped."""
    joined = join_dimension(
        sales, products.select("product_id", "category_id"), "product_id"
    )
    return join_dimension(
        joined,
        categories.select("category_id", col("name").alias("category_name")),
        "category_id",
    )


def _category_sales(
    lines: DataFrame, products: DataFrame, categories: DataFrame, *group_cols: str
) -> DataFrame:
    sums = [F.sum("subtotal").alias("subtotal"), F.sum("quantity").alias("quantity")]
    per_product = lines.groupBy("product_id", *group_cols).agg(*sums)
    return (
        with_category_name(per_product, products, categories)
        .groupBy("category_name", *group_cols)
        .agg(*sums)
    )


def revenue_by_category(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum revenue and units per category name, highest revenue first. Categories with the same name are merged."""
    return (
        _category_sales(order_lines(orders), products, categories)
        .withColumnsRenamed({"subtotal": "total_revenue", "quantity": "units_sold"})
        .orderBy(desc("total_revenue"), "category_name")
    )


def revenue_by_category_month(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum revenue and units per category name and month, sorted by month and then by descending revenue."""
    lines = order_lines(orders, order_month().alias("year_month"))
    return (
        _category_sales(lines, products, categories, "year_month")
        .select(
            "category_name",
            "year_month",
            null_to_zero("subtotal").alias("revenue"),
            null_to_zero("quantity").alias("units_sold"),
        )
        .orderBy("year_month", desc("revenue"), "category_name")
    )


def top_categories(
    orders: DataFrame, products: DataFrame, categories: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` category names by revenue."""
    sales = _category_sales(order_lines(orders), products, categories)
    revenue = sales.select("category_name", null_to_zero("subtotal").alias("revenue"))
    return top_n(revenue, k, desc("revenue"), asc_nulls_last("category_name"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Sum order totals per month, sorted by month. Months without orders are omitted."""
    return (
        orders.groupBy(order_month().alias("month"))
        .agg(sum_or_zero("total").alias("revenue"))
        .sort("month")
    )


def aov_by_payment_month(orders: DataFrame) -> DataFrame:
    """Compute the average order value and order count per month and payment method."""
    return (
        orders.groupBy(order_month().alias("month"), "payment_method")
        .agg(
            rounded_mean("total").alias("avg_order_value"),
            count("*").alias("num_orders"),
        )
        .orderBy("month", desc("avg_order_value"), "payment_method")
    )


def margin_rollup(
    orders: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up revenue and estimated gross profit by subcategory, by category and for the whole shop.

    Revenue from subcategories without a margin is reported separately and excluded from the profit estimate.
    """
    revenue = (
        order_lines(orders)
        .filter(all_not_null("subtotal"))
        .groupBy("product_id")
        .agg(F.sum("subtotal").alias("revenue"))
        .join(products, "product_id")
        .groupBy("category_id", "subcategory_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    matching_entries = F.filter(
        "subcategories", lambda entry: entry["subcategory_id"] == col("subcategory_id")
    )
    with_margin = revenue.join(categories, "category_id").select(
        "category_id",
        "subcategory_id",
        "revenue",
        get(matching_entries, 0)["profit_margin"].alias("margin"),
    )
    return roll_up(
        with_margin,
        {"category": "category_id", "subcategory": "subcategory_id"},
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero(col("revenue") * col("margin")).alias("gross_profit"),
        sum_or_zero(when(col("margin").isNull(), col("revenue"))).alias(
            "revenue_without_margin"
        ),
    ).select(
        "level",
        "category_id",
        "subcategory_id",
        "revenue",
        "gross_profit",
        "revenue_without_margin",
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank products with positive revenue, highest first, and compute their cumulative revenue share."""
    product_revenue = (
        order_lines(orders)
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.sum("subtotal").alias("revenue"))
        .filter(col("revenue") > 0)
    )
    ranked = scan_by_range(
        product_revenue.withColumn("best_first", -col("revenue")),
        keys=[],
        order=["best_first", "product_id"],
        running={"place": lit(1), "running_revenue": col("revenue")},
        overall={"all_revenue": col("revenue")},
    )
    share = col("running_revenue").cast("double") / col("all_revenue").cast("double")
    return ranked.select(
        "product_id",
        "revenue",
        "place",
        "running_revenue",
        share.alias("running_share"),
    )
