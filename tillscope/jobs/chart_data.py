"""Compute the data series for the shop's four charts, to be rendered by any plotting tool."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillscope.jobs import Reports
from tillscope.operators.conversion import conversion_by_device
from tillscope.operators.customers import spend_tiers
from tillscope.operators.sales import monthly_revenue, top_categories
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.parquet import replace_tables
from tillscope.sources.scratch import materialize


def run(spark: SparkSession, input_dir: str, output_dir: str) -> Reports:
    """Write a label and value series for each chart: category, month, tier and device."""
    shop = load_json_shop(spark, input_dir)
    orders = materialize(
        shop.orders.select("user_id", "timestamp", "items", "total"), "orders"
    )
    conversion_pct = 100 * col("converted_sessions") / col("total_sessions")
    chart_dfs = {
        "category": top_categories(orders, shop.products, shop.categories).drop(
            "place"
        ),
        "month": monthly_revenue(orders),
        "tier": spend_tiers(orders),
        "device": conversion_by_device(shop.sessions).select(
            "device_type", conversion_pct
        ),
    }
    series = {
        name: df.toDF("label", "value").withColumn("value", col("value").cast("double"))
        for name, df in chart_dfs.items()
    }
    return replace_tables(series, output_dir)
