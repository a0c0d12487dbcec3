"""Register the shop's data as SQL views and build the four standard reports."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct

from tillscope.jobs import Reports
from tillscope.operators.conversion import conversion_by_device
from tillscope.operators.customers import top_spenders
from tillscope.operators.sales import (
    aov_by_payment_month,
    revenue_by_category,
    transaction_items,
)
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.tables import Shop


def register_views(shop: Shop) -> list[str]:
    """Register the five entities and ``transaction_items`` as temporary views, and return their names.

    Line item fields can be selected either as top-level columns or through the ``item`` struct.
    """
    item_struct = struct("product_id", "quantity", "unit_price", "subtotal")
    views = shop.entities() | {
        "transaction_items": transaction_items(shop.orders).withColumn(
            "item", item_struct
        )
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run(spark: SparkSession, input_dir: str, sql: str = "") -> Reports:
    """Register SQL views and report category revenue, top spenders, conversion by device and average order value.

    The input is not cleaned. ``sql`` adds the result of an ad-hoc query to the reports.
    """
    shop = load_json_shop(spark, input_dir)
    register_views(shop)
    reports = {
        "revenue_by_category": revenue_by_category(
            shop.orders, shop.products, shop.categories
        ),
        "top_spenders": top_spenders(shop.users, shop.orders),
        "conversion_by_device": conversion_by_device(shop.sessions),
        "aov_by_payment_month": aov_by_payment_month(shop.orders),
    }
    return reports | ({"sql": spark.sql(sql)} if sql else {})
