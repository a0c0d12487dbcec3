"""Estimate and write each user's annualized customer lifetime value (CLV)."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs import Reports
from tillscope.operators.lifetime_value import (
    DEFAULT_CLV_FORMULA,
    ClvFormula,
    clv_summary,
    customer_lifetime_value,
    top_clv,
)
from tillscope.sources.json_files import load_json_shop
from tillscope.sources.parquet import publish_table
from tillscope.sources.tables import Shop


def store_values(
    shop: Shop, output_dir: str, formula: ClvFormula = DEFAULT_CLV_FORMULA
) -> DataFrame:
    """Overwrite the ``clv_results`` table and return it."""
    clv_df = customer_lifetime_value(shop.users, shop.orders, shop.sessions, formula)
    return publish_table(clv_df, f"{output_dir}/clv_results")


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    window_days: int = DEFAULT_CLV_FORMULA.window_days,
) -> Reports:
    """Write each user's estimated annual value, and report the top users and the distribution.

    ``window_days`` is the number of days the input covers.
    """
    clv_df = store_values(
        load_json_shop(spark, input_dir), output_dir, ClvFormula(window_days)
    )
    return {
        "clv_results": clv_df,
        "top_clv": top_clv(clv_df),
        "clv_summary": clv_summary(clv_df),
    }
