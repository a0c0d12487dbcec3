"""Queries that fit a model, save it, and score with the saved model.

Predictive models are trained on activity before a cutoff date. Their predictions are returned alongside the actual
outcomes after the cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions.money import cast_decimals_to_double
from tillscope.jobs import modelling
from tillscope.sources.scratch import create_scratch_folder
from tillscope.sources.tables import parquet_shop

CUTOFF = date(2026, 3, 16)
FORECAST_START = date(2026, 4, 1)


def _create_model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"


def conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted conversion probability and actual outcome for each session on or after the cutoff."""
    scored_df = modelling.predict_conversion(
        parquet_shop(spark, data_dir), _create_model_path(spark), CUTOFF
    )
    return scored_df.select("session_id", "converted", "probability")


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day repeat purchase probability and actual outcome for each buyer as of the cutoff."""
    scored_df = modelling.predict_repeat_purchase(
        parquet_shop(spark, data_dir), _create_model_path(spark), CUTOFF
    )
    return scored_df.select(
        "user_id",
        "past_orders",
        (col("next_orders") > 0).alias("ordered_again"),
        "probability",
    )


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual spend over the next 30 days for each buyer as of the cutoff."""
    scored_df = modelling.predict_future_spend(
        parquet_shop(spark, data_dir), _create_model_path(spark), CUTOFF
    )
    actual_spend = col("next_spend").alias("actual_spend")
    return cast_decimals_to_double(
        scored_df.select("user_id", "past_spend", actual_spend, "predicted_spend")
    )


def product_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten products that each buyer has not yet purchased as of the cutoff."""
    return modelling.recommend_products(
        parquet_shop(spark, data_dir), _create_model_path(spark), CUTOFF
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all users into five segments, numbered from least to most active."""
    return cast_decimals_to_double(
        modelling.segment_customers(
            parquet_shop(spark, data_dir), _create_model_path(spark)
        )
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category over a two-week horizon."""
    return modelling.forecast_demand(parquet_shop(spark, data_dir), FORECAST_START)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and five most similar products for each co-viewed product."""
    return modelling.embed_products(
        parquet_shop(spark, data_dir), _create_model_path(spark)
    )


def unusual_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score, the main reason for it, and a review flag."""
    return cast_decimals_to_double(
        modelling.score_orders(parquet_shop(spark, data_dir), _create_model_path(spark))
    )
