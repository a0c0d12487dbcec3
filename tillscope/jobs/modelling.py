"""Model training, persistence and batch scoring.

Each scoring function uses the model saved at ``model_path``. If ``train`` is true, it first fits the model
and saves a new version. Otherwise it only scores, which suits frequently scheduled jobs.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tillscope.functions.columns import null_to_zero
from tillscope.functions.times import moment, parse_timestamp
from tillscope.jobs import Reports
from tillscope.jobs.entity_store import load_stored_shop
from tillscope.models import (
    anomalies,
    buyers,
    conversion,
    demand,
    embeddings,
    recommender,
    segments,
)
from tillscope.operators.customers import user_activity
from tillscope.operators.deliveries import latest_orders, latest_sessions
from tillscope.sources import versions
from tillscope.sources.parquet import publish_table
from tillscope.sources.scratch import materialize
from tillscope.sources.tables import Shop


def _train_or_load_model(
    model_path: str,
    train: bool,
    fit_fn: Callable[[DataFrame], PipelineModel],
    train_df: DataFrame,
) -> PipelineModel:
    """Load the model at ``model_path``, first fitting and saving a new version if ``train`` is true."""
    if train:
        versions.publish(train_df.sparkSession, model_path, fit_fn(train_df).save)
    return PipelineModel.load(
        versions.get_current_version_path(train_df.sparkSession, model_path)
    )


def predict_conversion(
    shop: Shop, model_path: str, cutoff: date, train: bool = True
) -> DataFrame:
    """Predict conversion probability for sessions starting on or after the cutoff, training on earlier sessions."""
    features_df = materialize(
        conversion.build_session_features(shop.sessions), "openings"
    )
    is_before_cutoff = col("start_ts") < moment(cutoff)
    model = _train_or_load_model(
        model_path, train, conversion.fit, features_df.filter(is_before_cutoff)
    )
    return conversion.score(model, features_df.filter(~is_before_cutoff))


def predict_repeat_purchase(
    shop: Shop, model_path: str, cutoff: date, train: bool = True
) -> DataFrame:
    """Predict each existing buyer's probability of ordering again within 30 days of the cutoff."""
    activity_df = materialize(
        buyers.buyer_activity(shop.orders, shop.sessions), "activity"
    )
    model = _train_or_load_model(
        model_path,
        train,
        partial(buyers.fit_repeat_purchase, cutoff=cutoff),
        activity_df,
    )
    return buyers.score_repeat_purchase(
        model, buyers.build_buyer_features(activity_df, cutoff)
    )


def predict_future_spend(
    shop: Shop, model_path: str, cutoff: date, train: bool = True
) -> DataFrame:
    """Predict each existing buyer's spend over the 30 days from the cutoff."""
    activity_df = materialize(
        buyers.buyer_activity(shop.orders, shop.sessions), "activity"
    )
    model = _train_or_load_model(
        model_path, train, partial(buyers.fit_future_spend, cutoff=cutoff), activity_df
    )
    return buyers.score_future_spend(
        model, buyers.build_buyer_features(activity_df, cutoff)
    )


def recommend_products(
    shop: Shop, model_path: str, cutoff: date, train: bool = True
) -> DataFrame:
    """Recommend ten new products to each buyer, based on orders and sessions before the cutoff."""
    spark = shop.orders.sparkSession
    orders = shop.orders.filter(parse_timestamp("timestamp") < moment(cutoff))
    sessions = shop.sessions.filter(parse_timestamp("start_time") < moment(cutoff))
    interactions_df = materialize(
        recommender.build_user_interactions(orders, sessions), "interests"
    )
    if train:
        versions.publish(
            spark, model_path, recommender.fit(interactions_df, orders, sessions).save
        )
    return recommender.recommend(
        recommender.Recommender.load(
            spark, versions.get_current_version_path(spark, model_path)
        ),
        interactions_df,
    )


def segment_customers(shop: Shop, model_path: str, train: bool = True) -> DataFrame:
    """Assign each user to one of five segments learned from order count, spend and session count."""
    features_df = user_activity(shop.users, shop.orders, shop.sessions).select(
        "user_id", *segments.SEGMENT_METRICS
    )
    features_df = materialize(features_df, "users")
    return segments.assign_segments(
        _train_or_load_model(model_path, train, segments.fit, features_df), features_df
    )


def forecast_demand(shop: Shop, cutoff: date) -> DataFrame:
    """Forecast daily units per category for two weeks from the cutoff, joined with actual sales to date."""
    actuals_df = materialize(
        demand.daily_category_units(latest_orders(shop.orders), shop.products), "sold"
    )
    joined_df = demand.forecast(actuals_df, cutoff).join(
        actuals_df, ["category_id", "day"], "left"
    )
    return joined_df.select(
        "category_id",
        "day",
        null_to_zero("units").alias("actual_units"),
        "forecast_units",
    )


def embed_products(shop: Shop, model_path: str, train: bool = True) -> DataFrame:
    """Return each product's embedding, learned from view sequences, and its most similar products."""
    spark = shop.sessions.sparkSession
    co_views_df = materialize(embeddings.count_co_views(shop.sessions), "pairs")
    if train:
        versions.publish(spark, model_path, embeddings.fit(co_views_df).write.parquet)
    embeddings_df = spark.read.parquet(
        versions.get_current_version_path(spark, model_path)
    )
    neighbors = sort_array(
        collect_list(struct("place", "similar_product_id", "similarity"))
    )
    similar_df = (
        embeddings.similar_products(embeddings_df, co_views_df)
        .groupBy("product_id")
        .agg(
            neighbors["similar_product_id"].alias("similar_products"),
            neighbors["similarity"].alias("similarities"),
        )
    )
    return embeddings_df.join(similar_df, "product_id", "left")


def score_orders(shop: Shop, model_path: str, train: bool = True) -> DataFrame:
    """Compute anomaly scores for each order's latest version, relative to both the shop and the buyer."""
    spark = shop.orders.sparkSession
    features_df = anomalies.order_signals(
        latest_orders(shop.orders), latest_sessions(shop.sessions), shop.users
    )
    features_df = materialize(features_df, "signals")
    if train:
        versions.publish(spark, model_path, anomalies.fit(features_df).write.parquet)
    return anomalies.score(
        spark.read.parquet(versions.get_current_version_path(spark, model_path)),
        features_df,
    )


def run(
    spark: SparkSession,
    model: str,
    store_dir: str,
    output_dir: str,
    cutoff: str = "",
    score_only: bool = False,
) -> Reports:
    """Train one model on the entity store, save it, and write its scores.

    The models are conversion, repeat-purchase, future-spend, recommender, segments, demand, embeddings and
    unusual-orders. ``cutoff`` is the prediction start date and defaults to today (UTC). ``score_only`` skips
    training and uses the saved model.
    """
    shop = load_stored_shop(spark, store_dir)
    model_path = f"{output_dir}/{model}/model"
    train = not score_only
    cutoff_date = date.fromisoformat(cutoff) if cutoff else datetime.now(UTC).date()
    scorers = {
        "conversion": lambda: predict_conversion(shop, model_path, cutoff_date, train),
        "repeat-purchase": lambda: predict_repeat_purchase(
            shop, model_path, cutoff_date, train
        ),
        "future-spend": lambda: predict_future_spend(
            shop, model_path, cutoff_date, train
        ),
        "recommender": lambda: recommend_products(shop, model_path, cutoff_date, train),
        "segments": lambda: segment_customers(shop, model_path, train),
        "demand": lambda: forecast_demand(shop, cutoff_date),
        "embeddings": lambda: embed_products(shop, model_path, train),
        "unusual-orders": lambda: score_orders(shop, model_path, train),
    }
    if model not in scorers:
        raise ValueError(f"Unknown model {model!r}; choose from {', '.join(scorers)}.")
    return {"scores": publish_table(scorers[model](), f"{output_dir}/{model}/scores")}
