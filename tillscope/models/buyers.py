"""Repeat-purchase and future-spend models for buyers.

To avoid leakage, both models use only data from before a cutoff. Training features are computed as of one horizon
before the cutoff, and labels come from the activity between that date and the cutoff.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    try_divide,
    when,
)

from tillscope.functions.columns import all_not_null, sum_or_zero
from tillscope.functions.times import (
    DAY,
    moment,
    parse_timestamp,
    whole_seconds_between,
)
from tillscope.models.fitting import positive_probability, add_smoothing_prior
from tillscope.operators.deliveries import latest_orders
from tillscope.plans.combine import union_by_name
from tillscope.sources.scratch import materialize, materialize_with_metrics

PREDICTION_HORIZON = timedelta(days=30)

_FEATURES = ["recent_orders", "recent_sessions", "quiet_days", "missed_turns"]

# Exponential decay time constant: activity loses about two thirds of its weight in this many days, so features
# barely depend on the length of the history.
_DECAY_DAYS = 14

# Number of orders at which a buyer's own average order value carries the same weight as the shop-wide average.
_PRIOR_ORDER_COUNT = 10


def buyer_activity(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per order and per session start, with its user and timestamp. Only orders have a ``total``.

    Orders are deduplicated to their latest version, then dropped if the total is null or negative.
    """
    purchases = latest_orders(
        orders, "user_id", parse_timestamp("timestamp").alias("at"), "total"
    )
    session_starts = sessions.select(
        "user_id", parse_timestamp("start_time").alias("at")
    ).distinct()
    activity = union_by_name(
        [
            purchases.filter(col("total") >= 0).select("user_id", "at", "total"),
            session_starts,
        ]
    )
    return activity.filter(all_not_null("user_id", "at"))


def build_buyer_features(
    activity: DataFrame, cutoff: date, horizon: timedelta = PREDICTION_HORIZON
) -> DataFrame:
    """Compute past totals, features and outcomes within the horizon for each user who ordered before the cutoff."""
    is_past = col("at") < moment(cutoff)
    is_order = all_not_null("total")
    age_days = when(is_past, whole_seconds_between("at", moment(cutoff)) / DAY)
    decay_weight = exp(-age_days / _DECAY_DAYS)
    avg_gap_days = (F.max(age_days) - F.min(age_days) + _DECAY_DAYS) / count(age_days)
    return (
        activity.filter(col("at") < moment(cutoff + horizon))
        .groupBy("user_id")
        .agg(
            count_if(is_past & is_order).alias("past_orders"),
            sum_or_zero(when(is_past, col("total"))).alias("past_spend"),
            log1p(sum_or_zero(when(is_order, decay_weight))).alias("recent_orders"),
            log1p(sum_or_zero(when(~is_order, decay_weight))).alias("recent_sessions"),
            log1p(F.min(age_days)).alias("quiet_days"),
            log1p(F.min(age_days) / avg_gap_days).alias("missed_turns"),
            count_if(~is_past & is_order).alias("next_orders"),
            sum_or_zero(when(~is_past, col("total"))).alias("next_spend"),
        )
        .filter(col("past_orders") > 0)
    )


def _build_training_set(
    activity: DataFrame, cutoff: date, horizon: timedelta, label: Column
) -> DataFrame:
    features = build_buyer_features(activity, cutoff - horizon, horizon).drop("user_id")
    labelled = features.withColumns({"label": label.cast("double"), "weight": lit(1.0)})
    return add_smoothing_prior(labelled).fillna(0, _FEATURES)


def _build_feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features")


def fit_repeat_purchase(
    activity: DataFrame, cutoff: date, horizon: timedelta = PREDICTION_HORIZON
) -> PipelineModel:
    """Fit a logistic regression that predicts whether a buyer orders again within the horizon."""
    training_set = materialize(
        _build_training_set(activity, cutoff, horizon, col("next_orders") > 0),
        "examples",
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    return Pipeline(stages=[_build_feature_assembler(), regression]).fit(training_set)


def score_repeat_purchase(model: PipelineModel, buyer_features: DataFrame) -> DataFrame:
    """Add the repeat-purchase ``probability`` to the output of `build_buyer_features`."""
    return model.transform(buyer_features).select(
        *buyer_features.columns, positive_probability()
    )


def fit_future_spend(
    activity: DataFrame, cutoff: date, horizon: timedelta = PREDICTION_HORIZON
) -> PipelineModel:
    """Fit a model of a buyer's spend within the horizon: expected order count times expected order value.

    Order count comes from a Poisson regression. Order value is the buyer's average, shrunk towards the shop's.
    """
    training_set, shop_metrics = materialize_with_metrics(
        _build_training_set(activity, cutoff, horizon, col("next_orders")),
        "examples",
        order_value=try_divide(F.sum("past_spend"), F.sum("past_orders")),
    )
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=0.01, tol=1e-4
    )
    order_value_sql = f"(past_spend + {_PRIOR_ORDER_COUNT * float(shop_metrics['order_value'] or 0)}D) / (past_orders + {_PRIOR_ORDER_COUNT})"
    spend_stage = SQLTransformer(
        statement=f"SELECT *, prediction * {order_value_sql} AS predicted_spend FROM __THIS__"
    )
    return Pipeline(stages=[_build_feature_assembler(), regression, spend_stage]).fit(
        training_set
    )


def score_future_spend(model: PipelineModel, buyer_features: DataFrame) -> DataFrame:
    """Add ``predicted_spend`` to the output of `build_buyer_features`."""
    return model.transform(buyer_features).select(
        *buyer_features.columns, "predicted_spend"
    )
