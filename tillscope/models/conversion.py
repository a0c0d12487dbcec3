"""Session conversion model. It uses only early-session features, so the shop can still act on a prediction."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get

from tillscope.functions.columns import all_not_null
from tillscope.functions.shop import device_type, is_converted
from tillscope.functions.times import parse_timestamp
from tillscope.models.fitting import positive_probability, add_smoothing_prior
from tillscope.operators.deliveries import latest_sessions
from tillscope.sources.scratch import materialize

_FIRST_PAGE_COLUMNS = ("first_page", "second_page", "third_page")
_FEATURES = ("device_type", "referrer", *_FIRST_PAGE_COLUMNS)


def build_session_features(sessions: DataFrame) -> DataFrame:
    """Extract early-session features and the label from each session's latest version, if its start time is valid."""
    pages = [
        get("page_views.page_type", position).alias(name)
        for position, name in enumerate(_FIRST_PAGE_COLUMNS)
    ]
    start_ts = parse_timestamp("start_time").alias("start_ts")
    label = is_converted().alias("converted")
    return latest_sessions(
        sessions, start_ts, device_type(), "referrer", *pages, label
    ).filter(all_not_null("start_ts"))


def fit(openings: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of `build_session_features`.

    Sessions with the same features and label are aggregated into one weighted example, so training cost does not
    grow with traffic. Features are hashed, so no vocabulary is needed and an unseen value scores like a missing one.
    """
    training_set = openings.groupBy(
        *_FEATURES, col("converted").cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    stages = [
        FeatureHasher(
            inputCols=list(_FEATURES), outputCol="features", numFeatures=4096
        ),
        LogisticRegression(
            weightCol="weight", regParam=1e-3, standardization=False, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        materialize(add_smoothing_prior(training_set), "examples")
    )


def score(model: PipelineModel, openings: DataFrame) -> DataFrame:
    """Add the conversion ``probability`` to the output of `build_session_features`."""
    return model.transform(openings).select(*openings.columns, positive_probability())
