"""K-means customer segmentation on order count, spend and session count, in place of fixed spend tiers."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

SEGMENT_METRICS = ("order_count", "total_spent", "session_count")
_LOG_FEATURES = [f"log_{metric}" for metric in SEGMENT_METRICS]


def _with_log_features(users: DataFrame) -> DataFrame:
    """Add log-transformed metrics, so that a few very large accounts do not dominate the clustering."""
    log_cols = [
        log1p(greatest(col(metric).cast("double"), lit(0.0)))
        for metric in SEGMENT_METRICS
    ]
    return users.withColumns(dict(zip(_LOG_FEATURES, log_cols)))


def fit(users: DataFrame, segments: int = 5, seed: int = 0) -> PipelineModel:
    """Fit a scaler and a k-means model on the `SEGMENT_METRICS` columns of ``users``.

    Segments are numbered from the least to the most active centroid, so ids keep their meaning across refits.
    The number of segments is capped at the number of distinct feature vectors.
    """
    features = _with_log_features(users).select(*_LOG_FEATURES)
    segments = len(features.distinct().take(segments))
    if segments < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0 AS segment FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=_LOG_FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, maxIter=100, tol=5e-3),
    ]
    fitted_stages = Pipeline(stages=stages).fit(features).stages
    activity_scores = [
        centroid.sum() for centroid in fitted_stages[-1].clusterCenters()
    ]
    segment_ids = ", ".join(map(str, np.argsort(np.argsort(activity_scores))))
    relabel_stage = SQLTransformer(
        statement=f"SELECT *, array({segment_ids})[prediction] AS segment FROM __THIS__"
    )
    return PipelineModel([*fitted_stages, relabel_stage])


def assign_segments(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Assign each user the ``segment`` of the nearest centroid."""
    return model.transform(_with_log_features(users)).select(*users.columns, "segment")
