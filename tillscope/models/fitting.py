"""Shared helpers for the supervised models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillscope.plans.combine import create_label_rows, union_by_name


def add_smoothing_prior(training_set: DataFrame) -> DataFrame:
    """Add one pseudo-observation for each ``label`` (0 and 1), with weight 0.5 and null features.

    This is standard additive smoothing. It has little effect on a real fit, and keeps the model well defined for
    a new shop whose training data has only one class or is empty.
    """
    prior = create_label_rows(
        training_set.sparkSession, "label", [0.0, 1.0]
    ).withColumn("weight", lit(0.5))
    return union_by_name([training_set, prior])


def positive_probability() -> Column:
    """Extract the positive-class probability from a classifier's output."""
    return vector_to_array(col("probability"))[1].alias("probability")
