"""SparkSession setup and configuration for CLI jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column doubles the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the cluster config, which overrides ``DEFAULT_SETTINGS``."""
    cluster_conf = SparkConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not cluster_conf.contains(key)
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
