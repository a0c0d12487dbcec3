"""Helpers for measuring a job's shuffle write size in a local Spark session."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the number of shuffle bytes it writes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def measure_single_shuffle_bytes(df) -> int:
    """Return the number of bytes written by a single shuffle of the DataFrame."""
    return measure_shuffle_bytes(
        df.sparkSession, df.repartition(8).write.format("noop").mode("append").save
    )
