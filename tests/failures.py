"""Fault injection that simulates executor loss during a job in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Drop each new shuffle's map output once to force recomputation. Yields the affected shuffle ids."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = env.mapOutputTracker()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    shuffle_statuses = as_java(tracker.shuffleStatuses())
    lost_ids = set()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    def drop_map_outputs(existing_ids: set[int]) -> None:
        while not stop_event.wait(_POLL_SECONDS):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                status = shuffle_statuses.get(shuffle_id)
                if status is not None and status.numAvailableMapOutputs():
                    status.removeOutputsOnExecutor(env.executorId())
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield lost_ids
        finally:
            stop_event.set()
            future.result()
