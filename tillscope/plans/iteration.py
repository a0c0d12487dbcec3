"""Partition and cache the static inputs of iterative jobs, so that only the data that changes is shuffled."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillscope.plans.pairs import spread
from tillscope.session import temporary_settings
from tillscope.sources.scratch import materialize_with_metrics

_ROWS_PER_SPLIT = 100_000


def repartition_by_shard(rows: DataFrame, shards: int) -> DataFrame:
    """Hash partition by ``shard``, with enough partitions that few shards share a task."""
    return rows.repartition(2 * shards, "shard")


def copartitioned_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which `repartition_by_shard` outputs join on ``shard`` plus other keys without a shuffle."""
    return temporary_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context, preserving their partitioning and sort order.

    Unlike a materialized table, they can be joined on those keys without a shuffle. Lost partitions are recomputed.
    """
    try:
        # The optimizer knows a cached table's partitioning and sort order only after the cache is populated.
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, rows_per_piece: int = _ROWS_PER_SPLIT
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the materialized ``facts`` to a dimension with one row per key.

    The facts are shuffled only once. Hot keys are salted, and their dimension rows are replicated for each salt.
    """
    salt_counts = facts.groupBy(key).agg(
        ceil(count("*") / rows_per_piece).alias("_pieces")
    )
    hot_keys, metrics = materialize_with_metrics(
        salt_counts.filter(col("_pieces") > 1), "hot", keys=count("*")
    )
    join_keys = [key, "_piece"] if metrics["keys"] else [key]
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        if not metrics["keys"]:
            return rows
        # Small enough to broadcast: there is at most one hot key per ``rows_per_piece`` fact rows.
        return (
            rows.join(broadcast(hot_keys), key, "left")
            .withColumn("_piece", salt)
            .drop("_pieces")
        )

    row_salt = pmod(xxhash64(*facts.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    with pinned(
        spread(add_salt(facts, row_salt), *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_facts:
        yield lambda dimension: cached_facts.join(
            add_salt(dimension, all_salts).hint("merge"), join_keys
        ).drop("_piece")
