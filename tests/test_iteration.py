"""Test that iterative jobs shuffle large tables only once, regardless of the number of iterations."""

from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.shuffles import (
    measure_single_shuffle_bytes,
    measure_shuffle_bytes,
    without_broadcasts,
)
from tillscope.plans.iteration import repeated_lookup


def test_repeated_lookup_avoids_reshuffling_facts_and_splits_hot_key(spark):
    session = without_broadcasts(spark)
    partition_counts = []
    facts_df = session.range(100_000).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "xxhash64(id) AS load"
    )
    lookup_df = session.range(500).selectExpr("id AS key", "id + 1 AS value")
    with repeated_lookup(facts_df, "key", rows_per_piece=1000) as join_by_key:
        match_counts_df = (
            join_by_key(lookup_df)
            .groupBy(spark_partition_id())
            .agg(count_if(col("value") == col("key") + 1))
        )
        shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: partition_counts.extend(
                count for _, count in match_counts_df.collect()
            ),
        )
    assert sum(partition_counts) == 100_000 and max(partition_counts) < 100_000 / 3
    assert shuffle_bytes < measure_single_shuffle_bytes(facts_df) / 10
