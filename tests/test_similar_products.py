"""Test that product similarity search does not shuffle an embedding for every candidate pair."""

import numpy as np

from tests.rows import table
from tests.shuffles import measure_shuffle_bytes, without_broadcasts
from tillscope.models.embeddings import similar_products


def test_embeddings_are_not_shuffled_per_pair(spark):
    session = without_broadcasts(spark)
    num_products = 300
    results = []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    matrix = np.random.default_rng(0).normal(size=(num_products, 128))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    embeddings = table(
        session,
        "product_id bigint, embedding array<double>",
        enumerate(matrix.tolist()),
    )
    # The highest product ID in the candidate pairs has no embedding.
    pairs = session.range((num_products + 1) ** 2).selectExpr(
        f"id div {num_products + 1} AS first", f"id % {num_products + 1} AS second"
    )
    pairs = pairs.filter("first < second")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.extend(similar_products(embeddings, pairs).collect())
    )
    nearest_neighbors = np.argsort(-matrix @ matrix.T)[:, 1:6]
    assert [
        row.similar_product_id for row in sorted(results)
    ] == nearest_neighbors.ravel().tolist()
    assert shuffle_bytes < (spark.sparkContext.defaultParallelism + 20) * matrix.nbytes
