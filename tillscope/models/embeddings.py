"""A vector for each product, learned from the order in which visitors view products.

Products that are viewed in the same company get similar vectors. The counts of which products appear near
each other are weighted by how far they exceed chance, and that matrix is factorized by alternating least
squares. Unlike a word2vec model, the vectors are a distributed table throughout, so the catalogue need not
fit in any one machine.
"""

from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillscope.functions.columns import sum_elements
from tillscope.functions.shop import PRODUCT_PAGE
from tillscope.operators.deliveries import latest_sessions
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.iteration import repartition_by_shard, copartitioned_joins
from tillscope.plans.ordered import scan_by_range
from tillscope.plans.pairs import symmetrize_pairs, count_pairs_within_window
from tillscope.plans.ranking import top_per_key
from tillscope.sources.scratch import materialize, materialize_with_metrics

# The blocks decide the starting vectors, so their number depends on the data and never on the cluster.
_CELLS_PER_BLOCK = 5_000_000
_MIN_BLOCKS = 4

# A task that compares vectors holds one shard of them in memory.
_VECTORS_PER_SHARD = 200_000


def count_co_views(sessions: DataFrame, window: int = 3) -> DataFrame:
    """How often two products are viewed at most ``window`` product pages apart in the same session."""
    viewed = transform(
        "page_views",
        lambda page: when(page["page_type"] == PRODUCT_PAGE, page["product_id"]),
    )
    return count_pairs_within_window(
        latest_sessions(sessions, viewed.alias("viewed")), "viewed", window
    )


def _dot_product(left: Column | str, right: Column | str) -> Column:
    return sum_elements(zip_with(left, right, lambda a, b: a * b), "double")


def fit(
    pairs: DataFrame, dimensions: int = 32, iterations: int = 6, seed: int = 0
) -> DataFrame:
    """The ``embedding`` of length 1 of every product in `co_views`."""
    counts = symmetrize_pairs(pairs)
    numbered = scan_by_range(
        counts.groupBy("member").agg(F.sum("count").alias("seen")),
        keys=[],
        order=["member"],
        running={"number": lit(1)},
        overall={"all_seen": col("seen")},
    )
    numbered = materialize(numbered, "products")
    partners = numbered.select("member", "seen", "number").toDF(
        "partner", "partner_seen", "partner_number"
    )
    by_chance = col("seen") * (col("partner_seen") / col("all_seen"))
    cells, size = materialize_with_metrics(
        join_dimension(
            join_dimension(counts, numbered, "member"), partners, "partner"
        ).select(
            "number",
            "partner_number",
            (col("count") / sqrt(by_chance + 1)).alias("strength"),
        ),
        "cells",
        cells=count("*"),
    )
    if not size["cells"]:
        return numbered.select(
            col("member").alias("product_id"),
            array().cast("array<double>").alias("embedding"),
        )

    blocks = max(size["cells"] // _CELLS_PER_BLOCK, _MIN_BLOCKS)
    factorization = ALS(
        userCol="number",
        itemCol="partner_number",
        ratingCol="strength",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=iterations,
        alpha=2.0,
        regParam=0.05,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=seed,
    )
    factors = factorization.fit(cells).userFactors.select(
        col("id").alias("number"), col("features").cast("array<double>")
    )
    return (
        numbered.join(factors, "number")
        .withColumn("length", sqrt(_dot_product("features", "features")))
        .filter(col("length") > 0)
        .select(
            col("member").alias("product_id"),
            zip_with("features", array_repeat("length", dimensions), try_divide).alias(
                "embedding"
            ),
        )
    )


def similar_products(embeddings: DataFrame, pairs: DataFrame, k: int = 5) -> DataFrame:
    """For each product, ``k`` others with the closest vectors, by cosine ``similarity``.

    The search is approximate and linear. It ranks the products seen together with this one, and then the
    nearest of those it found nearest, which brings in substitutes that nobody views side by side.
    """
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    shards = max(ceil(embeddings.count() / _VECTORS_PER_SHARD), cores)

    def nearest(compared: DataFrame) -> DataFrame:
        return top_per_key(compared, ["member"], k, desc("similarity"), "partner")

    seen_together = materialize(
        nearest(
            symmetrize_pairs(_compute_cosine_similarities(embeddings, pairs, shards))
        ).drop("place"),
        "neighbours",
    )
    onward = seen_together.groupBy(col("member").alias("partner")).agg(
        collect_list("partner").alias("next")
    )
    two_steps = join_dimension(seen_together, onward, "partner").select(
        "member", explode("next").alias("partner")
    )
    untried = (
        union_by_name([seen_together, two_steps])
        .filter(col("member") != col("partner"))
        .groupBy(col("member").alias("first"), col("partner").alias("second"))
        .agg(count("similarity").alias("tried"))
        .filter("tried = 0")
    )
    further = _compute_cosine_similarities(embeddings, untried, shards).toDF(
        "member", "partner", "similarity"
    )
    return nearest(union_by_name([seen_together, further])).select(
        col("member").alias("product_id"),
        "place",
        col("partner").alias("similar_product_id"),
        "similarity",
    )


def _compute_cosine_similarities(
    embeddings: DataFrame, pairs: DataFrame, shards: int
) -> DataFrame:
    """The ``similarity`` of each pair ``first``, ``second`` of products that both have a vector.

    The vectors are dealt into shards. That of ``first`` travels once to each shard with any of its partners, rather
    than once for each pair, and is compared as it passes through.
    """
    dimensions = (embeddings.select(F.size("embedding")).first() or [0])[0]
    cosine = sum(
        (col("own")[axis] * col("other")[axis] for axis in range(dimensions)), lit(0.0)
    )

    def shard_of(product: str) -> Column:
        return pmod(F.hash(product), lit(shards)).alias("shard")

    held = embeddings.toDF("second", "other").select("*", shard_of("second"))
    partners = pairs.withColumn(
        "second", col("second").cast(held.schema["second"].dataType)
    )
    partners = partners.groupBy("first", shard_of("second")).agg(
        collect_list("second").alias("seconds")
    )
    compared = (
        repartition_by_shard(
            join_dimension(partners, embeddings.toDF("first", "own"), "first"), shards
        )
        .withColumn("second", explode("seconds"))
        .join(
            repartition_by_shard(held, shards).hint("shuffle_hash"), ["shard", "second"]
        )
        .select("first", "second", cosine.alias("similarity"))
    )
    with copartitioned_joins(embeddings.sparkSession):
        return materialize(compared, "cosines")
