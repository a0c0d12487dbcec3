"""Exact set similarity join on users' viewed products, without an all-pairs comparison.

The join uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each user's products sorted rarest first, two similar users must share a product in their
prefixes. Users are joined only on those products, so a popular product does not pair up all its viewers.
A bitmap of each set (Sandes et al., "Bitmap Filter", 2017) then prunes most candidate pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    when,
    xxhash64,
)

from tillscope.functions.columns import all_not_null
from tillscope.plans.combine import join_dimension
from tillscope.plans.ordered import scan_by_range
from tillscope.plans.pairs import spread
from tillscope.sources.scratch import materialize

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]


def similar_shoppers(
    sessions: DataFrame, min_similarity: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Return user pairs whose viewed products meet the ``min_shared`` and Jaccard ``min_similarity`` thresholds."""
    views = sessions.select("user_id", explode("viewed_products").alias("product_id"))
    views = materialize(
        views.filter(all_not_null("user_id", "product_id")).distinct(), "viewed"
    )
    candidates = _generate_candidate_pairs(
        _build_prefix_index(views, min_similarity, min_shared), min_similarity
    )
    pairs = (
        candidates.join(views.toDF("small_user_id", "product_id"), "small_user_id")
        .join(
            views.toDF("large_user_id", "product_id"),
            ["large_user_id", "product_id"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared_products"))
    )
    overlap = col("shared_products")
    sizes = col("small_size") + col("large_size")
    return pairs.filter(
        (overlap >= min_shared)
        & _meets_similarity_threshold(overlap, sizes, min_similarity)
    ).select(
        least("small_user_id", "large_user_id").alias("user_a"),
        greatest("small_user_id", "large_user_id").alias("user_b"),
        overlap,
        (overlap / (sizes - overlap)).alias("similarity"),
    )


def _meets_similarity_threshold(
    overlap: Column, summed_sizes: Column, min_similarity: float
) -> Column:
    """Check whether the Jaccard similarity is at least ``min_similarity``, using integer arithmetic."""
    threshold = Fraction(min_similarity).limit_denominator()
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def _build_prefix_index(
    views: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return each user's prefix: the products that could be the rarest one shared with a similar user.

    ``reach`` counts the user's products from this one on in rarest-first order, which bounds the overlap in that case.
    """
    bit_index = pmod(xxhash64("product_id"), lit(64 * len(_BITMAP_WORDS))).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    bitmaps = views.groupBy("user_id").agg(
        count("*").alias("size"),
        *(
            bit_xor(
                when(shiftright(bit_index, 6) == word, bit_mask).otherwise(0)
            ).alias(name)
            for word, name in enumerate(_BITMAP_WORDS)
        ),
    )
    viewer_counts = views.groupBy("product_id").agg(count("*").alias("viewers"))
    ordered = scan_by_range(
        join_dimension(views, viewer_counts, "product_id").withColumn(
            "commonest_first", -col("viewers")
        ),
        ["user_id"],
        ["commonest_first", "product_id"],
        running={"reach": lit(1)},
    )
    max_overlap = col("reach")
    eligible = join_dimension(
        ordered.filter((max_overlap >= min_shared) & (col("viewers") > 1)),
        bitmaps,
        "user_id",
    )
    prefixes = eligible.filter(
        _meets_similarity_threshold(
            max_overlap, col("size") + max_overlap, min_similarity
        )
    )
    return materialize(prefixes.drop("commonest_first"), "rarest")


def _generate_candidate_pairs(prefixes: DataFrame, min_similarity: float) -> DataFrame:
    """Return user pairs, smaller set first, that share a prefix product and pass the positional and bitmap filters."""
    user_columns = ["user_id", "size", "reach", *_BITMAP_WORDS]

    def prepare_join_side(df: DataFrame, side: str, salt: Column) -> DataFrame:
        renamed = [col(column).alias(f"{side}_{column}") for column in user_columns]
        return spread(
            df.select("product_id", salt.alias("lane"), *renamed), "product_id", "lane"
        )

    # Salt the join key to split a popular product's comparisons into task-sized buckets.
    num_salts = ceil(sqrt("viewers") / 32)
    small_prefixes = prefixes.filter(
        _meets_similarity_threshold(col("reach"), 2 * col("size"), min_similarity)
    )
    pairs = prepare_join_side(
        small_prefixes, "small", pmod(xxhash64("user_id"), num_salts)
    ).join(
        prepare_join_side(prefixes, "large", explode(sequence(lit(0), num_salts - 1))),
        ["product_id", "lane"],
    )

    small = col("small_size")
    large = col("large_size")
    is_ordered = (small < large) | (
        (small == large) & (col("small_user_id") < col("large_user_id"))
    )
    # Each differing bit implies at least one product viewed by only one of the two users.
    hamming_distance = sum(
        bit_count(col(f"small_{word}").bitwiseXOR(col(f"large_{word}")))
        for word in _BITMAP_WORDS
    )
    max_overlap = least(
        "small_reach", "large_reach", shiftright(small + large - hamming_distance, 1)
    )
    candidates = pairs.filter(
        is_ordered
        & _meets_similarity_threshold(max_overlap, small + large, min_similarity)
    )
    return candidates.select("small_user_id", "large_user_id", small, large).distinct()
