"""Graph analytics on products linked by co-purchases and accounts linked by shared IP addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from tillscope.functions.columns import first_non_null, null_to_false, all_not_null
from tillscope.operators.baskets import get_distinct_purchases
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.communities import (
    RESOLUTION,
    communities,
    build_cooccurrence_edges,
)
from tillscope.plans.components import connected_components
from tillscope.plans.fixed_point import solve_fixed_point
from tillscope.plans.iteration import repeated_lookup
from tillscope.plans.pairs import frequent_pairs
from tillscope.plans.ranking import top_per_key
from tillscope.sources.scratch import materialize


def product_families(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find connected components of frequently co-purchased products, each labeled by its smallest product id."""
    baskets = materialize(get_distinct_purchases(orders), "baskets")
    edges = frequent_pairs(baskets, "transaction_id", "product_id", min_baskets)
    families = connected_components(
        baskets.select("product_id").distinct(), "product_id", edges
    )
    return families.withColumnsRenamed(
        {"component": "family_id", "component_size": "family_size"}
    )


def _with_co_purchase_counts(baskets: DataFrame) -> DataFrame:
    """Keep multi-product baskets, adding a numeric ``basket`` id and the count of other products (``companions``)."""
    sizes = (
        baskets.groupBy("transaction_id")
        .agg((count("*") - 1).alias("companions"))
        .filter("companions > 0")
    )
    sizes = materialize(
        sizes.withColumn("basket", monotonically_increasing_id()), "sizes"
    )
    return join_dimension(baskets, sizes, "transaction_id").drop("transaction_id")


def product_rank(
    orders: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of baskets the two products share.

    Edges are never materialized. Contributions are summed per basket, and each product receives its baskets' totals
    minus its own contribution, so an iteration is linear in the order lines even for very large baskets. The scores
    sum to 1, and each has a relative error of at most twice ``tolerance``.
    """
    baskets = materialize(
        _with_co_purchase_counts(
            materialize(get_distinct_purchases(orders), "baskets")
        ),
        "baskets",
    )
    aggregates = F.sum("companions").alias("link_weight"), count("*").alias("baskets")
    products = baskets.groupBy("product_id").agg(*aggregates)
    products = materialize(
        products.withColumn("product", monotonically_increasing_id()), "products"
    )
    lines = materialize(
        join_dimension(baskets, products, "product_id").select("product", "basket"),
        "lines",
    )

    with repeated_lookup(lines, "product") as by_product, repeated_lookup(
        lines, "basket"
    ) as by_basket:

        def propagate_scores(estimate: DataFrame) -> DataFrame:
            shares = estimate.withColumn(
                "share", damping * col("value") / col("link_weight")
            )
            totals = (
                by_product(shares.select("product", "share"))
                .groupBy("basket")
                .agg(F.sum("share").alias("inflow"))
            )
            self_correction = shares.select(
                "product", (-col("share") * col("baskets")).alias("inflow")
            )
            incoming = by_basket(totals).select("product", "inflow")
            return (
                union_by_name([incoming, self_correction])
                .groupBy("product")
                .agg(F.sum("inflow").alias("inflow"))
            )

        # Solve with scores scaled to a mean of 1, which avoids having to count the products.
        ranked = solve_fixed_point(
            products.drop("product_id").withColumns(
                {"base": lit(1 - damping), "value": lit(1.0)}
            ),
            "product",
            propagate_scores,
            is_settled=lambda _, residual: F.abs(residual) <= tolerance * (1 - damping),
        )
    score = col("value") / ranked.agg(F.sum("value")).scalar()
    scored = products.join(ranked.select("product", score.alias("score")), "product")
    return scored.select("product_id", "link_weight", "score")


def product_communities(
    orders: DataFrame, products: DataFrame, resolution: float = RESOLUTION
) -> DataFrame:
    """Detect communities in the co-purchase graph and compare them with the product categories.

    A community is labeled by its smallest product id, and ``main_category_id`` is its most frequent category.
    ``out_of_place`` flags products outside their community's majority category, which may be miscategorized.
    ``resolution`` is passed to `communities`.
    """
    baskets = materialize(get_distinct_purchases(orders), "baskets")
    edges = build_cooccurrence_edges(baskets, "transaction_id", "product_id")
    assignments = communities(edges, resolution).toDF("product_id", "community_id")
    members = (
        baskets.select("product_id")
        .distinct()
        .join(assignments, "product_id", "left")
        .join(products, "product_id", "left")
        .select(
            "product_id",
            coalesce("community_id", "product_id").alias("community_id"),
            "category_id",
        )
    )
    members = materialize(members, "communities")
    categorized_count = when(all_not_null("category_id"), col("count"))
    stats = (
        members.groupBy("community_id", "category_id")
        .count()
        .groupBy("community_id")
        .agg(
            F.sum("count").alias("community_size"),
            first_non_null("category_id", -col("count"), "category_id").alias(
                "main_category_id"
            ),
            (F.max(categorized_count) / F.sum("count")).alias("main_category_share"),
        )
    )
    is_mismatch = (col("category_id") != col("main_category_id")) & (
        col("main_category_share") > 0.5
    )
    return join_dimension(members, stats, "community_id").withColumn(
        "out_of_place", null_to_false(is_mismatch)
    )


def linked_accounts(sessions: DataFrame, max_users_per_address: int = 20) -> DataFrame:
    """Find connected components of users who share IP addresses, each labeled by its smallest user id.

    An address with more than ``max_users_per_address`` users is treated as a public gateway and ignored. One user
    over the limit is enough to detect this, so a gateway's full user list is never collected.
    """
    signed_in = sessions.filter(all_not_null("user_id"))
    ip_users = (
        signed_in.select("geo_data.ip_address", "user_id")
        .filter(col("ip_address") != "")
        .distinct()
    )
    edges = (
        top_per_key(ip_users, ["ip_address"], max_users_per_address + 1, "user_id")
        .groupBy("ip_address")
        .agg(collect_list("user_id").alias("users"))
        .filter(size("users").between(2, max_users_per_address))
        .select(array_min("users").alias("first"), explode("users").alias("second"))
    )
    groups = connected_components(
        signed_in.select("user_id").distinct(), "user_id", edges
    )
    return groups.withColumnsRenamed(
        {"component": "group_id", "component_size": "group_size"}
    )
