"""Market basket analysis. Baskets and accounts are processed in full, regardless of size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    size,
    sort_array,
    struct,
)

from tillscope.functions.columns import count_elements, all_not_null
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.pairs import (
    symmetrize_pairs,
    frequent_members,
    frequent_pairs,
    member_pairs,
    explode_pairs,
    find_sets_containing_pairs,
    top_partners,
)
from tillscope.sources.scratch import materialize


def _get_purchase_lines(orders: DataFrame, group_key: str) -> DataFrame:
    lines = orders.select(group_key, explode("items.product_id").alias("product_id"))
    return lines.filter(all_not_null(group_key, "product_id"))


def get_distinct_purchases(
    orders: DataFrame, group_key: str = "transaction_id"
) -> DataFrame:
    """Return the distinct products per basket or user, from orders with a non-negative total."""
    return _get_purchase_lines(orders.filter(col("total") >= 0), group_key).distinct()


def product_affinity(orders: DataFrame, lines_per_task: int = 1000) -> DataFrame:
    """Count how often each product pair occurs in the same order, with ``product_a`` < ``product_b``.

    Pairs are counted by order line, so the basket [A, A, B] contributes 2. Each basket is collected and paired in
    one task unless it exceeds ``lines_per_task`` lines. In that case, duplicate products are aggregated into
    weights and pair generation is split across tasks.
    """
    orders = orders.filter(all_not_null("transaction_id"))
    order_products = orders.select(
        "transaction_id", array_compact("items.product_id").alias("products")
    )
    oversized = order_products.groupBy("transaction_id").agg(
        F.sum(count_elements("products")).alias("lines")
    )
    oversized = oversized.filter(col("lines") > lines_per_task)
    weighted_pairs = []
    if not oversized.isEmpty():
        oversized = materialize(oversized, "baskets")
        order_products = join_dimension(
            order_products, oversized, "transaction_id", "left_anti"
        )
        weighted_pairs = [
            _build_weighted_pairs(
                join_dimension(orders, oversized, "transaction_id", "left_semi")
            )
        ]
    baskets = order_products.groupBy("transaction_id").agg(
        sort_array(flatten(collect_list("products"))).alias("products")
    )
    return (
        union_by_name(
            [
                explode_pairs(baskets, "products")
                .filter("first != second")
                .withColumn("weight", lit(1)),
                *weighted_pairs,
            ]
        )
        .groupBy(col("first").alias("product_a"), col("second").alias("product_b"))
        .agg(F.sum("weight").alias("co_purchase_count"))
    )


def _build_weighted_pairs(orders: DataFrame) -> DataFrame:
    line_counts = (
        _get_purchase_lines(orders, "transaction_id")
        .groupBy("transaction_id", "product_id")
        .count()
    )
    items = line_counts.select(
        "transaction_id", struct("product_id", "count").alias("item")
    )
    return member_pairs(items, ["transaction_id"], "item").select(
        *(col(side)["product_id"].alias(side) for side in ("first", "second")),
        (col("first.count") * col("second.count")).alias("weight"),
    )


def also_bought(orders: DataFrame, k: int = 5, min_buyers: int = 2) -> DataFrame:
    """Return each product's top ``k`` related products, ranked by shared buyers across all orders."""
    related_products = top_partners(
        get_distinct_purchases(orders, "user_id"),
        "user_id",
        "product_id",
        k,
        min_buyers,
    )
    return related_products.select(
        col("member").alias("product_id"),
        "place",
        col("partner").alias("other_product_id"),
        col("shared").alias("shared_buyers"),
    )


def basket_rules(orders: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute pairwise association rules in both directions, with support, confidence and lift.

    Lift distinguishes real associations from pairs of bestsellers, which often co-occur by chance.
    """
    baskets = materialize(get_distinct_purchases(orders), "baskets")
    total_baskets = baskets.agg(count_distinct("transaction_id")).scalar()
    product_counts = baskets.groupBy("product_id").count()
    rules = symmetrize_pairs(
        frequent_pairs(baskets, "transaction_id", "product_id", min_baskets)
    )
    for side in ("member", "partner"):
        rules = join_dimension(
            rules, product_counts.toDF(side, f"{side}_baskets"), side
        )
    confidence = col("shared") / col("member_baskets")
    return rules.withColumn("all_baskets", total_baskets).select(
        col("member").alias("antecedent"),
        col("partner").alias("consequent"),
        col("shared").alias("basket_count"),
        (col("shared") / col("all_baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("partner_baskets") / col("all_baskets"))).alias("lift"),
    )


def frequent_bundles(
    orders: DataFrame, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find all frequent itemsets of 2 to ``max_size`` products that occur in at least ``min_baskets`` baskets.

    Itemsets are extended from frequent pairs, one product at a time. Candidates are generated within each basket
    by joining frequent itemsets that differ only in their last product, so large baskets contribute only itemsets
    that are frequent so far. Products are ordered by ascending support to limit the extensions of each prefix.
    """
    items = frequent_members(get_distinct_purchases(orders), "product_id", min_baskets)
    items = materialize(
        items.select("transaction_id", struct("support", "product_id").alias("item")),
        "baskets",
    )
    pairs = materialize(
        frequent_pairs(items, "transaction_id", "item", min_baskets), "bundles"
    )

    first_product_id = col("first.product_id")
    last_item = col("second").alias("last")
    frequent_itemsets = [
        pairs.select(
            array(first_product_id).alias("stem"),
            last_item,
            col("shared").alias("basket_count"),
        )
    ]
    occurrences = find_sets_containing_pairs(
        pairs, items, "transaction_id", "item"
    ).select("transaction_id", array(first_product_id).alias("stem"), last_item)
    for _ in range(3, max_size + 1):
        candidates = member_pairs(
            materialize(occurrences, "bundles"), ["transaction_id", "stem"], "last"
        ).select(
            "transaction_id",
            array_append("stem", first_product_id).alias("stem"),
            last_item,
        )
        counts = candidates.groupBy("stem", "last").agg(
            count("*").alias("basket_count")
        )
        frequent_itemsets.append(
            materialize(counts.filter(col("basket_count") >= min_baskets), "bundles")
        )
        occurrences = join_dimension(
            candidates, frequent_itemsets[-1], ["stem", "last"], "left_semi"
        )
    products = sort_array(array_append("stem", col("last.product_id")))
    return union_by_name(frequent_itemsets).select(
        array_join(products, ",").alias("bundle"),
        size(products).alias("bundle_size"),
        "basket_count",
    )
