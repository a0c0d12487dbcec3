"""Recommendations of products that each buyer is likely to buy for the first time.

The model stores each product's popularity and its *theme*: its community in the graph of products that co-occur in
sessions and baskets. Every product with at least one purchase has a score for every buyer:

    (the theme's share of the buyer's products * the product's share of the theme + popularity / 2)
        * (1 + ln(1 + the buyer's views of it))

The top k is exact without scoring every product. Within a theme, products that the buyer never viewed rank by
popularity, so unviewed candidates can be limited to the top products of the buyer's themes and of the whole shop.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
)

from tillscope.functions.columns import (
    null_to_false,
    null_to_zero,
    all_not_null,
    sum_or_zero,
)
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.communities import communities, build_cooccurrence_edges
from tillscope.plans.ordered import scan_by_range
from tillscope.plans.pairs import spread
from tillscope.plans.ranking import top_per_key
from tillscope.sources.scratch import materialize

_POPULARITY_WEIGHT = 0.5
_THEME_RESOLUTION = 4.0
_RANKS_PER_ROW = 1000


@dataclass(frozen=True)
class Recommender:
    """A fitted model holding each product's theme, and its popularity rank and share within the theme and the shop."""

    products: DataFrame

    def save(self, path: str) -> None:
        """Write the model as Parquet to a new directory."""
        self.products.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        """Load the model saved at ``path``."""
        return cls(spark.read.parquet(path))


def build_user_interactions(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per user and product they viewed or bought, with a ``views`` count and a ``bought`` flag."""
    purchases = orders.select(
        "user_id",
        explode("items.product_id").alias("product_id"),
        lit(True).alias("bought"),
    )
    views = sessions.select(
        "user_id",
        explode("viewed_products").alias("product_id"),
        lit(False).alias("bought"),
    )
    return (
        union_by_name([purchases, views])
        .filter(all_not_null("user_id", "product_id"))
        .groupBy("user_id", "product_id")
        .agg(count_if(~col("bought")).alias("views"), bool_or("bought").alias("bought"))
    )


def fit(interactions: DataFrame, orders: DataFrame, sessions: DataFrame) -> Recommender:
    """Fit popularity from `build_user_interactions` and themes from unordered co-occurrence in baskets and sessions."""
    item_sources = [
        orders.select(
            concat(lit("order "), "transaction_id"), explode("items.product_id")
        ),
        sessions.select(
            concat(lit("session "), "session_id"), explode("viewed_products")
        ),
    ]
    occurrences = (
        union_by_name(df.toDF("occasion", "product_id") for df in item_sources)
        .dropna()
        .distinct()
    )
    edges = build_cooccurrence_edges(
        materialize(occurrences, "occasions"), "occasion", "product_id"
    )
    products = (
        interactions.groupBy("product_id")
        .agg(count("*").alias("users"), bool_or("bought").alias("sold"))
        .filter("sold")
        .join(
            communities(edges, _THEME_RESOLUTION).toDF("product_id", "theme"),
            "product_id",
            "left",
        )
        .withColumns(
            {"theme": coalesce("theme", "product_id"), "most_first": -col("users")}
        )
    )
    for scope, keys in (("shop", []), ("theme", ["theme"])):
        rank = {f"{scope}_rank": lit(1)}
        all_users = {"all_users": col("users")}
        products = scan_by_range(
            products,
            keys,
            ["most_first", "product_id"],
            running=rank,
            overall=all_users,
        )
        products = products.withColumn(
            f"{scope}_share", col("users") / col("all_users")
        )
    return Recommender(products.drop("users", "sold", "most_first", "all_users"))


def recommend(model: Recommender, interactions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` unpurchased products for each buyer in the output of `build_user_interactions`."""
    counts = count("*").alias("interests"), count_if("bought").alias("purchases")
    buyers = interactions.groupBy("user_id").agg(*counts).filter(col("purchases") > 0)
    buyer_items = join_dimension(
        interactions,
        buyers.select("user_id", col("interests").alias("all_interests")),
        "user_id",
    )
    affinities = (
        join_dimension(buyer_items, model.products, "product_id")
        .groupBy("user_id", "theme", "all_interests")
        .agg(*counts)
    )
    affinities = materialize(
        affinities.withColumn("taste", col("interests") / col("all_interests")),
        "tastes",
    )
    candidates = (
        union_by_name(
            [
                buyer_items,
                _get_top_candidates(model, buyers, k, "shop_rank"),
                _get_top_candidates(model, affinities, k, "theme_rank", "theme"),
            ]
        )
        .groupBy("user_id", "product_id")
        .agg(sum_or_zero("views").alias("views"), bool_or("bought").alias("bought"))
        .filter(~null_to_false("bought"))
    )
    enriched = join_dimension(
        join_dimension(candidates, model.products, "product_id"),
        affinities,
        ["user_id", "theme"],
        "left",
    )
    base_score = null_to_zero("taste") * col("theme_share") + _POPULARITY_WEIGHT * col(
        "shop_share"
    )
    scored = enriched.withColumn("score", base_score * (1 + log1p("views")))
    top_k = top_per_key(scored, ["user_id"], k, desc("score"), "shop_rank")
    return top_k.select("user_id", "place", "product_id", "score")


def _get_top_candidates(
    model: Recommender, buyers: DataFrame, k: int, rank_col: str, *scope_cols: str
) -> DataFrame:
    """Return the top ``purchases + k`` products in each row's scope, so ``k`` remain after excluding purchases."""
    max_rank = col("purchases") + k
    first_rank = col("first_rank")
    rank_chunks = buyers.withColumn(
        "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = spread(rank_chunks, "user_id", *scope_cols, "first_rank").select(
        "user_id",
        *scope_cols,
        explode(
            sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, max_rank))
        ).alias(rank_col),
    )
    return join_dimension(ranks, model.products, [*scope_cols, rank_col]).select(
        "user_id", "product_id"
    )
