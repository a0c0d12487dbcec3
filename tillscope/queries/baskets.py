"""Co-occurrence queries: products bought together, and users linked by product views or IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import baskets, networks, similarity
from tillscope.operators.cleaning import clean_transactions
from tillscope.queries import sql_parts as sql
from tillscope.sources.tables import parquet_shop


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product pair appears in the same cleaned order."""
    return baskets.product_affinity(
        clean_transactions(parquet_shop(spark, data_dir).orders)
    )


PRODUCT_AFFINITY_SQL = f"""
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_purchase_count
    FROM {sql.lines(sql.CLEANED_ORDERS)} a JOIN {sql.lines(sql.CLEANED_ORDERS)} b USING (transaction_id)
    WHERE a.product_id < b.product_id GROUP BY ALL
"""


def also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the top five other products by number of shared buyers."""
    return baskets.also_bought(parquet_shop(spark, data_dir).orders)


ALSO_BOUGHT_SQL = f"""
    WITH bought AS (SELECT DISTINCT user_id, product_id FROM {sql.lines()} WHERE total >= 0)
    SELECT a.product_id,
           row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::int AS place,
           b.product_id AS other_product_id, count(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
    QUALIFY place <= 5
"""


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs that co-occur in at least three baskets."""
    return baskets.basket_rules(parquet_shop(spark, data_dir).orders)


BASKET_RULES_SQL = f"""
    WITH holding AS (SELECT product_id, count(*) AS held FROM {sql.BASKETS} GROUP BY ALL),
         everything AS (SELECT count(DISTINCT transaction_id) FROM {sql.BASKETS})
    SELECT l.product_id AS antecedent, partner AS consequent, baskets AS basket_count,
           baskets / (FROM everything) AS support, baskets / a.held AS confidence,
           confidence / (c.held / (FROM everything)) AS lift
    FROM {sql.BASKET_EDGES} l
    JOIN holding a ON a.product_id = l.product_id JOIN holding c ON c.product_id = partner
    WHERE baskets >= 3
"""


def frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that appear in at least five baskets."""
    return baskets.frequent_bundles(parquet_shop(spark, data_dir).orders)


def _extend_bundles_sql(bundles: str) -> str:
    return f"""(
        SELECT transaction_id, list_append(members, product_id) AS grown
        FROM {bundles} JOIN {sql.BASKETS} USING (transaction_id) WHERE product_id > members[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) >= 5
    )"""


FREQUENT_BUNDLES_SQL = f"""
    WITH ones(transaction_id, members) AS (SELECT transaction_id, [product_id] FROM {sql.BASKETS}),
         twos(transaction_id, members) AS {_extend_bundles_sql("ones")},
         threes(transaction_id, members) AS {_extend_bundles_sql("twos")},
         fours(transaction_id, members) AS {_extend_bundles_sql("threes")}
    SELECT array_to_string(members, ',') AS bundle, len(members)::int AS bundle_size, count(*) AS basket_count
    FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY members
"""


def _connected_components_sql(nodes_sql: str, edges_sql: str) -> str:
    return f"""(
        WITH RECURSIVE links(node, neighbour) AS MATERIALIZED ({edges_sql}),
        labels(node, label) USING KEY (node) AS (
            SELECT DISTINCT node, node FROM ({nodes_sql}) nodes(node)
            UNION ALL
            SELECT l.neighbour, min(moved.label)
            FROM labels moved JOIN links l USING (node) JOIN recurring.labels known ON known.node = l.neighbour
            WHERE moved.label < known.label GROUP BY l.neighbour
        )
        SELECT node, label, count(*) OVER (PARTITION BY label) AS size FROM labels
    )"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchased product to a family: its connected component in the graph of repeated co-purchases."""
    return networks.product_families(parquet_shop(spark, data_dir).orders)


_FAMILY_LINKS = f"SELECT product_id, partner FROM {sql.BASKET_EDGES} WHERE baskets >= 3"

PRODUCT_FAMILIES_SQL = f"""
    SELECT node AS product_id, label AS family_id, size AS family_size
    FROM {_connected_components_sql(f"SELECT product_id FROM {sql.BASKETS}", _FAMILY_LINKS)}
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts connected by shared IP addresses."""
    return networks.linked_accounts(parquet_shop(spark, data_dir).sessions)


_ADDRESS_LINKS = """
    WITH uses AS (
        SELECT * FROM (SELECT DISTINCT user_id, geo_data.ip_address FROM shop_sessions)
        WHERE user_id IS NOT NULL AND ip_address <> '' QUALIFY count(*) OVER (PARTITION BY ip_address) <= 20
    )
    SELECT a.user_id, b.user_id FROM uses a JOIN uses b USING (ip_address)
"""

LINKED_ACCOUNTS_SQL = f"""
    SELECT node AS user_id, label AS group_id, size AS group_size
    FROM {_connected_components_sql("SELECT user_id FROM shop_sessions WHERE user_id IS NOT NULL", _ADDRESS_LINKS)}
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return networks.product_rank(parquet_shop(spark, data_dir).orders)


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchased product to a densely connected community and compare it with the category hierarchy."""
    shop = parquet_shop(spark, data_dir)
    return networks.product_communities(shop.orders, shop.products)


def similar_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with at least three viewed products in common and a Jaccard similarity of at least 0.5."""
    return similarity.similar_shoppers(parquet_shop(spark, data_dir).sessions)


SIMILAR_SHOPPERS_SQL = f"""
    WITH viewed AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size
        FROM (SELECT DISTINCT * FROM {sql.PRODUCT_VIEWS} WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_products,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM viewed a JOIN viewed b ON a.product_id = b.product_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.size, b.size HAVING shared_products >= 3 AND similarity >= 0.5
"""
