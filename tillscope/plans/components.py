"""Connected components, computed in a number of iterations logarithmic in component size.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). Neither step increases the edge count or collects a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from tillscope.functions.columns import null_to_zero
from tillscope.plans.combine import join_dimension
from tillscope.sources.scratch import IterationCheckpointer


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, the smallest node in each node's connected component, and ``component_size``.

    ``nodes`` has one row per value of ``node_col``, and ``edges`` has the endpoint columns ``first`` and ``second``.
    """
    edges = edges.filter(col("first") != col("second")).select(
        greatest("first", "second").alias("high"), least("first", "second").alias("low")
    )
    checkpointer = IterationCheckpointer("links")
    edges, metrics = checkpointer.store(edges, moved=count("*"))
    while metrics["moved"]:
        edges, metrics = checkpointer.store(
            _small_star(_large_star(edges)), moved=count_if("moved")
        )
    roots = edges.select(col("high").alias(node_col), col("low").alias("component"))
    non_root_counts = roots.groupBy("component").agg(count("*").alias("_followers"))
    labelled_nodes = nodes.join(roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )
    with_counts = join_dimension(labelled_nodes, non_root_counts, "component", "left")
    return with_counts.withColumn(
        "component_size", null_to_zero("_followers") + 1
    ).drop("_followers")


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it has a smaller one."""
    return join_dimension(
        edges, _get_min_neighbours(edges, "low"), "low", "left"
    ).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour, and rewire its other smaller neighbours to that minimum."""
    is_rewired = col("low") != col("least")
    return (
        join_dimension(edges, _get_min_neighbours(edges, "high"), "high")
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
