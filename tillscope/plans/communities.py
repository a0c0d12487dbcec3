"""Community detection in a weighted graph using modularity-based label propagation.

In each sweep, nodes move to the neighbouring community where their edge weight most exceeds the weight
expected by chance (Barber and Clark, "Detecting Network Communities by Propagating Labels under
Constraints", 2009). Subtracting the expected weight stops a hub from merging the whole graph into one community.

The edges are partitioned into shards once and cached. Each sweep sends a shard the labels of the nodes it
references, and the shard returns a pruned set of candidate communities for each node.
"""

from functools import partial
from math import ceil, inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillscope.functions.columns import null_to_false, sum_or_zero
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.iteration import copartitioned_joins, pinned
from tillscope.plans.pairs import symmetrize_pairs, member_pairs, spread
from tillscope.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Above 1 so that hubs do not merge separate communities, and below 2 so that a community can span half the graph.
RESOLUTION = 1.5

# Updating all nodes at once would make neighbours oscillate between each other's labels.
_NODE_UPDATE_PERCENT = 70

# Weights are summed as integer millionths, so that tie-breaking does not depend on partitioning.
_WEIGHT_SCALE = 1_000_000

# A hub's edges are split across several shards, with each split a small fraction of a shard.
_EDGES_PER_SHARD = 2_000_000
_SPLITS_PER_SHARD = 8
_MIN_EDGES_PER_SHARD = 50_000


def build_cooccurrence_edges(
    members: DataFrame, set_col: str, member_col: str
) -> DataFrame:
    """Build an edge for each pair of members in a set. Each set contributes a total ``weight`` of 1 per member."""
    with_sizes = join_dimension(
        members,
        members.groupBy(set_col).agg((count("*") - 1).alias("companions")),
        set_col,
    )
    pairs = member_pairs(with_sizes, [set_col, "companions"], member_col)
    scaled_weight = F.sum(F.ceil(_WEIGHT_SCALE / col("companions")))
    return pairs.groupBy("first", "second").agg(
        (scaled_weight / _WEIGHT_SCALE).alias("weight")
    )


def communities(
    edges: DataFrame,
    resolution: float = RESOLUTION,
    tolerance: float = 1e-3,
    max_sweeps: int = 1000,
    ties_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Assign each ``node`` in ``edges`` to a ``community``, identified by its smallest node.

    ``edges`` has columns ``first``, ``second`` and ``weight``. Only weight above ``resolution`` times the expected
    weight counts, so a higher resolution gives tighter communities. The algorithm converges when no node would
    change community, or two sweeps have improved modularity by no more than ``tolerance``. Raises RuntimeError
    if it does not converge within ``max_sweeps``.
    """
    scaled_weight = F.round(col("weight") * _WEIGHT_SCALE).cast("bigint")
    edges = materialize(
        edges.select("first", "second", scaled_weight.alias("weight")), "links"
    )
    num_splits = F.ceil(count("*") * _SPLITS_PER_SHARD / ties_per_shard)
    # Numeric ids are assigned in node order, so breaking ties on either gives the same result.
    members, totals = materialize_with_metrics(
        symmetrize_pairs(edges)
        .groupBy(col("member").alias("node"))
        .agg(
            F.sum("weight").alias("degree"),
            count("*").alias("ties"),
            num_splits.alias("pieces"),
        )
        .orderBy("node")
        .withColumn("member", monotonically_increasing_id()),
        "members",
        weight=greatest(F.sum("degree"), lit(1)),
        ties=greatest(F.sum("ties"), lit(1)),
    )
    parallelism = min(
        edges.sparkSession.sparkContext.defaultParallelism,
        ceil(totals["ties"] / _MIN_EDGES_PER_SHARD),
    )
    shards = parallelism * ceil(totals["ties"] / ties_per_shard / parallelism)
    discount = resolution / totals["weight"]
    checkpointer = IterationCheckpointer("labels")
    modularity = []
    metric_exprs = {"moved": count_if("moved"), "held": sum_or_zero("held")}
    with pinned(_shard_edges(edges, members, shards)) as sharded_edges:
        run_sweep = partial(_reassign_communities, sharded_edges, shards, discount)
        nodes, _ = checkpointer.store(
            _build_routing_table(members, sharded_edges).withColumn(
                "label", col("member")
            )
        )
        for sweep in range(max_sweeps):
            can_move = (
                pmod(xxhash64("node", lit(f"sweep {sweep}")), lit(100))
                < _NODE_UPDATE_PERCENT
            )
            with copartitioned_joins(edges.sparkSession):
                nodes, metrics = checkpointer.store(
                    run_sweep(nodes, can_move), **metric_exprs
                )
                is_stable = (
                    not metrics["moved"]
                    and run_sweep(nodes, lit(True)).filter("moved").isEmpty()
                )
            modularity.append(metrics["held"] / totals["weight"])
            if is_stable or (
                sweep >= 2 and modularity[-1] <= max(modularity[:-2]) + tolerance
            ):
                community_ids = nodes.groupBy("label").agg(
                    F.min("node").alias("community")
                )
                return join_dimension(nodes, community_ids, "label").select(
                    "node", "community"
                )
    raise RuntimeError(f"The communities did not settle within {max_sweeps} sweeps.")


def _shard_id(member_col: str, split_index: Column, shards: int) -> Column:
    """Return the ``shard`` that holds the given split of a member's edges."""
    return (
        pmod(F.hash(member_col) + split_index, lit(shards)).cast("int").alias("shard")
    )


def _partition_by_shard_id(df: DataFrame, shards: int) -> DataFrame:
    """Use ``shard`` as the partition id. Hash partitioning would give some tasks several shards and others none."""
    return df.repartitionById(shards, "shard")


def _shard_edges(edges: DataFrame, members: DataFrame, shards: int) -> DataFrame:
    """Assign each edge to a ``shard`` of its member. Zero-weight self-loops let nodes keep their current community."""
    for endpoint in ("first", "second"):
        node_ids = members.select(
            col("node").alias(endpoint), struct("member", "pieces").alias("_number")
        )
        edges = (
            join_dimension(edges, node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("_number", endpoint)
        )
    shard = _shard_id(
        "member.member", pmod(xxhash64("partner.member"), "member.pieces"), shards
    )
    adjacency = symmetrize_pairs(edges).select(
        shard, "member.member", col("partner.member").alias("partner"), "weight"
    )
    first_shard = _shard_id("member", lit(0), shards)
    self_loops = members.select(
        first_shard, "member", col("member").alias("partner"), lit(0).alias("weight")
    )
    # Sorts are fast only when the leading key has high cardinality, so ``shard`` comes last, here and in the joins.
    return _partition_by_shard_id(
        union_by_name([adjacency, self_loops]), shards
    ).sortWithinPartitions("partner", "shard")


def _build_routing_table(members: DataFrame, ties: DataFrame) -> DataFrame:
    """Add the ``shards`` that hold an edge to each member, and its highest-weight neighbour, ``closest``.

    ``assured`` is a lower bound on the member's edge weight to whichever community that neighbour is in.
    """
    member_shards = ties.select("shard", col("partner").alias("member")).distinct()
    shard_lists = (
        spread(member_shards, "member")
        .groupBy("member")
        .agg(collect_list("shard").alias("shards"))
    )
    lower_bound = F.max("weight") + F.sum(least("weight", lit(0)))
    closest = ties.groupBy("member").agg(
        max_by("partner", "weight").alias("closest"), lower_bound.alias("assured")
    )
    return members.join(shard_lists, "member").join(closest, "member")


def _reassign_communities(
    ties: DataFrame, shards: int, discount: float, nodes: DataFrame, moving: Column
) -> DataFrame:
    """Assign each ``moving`` node to its best community. ``held`` is every node's gain in its previous community."""
    nodes = nodes.withColumn("moving", moving)
    candidate = col("option")
    is_current = col("own")
    gain = _modularity_gain()
    best_candidates = (
        _prune_candidate_communities(
            _score_candidate_communities(
                ties,
                _get_neighbour_communities(nodes, shards),
                _get_shard_members(nodes, shards),
                discount,
            )
        )
        .groupBy("member", "option", "own", "chance")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("member")
        .agg(
            min_by(candidate, struct(-gain, ~is_current, candidate)).alias("option"),
            F.max(when(is_current, gain)).alias("held"),
        )
    )
    updates = {"label": candidate, "moved": candidate != col("label")}
    return (
        nodes.drop("held")
        .join(best_candidates, "member")
        .withColumns(updates)
        .drop("option", "moving")
    )


def _get_neighbour_communities(nodes: DataFrame, shards: int) -> DataFrame:
    """For each ``shard``, return every ``partner`` with its community (``option``) and that community's ``volume``."""
    volumes = nodes.groupBy("label").agg(
        F.sum("degree").alias("volume"), (count("*") == 1).alias("alone")
    )
    columns = [
        col("member").alias("partner"),
        col("label").alias("option"),
        "volume",
        "alone",
    ]
    return _partition_by_shard_id(
        join_dimension(nodes, volumes, "label").select(
            explode("shards").alias("shard"), *columns
        ),
        shards,
    )


def _get_shard_members(nodes: DataFrame, shards: int) -> DataFrame:
    """For each ``shard``, return the members whose outgoing edges it holds."""
    splits = nodes.withColumn(
        "piece", explode(sequence(lit(0), least("pieces", lit(shards)) - 1))
    )
    shard = _shard_id("member", col("piece"), shards)
    columns = ["member", "pieces", "degree", "label", "moving", "closest", "assured"]
    return _partition_by_shard_id(splits.select(shard, *columns), shards)


def _modularity_gain() -> Column:
    """Return a member's edge ``weight`` to a candidate community minus the expected weight, ``chance``."""
    return col("weight") - col("chance")


def _score_candidate_communities(
    ties: DataFrame, neighbours: DataFrame, members: DataFrame, discount: float
) -> DataFrame:
    """Sum each member's edge ``weight`` to its current community (``own``) and to each candidate (``option``).

    ``bar`` is a lower bound on the gain from the closest neighbour's community. Candidates below it cannot win
    and are dropped.
    """
    label = col("label")
    candidate = col("option")
    degree = col("degree")
    is_current = candidate == label
    is_hub = col("pieces") > 1
    # Of two singleton nodes, only one may join the other, or they would just swap labels.
    would_swap = (label == col("member")) & col("alone") & (candidate > label)
    expected_weight = (col("volume") - when(is_current, degree).otherwise(0)) * (
        degree * discount
    )
    min_gain = when(~is_hub & ~would_swap, col("assured") - expected_weight).otherwise(
        -inf
    )
    members = (
        members.hint("shuffle_hash")
        .join(
            neighbours.withColumnRenamed("partner", "closest"),
            ["closest", "shard"],
            "left",
        )
        .select(
            "member",
            "shard",
            "pieces",
            "degree",
            "label",
            "moving",
            min_gain.alias("bar"),
        )
    )
    exprs = {
        "own": is_current,
        "hub": is_hub,
        "chance": expected_weight,
        "bar": col("bar"),
    }
    return (
        ties.join(neighbours.hint("merge"), ["partner", "shard"])
        .join(members.hint("shuffle_hash"), ["member", "shard"])
        .filter(is_current | (col("moving") & ~would_swap))
        .groupBy("member", "option", "shard")
        .agg(
            F.sum("weight").alias("weight"),
            *(F.max(expr).alias(name) for name, expr in exprs.items()),
        )
        .filter(col("own") | ~null_to_false(_modularity_gain() < col("bar")))
    )


def _prune_candidate_communities(candidates: DataFrame) -> DataFrame:
    """Keep each member's current community and its best other candidate.

    A shard has only partial weights for a hub whose edges are split, so it keeps all of that hub's candidates.
    """
    group_cols = ["member", "listed_anyway", "shard"]
    value_cols = ["option", "own", "weight", "chance"]
    # Break ties first, then compare gains. Ranking by a struct of both would sort all candidates.
    return (
        candidates.withColumn(
            "listed_anyway", when(col("own") | col("hub"), col("option"))
        )
        .groupBy(*group_cols, coalesce(_modularity_gain(), lit(inf)).alias("gain"))
        .agg(*(min_by(name, "option").alias(name) for name in value_cols))
        .groupBy(*group_cols)
        .agg(*(max_by(name, "gain").alias(name) for name in value_cols))
        .select("member", *value_cols)
    )
