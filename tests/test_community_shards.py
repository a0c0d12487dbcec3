"""Test that community detection avoids reshuffling edges and returns the same result regardless of sharding."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.rows import table
from tests.shuffles import (
    measure_single_shuffle_bytes,
    measure_shuffle_bytes,
    without_broadcasts,
)
from tillscope.plans.communities import RESOLUTION, communities
from tillscope.plans.iteration import pinned


def test_iterations_do_not_reshuffle_edges(spark):
    ids_df = without_broadcasts(spark).range(4 * 200 * 200)
    node_pairs_df = ids_df.selectExpr(
        "id div 200 AS a", "id div 40000 * 200 + id % 200 AS b"
    ).filter("a < b")
    edges_df = node_pairs_df.selectExpr(
        "md5(string(a)) AS first", "md5(string(b)) AS second", "1 + rand(0) AS weight"
    )
    assert measure_shuffle_bytes(
        spark, lambda: communities(edges_df).count()
    ) < 4 * measure_single_shuffle_bytes(edges_df)


def test_hub_split_across_shards_joins_community_with_highest_total_weight(spark):
    groups = {name: [f"{name}{number}" for number in range(8)] for name in "abcd"}
    edges = [(*pair, 5) for group in groups.values() for pair in combinations(group, 2)]
    edges += [(node, "hub", 1) for node in groups["b"]] + [("a0", "hub", 4)]
    result_df = communities(
        table(spark, "first string, second string, weight double", edges),
        ties_per_shard=24,
    )
    expected = {node: group[0] for group in groups.values() for node in group}
    assert dict(result_df.collect()) == expected | {"hub": "b0"}


def test_each_shard_has_own_partition_without_redundant_sort(spark, monkeypatch):
    layouts = []

    def spy_pinned(df):
        shard_partitions = (
            df.select("shard", spark_partition_id()).distinct().collect()
            if "shard" in df.columns
            else []
        )
        layouts.append(
            (dict(shard_partitions), df._jdf.queryExecution().sparkPlan().toString())
        )
        return pinned(df)

    monkeypatch.setattr("tillscope.plans.communities.pinned", spy_pinned)
    disjoint_edges_df = spark.range(96).selectExpr(
        "2 * id AS first", "2 * id + 1 AS second", "1 AS weight"
    )
    communities(disjoint_edges_df, tolerance=1, ties_per_shard=12)
    partition_by_shard, plan = layouts[0]
    assert len(set(partition_by_shard.values())) == len(partition_by_shard) >= 16
    assert "Sort [shard" not in plan


def brute_force_communities(
    edges: list[tuple], move_schedule: dict[int, list[bool]]
) -> dict[int, int]:
    """Detect communities without candidate pruning. ``move_schedule`` flags the iterations in which each node may move."""
    adjacency = defaultdict(Counter)
    for src, dst, weight in edges:
        adjacency[src][dst] = adjacency[dst][src] = weight * 1_000_000
    degrees = {node: neighbors.total() for node, neighbors in adjacency.items()}
    labels, total_degree, modularity = (
        {node: node for node in adjacency},
        sum(degrees.values()),
        [],
    )
    while len(modularity) < 3 or modularity[-1] > max(modularity[:-2]) + 1e-3:
        sizes, volumes, next_labels, current_gain_sum = (
            Counter(labels.values()),
            Counter(),
            {},
            0,
        )
        for node, label in labels.items():
            volumes[label] += degrees[node]
        for node, label in labels.items():
            weights, degree = Counter({label: 0}), degrees[node]
            for neighbor, weight in adjacency[node].items():
                weights[labels[neighbor]] += weight
            gains = {
                candidate: weight
                - (volumes[candidate] - degree * (candidate == label))
                * (degree * (RESOLUTION / total_degree))
                for candidate, weight in weights.items()
                if not (label == node and sizes[candidate] == 1 and candidate > label)
            }
            *_, best_label = min(
                (-gain, candidate != label, candidate)
                for candidate, gain in gains.items()
            )
            next_labels[node] = (
                best_label if move_schedule[node][len(modularity)] else label
            )
            current_gain_sum += gains[label]
        labels = next_labels
        modularity.append(current_gain_sum / total_degree)
    return {
        node: min(other for other in labels if labels[other] == label)
        for node, label in labels.items()
    }


@pytest.mark.parametrize("weights", [[1], [-1, 1, 1, 2, 2, 5]])
def test_candidate_pruning_does_not_change_communities(spark, weights):
    rng = random.Random(0)
    pairs = [
        pair
        for pair in combinations(range(60), 2)
        if pair[0] == 0 or rng.random() < 0.08
    ]
    edges = [(*pair, rng.choice(weights)) for pair in pairs]
    may_move_expr = "transform(sequence(0, 99), sweep -> pmod(xxhash64(id, 'sweep ' || sweep), 100) < 70)"
    move_schedule = dict(spark.range(60).selectExpr("id", may_move_expr).collect())
    result_df = communities(
        table(spark, "first long, second long, weight double", edges),
        ties_per_shard=120,
    )
    assert dict(result_df.collect()) == brute_force_communities(edges, move_schedule)
