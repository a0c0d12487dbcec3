"""Compare distributed algorithms with brute-force references on inputs that exercise their hot-key paths."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import make_basket_order, event, make_df, session, make_shop, table
from tillscope.operators import baskets, inventory, navigation, networks, similarity
from tillscope.plans import communities, ordered, pairs
from tillscope.plans.components import connected_components
from tillscope.plans.ranking import top_per_key
from tillscope.queries import sql_parts
from tillscope.queries.index import QUERIES


def timestamp_at(minutes: float) -> str:
    return (datetime(2026, 3, 8) + timedelta(minutes=minutes)).isoformat()


def test_scan_by_range_propagates_values_across_partitions(uncoalesced):
    rng = random.Random(0)
    events = [
        (
            rng.choice("aaabc"),
            timestamp_at(rng.randrange(300)),
            n,
            rng.choice([None] * 9 + [1, -4]),
        )
        for n in range(300)
    ]
    events += [
        (f"a{n % 20}", timestamp_at(n), n, rng.choice([None, 2]))
        for n in range(300, 360)
    ]
    value = col("value")
    result_df = ordered.scan_by_range(
        table(uncoalesced, "key string, ts timestamp_ntz, id int, value int", events),
        ["key"],
        ["ts", "id"],
        running={"total": value},
        overall={"whole": value},
        previous={"before": value},
        following={"after": value},
    )
    expected = []
    for _, group in groupby(sorted(events), key=lambda row: row[0]):
        _, _, ids, values = zip(*group)
        for position, event_id in enumerate(ids):
            previous_value = next(filter(None, reversed(values[:position])), None)
            next_value = next(filter(None, values[position + 1 :]), None)
            running_total, group_total = (
                sum(filter(None, frame)) for frame in (values[: position + 1], values)
            )
            expected.append(
                (event_id, running_total, group_total, previous_value, next_value)
            )
    assert_same_rows(
        result_df.select("id", "total", "whole", "before", "after"), expected
    )


def test_asof_joins_match_brute_force(uncoalesced):
    rng = random.Random(1)

    def make_random_events(count: int) -> list[tuple]:
        timestamps = [None, *(timestamp_at(7 * step) for step in range(40))]
        return [
            (rng.choice(["a", "a", "b", None]), rng.choice(timestamps), event_id)
            for event_id in range(count)
        ]

    probes = make_random_events(200)
    events = make_random_events(60)
    join_args = (
        table(uncoalesced, "key string, ts timestamp_ntz, probe int", probes),
        table(uncoalesced, "key string, ts timestamp_ntz, event int", events),
        *(["key"], "ts", "event"),
    )
    expected_backward, expected_forward = [], []
    for key, probe_ts, probe_id in probes:
        candidates = [
            (ts, event_id)
            for event_key, ts, event_id in events
            if key and probe_ts and ts and event_key == key
        ]
        expected_backward.append(
            (
                probe_id,
                max(
                    (row for row in candidates if row[0] <= probe_ts),
                    default=(None, None),
                )[1],
            )
        )
        expected_forward.append(
            (
                probe_id,
                min(
                    (row for row in candidates if row[0] > probe_ts),
                    default=(None, None),
                )[1],
            )
        )
    assert_same_rows(
        ordered.asof_join_backward(*join_args).select("probe", "event"),
        expected_backward,
    )
    assert_same_rows(
        ordered.asof_join_forward(*join_args).select("probe", "event"), expected_forward
    )


def test_exact_quantiles_with_skewed_values(spark):
    values = sorted([5] * 50 + list(range(50)))
    probabilities = [Fraction(1, 20), Fraction(1, 2), Fraction(2, 3)]
    actual = ordered.exact_quantiles(
        table(spark, "value int", zip([*values, None])), [], "value", probabilities
    ).first()
    assert tuple(actual) == (
        [values[4], values[49], values[66]],
        [values[5], values[50], values[66]],
    )


def test_top_per_key_with_large_limit(spark):
    top_df = top_per_key(
        spark.range(9000).withColumn("key", col("id") % 2), ["key"], 1100, "id"
    )
    assert_same_rows(
        top_df, [(number, number % 2, number // 2 + 1) for number in range(2200)]
    )


@pytest.fixture(scope="module")
def sets() -> list[list[int]]:
    """Return many small sets, plus more large sets than can be held out of pair expansion."""
    rng = random.Random(2)
    return [
        sorted(rng.sample(range(60), size))
        for size in [1, 2, 3, 4] * 10 + [7, 8, 9] * 4 + [55]
    ]


def make_membership_df(spark, sets: list[list[int]]):
    return table(
        spark,
        "set_id int, item int",
        [(set_id, item) for set_id, items in enumerate(sets) for item in items],
    )


@pytest.mark.parametrize("min_count", [1, 3])
def test_pair_counts_with_tiled_and_held_out_sets(spark, sets, min_count):
    counts = Counter(pair for items in sets for pair in combinations(items, 2))
    result_df = pairs.frequent_pairs(
        make_membership_df(spark, sets), "set_id", "item", min_count, tile_size=4
    )
    assert_same_rows(
        result_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def reference_top_three(sets: list[list[int]], min_count: int) -> list[tuple]:
    expected = []
    for item in set().union(*sets):
        counts = Counter(
            other for items in sets if item in items for other in items if other != item
        )
        top_three = sorted(
            (-count, other) for other, count in counts.items() if count >= min_count
        )[:3]
        expected += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(top_three, 1)
        ]
    return expected


@pytest.mark.parametrize("min_count", [1, 2])
def test_top_partners_includes_pairs_only_in_held_out_sets(
    spark, sets, min_count, monkeypatch
):
    monkeypatch.setattr(pairs, "_SETS_HELD_AS_BITS", 10)
    result_df = pairs.top_partners(
        make_membership_df(spark, sets), "set_id", "item", 3, min_count, tile_size=4
    )
    assert_same_rows(result_df, reference_top_three(sets, min_count))


def test_top_partners_does_not_expand_large_sets_into_pairs(spark, monkeypatch):
    rng = random.Random(7)
    original_member_pairs = pairs.member_pairs
    sets = [rng.sample(range(300), size) for size in [3] * 200 + [20, 120] * 35]

    def expand_only_small_sets(members, *args):
        assert members.filter("set_id >= 200").isEmpty()
        return original_member_pairs(members, *args)

    monkeypatch.setattr(pairs, "member_pairs", expand_only_small_sets)
    monkeypatch.setattr(pairs, "_MASK_TILE_SIZE", 50)
    monkeypatch.setattr(pairs, "_FEW_MASKS", 100)
    assert_same_rows(
        pairs.top_partners(make_membership_df(spark, sets), "set_id", "item", 3, 2, 10),
        reference_top_three(sets, 2),
    )


def test_product_affinity_matches_brute_force_for_tiled_and_untiled_baskets(spark):
    rng = random.Random(8)
    basket_items = [
        [f"p{rng.randrange(400)}" for _ in range(size)]
        for size in [1, 2, 5, 9, 30, 400]
    ]
    counts = Counter(
        pair
        for items in basket_items
        for pair in combinations(sorted(items), 2)
        if pair[0] != pair[1]
    )
    orders_df = make_df(
        spark,
        "transactions",
        [make_basket_order(f"t{n}", *items) for n, items in enumerate(basket_items)],
    )
    assert_same_rows(
        baskets.product_affinity(orders_df, lines_per_task=10),
        [(*pair, n) for pair, n in counts.items()],
    )


def test_count_pairs_within_window_skips_nulls_and_self_pairs(spark):
    items_df = table(
        spark, "items array<string>", [(["a", None, "b", "a", "c"],), (None,), ([],)]
    )
    assert_same_rows(
        pairs.count_pairs_within_window(items_df, "items", window=2),
        [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)],
    )


def test_frequent_bundles_with_basket_containing_all_products(spark):
    rng = random.Random(3)
    catalogue = [f"p{number:03}" for number in range(260)]
    small_baskets = [
        rng.sample(catalogue[:8], 4) + rng.sample(catalogue[8:], 8) for _ in range(120)
    ]
    counts = Counter(
        bundle
        for items in small_baskets
        for size in (2, 3, 4)
        for bundle in combinations(sorted(items), size)
    )
    orders_df = make_df(
        spark,
        "transactions",
        [
            make_basket_order(f"t{n}", *items)
            for n, items in enumerate([catalogue, *small_baskets])
        ],
    )
    expected = [
        (",".join(bundle), len(bundle), count + 1)
        for bundle, count in counts.items()
        if count + 1 >= 3
    ]
    assert_same_rows(baskets.frequent_bundles(orders_df, min_baskets=3), expected)


def test_connected_components_with_long_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(4).sample(range(900), 900)
    chain = nodes[:600]
    star = nodes[600:890]
    isolated_nodes = nodes[890:]
    star_edges = [(star[0], leaf) for leaf in star]
    edges_df = table(
        spark,
        "first int, second int",
        [*pairwise(chain), (chain[1], chain[0]), *star_edges],
    )
    result_df = connected_components(
        table(spark, "node int", zip(nodes)), "node", edges_df
    )
    components = [chain, star, *([node] for node in isolated_nodes)]
    assert_same_rows(
        result_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize(
    ("min_similarity", "min_shared"), [(0.5, 3), (0.3, 1), (0.8, 2)]
)
def test_similar_shoppers_matches_brute_force_jaccard(
    spark, min_similarity, min_shared
):
    rng = random.Random(5)
    sizes = [(10, rng.randint(1, 8)) for _ in range(80)] + [
        (900, rng.randint(400, 900)) for _ in range(6)
    ]
    viewed = {
        f"u{n:02}": {str(p) for p in rng.sample(range(pool_size), size)}
        for n, (pool_size, size) in enumerate(sizes)
    }
    sessions = [
        session(user, user, None, viewed_products=[*products, None])
        for user, products in viewed.items()
    ]
    overlaps = [
        (a, b, len(viewed[a] & viewed[b]), len(viewed[a] | viewed[b]))
        for a, b in combinations(viewed, 2)
    ]
    expected = [
        (a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if intersection >= min_shared
    ]
    result_df = similarity.similar_shoppers(
        make_df(spark, "sessions", sessions), min_similarity, min_shared
    )
    assert_same_rows(
        result_df, [pair for pair in expected if pair[3] >= min_similarity]
    )


def test_allocate_stock_matches_sequential_allocation_over_multiple_halving_rounds(
    spark,
):
    rng = random.Random(6)
    stock = {f"p{n}": rng.choice([-1, 0, 5, 32, 33, 200, 3000]) for n in range(30)} | {
        "teasing": 300
    }
    quantities = [1, 1, 2, 3, 17, 40, 150, 900, 2500, 10**12]
    requests = [
        (
            f"t{n}",
            timestamp_at(rng.randrange(99)),
            1,
            f"p{rng.randrange(32)}",
            rng.choice(quantities),
        )
        for n in range(1500)
    ]
    # Each large request just exceeds the remaining stock, so a plain running sum would be wrong after each one.
    requests += [
        (f"x{n}", timestamp_at(n), line_no, "teasing", units)
        for n in range(200)
        for line_no, units in ((1, 1), (2, 300 - n))
    ]
    schema = "transaction_id string, order_ts timestamp_ntz, line_no int, product_id string, quantity long"
    allocated_df = inventory.allocate_stock(
        table(spark, schema, requests),
        table(spark, "product_id string, opening_stock long", stock.items()),
    )
    expected = []
    for transaction_id, _, line_no, product, units in sorted(
        requests, key=lambda request: (request[1], request)
    ):
        accepted = units <= stock.get(product, 0)
        if accepted:
            stock[product] -= units
        expected.append((transaction_id, line_no, accepted, stock.get(product)))
    assert_same_rows(
        allocated_df.select("transaction_id", "line_no", "accepted", "stock_after"),
        expected,
    )


def solve_linear_system(constants: dict, weights: dict) -> dict:
    """Solve x[a] = constants[a] + sum(weights[a, b] * x[b] over b) and return x by key."""
    index = {key: position for position, key in enumerate(constants)}
    matrix = np.eye(len(constants))
    for (row, column), weight in weights.items():
        matrix[index[row], index[column]] -= weight
    return dict(zip(constants, np.linalg.solve(matrix, list(constants.values()))))


def test_product_rank_matches_exact_pagerank(spark, data_dir):
    edges = connect_duckdb(data_dir).sql(f"FROM {sql_parts.BASKET_EDGES}").fetchall()
    degrees = Counter()
    for product, _, weight in edges:
        degrees[product] += weight
    transition_weights = {
        (product, neighbor): 0.85 * weight / degrees[neighbor]
        for product, neighbor, weight in edges
    }
    expected = solve_linear_system(
        dict.fromkeys(degrees, 0.15 / len(degrees)), transition_weights
    )
    actual = QUERIES["product_rank"](spark, data_dir).collect()
    assert {row.product_id: row.link_weight for row in actual} == degrees
    assert {row.product_id: row.score for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert sum(row.score for row in actual) == pytest.approx(1, abs=1e-9)


def test_product_rank_converges_on_star_graph_where_power_iteration_oscillates(spark):
    orders_df = make_df(
        spark,
        "transactions",
        [make_basket_order(f"t{n}", "hub", f"p{n}") for n in range(9)]
        + [make_basket_order("t", "alone")],
    )
    scores = {
        row.product_id: row.score for row in networks.product_rank(orders_df).collect()
    }
    assert "alone" not in scores
    assert scores["hub"] == pytest.approx(
        0.015 * (1 + 0.85 * 9) / (1 - 0.85**2), rel=1e-3
    )


def test_success_probability_matches_exact_markov_chain_solution(spark, data_dir):
    events = connect_duckdb(data_dir).sql(
        f"""SELECT session_id, page_type, product_id FROM {sql_parts.VISIT_EVENTS}
            WHERE page_type IS NOT NULL ORDER BY session_id, ts, event_id"""
    )
    transitions = defaultdict(list)
    for _, session_events in groupby(events.fetchall(), key=lambda row: row[0]):
        for page, target in pairwise(
            [*(row[1:] for row in session_events), ("exit", None)]
        ):
            if page[0] == "confirmation":
                break
            transitions[page].append(target)
    expected = solve_linear_system(
        {
            page: sum(page_type == "confirmation" for page_type, _ in targets)
            / len(targets)
            for page, targets in transitions.items()
        },
        {
            (page, target): count / len(targets)
            for page, targets in transitions.items()
            for target, count in Counter(targets).items()
            if target in transitions
        },
    )
    actual = QUERIES["page_success_probability"](spark, data_dir).collect()
    assert {row[:2]: row.moves for row in actual} == {
        page: len(targets) for page, targets in transitions.items()
    }
    assert {row[:2]: row.success_probability for row in actual} == pytest.approx(
        expected, rel=1e-3
    )


def test_success_probability_with_dead_ends_cycles_and_long_paths(spark):
    paths = {
        "circling": ["a", "b"] * 20,
        "dithering": ["c", "d"] * 200 + ["confirmation", "ignored"],
        "giving up": ["c"],
        "crawling": [f"step {n}" for n in range(300)] + ["confirmation"],
    }
    pages = [(session_id, page) for session_id, path in paths.items() for page in path]
    events_df = make_df(
        spark,
        "page_events",
        [
            event(n, session_id, timestamp_at(n), page)
            for n, (session_id, page) in enumerate(pages)
        ],
    )
    probabilities = {
        row.page_type: row.success_probability
        for row in navigation.page_success_probability(events_df).collect()
    }
    assert (probabilities.pop("a"), probabilities.pop("b")) == (0, 0)
    # The expected values solve c = 200/201 * d and d = 199/200 * c + 1/200.
    assert probabilities == pytest.approx(
        {"c": 0.5, "d": 0.5025} | dict.fromkeys(paths["crawling"][:-1], 1), rel=1e-3
    )


def test_shared_bestseller_does_not_merge_communities(spark):
    groups = [[f"{group}{number}" for number in range(5)] for group in "abcdef"]
    group_baskets = [items for group in groups for items in combinations(group, 3)]
    bestseller_baskets = [(product, "star") for group in groups for product in group]
    orders = [
        make_basket_order(f"t{n}", *items)
        for n, items in enumerate([*group_baskets, *bestseller_baskets, ["alone"]])
    ]
    products = [
        {"product_id": p, "category_id": "b" if p == "a4" else p[0]}
        for group in groups
        for p in group
    ]
    shop = make_shop(spark, {"transactions": orders, "products": products})
    actual = networks.product_communities(shop.orders, shop.products).collect()
    community_by_product = {
        row.product_id: row.community_id for row in actual if row.product_id != "star"
    }
    assert community_by_product == {
        product: group[0] for group in groups for product in group
    } | {"alone": "alone"}
    assert [row.product_id for row in actual if row.out_of_place] == ["a4"]


def test_community_can_span_half_of_small_graph(spark):
    shop = make_shop(
        spark,
        {
            "transactions": [
                make_basket_order("t1", *"abcdef"),
                make_basket_order("t2", *"uvwxyz"),
            ]
        },
    )
    actual = networks.product_communities(shop.orders, shop.products).collect()
    assert Counter(row.community_id for row in actual) == {"a": 6, "u": 6}


def test_bulk_orders_produce_cooccurrence_edges_and_communities(spark):
    bulk_items = [f"p{number:02}" for number in range(30)]
    shop = make_shop(
        spark,
        {
            "transactions": [
                make_basket_order("t1", *bulk_items),
                make_basket_order("t2", *(name.upper() for name in bulk_items)),
            ]
        },
    )
    edges_df = communities.build_cooccurrence_edges(
        baskets.get_distinct_purchases(shop.orders), "transaction_id", "product_id"
    )
    assert [row.weight for row in edges_df.collect()] == pytest.approx(
        [1 / 29] * 30 * 29, abs=1e-6
    )
    actual = networks.product_communities(shop.orders, shop.products).collect()
    assert Counter(row.community_id for row in actual) == {"p00": 30, "P00": 30}


def test_community_detection_raises_when_not_converged(spark):
    ring_edges_df = table(
        spark,
        "first int, second int, weight double",
        [(n, (n + 1) % 40, 1) for n in range(40)],
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        communities.communities(ring_edges_df, max_sweeps=1)
