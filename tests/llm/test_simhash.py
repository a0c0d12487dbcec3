import random

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    make_numbered_documents,
    generate_text,
    split_words,
)
from tillscope.llm import queries, simhash


def fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: frozenset(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance: int = 3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_groups_match_all_pairs_reference(spark, corpus, rows):
    doc_fingerprints = [(row.doc_id, fingerprint(row.text)) for row in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = []
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_value in components[value] and other_id is not None
        ]
        expected.append((doc_id, f"{value:016x}", min(member_ids, default=None)))
    assert_same_rows(queries.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize("limit", [1, 3])
def test_splitting_oversized_cells_preserves_connected_components(spark, limit):
    rng = random.Random(limit)
    centres = [rng.getrandbits(64) for _ in range(150)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(900)
    )
    unsigned_fingerprints = {
        rng.choice([centres[0], rng.choice(centres)]) ^ mask for mask in flip_masks
    }
    fingerprints = (
        np.array(list(unsigned_fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(fingerprints_df, limit, cell_size=100).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, limit)
    )


def test_dense_group_yields_spanning_forest_instead_of_all_pairs(spark):
    assert (
        simhash.link_fingerprints(spark.range(512).toDF("fingerprint"), 3).count()
        == 511
    )


def test_fingerprint_covers_text_longer_than_one_shingle_batch(spark):
    text = generate_text(1, 66_000)
    assert simhash.fingerprint_documents(
        make_numbered_documents(spark, [text])
    ).first().fingerprint % 2**64 == fingerprint(text)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text(7, 2000)
    docs_df = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (21, long_text),
            (20, long_text + " more"),
            (None, long_text.upper()),
        ],
    )
    kept_ids = [row.doc_id for row in simhash.drop_near_duplicates(docs_df).collect()]
    assert sorted(kept_ids, key=repr) == sorted(
        [1, 1, 2, None, None, *range(6, 13), 20, -(2**63), 2**63 - 1], key=repr
    )
