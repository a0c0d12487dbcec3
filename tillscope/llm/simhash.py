"""Near-duplicate detection using SimHash and pivot distance tables.

Each distinct fingerprint is stored with its Hamming distances to 32 reference fingerprints, the pivots. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on the distance
between them. Pairs whose largest lower bound exceeds ``max_distance`` are pruned, and the remaining candidates are
verified by exact Hamming distance.

The table is searched in buckets of bounded size, called cells. To split an oversized cell, the bits that vary among
its members are partitioned into ``max_distance + 1`` masks, and a new cell is created for each mask and masked value.
Fingerprints within ``max_distance`` agree on at least one mask, so no match is lost, and dense clusters of near
duplicates are split like any other cell.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillscope.llm.documents import digest, deduplicate_by_key, sanitised_text
from tillscope.llm.workers import run_starts, ship_library, with_arrow_columns
from tillscope.plans.combine import join_dimension, union_by_name
from tillscope.plans.components import connected_components
from tillscope.sources.scratch import materialize, materialize_with_metrics

CELL_SIZE = 1024
_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 16
# Rows of a Hadamard matrix. Every pair differs in 32 bits, so the distances to them are uncorrelated.
_PIVOTS = [
    sum(((row & bit).bit_count() % 2) << (63 - bit) for bit in range(64))
    for row in range(32)
]


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lowercased, duplicates included. A text with fewer than
    ``shingle_words`` words is a single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "fingerprint": pa.array(
                [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )
        }

    return with_arrow_columns(
        docs,
        sanitised_text().cast("binary"),
        lambda: fingerprint_batch,
        "fingerprint long",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if all its ids are null. Texts without words are grouped
    like any others.
    """
    fingerprints_df = materialize(
        fingerprint_documents(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    components_df = _find_components(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("best")),
        max_distance,
    )
    component_ids_df = components_df.groupBy("component").agg(
        F.min("best").alias("component_id")
    )
    return join_dimension(
        fingerprints_df,
        join_dimension(components_df, component_ids_df, "component").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one full row per group in `near_duplicate_groups`, choosing the lowest ``doc_id``, nulls last."""
    row_key = digest(concat(concat_ws("", "doc_id"), lit(":"), sanitised_text()))
    sort_key = struct(col("doc_id").isNull(), "doc_id", row_key.alias("key"))
    candidates_df = (
        fingerprint_documents(docs, shingle_words)
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("best"))
    )
    retained_keys_df = (
        _find_components(candidates_df, max_distance)
        .groupBy("component")
        .agg(F.min("best")["key"].alias("key"))
    )
    return (
        deduplicate_by_key(docs, row_key, col("doc_id"))
        .join(retained_keys_df, "key")
        .select("document.*")
    )


def link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``first``, ``second``) that connect near duplicates among distinct fingerprints.

    The edges give the same connected components as the set of all pairs within ``max_distance``. Each cell emits
    fewer edges than it has members, regardless of how many pairs match.
    """
    if not 0 <= max_distance < cell_size.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to {cell_size.bit_length() - 1}."
        )
    pivot_distances = array(
        *(
            bit_count(col("fingerprint").bitwiseXOR(pivot)).cast("tinyint")
            for pivot in _PIVOTS
        )
    )
    members_df = fingerprints_df.select(
        lit(0).cast("bigint").alias("cell"),
        "fingerprint",
        pivot_distances.alias("distances"),
    )
    searchable_dfs = []
    while True:
        members_df = materialize(members_df, "pivot-table")
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats_df = members_df.groupBy("cell").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized_df = cell_stats_df.filter(col("size") > cell_size).select(
            "cell", _partition_mask_bits("varying", max_distance + 1)
        )
        oversized_df, metrics = materialize_with_metrics(
            oversized_df, "cells", cells=count("*")
        )
        if not metrics["cells"]:
            break
        with_masks_df = join_dimension(members_df, oversized_df, "cell", "left")
        searchable_dfs.append(with_masks_df.filter(col("parts").isNull()).drop("parts"))
        child_cell = xxhash64(
            "cell", "part", col("fingerprint").bitwiseAND(col("part"))
        ).alias("cell")
        members_df = with_masks_df.withColumn("part", explode("parts")).select(
            child_cell, "fingerprint", "distances"
        )
    ship_library(fingerprints_df.sparkSession)
    return (
        union_by_name([*searchable_dfs, members_df])
        .repartition("cell")
        .sortWithinPartitions("cell", col("distances")[0])
        .mapInArrow(
            partial(_search_cells, max_distance=max_distance), "first long, second long"
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_CHUNK):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_PER_CHUNK]
            for offset in range(width)
        )
        hashes = np.array(
            [
                xxh64_intdigest(shingle, _SEED)
                for shingle in map(b" ".join, zip(*shifted_words))
            ],
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _find_components(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    vertices_df = materialize(fingerprints_df, "distinct-fingerprints")
    return connected_components(
        vertices_df, "fingerprint", link_fingerprints(vertices_df, max_distance)
    )


def _partition_mask_bits(mask_col: str, num_parts: int) -> Column:
    """Distribute a mask's set bits round-robin across ``num_parts`` submasks, returned as the array ``parts``."""
    set_bits = expr(
        f"filter(transform(sequence(0, 63), at -> {mask_col} & shiftleft(1L, at)), bit -> bit != 0)"
    )

    def build_submask(part_index: int) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % num_parts == part_index)
        return aggregate(
            part_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_submask, range(num_parts))).alias("parts")


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Search each batch for edges, buffering its last cell since it may continue in the next batch."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = np.flatnonzero(run_starts(rows["cell"].to_numpy()))[-1]
        yield _find_spanning_forest(rows[:last_cell_start], max_distance)
        pending = [rows[last_cell_start:]]
    yield from (_find_spanning_forest(rows, max_distance) for rows in pending)


def _find_spanning_forest(rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of matching pairs. Cells must be complete and sorted by distance to the first pivot."""
    cells = rows["cell"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy()
    distances = rows["distances"].flatten().to_numpy().reshape(len(rows), len(_PIVOTS))
    roots = np.arange(len(rows))
    left = np.arange(len(rows))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(rows)]
        left = left[
            (cells[left] == cells[left + offset])
            & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        _union_components(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch(
        {"first": fingerprints[non_roots], "second": fingerprints[roots[non_roots]]}
    )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
