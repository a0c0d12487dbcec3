"""Exact substring deduplication across a corpus using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the corpus would need one cluster-wide pass per byte of the window, so the corpus is first split into
independent partitions. A window's *anchor* (minimizer) is the minimum hash of its shorter substrings, so identical
windows have the same anchor. Consecutive windows with the same anchor form a *segment*, and segments are shuffled by
anchor. Each task merges the BWTs of several shards and reports the intervals with a long common prefix as repeats.

Three optimisations reduce the work without missing any repeats. Segments whose anchor occurs only once are filtered
out. Identical segments are shuffled once, with a weight. Segments of a skewed anchor are repartitioned by
progressively longer anchors, up to the full window.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from xxhash import xxh3_128_digest

from tillscope.functions.columns import null_to_false, let
from tillscope.llm import bwt
from tillscope.llm.documents import join_lookup, digest, eager_shuffle_cleanup
from tillscope.llm.workers import (
    BATCH_BYTES,
    buffers,
    run_starts,
    ship_library,
    slice_by_bytes,
)
from tillscope.plans.combine import join_dimension
from tillscope.plans.ranking import first_per_key
from tillscope.sources.scratch import materialize, staged

LONGEST_WINDOW = 4096
# Anchor length at each recursion level, as a fraction of the window.
# Shorter anchors produce fewer segments; longer anchors produce smaller groups.
_ANCHOR_SHARES = (0.25, 0.64, 0.92, 1.0)
_SEGMENT_WINDOWS = 256
_WINDOWS_PER_CHUNK = 1 << 16
_MERGED_BYTES = 1 << 16
_SHARDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT_SCHEMA = "key binary, weight long, anchor long, recurs boolean, start int, length int, segment binary"


def remove_repeats(
    docs: DataFrame, window: int = 200, max_group_bytes: int = 1 << 15
) -> DataFrame:
    """Remove every ``window``-byte substring that occurs more than once, within or across documents.

    Adds ``repeats``, the maximal removed spans as zero-based UTF-8 byte offsets ``start`` and ``end``, and
    ``kept_bytes``, the remaining bytes. A span boundary may split a multi-byte character. All occurrences are removed,
    including overlapping ones and those in duplicate rows. Matches never cross document boundaries, so null, empty
    and short texts are unchanged. Document ids are not used. An anchor with more than ``max_group_bytes`` of distinct
    segments is treated as skewed; this threshold does not affect the result.
    """
    if not 0 < window <= LONGEST_WINDOW:
        raise ValueError(f"The window must be from 1 to {LONGEST_WINDOW} bytes.")
    ship_library(docs.sparkSession)
    data = coalesce("text", lit("")).cast("binary")
    texts_df = docs.select(
        digest(data).alias("key"),
        data.alias("data"),
        lit(1).cast("bigint").alias("weight"),
    )
    anchor_lengths = sorted(
        {max(round(fraction * window), 1) for fraction in _ANCHOR_SHARES}
    )
    with eager_shuffle_cleanup(docs.sparkSession), ExitStack() as tables:
        ranges_df = _find_repeated_ranges(
            texts_df.filter(length("data") >= window),
            window,
            anchor_lengths,
            max_group_bytes,
            tables,
        )
        spans_df = materialize(_merge_ranges(ranges_df), "repeats")
    annotated_df = join_lookup(docs, digest(data), spans_df, "key").withColumn(
        "repeats", coalesce("repeats", array())
    )
    return annotated_df.withColumn(
        "kept_bytes",
        let(data, lambda text_bytes: _remove_spans(text_bytes, col("repeats"))),
    )


def _find_repeated_ranges(
    texts_df: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    max_group_bytes: int,
    tables: ExitStack,
) -> DataFrame:
    """Return (``key``, ``start``, ``end``) ranges covering the repeats in (``key``, ``data``, ``weight``) rows."""
    spark, (anchor_length, *remaining_lengths) = texts_df.sparkSession, anchor_lengths

    def stage_table(df: DataFrame) -> DataFrame:
        return tables.enter_context(staged(df, spark))

    with staged(
        texts_df.mapInArrow(
            partial(_segment_batches, window=window, anchor=anchor_length),
            _SEGMENT_SCHEMA,
        ),
        spark,
    ) as all_segments_df:
        anchors_df = all_segments_df.groupBy("anchor").agg(
            ((F.count("*") > 1) | bool_or("recurs")).alias("recurs")
        )
        candidates_df = stage_table(
            join_dimension(
                all_segments_df,
                anchors_df.filter("recurs").select("anchor"),
                "anchor",
                "left_semi",
            )
        )

    distinct_df = stage_table(
        candidates_df.groupBy("anchor", "segment", "length").agg(
            F.sum("weight").alias("weight"),
            F.min(struct("key", "start")).alias("example"),
        )
    )
    is_skewed = (F.sum("length") > max_group_bytes) & lit(bool(remaining_lengths))
    flagged_df = join_dimension(
        distinct_df,
        distinct_df.groupBy("anchor").agg(is_skewed.alias("crowded")),
        "anchor",
    )
    segments_df = stage_table(_extract_segment_bytes(flagged_df, texts_df))

    ranges_df = (
        segments_df.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_groups, window=window), "key binary, start int, end int"
        )
    )
    skewed_df = segments_df.filter("crowded").select("key", "data", "weight")
    if not skewed_df.isEmpty():
        with ExitStack() as nested_tables:
            ranges_df = ranges_df.union(
                stage_table(
                    _find_repeated_ranges(
                        skewed_df,
                        window,
                        remaining_lengths,
                        max_group_bytes,
                        nested_tables,
                    )
                )
            )
    segment_spans_df = stage_table(
        _merge_ranges(ranges_df).withColumnRenamed("key", "segment")
    )
    occurrences_df = join_dimension(candidates_df, segment_spans_df, "segment").select(
        "key", col("start").alias("offset"), inline("repeats")
    )
    return occurrences_df.select(
        "key",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _extract_segment_bytes(segments_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract each segment's bytes from its ``example`` occurrence and use its digest as the new ``key``."""
    slice_spec = struct(
        "anchor", "crowded", "segment", "weight", "example.start", "length"
    )
    slice_specs_df = segments_df.groupBy(col("example.key").alias("key")).agg(
        collect_list(slice_spec).alias("orders")
    )

    def extract_segment(data: Column, spec: Column) -> Column:
        segment_bytes = substring(data, spec["start"] + 1, spec["length"]).alias("data")
        metadata_fields = (
            spec[name].alias(name) for name in ("anchor", "crowded", "weight")
        )
        return struct(spec["segment"].alias("key"), segment_bytes, *metadata_fields)

    segments = let(
        col("data"),
        lambda data: transform("orders", lambda spec: extract_segment(data, spec)),
    )
    return (
        first_per_key(texts_df, ["key"], "weight")
        .join(slice_specs_df, "key")
        .select(inline(segments))
    )


def _merge_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted ``repeats`` array per ``key``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.distinct()
        .withColumn("opens", ~null_to_false(col("start") <= prev_max_end))
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("repeats"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    retained_slices = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(retained_slices, "").cast("binary")


def _sliding_window_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    return np.add(mixed, right, out=mixed)


def _split_into_segments(
    data: bytes, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return per-segment arrays: anchor hash, whether that hash recurs in ``data``, start offset and length."""
    item_size = 8 if anchor > 8 else 1
    byte_ngrams = np.ndarray(
        len(data) - item_size + 1, f"<u{item_size}", data, strides=1
    ).astype(np.uint64)
    hashes = _sliding_window_reduce(byte_ngrams, item_size, anchor, _hash_pair).view(
        np.int64
    )
    min_hashes = _sliding_window_reduce(hashes, 1, window - anchor + 1, np.minimum)
    starts = np.flatnonzero(run_starts(min_hashes))
    window_counts = np.append(starts[1:], len(min_hashes)) - starts
    if window_counts.max() > _SEGMENT_WINDOWS:
        starts = np.concatenate(
            [
                np.arange(start, start + count, _SEGMENT_WINDOWS)
                for start, count in zip(starts, window_counts)
            ]
        )
        window_counts = np.append(starts[1:], len(min_hashes)) - starts
    anchors = min_hashes[starts]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    return anchors, is_repeated, starts, window_counts + window - 1


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_index = 0
        for texts in slice_by_bytes(batch["data"], BATCH_BYTES):
            chunk_results, digests = [], []
            for data in texts.to_pylist():
                for offset in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
                    chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
                    anchors, is_repeated, starts, lengths = _split_into_segments(
                        chunk, window, anchor
                    )
                    chunk_results.append(
                        (
                            np.full(len(starts), row_index),
                            anchors,
                            is_repeated,
                            offset + starts,
                            lengths,
                        )
                    )
                    bounds = zip(starts.tolist(), (starts + lengths).tolist())
                    digests += [
                        xxh3_128_digest(chunk[start:end]) for start, end in bounds
                    ]
                row_index += 1
            row_indices, anchors, is_repeated, starts, lengths = map(
                np.concatenate, zip(*chunk_results)
            )
            weights = batch["weight"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "weight": weights,
                    "anchor": anchors,
                    "recurs": is_repeated | (weights > 1),
                    "start": starts.astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "segment": digests,
                }
            )


def _search_groups(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Search a few complete anchor groups at a time, buffering the last since it may continue in the next slice."""
    pending = []
    for batch in batches:
        offset = 0
        for chunk in slice_by_bytes(batch["data"], _MERGED_BYTES):
            rows = pa.concat_batches([*pending, batch[offset : offset + len(chunk)]])
            last_group_start = np.flatnonzero(run_starts(rows["anchor"].to_numpy()))[-1]
            if last_group_start:
                yield _search_segments(rows[:last_group_start], window)
            pending, offset = [rows[last_group_start:]], offset + len(chunk)
    yield from (_search_segments(rows, window) for rows in pending)


def _search_segments(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    # Round-robin sharding separates similar segments, whose suffixes would be slow to sort within one shard.
    shard_rows = [
        np.arange(shard, len(segments), _SHARDS)
        for shard in range(min(_SHARDS, len(segments)))
    ]
    segments = segments.take(np.concatenate(shard_rows))
    data, offsets = buffers(segments["data"])
    symbols = np.insert(
        data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1,
        offsets[1:],
        bwt.TERMINATOR,
    )
    offsets += np.arange(len(offsets))
    shards = np.split(
        symbols,
        offsets[np.cumsum([len(rows) for rows in shard_rows[:-1]], dtype=np.int64)],
    )
    is_repeat_start = bwt.find_repeat_starts(
        shards, np.repeat(segments["weight"].to_numpy(), np.diff(offsets)), window
    )
    global_starts, global_ends = (
        np.flatnonzero(np.diff(is_repeat_start, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(offsets, global_starts, "right") - 1
    starts = np.int32(global_starts - offsets[segment_indices])
    ends = np.int32(global_ends - offsets[segment_indices] + window - 1)
    return pa.record_batch(
        {"key": segments["key"].take(segment_indices), "start": starts, "end": ends}
    )
