"""Skew-tolerant running totals, lag/lead values and as-of joins.

A plain window sends all rows of a key to one task. Here rows are range-partitioned evenly by their keys and sort
order, and the window is evaluated within each partition. Only the first and last key of a partition can span other
partitions. A per-key window over their partial aggregates supplies the carry-over from earlier and later partitions.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillscope.functions.columns import (
    first_non_null,
    last_non_null,
    null_to_zero,
    all_not_null,
)
from tillscope.plans.combine import union_by_name
from tillscope.sources.scratch import IterationCheckpointer

NamedExpressions = Mapping[str, Column] | None


def even_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by ``order``, with ranges overlapping only at their boundaries.

    Ties are broken by source partition ID, so rows with equal sort keys can also span several partitions.
    """
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
    )


def scan_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    running: NamedExpressions = None,
    overall: NamedExpressions = None,
    previous: NamedExpressions = None,
    following: NamedExpressions = None,
    passes: IterationCheckpointer | None = None,
) -> DataFrame:
    """Add per-key window columns, tolerating skew on a single key or timestamp.

    ``order`` lists ascending sort columns that, together with ``keys``, uniquely identify a row. Keys must not be
    null. Each mapping goes from an output column name to its input expression:

    * ``running``: the sum over the current row and all preceding rows;
    * ``overall``: the sum over all rows of the key;
    * ``previous``: the last non-null value in the preceding rows;
    * ``following``: the first non-null value in the following rows.

    Range boundaries are sampled, so the partitioned rows are materialized to give every later stage the same
    boundaries. An iterative job can supply its checkpointer as ``passes`` to store them as its next checkpoint.
    """
    running, overall, previous, following = (
        dict(m or {}) for m in (running, overall, previous, following)
    )
    measures = running | overall | previous | following
    partitioned = even_ranges(df, [*keys, *order]).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = (
        (passes or IterationCheckpointer("ranges"))
        .store(partitioned)[0]
        .withColumns(measures)
    )
    group_cols = [*keys, "_slice"]

    boundary_aggs = (
        _filter_partition_boundary_keys(partitioned, keys)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in running | overall),
            *(last_non_null(name, *order).alias(name) for name in previous),
            *(first_non_null(name, *order).alias(name) for name in following),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_cols = {name: f"_carried_{name}" for name in measures}
    carry_df = boundary_aggs.select(
        *group_cols,
        *(
            F.sum(name).over(preceding_window).alias(carry_cols[name])
            for name in running
        ),
        *(F.sum(name).over(full_window).alias(carry_cols[name]) for name in overall),
        *(
            _nearest_non_null("lag", name).over(key_window).alias(carry_cols[name])
            for name in previous
        ),
        *(
            _nearest_non_null("lead", name).over(key_window).alias(carry_cols[name])
            for name in following
        ),
    )

    local_window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_results = partitioned.repartitionById(
        _get_shuffle_partitions(df), "_slice"
    ).withColumns(
        {name: F.sum(name).over(running_window) for name in running}
        | {name: F.sum(name).over(Window.partitionBy(*group_cols)) for name in overall}
        | {name: _nearest_non_null("lag", name).over(local_window) for name in previous}
        | {
            name: _nearest_non_null("lead", name).over(local_window)
            for name in following
        }
    )
    # Safe to broadcast: there are at most two carry-over rows per shuffle partition, regardless of input size.
    result = local_results.join(broadcast(carry_df), group_cols, "left").withColumns(
        {name: null_to_zero(name) + null_to_zero(carry_cols[name]) for name in running}
        | {name: null_to_zero(coalesce(carry_cols[name], name)) for name in overall}
        | {name: coalesce(name, carry_cols[name]) for name in previous | following}
    )
    return result.select(*(name for name in partitioned.columns if name != "_slice"))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _filter_partition_boundary_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is the first or last in their partition."""
    if not keys:
        return df
    key = struct(*keys)
    boundaries = df.groupBy("_slice").agg(array(F.min(key), F.max(key)).alias("_keys"))
    return df.join(
        broadcast(boundaries.select("_slice", inline("_keys"))),
        [*keys, "_slice"],
        "left_semi",
    )


def _nearest_non_null(window_func: str, col_name: str) -> Column:
    """Return the nearest non-null value via lag or lead. ``first`` over an unbounded frame takes quadratic time."""
    return expr(f"{window_func}(`{col_name}`) IGNORE NULLS")


def _asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
    direction: str,
) -> DataFrame:
    is_joinable = all_not_null(*keys, time_col)
    # Events sort before probes with the same timestamp, so backward joins are inclusive and forward joins exclusive.
    timeline = union_by_name(
        [
            probes.filter(is_joinable).withColumn("_is_probe", lit(True)),
            events.filter(is_joinable).select(
                *keys, time_col, match_col, lit(False).alias("_is_probe")
            ),
        ]
    )
    scanned = scan_by_range(
        timeline,
        keys,
        [time_col, "_is_probe", match_col],
        **{direction: {"_match": col(match_col)}},
    )
    matched = scanned.filter("_is_probe").select(
        *probes.columns, col("_match").alias(match_col)
    )
    return union_by_name([matched, probes.filter(~is_joinable)])


def asof_join_backward(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Add ``match_col`` from the latest event with the same key at or before each probe row, or null if none exists.

    Both inputs must contain ``keys`` and ``time_col``. Timestamp ties resolve to the largest ``match_col``.
    The inputs are unioned into one timeline, so the cost is linear even for a key with many rows on both sides.
    """
    return _asof_join(probes, events, keys, time_col, match_col, "previous")


def asof_join_forward(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Like `asof_join_backward`, but match the first strictly later event, breaking ties by smallest ``match_col``."""
    return _asof_join(probes, events, keys, time_col, match_col, "following")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Sequence[Fraction],
) -> DataFrame:
    """Return exact ``lower`` and ``upper`` quantile arrays per key, with one element per probability.

    ``lower`` is the smallest value whose cumulative fraction of rows is at least the probability, and ``upper`` the
    smallest whose fraction exceeds it. Spark's built-in exact percentiles collect all of a key's values in one task.
    """
    counts = (
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    cumulative_counts = scan_by_range(
        counts,
        keys,
        [value_col],
        running={"_covered": col("_rows")},
        overall={"_all": col("_rows")},
    )
    rank_diffs = [
        col("_covered") * p.denominator - col("_all") * p.numerator
        for p in probabilities
    ]
    return cumulative_counts.groupBy(*keys).agg(
        array(*(F.min(when(diff >= 0, col(value_col))) for diff in rank_diffs)).alias(
            "lower"
        ),
        array(*(F.min(when(diff > 0, col(value_col))) for diff in rank_diffs)).alias(
            "upper"
        ),
    )
