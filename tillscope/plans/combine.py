"""Join, union and rollup helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    col,
    explode,
    get,
    grouping_id,
    lit,
)

from tillscope.functions.columns import all_of, null_to_false, all_not_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension that has one row per join key.

    No join hints are used. Spark broadcasts the dimension if its measured size is under the broadcast
    threshold. Otherwise, adaptive query execution (AQE) splits the skewed partitions of ``facts``.

    AQE splits them only if both sides come directly from a shuffle, which is not the case for a dimension just
    grouped by the join keys. Null-safe equality partitions differently from plain equality, so it forces
    that shuffle on both sides.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        dimension = dimension.filter(all_not_null(*keys))
    key_aliases = {key: f"_matched_{key}" for key in keys}
    dimension = dimension.withColumnsRenamed(key_aliases)
    join_condition = all_of(
        facts[key].eqNullSafe(dimension[alias]) for key, alias in key_aliases.items()
    )
    return facts.join(dimension, join_condition, how).drop(*key_aliases.values())


def create_label_rows(
    spark: SparkSession, col_name: str, labels: Iterable
) -> DataFrame:
    """Create one row per label. Union these with the data before grouping so that empty groups appear."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(col_name)
    )


def roll_up(df: DataFrame, levels: Mapping[str, str], *aggregates: Column) -> DataFrame:
    """Aggregate at every level of a hierarchy, named in ``level``, with an 'all' row even for empty input.

    ``levels`` maps each level's name to its column, from coarsest to finest. ``aggregates`` must ignore nulls.
    """
    level_names = lit([*reversed(levels), "all"])
    return (
        union_by_name([df, create_label_rows(df.sparkSession, "_filler", [True])])
        .rollup(*levels.values())
        .agg(
            get(level_names, bit_count(grouping_id())).alias("level"),
            bool_and(null_to_false("_filler")).alias("_empty"),
            *aggregates,
        )
        .filter(~col("_empty") | (col("level") == "all"))
        .drop("_empty")
    )
