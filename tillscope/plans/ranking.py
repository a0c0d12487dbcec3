"""Global and per-key top-N selection without sorting all of a key's rows in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id

# Spark applies a per-key limit before the shuffle only up to this rank (the default windowGroupLimitThreshold).
_MAX_PUSHDOWN_RANK = 1000


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], n: int, *order: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per key with a 1-based rank in ``place``.

    Each task keeps at most ``n`` rows per key before the shuffle, so a hot key costs no more than
    any other.
    """

    def limit_per_group(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        return candidates.withColumn("place", rank).filter(col("place") <= n)

    if n > _MAX_PUSHDOWN_RANK:
        df = limit_per_group(
            df.withColumn("_source", spark_partition_id()), [*keys, "_source"]
        ).drop("_source")
    return limit_per_group(df, keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_per_key(df, keys, 1, *order).drop("place")
