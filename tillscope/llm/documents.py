"""Column expressions and DataFrame helpers shared by the document operators."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    sha2,
    shiftrightunsigned,
    substring,
    unhex,
    xxhash64,
)

from tillscope.plans.combine import join_dimension
from tillscope.plans.ranking import first_per_key
from tillscope.session import temporary_settings

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SAMPLE_HASH_BITS = 60
# If a sample is too small, as when most rows are duplicates, resample from this many times more rows.
SAMPLE_GROWTH_FACTOR = 32


def sanitised_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(sanitised_text(), lit(WORD_PATTERN)).cast("bigint")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of a string's SHA-256 hash."""
    return unhex(substring(sha2(value, 256), 1, 32))


def sample_hash(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom integer in ``[0, 2 ** SAMPLE_HASH_BITS)``."""
    return shiftrightunsigned(xxhash64(*values), 64 - SAMPLE_HASH_BITS)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    with_struct = docs.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_lookup(
    docs: DataFrame, key: Column, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Left-join the non-key columns of ``lookup``, which has one row per ``lookup_key``. Keys may be skewed or null."""
    join_key = temp_column_name()
    lookup = lookup.withColumnRenamed(lookup_key, join_key)
    keyed_docs = docs.withColumn(join_key, key).drop(
        *(column for column in lookup.columns if column != join_key)
    )
    return join_dimension(keyed_docs, lookup, join_key, "left", match_nulls=True).drop(
        join_key
    )


def deduplicate_by_key(docs: DataFrame, key: Column, *order: Column) -> DataFrame:
    """Return each ``key`` with its first row in ascending ``order``, nested in a ``document`` struct."""
    rank = F.struct(*(column.alias(f"by_{i}") for i, column in enumerate(order)))
    keyed_docs = docs.select(
        key.alias("key"), rank.alias("rank"), F.struct("*").alias("document")
    )
    return first_per_key(keyed_docs, ["key"], "rank").drop("rank")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted as each query finishes, rather than on garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
