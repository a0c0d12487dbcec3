"""Exact deduplication within a batch of documents and against all earlier batches, entirely in Spark SQL.

Texts are duplicates if they match after removing ASCII whitespace; null, empty and blank texts are all equal.
One row is kept from the first batch containing a text: the longest in code points, then the lowest id, nulls last.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillscope.llm.documents import WHITESPACE, deduplicate_by_key, sanitised_text
from tillscope.plans.combine import join_dimension
from tillscope.sources import journal
from tillscope.sources.filesystem import resolve_hadoop_path
from tillscope.sources.scratch import materialize


class DigestIndex:
    """A persistent table with one row per distinct text: its ``digest``, and the kept row's ``keep_id`` and ``batch``.

    It is bucketed and sorted by digest, so joins shuffle only the new batch. The table is append-only and supports
    one writer at a time. ``buckets`` is fixed at creation and defaults to the number of shuffle partitions; allow
    one bucket for every few million expected texts, or see `compact_index`.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        layout = journal.read_last_entry(spark, f"{path}/_journal")
        if layout is None:
            layout = {
                "buckets": buckets
                or int(spark.conf.get("spark.sql.shuffle.partitions"))
            }
            journal.append_entry(spark, f"{path}/_journal", layout)
        fs, location = resolve_hadoop_path(spark, f"{path}/digests")
        fs.mkdirs(location)
        uri = fs.makeQualified(location).toString()
        self._spark = spark
        self.buckets = layout["buckets"]
        self._table = f"digest_index_{hashlib.sha256(uri.encode()).hexdigest()[:16]}_{self.buckets}"
        escaped_uri = uri.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_uri}'"
        )

    def entries(self) -> DataFrame:
        """Return all index entries, with a sort-merge join hint."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table).hint("merge")

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not yet in the index."""
        return digests.join(self.entries(), "digest", "left_anti")

    def append(self, digests: DataFrame, batch: str) -> DataFrame:
        """Append the `unseen` rows and return all input rows. Each needs a unique ``digest`` and a ``keep_id``."""
        # Materialise first, or Spark would push the anti-join below any aggregation and a hot key would skew one task.
        digests = materialize(digests, "batch-digests")
        self.insert(digests.select("digest", "keep_id", lit(batch).alias("batch")))
        return digests

    def insert(self, entries: DataFrame) -> None:
        """Insert the `unseen` entries, which must have all index columns, writing at most one file per bucket."""
        new_entries = self.unseen(entries).select("digest", "keep_id", "batch")
        new_entries.repartition(self.buckets, "digest").write.insertInto(self._table)


def compact_index(
    spark: SparkSession, path: str, new_path: str, buckets: int | None = None
) -> DigestIndex:
    """Compact an index, which gains a file per bucket with each batch, into a new one with a single file per bucket.

    Increase ``buckets`` if the index has outgrown its bucket count. The source directory is left unchanged, and an
    interrupted compaction can be completed by rerunning it.
    """
    if journal.read_last_entry(spark, f"{path}/_journal") is None:
        raise FileNotFoundError(f"There is no digest index at {path}.")
    old_index = DigestIndex(spark, path)
    new_index = DigestIndex(spark, new_path, buckets or old_index.buckets)
    new_index.insert(old_index.entries())
    return new_index


def find_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Add a batch to the index and return the deduplication status of each row.

    The result has ``doc_id``; ``keep_id``, the id of the row kept in this or an earlier batch; ``group_size``, the
    number of equal texts in this batch; ``kept``; and ``text_sha256``. Only one copy of identical rows is kept.
    Rerunning a batch under the same name is idempotent and completes any interrupted run.
    """
    # Row ids distinguish identical rows. Materialise them before use so that a retry cannot change them.
    rank = struct(*_dedup_order(), monotonically_increasing_id().alias("row"))
    rows = materialize(
        docs.select(_text_digest().alias("digest"), rank.alias("rank")), "digests"
    )
    groups = rows.groupBy("digest").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    groups = index.append(groups.withColumn("keep_id", col("best.doc_id")), batch).drop(
        "keep_id"
    )
    return join_dimension(
        rows, groups.join(index.entries(), "digest"), "digest"
    ).select(
        "rank.doc_id",
        "keep_id",
        "group_size",
        (
            (col("rank.row") == col("best.row"))
            & _matches_index_entry(col("rank.doc_id"), batch)
        ).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Add a batch to the index and return the full rows that `find_exact_duplicates` would keep."""
    min_rank = F.min(struct(*_dedup_order()))
    index.append(
        docs.groupBy(_text_digest().alias("digest")).agg(
            min_rank["doc_id"].alias("keep_id")
        ),
        batch,
    )
    join_condition = (col("key") == col("digest")) & _matches_index_entry(
        col("document.doc_id"), batch
    )
    candidates = deduplicate_by_key(
        docs, _text_digest(), *_dedup_order(), xxhash64("text")
    )
    return candidates.join(index.entries(), join_condition, "left_semi").select(
        "document.*"
    )


def _text_digest() -> Column:
    text = sanitised_text()
    for space in WHITESPACE:
        text = replace(text, lit(space))
    return unhex(sha2(text, 256))


def _dedup_order() -> list[Column]:
    return [
        (-length(sanitised_text())).alias("brevity"),
        col("doc_id").isNull().alias("no_id"),
        col("doc_id"),
    ]


def _matches_index_entry(doc_id: Column, batch: str) -> Column:
    """Check whether an index entry refers to this document. Using ``when`` keeps the digest as the only join key."""
    return (
        when(
            col("batch") == batch, col("keep_id").eqNullSafe(doc_id).cast("int")
        ).otherwise(0)
        > 0
    )
