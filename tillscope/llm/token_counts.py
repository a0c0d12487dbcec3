"""Cached token counting, so that each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``tokenizer_digest``, ``content_digest`` and ``n_tokens``, partitioned by
``tokenizer_digest``. A count is fully determined by its two digests, so rows written by an interrupted or concurrent
run are still valid.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillscope.llm.documents import join_lookup, digest, sanitised_text
from tillscope.llm.workers import BatchFunction, with_arrow_columns
from tillscope.sources.filesystem import resolve_hadoop_path

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "content_digest binary, n_tokens long"


@dataclass(frozen=True)
class _TokenizerFile:
    library: str
    content: bytes

    @classmethod
    def read(cls, path: Path) -> "_TokenizerFile":
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer's file name must end in one of {', '.join(_LIBRARIES)}: {path}"
            )
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def counting(self) -> BatchFunction:
        if self.library == "sentencepiece":
            encode = SentencePieceProcessor(model_proto=self.content).encode
        else:
            tokenizer = Tokenizer.from_buffer(self.content)
            tokenizer.no_truncation()
            tokenizer.no_padding()

            def encode(text: str):
                return tokenizer.encode(text, add_special_tokens=False)

        return lambda texts: {
            "n_tokens": pa.array(
                [len(encode(text)) for text in texts.to_pylist()], pa.int64()
            )
        }


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``n_tokens`` to every row, encoding only distinct uncached texts and appending their counts to the cache.

    ``tokenizer_path`` is a tokenizers ``.json`` or sentencepiece ``.model`` file on the driver. Changing the file or
    its library version starts a new cache partition. Texts are counted in full, without special tokens, truncation
    or padding. Null is treated as an empty string, and duplicate rows all get the same count.

    By default only `sanitised_text` is applied, since further normalisation may change a count. ``normalise`` adds
    custom steps, which run before both hashing and encoding.
    """
    spark = docs.sparkSession
    tokenizer = _TokenizerFile.read(Path(tokenizer_path))
    partition_path = f"{cache_path}/tokenizer_digest={tokenizer.digest}"
    content = (
        coalesce(normalise(sanitised_text()), lit(""))
        if normalise
        else sanitised_text()
    )
    distinct_texts = docs.groupBy(digest(content).alias("content_digest")).agg(
        first(content).alias("content")
    )
    cache_misses = distinct_texts.join(
        _read_cached_counts(spark, partition_path), "content_digest", "left_anti"
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    new_counts = with_arrow_columns(
        cache_misses,
        col("content"),
        lambda: tokenizer_bc.value.counting(),
        "n_tokens long",
    )
    new_counts.drop("content").write.mode("append").parquet(partition_path)
    counts = (
        _read_cached_counts(spark, partition_path)
        .groupBy("content_digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_lookup(docs, digest(content), counts, "content_digest")


def compact_cache(spark: SparkSession, cache_path: str, output_path: str) -> None:
    """Write a deduplicated copy of the cache to ``output_path``, compacting the small files that each run appends.

    The source cache is left unchanged.
    """
    cached_counts = spark.read.schema(
        f"{_CACHE_SCHEMA}, tokenizer_digest string"
    ).parquet(cache_path)
    cached_counts.distinct().write.partitionBy("tokenizer_digest").parquet(output_path)


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    fs, hadoop_path = resolve_hadoop_path(spark, partition_path)
    fs.mkdirs(hadoop_path)
    return spark.read.schema(_CACHE_SCHEMA).parquet(partition_path)
