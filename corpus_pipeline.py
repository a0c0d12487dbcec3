"""Pipeline that turns raw documents into a tokenized training mix.

Each stage reads the output of the previous stage. Its result is checkpointed as Parquet under
``spark.checkpoint.dir``, so an executor failure only requires recomputing part of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscope.llm import bpe, exact_dedup, language_id, mixing, simhash
from tillscope.llm.queries import (
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
    read_documents,
    tokenizer_file,
)
from tillscope.sources.scratch import IterationCheckpointer, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the labelled languages, including all documents with no letters."""
    return language_id.drop_rejected(docs, language_id.train_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id."""
    index = exact_dedup.DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    return exact_dedup.drop_exact_duplicates(docs, index, "documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their ids."""
    return mixing.mix_documents(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and decode it to compute a round-trip digest. Null text yields no tokens."""
    encoded_df = bpe.encode_and_decode(docs, tokenizer_file(WORD_TOKENIZER))
    return encoded_df.select(
        "doc_id", "n_tokens", *bpe.round_trip_digests(), "source", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer("corpus")
    for _, stage in STAGES:
        docs, _ = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
