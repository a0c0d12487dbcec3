"""Predefined queries that each apply one operator to the full ``documents`` table in a data directory.

Each query returns one narrow row per document, with digests instead of text. Tokenizer files are read from the
directory set in the ``TOKENIZER_DIR`` environment variable. The DuckDB statements are reference implementations for
the parts of the results that can be expressed in SQL.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillscope.functions.columns import null_to_false, sum_elements
from tillscope.llm import (
    bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    quality,
    repeats,
    secret_scan,
    simhash,
    token_counts,
)
from tillscope.llm.documents import sanitised_text
from tillscope.plans.combine import union_by_name
from tillscope.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Return the path of a file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids get a null fold, so they are neither trained on nor held out."""
    return crc32(col("doc_id").cast("string")) % num_folds


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.encode_and_decode(
        read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    return round_trip_df.select("doc_id", "n_tokens", *bpe.round_trip_digests())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secret spans, plus counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, data_dir)
    return secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.label_samples(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality filters."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.judge_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_columns, "base_failed", "kept", "reason")


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, using a fresh cache, and whether it exceeds the context limit."""
    docs = read_documents(spark, data_dir)
    cache_dir = create_scratch_folder(spark, "token-counts")
    sized_df = docs.withColumn("n_bytes", octet_length(sanitised_text()).cast("bigint"))
    counts_df = token_counts.count_tokens(
        sized_df, tokenizer_file(PIECE_TOKENIZER), cache_dir
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    plan_df = mixing.plan_mixes(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS), {"mix": 1.0}
    )
    sampled_words = (col("size") * col("mix.copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "mix.target", sampled_words, "source"
    )


WORD_FREQUENCY_SCORES_SQL = f"""
WITH numbered AS (SELECT row_number() OVER () AS row, doc_id, held_out, text FROM documents),
tokens AS (
    SELECT row, doc_id, held_out,
        translate(unnest(list_append({_WORDS_SQL}, '')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS token
    FROM numbered
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS tokens, count(*) AS words FROM counts)
SELECT doc_id, coalesce(held_out, false) AS held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT tokens FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (SELECT tokens + 0.1 * (words + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row, doc_id, held_out
"""


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    score_dfs = []
    model = lm_scoring.train_model(
        docs.filter(_assign_fold(10) != 0),
        create_scratch_folder(spark, "ngram-model"),
        on_scores=score_dfs.append,
    )
    score_dfs.append(
        lm_scoring.score_documents(
            docs.filter(~null_to_false(_assign_fold(10) != 0)), model
        )
    )
    return union_by_name(score_dfs).select(
        "doc_id",
        null_to_false(_assign_fold(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus, and flag those with no good match."""
    docs = read_documents(spark, data_dir)
    predictions_df = language_id.identify_languages(
        docs, language_id.train_languages(docs.filter(_assign_fold(3) != 1))
    )
    held_out = null_to_false(_assign_fold(3) == 1).alias("held_out")
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", "rejected", "cross_entropy"
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
    row_number() OVER best = 1 AS kept, text_sha256
FROM digests
WINDOW best AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    index = exact_dedup.DigestIndex(spark, create_scratch_folder(spark, "digest-index"))
    return exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), index, "documents"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document are in repeated 200-byte passages, and a digest of the remainder."""
    cleaned_df = repeats.remove_repeats(read_documents(spark, data_dir))
    n_removed = sum_elements(transform("repeats", lambda span: span.end - span.start))
    return cleaned_df.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
