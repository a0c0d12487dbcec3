"""Job entry points for the operators. Each reads a Parquet table of documents and writes to a path that must be new."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tillscope.jobs import Reports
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


def _write_output(df: DataFrame, output: str) -> Reports:
    df.write.parquet(output)
    return {output: df.sparkSession.read.parquet(output)}


def encode(spark: SparkSession, documents: str, output: str, tokenizer: str) -> Reports:
    """Add each text's BPE token ids, using a tokenizer's JSON file."""
    return _write_output(
        bpe.encode_documents(spark.read.parquet(documents), tokenizer), output
    )


def decode(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str,
    readable: bool = False,
) -> Reports:
    """Add the text decoded from each row's token ids."""
    return _write_output(
        bpe.decode_documents(spark.read.parquet(documents), tokenizer, readable), output
    )


def count_tokens(
    spark: SparkSession, documents: str, output: str, tokenizer: str, cache: str
) -> Reports:
    """Add each text's token count, encoding only the texts missing from the cache directory."""
    return _write_output(
        token_counts.count_tokens(spark.read.parquet(documents), tokenizer, cache),
        output,
    )


def compact_cache(spark: SparkSession, cache: str, output: str) -> Reports:
    """Compact a token count cache into a new directory with fewer files."""
    token_counts.compact_cache(spark, cache, output)
    return {}


def identify_languages(
    spark: SparkSession, documents: str, output: str, labelled: str = ""
) -> Reports:
    """Add each text's language, training on the ``lang`` column of ``labelled`` or, by default, of the documents."""
    languages = language_id.train_languages(spark.read.parquet(labelled or documents))
    return _write_output(
        language_id.identify_languages(spark.read.parquet(documents), languages), output
    )


def judge_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    min_words: int = 20,
    trusted: str = "",
) -> Reports:
    """Add each text's quality metrics, keep flag and rejection reason, if any.

    Compression bands are fitted to a ``trusted`` table of high-quality documents, or default to the prose bands.
    """
    bands = (
        quality.fit_bands(spark.read.parquet(trusted))
        if trusted
        else quality.PROSE_BANDS
    )
    return _write_output(
        quality.judge_quality(
            spark.read.parquet(documents), bands, min_words=min_words
        ),
        output,
    )


def scan_secrets(
    spark: SparkSession, documents: str, output: str, samples: str = ""
) -> Reports:
    """Add the spans of each text's secrets. ``samples`` may name a labelled table of ``token`` and ``is_random``."""
    docs = spark.read.parquet(documents)
    model = secret_scan.train_model(
        spark.read.parquet(samples) if samples else secret_scan.label_samples(docs)
    )
    return _write_output(secret_scan.find_secrets(docs, model), output)


def drop_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    index: str,
    batch: str,
    buckets: int = 0,
) -> Reports:
    """Drop exact duplicates within the batch and against other indexed batches, and add the new texts to the index."""
    digest_index = exact_dedup.DigestIndex(spark, index, buckets)
    return _write_output(
        exact_dedup.drop_exact_duplicates(
            spark.read.parquet(documents), digest_index, batch
        ),
        output,
    )


def compact_index(
    spark: SparkSession, index: str, output: str, buckets: int = 0
) -> Reports:
    """Compact a digest index into a new directory with one file per bucket, optionally with more buckets."""
    exact_dedup.compact_index(spark, index, output, buckets)
    return {}


def drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> Reports:
    """Drop near-duplicates, keeping one row per group of texts with similar SimHash fingerprints."""
    return _write_output(
        simhash.drop_near_duplicates(
            spark.read.parquet(documents), shingle_words, max_distance
        ),
        output,
    )


def remove_repeats(
    spark: SparkSession, documents: str, output: str, window: int = 200
) -> Reports:
    """Remove every repeated substring of ``window`` bytes. Partially removed characters become U+FFFD."""
    cleaned = repeats.remove_repeats(spark.read.parquet(documents), window)
    text = make_valid_utf8(col("kept_bytes").cast("string"))
    return _write_output(cleaned.withColumn("text", text).drop("kept_bytes"), output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: str,
    share: float = 1.0,
    max_epochs: int = 3,
) -> Reports:
    """Sample a data mixture with ``share`` of all words, using a Parquet table of ``source`` and ``weight``."""
    docs = spark.read.parquet(documents)
    source_weights = spark.read.parquet(weights)
    return _write_output(
        mixing.mix_documents(docs, source_weights, share, max_epochs), output
    )


def train_model(
    spark: SparkSession, documents: str, model: str, order: int = 3
) -> Reports:
    """Train an n-gram language model on the texts and publish it to a directory."""
    lm_scoring.train_model(spark.read.parquet(documents), model, order)
    return {}


def score(spark: SparkSession, documents: str, output: str, model: str) -> Reports:
    """Compute each text's log10 probability under a published n-gram model."""
    ngram_model = lm_scoring.load_model(spark, model)
    return _write_output(
        lm_scoring.score_documents(spark.read.parquet(documents), ngram_model), output
    )


COMMANDS = {
    "languages": identify_languages,
    "quality": judge_quality,
    "secrets": scan_secrets,
    "drop-copies": drop_copies,
    "drop-near-copies": drop_near_copies,
    "remove-repeats": remove_repeats,
    "train-model": train_model,
    "score": score,
    "mix": mix,
    "count-tokens": count_tokens,
    "encode": encode,
    "decode": decode,
    "compact-index": compact_index,
    "compact-cache": compact_cache,
}
