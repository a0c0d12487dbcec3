"""Tests for document quality filtering. All low-quality samples are synthetic."""

import base64
import random
from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents, generate_text, split_words
from tillscope.llm import quality, queries


def reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbol_count, duplicate_line_count = sum(map(text.count, "#*$%&|<>")), sum(
        line in lines[:i] for i, line in enumerate(lines)
    )
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        duplicate_line_count,
        repeated_word_count,
        base_failed,
    )


def test_quality_verdicts_match_reference(spark, corpus, rows):
    actual = queries.quality_verdicts(spark, corpus).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(row.doc_id, *reference_metrics(row.text or "")) for row in rows],
    )
    assert all(row.kept is False for row in actual if row.base_failed)


def test_compression_bands_reject_text_missed_by_base_checks(spark):
    noise = base64.encodebytes(random.Random(1).randbytes(6000)).decode()
    template = " ".join(f"row {i} of the table is empty" for i in range(250))
    text_by_reason = {
        "repetitive": template,
        "incompressible": noise,
        "bad_chunks": f"{template} {noise}",
        "too_short": generate_text(1, 19),
        "repeated_words": " ".join([generate_text(1, 20)] * 2),
    }
    verdicts = (
        quality.judge_quality(make_numbered_documents(spark, text_by_reason.values()))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.reason for row in verdicts] == list(text_by_reason)
    assert not any(row.kept for row in verdicts)


def test_keeps_prose_of_any_length_and_script(spark):
    texts = [
        generate_text(1, word_count, lang)
        for word_count in (20, 40, 150, 1000, 20_000, 200_000)
        for lang in ("aa", "bb", "cc")
    ]
    assert (
        quality.judge_quality(make_numbered_documents(spark, [*texts, quality.__doc__]))
        .filter("NOT kept")
        .isEmpty()
    )


def test_keeps_documents_labelled_good_unless_base_checks_fail(spark, sample_dir):
    good_labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    verdicts = (
        queries.quality_verdicts(spark, sample_dir)
        .join(good_labels_df, "doc_id")
        .collect()
    )
    assert verdicts and all(row.kept or row.base_failed for row in verdicts)


def generate_large_charset_text(seed: int, word_count: int) -> str:
    """Generate random words from thousands of CJK characters, which compress far worse than alphabetic text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(chr(0x4E00 + rng.randrange(20_000)) for _ in range(4))
        for _ in range(word_count)
    )


def test_fitted_bands_keep_unseen_in_domain_text_and_reject_outliers(spark):
    trusted_texts = [
        generate_large_charset_text(seed, word_count)
        for seed in range(25)
        for word_count in (25, 80, 300, 1200)
    ]
    bands = quality.fit_bands(
        make_numbered_documents(spark, [*trusted_texts, None, "", "x" * 1024])
    )
    assert [band.length for band in bands] == [256, 1024, 4096, 16384]

    in_domain_texts = [
        generate_large_charset_text(100, word_count) for word_count in (30, 200, 5000)
    ]
    outlier_texts = [
        " ".join(f"{generate_large_charset_text(0, 3)} {i}" for i in range(200)),
        generate_text(1, 500),
    ]
    docs_df = make_numbered_documents(spark, in_domain_texts + outlier_texts)
    assert [
        row.kept
        for row in quality.judge_quality(docs_df, bands).orderBy("doc_id").collect()
    ] == [1, 1, 1, 0, 0]
    assert (
        quality.judge_quality(docs_df).filter("doc_id = 2").first().reason
        == "incompressible"
    )


def test_fit_bands_falls_back_to_prose_bands_with_too_few_samples(spark):
    docs_df = make_numbered_documents(spark, [None, "", generate_text(1, 50)])
    assert (
        quality.fit_bands(docs_df)
        == quality.fit_bands(docs_df.limit(0))
        == quality.PROSE_BANDS
    )
