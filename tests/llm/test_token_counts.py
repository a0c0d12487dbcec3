import pytest
from pyspark.sql.functions import lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents
from tillscope.llm import queries
from tillscope.llm.token_counts import compact_cache, count_tokens


@pytest.fixture
def pieces() -> str:
    return queries.tokenizer_file(queries.PIECE_TOKENIZER)


def test_cached_token_counts_match_sentencepiece(spark, corpus, rows, pieces):
    encode = SentencePieceProcessor(model_file=pieces).encode
    expected = []
    for row in rows:
        token_count = len(encode(row.text or ""))
        expected.append(
            (
                row.doc_id,
                len((row.text or "").encode()),
                token_count,
                token_count > 4096,
            )
        )
    assert_same_rows(queries.cached_token_counts(spark, corpus), expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path, pieces):
    cache_path = str(tmp_path / "cache")
    count_tokens(
        make_numbered_documents(spark, ["one", "two", "two", None, ""]),
        pieces,
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 3
    second_run_df = count_tokens(
        make_numbered_documents(spark, ["two", "three four", "three four"]),
        pieces,
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 4
    assert_same_rows(
        second_run_df.select("doc_id", "n_tokens"), [(0, 1), (1, 2), (2, 2)]
    )


def test_cache_hit_returns_stored_count(spark, tmp_path, pieces):
    docs_df = make_numbered_documents(spark, ["one"])
    cache_path = str(tmp_path / "cache")
    altered_path = str(tmp_path / "altered")
    count_tokens(docs_df, pieces, cache_path)
    altered_df = spark.read.parquet(cache_path).withColumn(
        "n_tokens", lit(99).cast("bigint")
    )
    altered_df.union(altered_df).write.partitionBy("tokenizer_digest").parquet(
        altered_path
    )
    assert_same_rows(
        count_tokens(docs_df, pieces, altered_path).select("n_tokens"), [(99,)]
    )


def test_counts_are_cached_per_tokenizer(spark, tmp_path, pieces):
    text = "Zoë's 12345 <|endoftext|>"
    cache_path = str(tmp_path)
    bpe_path = queries.tokenizer_file("byte_bpe_50k.json")
    sentencepiece_count, bpe_count = (
        count_tokens(make_numbered_documents(spark, [text]), path, cache_path)
        .first()
        .n_tokens
        for path in (pieces, bpe_path)
    )
    assert (
        sentencepiece_count
        != bpe_count
        == len(Tokenizer.from_file(bpe_path).encode(text, add_special_tokens=False))
    )


def test_texts_equal_after_normalisation_share_cache_entry(spark, tmp_path, pieces):
    counts_df = count_tokens(
        make_numbered_documents(spark, ["one", "  one  "]),
        pieces,
        str(tmp_path),
        normalise=trim,
    )
    assert_same_rows(counts_df.select("n_tokens"), [(1,), (1,)])
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_compaction_deduplicates_entries_and_preserves_cache_hits(
    spark, tmp_path, pieces
):
    docs_df, (cache_path, duplicated_path, compacted_path) = make_numbered_documents(
        spark, ["one", "two"]
    ), (str(tmp_path / name) for name in "abc")
    count_tokens(docs_df, pieces, cache_path)
    for _ in range(2):
        spark.read.parquet(cache_path).write.mode("append").partitionBy(
            "tokenizer_digest"
        ).parquet(duplicated_path)
    compact_cache(spark, duplicated_path, compacted_path)
    assert_same_rows(
        count_tokens(docs_df, pieces, compacted_path).select("n_tokens"), [(1,), (1,)]
    )
    assert_same_rows(spark.read.parquet(compacted_path), spark.read.parquet(cache_path))
