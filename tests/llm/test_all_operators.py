"""Invariants shared by all operators: extra columns pass through unchanged, regardless of their names."""

import re

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents
from tillscope.llm import (
    bpe,
    exact_dedup,
    language_id,
    lm_scoring,
    mixing,
    quality,
    queries,
    repeats,
    secret_scan,
    simhash,
    token_counts,
)
from tillscope.sources.scratch import create_scratch_folder

CONFLICTING_COLUMNS = """key rank place document digest content content_digest batch keep_id kept size source_size weight position
    mix n_tokens token_ids decoded fingerprint component score rejected secrets repeats data block reason n_bytes
    passage _matched_key _matched_source with.dot""".split()


def folder(docs) -> str:
    return create_scratch_folder(docs.sparkSession, "test")


def index(docs) -> exact_dedup.DigestIndex:
    return exact_dedup.DigestIndex(docs.sparkSession, folder(docs))


def get_tokenizer_path() -> str:
    return queries.tokenizer_file(queries.WORD_TOKENIZER)


OPERATORS = {
    "bpe": lambda docs: bpe.encode_and_decode(docs, get_tokenizer_path()),
    "near groups": simhash.near_duplicate_groups,
    "near dedup": simhash.drop_near_duplicates,
    "secrets": lambda docs: secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.label_samples(docs))
    ),
    "quality": quality.judge_quality,
    "token counts": lambda docs: token_counts.count_tokens(
        docs, get_tokenizer_path(), folder(docs)
    ),
    "mix plan": lambda docs: mixing.plan_mixes(
        docs, mixing.assign_round_robin_weights(docs, [2, 1]), {"mix": 0.5}
    ),
    "mix": lambda docs: mixing.mix_documents(
        docs, mixing.assign_round_robin_weights(docs, [2, 1])
    ),
    "scores": lambda docs: lm_scoring.score_documents(
        docs, lm_scoring.train_model(docs, folder(docs), order=2)
    ),
    "languages": lambda docs: language_id.identify_languages(
        docs, language_id.train_languages(docs)
    ),
    "language filter": lambda docs: language_id.drop_rejected(
        docs, language_id.train_languages(docs)
    ),
    "exact groups": lambda docs: exact_dedup.find_exact_duplicates(
        docs, index(docs), "all"
    ),
    "exact dedup": lambda docs: exact_dedup.drop_exact_duplicates(
        docs, index(docs), "all"
    ),
    "repeats": repeats.remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    docs = make_documents(spark, EDGE_CASE_ROWS[:13], partitions=1)
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("untouched")))
    )
    actual = result_df.collect()
    assert_same_rows(
        [[row[column] for column in baseline_df.columns] for row in actual], baseline_df
    )
    extra_columns = (
        set(CONFLICTING_COLUMNS) - set(baseline_df.columns)
        if "text" in baseline_df.columns
        else set()
    )
    assert sorted(result_df.columns) == sorted([*baseline_df.columns, *extra_columns])
    assert all(row[column] == "untouched" for row in actual for column in extra_columns)


@pytest.mark.parametrize("query", [queries.secret_spans, queries.exact_duplicates])
def test_secret_scan_and_exact_dedup_plans_have_no_python_operators(
    spark, odd_corpus, query, capsys
):
    query(spark, odd_corpus).explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
