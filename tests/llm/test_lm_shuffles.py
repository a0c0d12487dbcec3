"""Check that language model training and scoring shuffle only shard messages. All text is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.llm.corpus import make_documents, make_numbered_documents, generate_text
from tests.llm.test_lm_scoring import reference_scores, quantised
from tests.shuffles import measure_shuffle_bytes, without_broadcasts
from tillscope.llm import lm_blocks, lm_scoring, queries
from tillscope.sources import filesystem, scratch


def test_token_blocks_are_not_shuffled(spark, tmp_path):
    session = without_broadcasts(spark)
    rng = random.Random(1)
    path = str(tmp_path / "model")
    # Use many tokens but few distinct n-grams, so the messages are tiny compared with the token blocks.
    docs = make_numbered_documents(
        session, [" ".join(rng.choices("abcd", k=20_000)) for _ in range(30)]
    )
    block_bytes = lm_blocks.tokenise(docs).agg(F.sum(length("codes"))).first()[0]
    assert (
        measure_shuffle_bytes(session, lambda: lm_scoring.train_model(docs, path))
        < block_bytes / 2
    )
    model = lm_scoring.load_model(session, path)
    assert (
        measure_shuffle_bytes(session, lambda: lm_scoring.score_documents(docs, model))
        < block_bytes / 2
    )


@pytest.mark.parametrize("order", [1, 3])
def test_training_scores_edge_case_rows_without_extra_lookups(
    spark, tmp_path, monkeypatch, order
):
    rows = [
        (1, generate_text(1, 90)),
        (1, generate_text(1, 90)),
        (1, generate_text(2, 60)),
        (None, generate_text(3, 70)),
        (2, None),
        (3, " \n"),
    ]
    docs = make_documents(without_broadcasts(spark), rows)
    texts = [text for _, text in rows]
    score_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            lm_scoring,
            "_ask",
            lambda *_: pytest.fail("Words or n-grams were sent a second time."),
        )
        model = lm_scoring.train_model(
            docs,
            str(tmp_path / "model"),
            order,
            shard_tokens=4,
            on_scores=score_dfs.append,
        )
    assert Counter(score_dfs[0].collect()) == Counter(
        lm_scoring.score_documents(docs, model).collect()
    )
    actual = sorted(score_dfs[0].select("score", "doc_id").collect())
    expected = sorted(
        zip(
            reference_scores(texts, texts, order, quantised),
            (doc_id for doc_id, _ in rows),
        )
    )
    assert [doc_id for _, doc_id in actual] == [doc_id for _, doc_id in expected]
    assert [score for score, _ in actual] == pytest.approx(
        [score for score, _ in expected], rel=1e-9
    )


def test_scoring_training_corpus_adds_little_shuffle_overhead(
    spark, sample_dir, tmp_path
):
    session = without_broadcasts(spark)
    docs = queries.read_documents(session, sample_dir)
    training_bytes = measure_shuffle_bytes(
        session, lambda: lm_scoring.train_model(docs, str(tmp_path / "model"))
    )
    assert (
        measure_shuffle_bytes(
            session, lambda: queries.ngram_scores(session, sample_dir)
        )
        < 1.5 * training_bytes
    )


def test_bucketed_staging_table_preserves_null_keys_and_is_cleaned_up(spark):
    keys = [None, 1, 1, *range(2, 60)]
    tables_before = spark.sql("SHOW TABLES").collect()
    with scratch.staged_in_buckets(
        make_documents(spark, [(key, "") for key in keys]), "doc_id"
    ) as staged_df:
        assert [row.doc_id for row in staged_df.orderBy("doc_id").collect()] == keys
        files = staged_df.inputFiles()
    assert files and not any(
        filesystem.count_glob_matches(spark, file) for file in files
    )
    assert spark.sql("SHOW TABLES").collect() == tables_before
