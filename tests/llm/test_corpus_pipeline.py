from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, split_words
from tillscope.sources.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark):
    clean_rows = [
        (i, generate_text(i, 600, lang), lang, "xyz"[i % 3])
        for i, lang in enumerate(["aa", "bb"] * 30)
    ]
    unknown_lang_rows = [
        (100, generate_text(1, 200, "cc"), None, "x"),
        (101, "12345", "aa", "y"),
        (102, None, None, None),
    ]
    exact_dups = [(200, *clean_rows[0][1:]), clean_rows[1]]
    near_dups = [(300, clean_rows[2][1].title() + " too", "aa", "z")]
    docs = make_documents(
        spark, [*clean_rows, *unknown_lang_rows, *exact_dups, *near_dups]
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize(stage(spark, docs, "unused"), "stage")
        outputs.append(docs.collect())

    known_lang_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in rows) for rows in outputs
    )
    assert known_lang_ids == sorted([*range(60), 1, 200, 300])
    assert exact_dedup_ids == [*range(60), 300]
    assert near_dedup_ids == [*range(60)]
    assert encoded_ids == mixed_ids and all(
        len(row.token_ids) == 4 * row.n_tokens > 0 for row in outputs[-1]
    )
    word_counts = Counter()
    for row in outputs[3]:
        word_counts[row.source] += len(split_words(row.text))
    assert word_counts == pytest.approx({"x": 22_500, "y": 9_000, "z": 4_500}, abs=300)


@pytest.mark.parametrize(
    ("name", "has_rows"), [("odd_corpus", True), ("empty_corpus", False)]
)
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, name, has_rows):
    result = corpus_pipeline.run(spark, request.getfixturevalue(name))
    assert result.columns[:4] == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert result.isEmpty() != has_rows and result.filter("n_tokens = 0").isEmpty()
