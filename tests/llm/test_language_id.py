import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.llm.corpus import make_documents, make_numbered_documents, generate_text
from tillscope.llm import language_id, queries


@pytest.fixture(scope="module")
def labelled(spark):
    return make_documents(
        spark,
        [
            (seed, generate_text(seed, 300, lang), lang)
            for seed in range(40)
            for lang in ("aa", "bb")
        ],
    )


@pytest.fixture(scope="module")
def languages(labelled):
    return language_id.train_languages(labelled)


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    def extract_ngrams(raw_text: str) -> list[str]:
        normalised = "   " + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", raw_text.lower())
        )
        return [normalised[i : i + 4] for i in range(len(normalised) - 3)]

    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in extract_ngrams(train_text)
        )
    }
    for n in (3, 2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / language_id.ALPHABET_SIZE
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(counts[len(ngram)][ngram] - 0.75, 0)
            + 0.75 * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / max(
        len(extract_ngrams(text)), 1
    )


@pytest.mark.parametrize("stretch", [5, 1 << 20])
def test_cross_entropy_matches_reference_kneser_ney_for_any_chunk_size(
    monkeypatch, stretch
):
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", stretch)
    train_texts = [generate_text(1, 80, "bb"), generate_text(2, 40, "bb").upper()]
    texts = [
        generate_text(3, 15, "bb"),
        "",
        "!! 12 ......",
        f"... {generate_text(4, 6, 'cc')}",
        "x",
    ]
    (actual,), _ = language_id.cross_entropies(
        [language_id.CharacterModel(train_texts)], texts
    )
    assert actual.tolist() == pytest.approx(
        [reference_cross_entropy(train_texts, text) for text in texts], rel=1e-6
    )


def test_query_predicts_trained_language_iff_text_has_letters(spark, corpus, rows):
    predictions = queries.document_languages(spark, corpus).collect()
    assert_same_rows(
        [(row.doc_id, row.lang_pred != "und") for row in predictions],
        [(row.doc_id, any(map(str.isalpha, row.text or ""))) for row in rows],
    )
    assert {row.lang_pred for row in predictions} <= {
        "und",
        *(row.lang for row in rows if row.lang),
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert all(
        row.rejected and row.score == 0 for row in predictions if row.lang_pred == "und"
    )


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_rejects_unknown_languages_and_noise_but_accepts_short_texts(spark, languages):
    # Synthetic noise: random letters and spaces.
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "   ", k=400))
    unknown_texts = [generate_text(1, 60, "cc"), language_id.__doc__, noise]
    known_texts = [
        generate_text(seed, n_words, lang)
        for seed in (100, 101)
        for n_words in (1, 5, 500)
        for lang in ("aa", "bb")
    ]
    predictions = (
        language_id.identify_languages(
            make_numbered_documents(spark, unknown_texts + known_texts), languages
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.rejected for row in predictions] == [True] * len(unknown_texts) + [
        False
    ] * len(known_texts)
    assert all(
        row.lang_pred in languages and (row.score < 0.5) == row.rejected
        for row in predictions
    )


def test_ties_are_broken_alphabetically_by_language(spark, languages):
    identical_models = {"second": languages["aa"], "first": languages["aa"]}
    prediction = language_id.identify_languages(
        make_numbered_documents(spark, [generate_text(1, 200)]), identical_models
    ).first()
    assert (prediction.lang_pred, round(prediction.score, 6)) == ("first", 0.5)


def test_training_ignores_row_order_and_enforces_max_languages(labelled, languages):
    assert (
        language_id.train_languages(labelled.repartition(7))["bb"].midpoint
        == languages["bb"].midpoint
    )
    with pytest.raises(ValueError, match="more than 5 languages"):
        language_id.train_languages(
            labelled.withColumn("lang", col("doc_id").cast("string")), max_languages=5
        )


def test_duplicate_documents_do_not_affect_models(spark, labelled):
    boilerplate_rows = [(0, generate_text(0, 10, lang), lang) for lang in ("bb", "cc")]
    corpora = (
        labelled.union(make_documents(spark, boilerplate_rows * n_copies))
        for n_copies in (1, 3000)
    )
    baseline, with_duplicates = (
        language_id.train_languages(docs, max_passages=25) for docs in corpora
    )
    assert list(with_duplicates) == ["aa", "bb", "cc"]
    assert [model.midpoint for model in with_duplicates.values()] == [
        model.midpoint for model in baseline.values()
    ]
