"""Tests for secret scanning. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents, generate_text
from tillscope.llm import queries, secret_scan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return secret_scan.train_model(
        secret_scan.label_samples(queries.read_documents(spark, sample_dir))
    )


def collect_secret_spans(spark, model, texts) -> list[list[tuple]]:
    result_rows = (
        secret_scan.find_secrets(make_numbered_documents(spark, texts), model)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, spans)) for _, spans in sorted(result_rows)]


def test_secret_spans_include_all_rule_matches(spark, corpus, rows):
    expected = []
    for row in rows:
        spans = rule_spans(row.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in secret_scan.RULE_KINDS
        )
        expected.append(
            (
                row.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("random")
            ),
        )
        for row in queries.secret_spans(spark, corpus).collect()
    ]
    assert_same_rows(actual, expected)


def test_rule_spans_use_code_point_offsets_and_rejected_matches_consume_input(
    spark, model
):
    rng = random.Random(1)
    parts = [
        "TOKEN",
        "api_key",
        "paſſword",
        "=",
        " : ",
        '"',
        "😀",
        " ",
        "\n",
        "abc",
        "AKIA",
        "A1" * 8,
        "0f" * 6,
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)]
    texts += ["token=token = abcdefg", "😀 secret: 'abcdef' " * 3000, "a" * 100_000]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(spark, model, texts)
    ]
    assert actual == list(map(rule_spans, texts))


def test_detects_unseen_random_strings_without_rule_match(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        "0123456789ABCDEF",
        string.ascii_lowercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = collect_secret_spans(spark, model, [f"é {key}." for key in keys])
    assert sum(spans == [("random", 2, 34)] for spans in actual) >= 0.95 * len(keys)


def test_does_not_flag_ordinary_identifiers_or_prose(spark, model, sample_dir):
    identifiers = """getUserAccountBalance DEFAULT_CONNECTION_TIMEOUT internationalization read_session_chunks
        /usr/local/share/documentation AbstractSingletonFactoryBean 20260115093000123 state-of-the-art-results"""
    assert collect_secret_spans(spark, model, [identifiers]) == [[]]
    scanned_rows = secret_scan.find_secrets(
        queries.read_documents(spark, sample_dir), model
    ).collect()
    assert not [
        row.secrets for row in scanned_rows if row.secrets and not rule_spans(row.text)
    ]


def test_label_samples_handles_long_runs_of_combining_marks_and_spaces(spark):
    samples = secret_scan.label_samples(
        make_numbered_documents(
            spark, ["one" + "\u0301" * 500_000 + "two" + " " * 500_000]
        )
    ).collect()
    assert [
        re.sub(r"[\W\d_]", "", token).lower()
        for token, is_random in samples
        if not is_random
    ] == ["onetwo"]


def test_training_labels_determine_which_tokens_are_flagged(spark):
    samples = [("xq" * count, True) for count in range(1, 30)] + [
        ("ab" * count, False) for count in range(1, 30)
    ]
    training_df = spark.createDataFrame(
        [*samples, (None, True), ("", False), ("é", None)],
        "token string, is_random boolean",
    )
    assert collect_secret_spans(
        spark, secret_scan.train_model(training_df), ["xq" * 10, "ab" * 10]
    ) == [[("random", 0, 20)], []]
    assert not any(secret_scan.train_model(training_df.limit(0)).centibits)


def test_duplicate_documents_do_not_affect_samples(spark):
    texts = [generate_text(seed, 8) for seed in range(20)]
    unique_df, duplicated_df = (
        make_numbered_documents(spark, texts + texts[:1] * duplicate_count)
        for duplicate_count in (0, 600)
    )
    assert_same_rows(
        *(
            secret_scan.label_samples(docs_df, max_documents=10)
            for docs_df in (duplicated_df, unique_df)
        )
    )
