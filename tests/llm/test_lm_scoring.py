import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    make_numbered_documents,
    generate_text,
    split_words,
)
from tillscope.llm import lm_scoring, queries
from tillscope.llm.elias_fano import EliasFano, Trie, distinct_pairs
from tillscope.llm.packed_arrays import mmap_arrays, pack, unpack, write_arrays

numbers = st.integers(0, 40) | st.integers(0, 2**50)
fast_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def reference_scores(
    train_texts: list, texts: list, order: int, quantise=lambda probability: probability
) -> list[float]:
    def extract_ngrams(text: str | None, n: int) -> list[tuple]:
        tokens = [""] * (n - 1) + split_words(ascii_lower(text or "")) + [""]
        return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]

    counts = Counter(
        ngram
        for text in train_texts
        for n in range(1, order + 1)
        for ngram in extract_ngrams(text, n)
    )
    context_totals = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def probability(ngram: tuple) -> float:
        total = context_totals[ngram[:-1]]
        n_successors = distinct_successors[ngram[:-1]]
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (total + 0.1 * (n_successors + 1))
        if not total:
            return probability(ngram[1:])
        return quantise(max(counts[ngram] - 0.9, 0) / total) + quantise(
            0.9 * n_successors / total
        ) * probability(ngram[1:])

    return [
        sum(
            math.log10(min(probability(ngram), 1))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]


def quantised(probability: float) -> float:
    return probability and math.exp(
        -((round(42 * math.sqrt(-math.log(probability))) / 42) ** 2)
    )


def test_query_counts_and_base_scores_match_sql(spark, corpus, rows):
    held_out = [
        None if row.doc_id is None else zlib.crc32(str(row.doc_id).encode()) % 10 == 0
        for row in rows
    ]
    columns = [[row.doc_id for row in rows], [row.text for row in rows], held_out]
    table = pa.table(
        columns,
        schema=pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "held_out": pa.bool_()}
        ),
    )
    expected = (
        duckdb.connect()
        .register("documents", table)
        .sql(queries.WORD_FREQUENCY_SCORES_SQL)
        .fetchall()
    )
    actual = queries.ngram_scores(spark, corpus).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score <= 0 for row in actual)
    if len(actual) > 100:
        held_out_rows = [row for row in actual if row.held_out]
        assert sum(row.score for row in held_out_rows) > sum(
            row.base_score for row in held_out_rows
        )


@pytest.mark.parametrize(("order", "shard_tokens"), [(3, 300), (4, 10**6)])
def test_scores_match_reference_model_even_when_hot_contexts_are_split(
    spark, tmp_path, order, shard_tokens
):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choice(["The", word]) for word in generate_text(seed, 80).split())
        for seed in range(60)
    ]
    train_texts, texts = [*texts[:45], None, texts[0]], [
        *texts[40:],
        None,
        "never seen the the words",
    ]
    lm_scoring.train_model(
        make_numbered_documents(spark, train_texts),
        str(tmp_path / "a model"),
        order,
        shard_tokens=shard_tokens,
    )
    model = lm_scoring.load_model(spark, str(tmp_path / "a model"))
    scores = [
        row.score
        for row in sorted(
            lm_scoring.score_documents(
                make_numbered_documents(spark, texts), model
            ).collect()
        )
    ]
    assert scores == pytest.approx(
        reference_scores(train_texts, texts, order, quantised), rel=1e-9
    )
    assert scores == pytest.approx(
        reference_scores(train_texts, texts, order), rel=0.02
    )


@fast_settings
@given(
    values=st.lists(numbers, min_size=1, max_size=60),
    probes=st.lists(numbers, max_size=20),
)
def test_elias_fano_supports_random_access_and_successor_queries(values, probes):
    values, probes = np.sort(values), np.array([*values, *probes])
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = sequence.successor(probes)
    assert indices.tolist() == np.searchsorted(values, probes).tolist()
    assert is_match.tolist() == np.isin(probes, values).tolist()


def test_memory_mapped_trie_is_compact_and_has_exact_membership(tmp_path):
    ngrams, probes = np.random.default_rng(1).integers(0, 60, (2, 3, 50_000))
    sequences, paths = Trie.encode(ngrams)
    write_arrays(str(tmp_path / "trie"), sequences)
    arrays = mmap_arrays(str(tmp_path / "trie"))
    assert sum(array.nbytes for array in arrays) < 40_000 and not any(
        array.flags.owndata for array in arrays
    )
    assert np.array_equal(Trie(arrays).find(ngrams), paths)
    known_ngrams = set(map(tuple, ngrams.T))
    assert (Trie(arrays).find(probes)[-1] >= 0).tolist() == [
        tuple(ngram) in known_ngrams for ngram in probes.T
    ]


@fast_settings
@given(pairs=st.lists(st.tuples(numbers, st.integers(0, 2**63 - 1)), max_size=30))
def test_pack_unpack_round_trip(pairs):
    matrix = np.array(pairs, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(pack(matrix)), matrix)


@pytest.mark.parametrize("bits", [3, 30])
def test_distinct_pairs_handles_keys_too_wide_to_pack_with_indices(bits):
    pairs = np.random.default_rng(2).integers(0, 2, (2, 500)) * (2**bits - 1)
    parents, words, inverse = distinct_pairs(*pairs)
    assert len(words) == 4 and np.array_equal([parents[inverse], words[inverse]], pairs)
