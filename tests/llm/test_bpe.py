import hashlib
import itertools
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents, generate_text
from tillscope.llm import bpe, queries
from tillscope.llm.bpe_transducer import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_lookahead_bound,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_FRAGMENTS = [
    *"aesZ09!' \n\t\x00\x1c\x85\u00a0\u2003\u3000\u0301\u0323\u0338éàΣİ中😀\u1112\u1161\u11ab",
    *[
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|endof",
        "the",
        "internationalisation",
        "!" * 12,
        " " * 11,
    ],
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


@cache
def machines(name: str) -> tuple[Tokenizer, Vocabulary, Encoder, Decoder]:
    path = queries.tokenizer_file(name)
    vocabulary = Vocabulary(Path(path).read_text("utf-8"))
    return (
        Tokenizer.from_file(path),
        vocabulary,
        Encoder(vocabulary),
        Decoder(vocabulary),
    )


def test_round_trip_query_matches_reference_tokenizer(spark, corpus, rows):
    reference = machines(queries.WORD_TOKENIZER)[0]
    expected = []
    for row in rows:
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                row.doc_id,
                len(ids),
                hashlib.sha256(packed).hexdigest(),
                hashlib.sha256(decoded).hexdigest(),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_round_trip_matches_reference_tokenizer(spark, name):
    rng = random.Random(1)
    reference = machines(name)[0]
    path = queries.tokenizer_file(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(1500)
    ]
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(make_numbered_documents(spark, texts), path), path
    )
    for text, ids, decoded in decoded_df.select(
        "text", bpe.unpack_token_ids("token_ids"), "decoded"
    ).collect():
        assert ids == reference.encode(text, add_special_tokens=False).ids, repr(text)
        assert decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(fragments=st.lists(edge_case_texts, max_size=4), chunk_size=st.integers(1, 30))
def test_encoding_is_independent_of_chunk_boundaries(name, fragments, chunk_size):
    reference, _, encoder, _ = machines(name)
    text = "".join(fragments)
    ids = [
        token
        for i in range(0, len(text), chunk_size)
        for token in encoder.feed(text[i : i + chunk_size])
    ]
    assert (
        ids + encoder.feed("", final=True)
        == reference.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize(
    "unit",
    ["a", "!?", " ", "中文", "".join(filter(str.isalpha, generate_text(1, 900)))],
    ids=range(5),
)
def test_long_word_is_streamed_with_bounded_buffer(name, unit):
    reference, vocabulary, encoder, _ = machines(name)
    text, ids = (unit * 9000)[:9000], []
    for i in range(0, len(text), 100):
        ids += encoder.feed(text[i : i + 100])
        assert encoder.held <= 2 * vocabulary.lookahead + 30
    assert (
        ids + encoder.feed("", final=True)
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_appended_text_does_not_change_tokens_outside_lookahead():
    def apply_merges(word: str, merges: list[tuple[str, str]]) -> list[str]:
        tokens = list(word)
        for pair in merges:
            i = 0
            while i < len(tokens):
                if tuple(tokens[i : i + 2]) == pair:
                    tokens[i : i + 2] = ["".join(pair)]
                i += 1
        return tokens

    rng = random.Random(2)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 5:
            left, right = rng.choices(tokens, k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        merge_ids = [
            tuple(map(tokens.index, (left, right, left + right)))
            for left, right in merges
        ]
        lookahead = compute_lookahead_bound(merge_ids, list(map(len, tokens)))
        for _ in range(60):
            word, suffix = ("".join(rng.choices(tokens, k=count)) for count in (8, 2))
            word_tokens = apply_merges(word, merges)
            n_stable = sum(
                end <= len(word) - lookahead
                for end in itertools.accumulate(map(len, word_tokens))
            )
            assert (
                apply_merges(word + suffix, merges)[:n_stable] == word_tokens[:n_stable]
            )


def test_lookahead_spans_merge_chain_only_when_merged_right_to_left():
    chain = [(3, 4, 5), (2, 3, 6), (1, 2, 7), (0, 1, 8)]
    assert compute_lookahead_bound(chain, [1] * 5 + [2] * 4) == 4
    assert compute_lookahead_bound(chain[::-1], [1] * 5 + [2] * 4) == 1


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(0, 51_000), max_size=20))
def test_incremental_decoding_matches_reference_tokenizer(name, ids):
    reference, _, _, decoder = machines(name)
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([], int), final=True
    )
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_readable_decoder_converts_end_of_word_markers_to_spaces():
    _, vocabulary, encoder, _ = machines(queries.WORD_TOKENIZER)
    ids = np.array(encoder.feed("Crème  Brûlée 😀", final=True))
    assert (
        Decoder(vocabulary, readable=True).feed(ids, final=True) == "crème brûlée 😀 "
    )


def test_rejects_non_streamable_tokenizer():
    spec = json.loads(
        Path(queries.tokenizer_file(TOKENIZER_FILES[1])).read_text("utf-8")
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.dumps(spec | {"normalizer": {"type": "Strip"}}))
