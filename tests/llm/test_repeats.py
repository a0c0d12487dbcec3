import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import make_numbered_documents, generate_text
from tillscope.llm import bwt, queries, repeats


def reference_remove_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + window])
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[hash(data[i : i + window])] > 1:
                repeat_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", repeat_mask)], kept_bytes)
        )
    return results


def remove(spark, texts, **options) -> list[tuple[list[tuple[int, int]], bytes]]:
    result_rows = sorted(
        repeats.remove_repeats(
            make_numbered_documents(spark, texts), **options
        ).collect()
    )
    return [
        (list(map(tuple, row.repeats)), bytes(row.kept_bytes)) for row in result_rows
    ]


def test_repeated_passages_match_reference(spark, corpus, rows):
    expected = []
    for row, (spans, kept_bytes) in zip(
        rows, reference_remove_repeats([row.text for row in rows], 200)
    ):
        byte_count = len((row.text or "").encode())
        expected.append(
            (
                row.doc_id,
                byte_count,
                byte_count - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, corpus), expected)


def test_matches_require_full_window_and_may_split_multibyte_characters(spark):
    short = generate_text(1, 99)[:199]
    exact = generate_text(2, 99)[:199]
    crossing = generate_text(3, 99)[:300]
    long = generate_text(4, 12_000)
    texts = [
        f"1{short}2",
        f"3{short}4",
        f"5{exact}é",
        f"6{exact}è",
        crossing[:150],
        crossing[150:],
        crossing,
    ]
    texts += ["z" * 200, "y" * 201, long, long[65_400:65_700]]
    actual = remove(spark, texts)
    assert actual == reference_remove_repeats(texts, 200)
    assert [len(spans) for spans, _ in actual] == [0, 0, 1, 1, 0, 0, 0, 0, 1, 1, 1]
    assert actual[2] == ([(1, 201)], b"5\xa9")


@pytest.mark.parametrize(("window", "max_group_bytes"), [(14, 60), (1, 1000)])
def test_repartitioning_skewed_anchors_finds_all_repeats(
    spark, window, max_group_bytes
):
    rng = random.Random(window)
    texts = ["".join(rng.choices("a\x00", k=rng.randrange(80))) for _ in range(60)] + [
        "a" * 900,
        "b",
    ]
    assert remove(
        spark, texts, window=window, max_group_bytes=max_group_bytes
    ) == reference_remove_repeats(texts, window)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    shards=st.lists(
        st.lists(st.text("ab", max_size=12), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    depth=st.integers(1, 14),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    shard_texts = ["".join(f"{text}\0" for text in strings) for strings in shards]
    bwt_shards = [
        bwt.Shard.of(np.frombuffer(text.encode(), np.uint8)) for text in shard_texts
    ]
    suffixes = [
        text[start:].partition("\0")[0][:depth]
        for text, shard in zip(shard_texts, bwt_shards)
        for start in shard.positions
    ]
    interleave, lcp = bwt.merge([shard.transform for shard in bwt_shards], depth)
    merged = [suffixes[i] for i in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]
