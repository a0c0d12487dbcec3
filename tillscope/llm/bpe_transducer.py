"""Byte-level BPE as streaming transducers, whose buffer size is independent of the text length.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a merge list needs only finite
lookahead. The configured normaliser and pre-tokenizer come from the tokenizers library, since their results
depend on its Unicode tables. All merging and decoding is implemented here.
"""

import codecs
import json
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillscope.llm.workers import buffers

# Pre-tokenizers determine a word boundary within this many characters; the longest case is the suffix "'ll".
_SPLIT_LOOKAHEAD = 4
_WORD_CACHE_SIZE = 1 << 17
_NO_MERGE = sys.maxsize


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a token: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def compute_lookahead_bound(
    merges: Sequence[tuple[int, int, int]], widths: Sequence[int]
) -> int:
    """Return how many trailing symbols of a word can be tokenized differently depending on its continuation.

    ``merges`` are (left, right, result) in rank order. A token is unstable if its presence depends on the continuation.
    Instability propagates left one merge at a time, in increasing rank: if ``right`` is unstable, so are ``left`` and
    ``result``. ``max_lookback`` tracks how far before the continuation each unstable token can start.
    """
    max_lookback = defaultdict(int)
    used_tokens = set()
    for left, right, result in merges:
        if result in used_tokens:
            raise ValueError(
                "The merge list uses a token before the merge that makes it."
            )
        used_tokens.update((left, right))
        max_lookback[left] = max(max_lookback[left], max_lookback[right] + widths[left])
        max_lookback[result] = max(max_lookback[result], max_lookback[left])
    return max(max_lookback.values(), default=0)


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _require_streamable(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    drops_space = any(step.get("behavior") == "Removed" for step in pre_tokenizers)
    allowed_normalisers = {"NFC", "Lowercase"} | ({"Replace"} if drops_space else set())
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or not any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers
        )
        or any(
            step["type"] not in allowed_normalisers
            for step in _get_component_steps(spec["normalizer"], "normalizers")
        )
        or any(
            step["type"] != "ByteLevel"
            for step in _get_component_steps(spec["decoder"], "decoders")
        )
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be streamed.")


class Vocabulary:
    """Tokens and merges parsed from the contents of a tokenizer's JSON file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_streamable(spec)
        ids = spec["model"]["vocab"]
        byte_chars = _bytes_to_unicode()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.word_end = spec["model"].get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.tokens = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self.byte_ids = [ids[char] for char in byte_chars]
        self.last_byte_ids = [ids[char + self.word_end] for char in byte_chars]
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.results = [result for _, _, result in merges]
        self.widths = [1] * (max(self.tokens) + 1)
        for left, right, result in merges:
            self.widths[result] = self.widths[left] + self.widths[right]
        # Add one because the last byte maps to a different symbol if it ends the word.
        self.lookahead = compute_lookahead_bound(merges, self.widths) + 1
        self.has_decoder = spec["decoder"] is not None
        self.text_steps = json.dumps(
            spec
            | {"model": {"type": "BPE", "vocab": {}, "merges": []}, "added_tokens": []}
        )

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to a short list of symbols in place: lowest rank first, then leftmost first."""
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(symbols)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            symbols[i] = merged = self.results[min_rank]
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((symbols[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged, symbols[i + 1]), _NO_MERGE)
        return symbols


class StreamingMerger:
    """Incrementally merges a word's bytes into stable tokens, buffering at most twice the lookahead between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ending = lru_cache(_WORD_CACHE_SIZE)(self._merge_ending)
        self.pending = b""

    def feed(self, data: bytes, ends_word: bool) -> list[int]:
        """Consume more bytes of the word and return the tokens that further input cannot change."""
        vocabulary = self._vocabulary
        lookahead = self._vocabulary.lookahead
        stable_ids = []
        for start in range(0, len(data), lookahead):
            self.pending += data[start : start + lookahead]
            if len(self.pending) > 2 * lookahead:
                for token in vocabulary.merge(
                    [vocabulary.byte_ids[byte] for byte in self.pending]
                ):
                    if len(self.pending) - vocabulary.widths[token] < lookahead:
                        break
                    self.pending = self.pending[vocabulary.widths[token] :]
                    stable_ids.append(token)
        if ends_word:
            stable_ids += self._ending(self.pending)
            self.pending = b""
        return stable_ids

    def _merge_ending(self, data: bytes) -> tuple[int, ...]:
        symbols = [self._vocabulary.byte_ids[byte] for byte in data]
        symbols[-1] = self._vocabulary.last_byte_ids[data[-1]]
        return tuple(self._vocabulary.merge(symbols))


def _combines_with_previous(character: str) -> bool:
    """Check whether normalisation may compose the character with the previous one (marks, Hangul vowels and finals)."""
    return (
        unicodedata.category(character).startswith("M")
        or "\u1160" <= character <= "\u11ff"
    )


class Encoder:
    """Streaming encoder whose output is independent of chunking. Only runs of combining marks are buffered in full."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.text_steps)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split_words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = vocabulary.special_ids
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._special_lookahead = max(map(len, special_tokens), default=1)
        self._merger = StreamingMerger(vocabulary)
        self._raw = self._unsplit = ""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._unsplit) + len(self._merger.pending)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Consume a chunk of text and return the newly stable token ids. ``final`` flushes and resets the encoder."""
        parts = self._split_specials(self._raw + text)
        ids = []
        for i in range(1, len(parts), 2):
            ids += self._feed_words(parts[i - 1], True)
            ids.append(self._special_ids[parts[i]])
        tail = parts[-1]
        split_pos = len(tail) if final else max(0, len(tail) - self._special_lookahead)
        while 0 < split_pos < len(tail) and _combines_with_previous(tail[split_pos]):
            split_pos -= 1
        self._raw = tail[split_pos:]
        return ids + self._feed_words(tail[:split_pos], final)

    def _feed_words(self, text: str, final: bool) -> list[int]:
        text = self._unsplit + self._normalise(text)
        ids = []
        stable_end = len(text) if final else max(0, len(text) - _SPLIT_LOOKAHEAD)
        for _, (start, end) in self._split_words(text):
            if end > stable_end:
                # A long word is a run of one character class, so pre-tokenization can resume anywhere inside it.
                stable_end = (
                    end - _SPLIT_LOOKAHEAD
                    if end - start > 2 * _SPLIT_LOOKAHEAD
                    else start
                )
                ids += self._merger.feed(text[start:stable_end].encode(), False)
                break
            ids += self._merger.feed(text[start:end].encode(), True)
        self._unsplit = text[stable_end:]
        return ids


class Decoder:
    """Streaming decoder from token ids to text. Buffers an incomplete UTF-8 sequence until the next token arrives.

    Like the tokenizers library, it skips unknown ids, replaces invalid UTF-8 with U+FFFD, and joins the raw token
    strings with spaces if no decoder is configured. Set ``readable`` to use byte-level decoding in that case too.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        byte_level = readable or vocabulary.has_decoder
        unicode_to_byte = {
            ord(char): byte for byte, char in enumerate(_bytes_to_unicode())
        }

        def token_to_bytes(token: str) -> bytes:
            if not byte_level:
                return f" {token}".encode()
            if token in vocabulary.special_ids:
                return token.encode()
            stem = token.removesuffix(vocabulary.word_end)
            return stem.translate(unicode_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token_id, token in vocabulary.tokens.items()
        }
        self._unknown = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._unknown + 1)]
        )
        self._separator = b"" if byte_level else b" "
        self._started, self._incomplete = False, b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume token ids and return the fully decoded characters. ``final`` flushes and resets the decoder."""
        data = buffers(self._spellings.take(np.minimum(ids, self._unknown)))[
            0
        ].tobytes()
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        data = self._incomplete + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._started, self._incomplete = self._started and not final, data[consumed:]
        return text
