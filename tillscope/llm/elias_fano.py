"""An n-gram trie whose levels are Elias-Fano sequences, queried directly from a memory map.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level
stores its nodes' word ids and a first-child pointer for each node of the parent level. Pointers are already
monotonic. Word ids are made monotonic by offsetting each context's ids past the last value of the previous context.
All operations are vectorised over non-empty arrays of queries.
"""

from collections.abc import Sequence

import numpy as np

from tillscope.llm.workers import run_starts

_HEADER_BYTES = 24
# Small enough for the working arrays to fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 13
# A value's low bits must fit in one eight-byte read from the byte where they start.
_MAX_LOW_BITS = 56


class _SelectIndex:
    """Answers select (n-th set bit) queries on a bit vector, scanning only the bytes spanning the requested ranks."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = np.cumulative_sum(
            np.bitwise_count(bits), dtype=np.int64, include_initial=True
        )

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        low, high = self._before.searchsorted([ranks.min(), ranks.max()], "right")
        positions = np.flatnonzero(np.unpackbits(self._bits[low - 1 : high]).view(bool))
        return positions.take(ranks - self._before[low - 1]) + 8 * (low - 1)


class EliasFano:
    """A non-decreasing sequence compressed to about 2 + log2(max / length) bits per value.

    Low bits are packed contiguously. High bits are unary-coded: a 0 for each increment and a 1 for each value.
    """

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty sequence of non-negative values as bytes."""
        count = len(values)
        width = min(max((int(values[-1]) // count).bit_length() - 1, 0), _MAX_LOW_BITS)
        words = np.zeros(count * width // 64 + 2, np.uint64)
        unary = np.zeros((int(values[-1]) >> width) + count + 3, bool)
        for start in range(0, count, _VALUES_PER_CHUNK):
            chunk = values[start : start + _VALUES_PER_CHUNK]
            indexes = np.arange(start, start + len(chunk))
            bit_offsets = indexes * width
            low_bits = (chunk & (1 << width) - 1).astype(np.uint64)
            shifts = (bit_offsets & 63).astype(np.uint64)
            np.add.at(words, bit_offsets >> 6, low_bits << shifts)
            np.add.at(words, (bit_offsets >> 6) + 1, low_bits >> 1 >> 63 - shifts)
            unary[(chunk >> width) + indexes + 1] = True
        header = np.array([width, words.nbytes, values[-1]], np.int64)
        return np.concatenate(
            [header.view(np.uint8), words.view(np.uint8), np.packbits(unary)]
        )

    def __init__(self, encoded: np.ndarray):
        self._width, low_bytes, self._greatest = (
            encoded[:_HEADER_BYTES].view(np.int64).tolist()
        )
        self._word_at_byte = np.ndarray(
            low_bytes - 7, "<i8", encoded, _HEADER_BYTES, strides=1
        )
        unary = encoded[_HEADER_BYTES + low_bytes :]
        self._nth_one = _SelectIndex(unary)
        self._nth_zero = _SelectIndex(~unary)

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return self._nth_one(indexes) - indexes - 1 << self._width | self._lows(indexes)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value (the sequence length if none), and an exact-match mask.

        Elements with the same high bits form a bucket. Only the queried buckets are read, once each.
        """
        values = np.minimum(values, self._greatest + 1)
        high_bits = np.sort(values >> self._width, kind="stable")
        high_bits = high_bits.compress(run_starts(high_bits))
        edges = np.stack([high_bits, high_bits + 1])
        begin, end = self._nth_zero(edges) - edges
        # Double the elements so that each bucket can end in an odd sentinel representing the first element after it.
        sentinel_positions = np.cumsum(end - begin + 1) - 1
        bucket_ids = np.bincount(sentinel_positions + 1)[:-1].cumsum()
        indexes = np.arange(len(bucket_ids)) + (end - sentinel_positions).take(
            bucket_ids
        )
        doubled = (high_bits.take(bucket_ids) << self._width | self._lows(indexes)) << 1
        doubled[sentinel_positions] = (high_bits + 1 << self._width + 1) - 1
        positions = doubled.searchsorted(values << 1)
        return indexes.take(positions), doubled.take(positions) == values << 1

    def _lows(self, indexes: np.ndarray) -> np.ndarray:
        bit_offsets = indexes * self._width
        return (
            self._word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )


def distinct_pairs(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parents and words of the sorted distinct pairs, and each input pair's index among them."""
    word_bits = int(words.max(initial=0)).bit_length()
    index_bits = len(words).bit_length()
    keys = parents.astype(np.int64) << word_bits | words
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting keys with their indexes packed into the low bits is several times faster than argsort.
        keys <<= index_bits
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & (1 << index_bits) - 1
        keys >>= index_bits
    else:
        order = keys.argsort(kind="stable")
        keys = keys[order]
    starts = run_starts(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = starts.cumsum(dtype=np.int32) - 1
    keys = keys.compress(starts)
    return keys >> word_bits, keys & (1 << word_bits) - 1, inverse


class Trie:
    """A trie of fixed-length n-grams, which are passed as a matrix of word ids with one column per n-gram."""

    @staticmethod
    def encode(ngrams: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Encode one or more n-grams, returning the sequences and the node ids that `find` would return for them."""
        sequences = []
        paths = []
        nodes = np.zeros(ngrams.shape[1], np.int32)
        for row in ngrams:
            parents, words, nodes = distinct_pairs(nodes, row)
            pointers = np.cumulative_sum(np.bincount(parents), include_initial=True)
            base_offsets = np.cumulative_sum(
                words[pointers[1:] - 1] + 1, include_initial=True
            )
            sequences += [
                EliasFano.encode(pointers),
                EliasFano.encode(base_offsets[parents] + words),
            ]
            paths.append(nodes)
        return sequences, paths

    def __init__(self, sequences: Sequence[np.ndarray]):
        self._levels = list(
            zip(map(EliasFano, sequences[::2]), map(EliasFano, sequences[1::2]))
        )

    def find(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the node id of each n-gram's prefix at every level, or -1 if the prefix is not found."""
        paths = []
        nodes = np.zeros(ngrams.shape[1], np.int32)
        for (pointers, encoded_words), row in zip(self._levels, ngrams):
            matched = np.flatnonzero(nodes >= 0)
            parents, words, inverse = distinct_pairs(nodes[matched], row[matched])
            children = np.empty(len(words), np.int32)
            for start in range(0, len(words), _VALUES_PER_CHUNK):
                chunk = slice(start, start + _VALUES_PER_CHUNK)
                children[chunk] = _find_children(
                    pointers, encoded_words, parents[chunk], words[chunk]
                )
            nodes = np.full(len(nodes), -1, np.int32)
            nodes[matched] = children[inverse]
            paths.append(nodes)
        return paths


def _find_children(
    pointers: EliasFano,
    encoded_words: EliasFano,
    parents: np.ndarray,
    words: np.ndarray,
) -> np.ndarray:
    """Look up each word in its parent's context. A match outside the parent's child range belongs to another parent."""
    starts = run_starts(parents)
    contexts = parents[starts]
    context_indexes = starts.cumsum() - 1
    begin, end = pointers[np.stack([contexts, contexts + 1])]
    base_offsets = np.where(begin > 0, encoded_words[np.maximum(begin - 1, 0)] + 1, 0)
    candidates, is_match = encoded_words.successor(
        base_offsets[context_indexes] + words
    )
    return np.where(is_match & (candidates < end[context_indexes]), candidates, -1)
