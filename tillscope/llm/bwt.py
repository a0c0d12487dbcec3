"""Merge Burrows-Wheeler transforms (BWTs) by interleave refinement, and use the result to find repeated substrings.

The interleave maps each row of the merged BWT to its source shard. Following Holt and McMillan, "Merging of
multi-string BWTs" (2014), each pass refines it by one more symbol of every suffix, without comparing suffixes.
Following Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017), the pass that separates
two adjacent suffixes gives their longest common prefix (LCP) length. Each pass visits only the blocks split by the
previous one, so a long repeat costs no more than a short one. The first few passes would visit every row, so they
are combined into a single merge of the suffixes' leading symbols, which each BWT yields in sorted order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from tillscope.llm.workers import run_starts

TERMINATOR = 0
_POSITION_BITS = 21
_SYMBOL_BITS = 9
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_SYMBOLS_IN_KEY = 4
_PASSES_PER_ROUND = 63 // _SYMBOL_BITS


class Shard(NamedTuple):
    """A shard's BWT and suffix array: the preceding symbol and start position of each suffix, in sorted order."""

    transform: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Shard":
        """Sort the suffixes of strings ending in `TERMINATOR` by prefix doubling. Terminators compare as distinct."""
        if len(symbols) >> _POSITION_BITS:
            raise ValueError(
                f"A shard must have fewer than {1 << _POSITION_BITS} symbols."
            )
        slots = tied = np.arange(len(symbols))
        suffix_array = np.empty_like(slots)
        ranks = np.empty_like(slots)
        depth = _SYMBOLS_IN_KEY
        keys = _pack_prefixes(
            symbols, lambda values: np.roll(values, -1), _SYMBOLS_IN_KEY
        )
        while len(tied):
            packed = np.sort(keys << _POSITION_BITS | tied)
            suffix_array[slots] = tied = packed & (1 << _POSITION_BITS) - 1
            packed >>= _POSITION_BITS
            starts = run_starts(packed)
            if depth == _SYMBOLS_IN_KEY:
                starts |= packed & _SYMBOL_MASK == TERMINATOR
            ranks[tied] = _forward_fill(starts, slots)
            still_tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))
            slots = slots.take(still_tied)
            tied = tied.take(still_tied)
            keys = ranks.take(tied) << _POSITION_BITS | ranks[depth:].take(tied)
            depth = 2 * depth
        return cls(symbols[suffix_array - 1], suffix_array)


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order the rows of the concatenated transforms by the first ``depth`` symbols of their suffixes.

    Returns the interleave and each suffix's LCP length with its predecessor, capped at ``depth``.
    """
    bwt = np.concatenate(transforms)
    offsets = np.cumsum([0, *map(len, transforms)])
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(shard_bwt, kind="stable")
            for offset, shard_bwt in zip(offsets, transforms)
        ]
    )
    row_ids = np.arange(len(bwt))
    lf_mapping = np.empty_like(inverse_lf)
    blocks = np.empty_like(inverse_lf)
    lf_mapping[inverse_lf] = row_ids

    initial_depth = min(depth, _PASSES_PER_ROUND)
    prefixes = _pack_prefixes(
        bwt.take(inverse_lf), lambda values: values.take(inverse_lf), initial_depth
    )
    # A stable sort detects each shard's presorted run, so it only has to merge them.
    interleave = prefixes.argsort(kind="stable")
    lcp = _common_prefix_lengths(prefixes.take(interleave), initial_depth)
    # A block is a run of suffixes with the same prefix so far, identified by its first slot in the interleave.
    blocks[interleave] = new_blocks = _forward_fill(lcp < initial_depth, row_ids)
    changed = _find_split_block_positions(
        _forward_fill(lcp < initial_depth - 1, row_ids),
        np.flatnonzero(lcp == initial_depth - 1),
    )
    rows = interleave.take(changed)
    new_blocks = new_blocks.take(changed)
    lcp = np.where(lcp < initial_depth, lcp, np.intp(depth))
    for length in range(initial_depth, depth):
        symbols = bwt.take(rows)
        order = symbols.argsort(kind="stable")[
            np.count_nonzero(symbols == TERMINATOR) :
        ]
        if not len(order):
            break
        rows = lf_mapping.take(rows.take(order))
        indexes = row_ids[: len(order)]
        old_blocks = blocks.take(rows)
        starts = run_starts(old_blocks)
        new_starts = starts | run_starts(new_blocks.take(order))
        splits = np.flatnonzero(new_starts ^ starts)
        block_offsets = _forward_fill(starts, indexes)
        slots = old_blocks + indexes - block_offsets
        interleave[slots], lcp[slots.take(splits)] = rows, length
        changed = _find_split_block_positions(block_offsets, splits)
        rows = rows.take(changed)
        new_blocks = _forward_fill(new_starts, slots).take(changed)
        blocks[rows] = new_blocks
    return interleave, lcp


def find_repeat_starts(
    shards: Sequence[np.ndarray], weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions in the concatenated shards that start a repeated ``length``-symbol substring.

    ``weights`` gives, for each position, the number of copies of the string containing it.
    """
    sorted_shards = [Shard.of(symbols) for symbols in shards]
    offsets = np.cumsum([0, *map(len, shards)])
    interleave, lcp = merge([shard.transform for shard in sorted_shards], length)
    positions = np.concatenate(
        [offset + shard.positions for offset, shard in zip(offsets, sorted_shards)]
    )[interleave]
    interval_ids = np.cumsum(lcp < length)
    is_repeated = np.empty(len(positions), bool)
    is_repeated[positions] = (
        np.bincount(interval_ids, weights[positions])[interval_ids] > 1
    )
    terminators = np.flatnonzero(np.concatenate(shards) == TERMINATOR)
    suffix_lengths = np.repeat(
        terminators, np.diff(terminators, prepend=-1)
    ) - np.arange(len(positions))
    return is_repeated & (suffix_lengths >= length)


def _pack_prefixes(
    first_symbols: np.ndarray,
    advance: Callable[[np.ndarray], np.ndarray],
    prefix_length: int,
) -> np.ndarray:
    """Pack each suffix's first ``prefix_length`` symbols into an integer, padding short suffixes with terminators.

    ``advance`` replaces each suffix's value with that of the suffix starting one symbol later.
    """
    keys = first_symbols.astype(np.int64)
    symbols = first_symbols
    has_next = first_symbols != TERMINATOR
    for _ in range(1, prefix_length):
        symbols = advance(symbols) * has_next
        keys <<= _SYMBOL_BITS
        keys |= symbols
    return keys


def _common_prefix_lengths(prefixes: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return the LCP length of each packed prefix with its predecessor. Terminators compare as distinct."""
    lcp = np.zeros(len(prefixes), np.uint8)
    for _ in range(prefix_length):
        lcp += ~run_starts(prefixes) & (prefixes & _SYMBOL_MASK != TERMINATOR)
        prefixes = prefixes >> _SYMBOL_BITS
    return lcp


def _find_split_block_positions(
    block_offsets: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return all positions in blocks containing a split. ``block_offsets`` maps each position to its block's start."""
    was_split = np.zeros(len(block_offsets), bool)
    was_split[block_offsets.take(splits)] = True
    return np.flatnonzero(was_split.take(block_offsets))


def _forward_fill(mask: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Forward-fill ascending values from the positions where ``mask`` is true."""
    return np.maximum.accumulate(sorted_values * mask)
