"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Each shard's suffixes are sorted once to build its BWT. The merge (Holt and McMillan, 2014) needs neither suffix
comparisons nor the original strings. It only computes how the shards' sorted rows interleave: each pass reads the BWTs
in the current order and stably sorts the rows by symbol, which orders them by a longer prefix. Rows that are still
tied form a block and share that entire prefix (Egidi and Manzini, 2017).

Symbols are encoded as the byte value plus 1. Every string ends with a 0 terminator; terminators sort in string order.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from rowkeep.llm.batches import sizes_to_offsets

MAX_SHARD_SYMBOLS = 1 << 21

_PRUNE_INTERVAL = 4


class ShardBWT(NamedTuple):
    """The BWT and suffix array of a shard, with one row per suffix in sorted order.

    Attributes:
        last: The BWT itself, i.e. the symbol preceding each row's suffix.
        suffixes: The suffix array, as offsets into the concatenated, terminated strings.
        sizes: Length of each string in bytes.
    """

    last: np.ndarray
    suffixes: np.ndarray
    sizes: np.ndarray


class LCPIntervals(NamedTuple):
    """Suffixes that share a long prefix with another suffix, in merged order, labeled by LCP `interval`."""

    interval: np.ndarray
    string: np.ndarray
    offset: np.ndarray


class _LFStep(NamedTuple):
    """A k-byte LF mapping: for each row, the k preceding bytes packed into an integer and the row that starts there."""

    symbols: np.ndarray
    earlier: np.ndarray


def build_bwt(data: np.ndarray, offsets: np.ndarray) -> ShardBWT:
    """Build one shard's BWT, sorting its suffixes by prefix doubling."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    if len(symbols) >= MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard must have fewer than {MAX_SHARD_SYMBOLS} symbols")
    suffix_lengths = _suffix_lengths(np.diff(offsets))
    rows = np.arange(len(symbols))
    index_bits = len(symbols).bit_length()
    prefixes, prefix_len = _pack_prefixes(symbols, suffix_lengths, 63 - index_bits)
    sorted_keys = np.sort(prefixes << index_bits | rows)
    suffix_array = suffixes = sorted_keys & (1 << index_bits) - 1
    is_block_start = _change_mask(sorted_keys >> index_bits) | (
        suffix_lengths[suffixes] < prefix_len
    )
    ranks = np.empty_like(suffix_array)
    while True:
        ranks[suffixes] = np.maximum.accumulate(is_block_start * rows)
        tied_idx = np.flatnonzero(_in_shared_block(is_block_start))
        rows = rows[tied_idx]
        suffixes = suffixes[tied_idx]
        if not len(rows):
            return ShardBWT(symbols[suffix_array - 1], suffix_array, np.diff(offsets))
        sorted_keys = np.sort(
            (ranks[suffixes] << index_bits | ranks[prefix_len:][suffixes]) << index_bits
            | suffixes
        )
        suffix_array[rows] = suffixes = sorted_keys & (1 << index_bits) - 1
        is_block_start = _change_mask(sorted_keys >> index_bits)
        prefix_len = 2 * prefix_len


def merge_bwts(shards: Sequence[ShardBWT], min_lcp: int) -> LCPIntervals:
    """Merge shard BWTs and return the intervals of suffixes with a common prefix of at least `min_lcp` bytes.

    Each pass steps backward through the strings, so only rows preceded by at least `min_lcp` bytes are considered.
    Singleton blocks can never grow and are pruned. Strings are numbered consecutively across shards.
    """
    shard_offsets = sizes_to_offsets([len(shard.last) for shard in shards])[:-1]
    suffixes = np.concatenate(
        [
            base + shard.suffixes
            for shard, base in zip(shards, shard_offsets, strict=True)
        ]
    )
    lf_mapping = np.concatenate(
        [
            base + _last_to_first(shard.last)
            for shard, base in zip(shards, shard_offsets, strict=True)
        ]
    )
    one_byte_step = _LFStep(
        (np.concatenate([shard.last for shard in shards]) - 1).astype(np.uint8),
        lf_mapping,
    )
    sizes = np.concatenate([shard.sizes for shard in shards]) + 1
    starts = sizes_to_offsets(sizes)[:-1]
    is_eligible = np.arange(len(suffixes)) >= np.repeat(starts + min_lcp, sizes)

    interleave = np.flatnonzero(is_eligible.take(suffixes))
    is_block_start = np.zeros(len(interleave), bool)
    for steps in batched(_build_lf_steps(one_byte_step, min_lcp), _PRUNE_INTERVAL):
        for step in steps:
            interleave, is_block_start = _refine_interleave(
                interleave, is_block_start, step
            )
        is_tied = _in_shared_block(is_block_start)
        interleave = interleave[is_tied]
        is_block_start = is_block_start[is_tied]

    positions = suffixes[interleave]
    string_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[positions]
    return LCPIntervals(
        np.cumsum(is_block_start), string_idx, positions - starts[string_idx]
    )


def _refine_interleave(
    interleave: np.ndarray, is_block_start: np.ndarray, step: _LFStep
) -> tuple[np.ndarray, np.ndarray]:
    """Run one refinement pass: stably sort the rows by their preceding symbols, then apply the LF mapping.

    Two rows end up in the same block only if they already shared a block and have the same symbols.
    """
    sort_keys = step.symbols.take(interleave).astype(np.uint64)
    sort_keys <<= 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys.sort()
    sort_order = (sort_keys & 0xFFFFFFFF).view(np.int64)
    sort_keys >>= 32
    block_ids = np.cumsum(is_block_start, dtype=np.int32).take(sort_order)
    return step.earlier.take(interleave).take(sort_order), _change_mask(
        block_ids
    ) | _change_mask(sort_keys)


def _build_lf_steps(one_byte_step: _LFStep, length: int) -> list[_LFStep]:
    """Build LF steps covering `length` bytes in total, four bytes at a time where possible (Chacón et al., 2013)."""

    def double_step(step: _LFStep, dtype: type[np.unsignedinteger]) -> _LFStep:
        preceding_symbols = step.symbols.take(step.earlier).astype(dtype)
        return _LFStep(
            preceding_symbols << 8 * step.symbols.itemsize | step.symbols,
            step.earlier.take(step.earlier),
        )

    two_byte_step = double_step(one_byte_step, np.uint16)
    return (
        [double_step(two_byte_step, np.uint32)] * (length // 4)
        + [two_byte_step] * (length % 4 // 2)
        + [one_byte_step] * (length % 2)
    )


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each BWT row to the row of the suffix that starts one symbol earlier."""
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def _suffix_lengths(sizes: np.ndarray) -> np.ndarray:
    """Return the distance in bytes from each position to its terminator, for terminated strings of the given sizes."""
    ends = np.repeat(np.cumsum(sizes + 1) - 1, sizes + 1)
    return ends - np.arange(len(ends))


def _pack_prefixes(
    symbols: np.ndarray, suffix_lengths: np.ndarray, max_bits: int
) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key of up to `max_bits`. Return the keys and the prefix length."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    prefix_len = min(max_bits // symbol_bits, len(symbols))
    packed = np.concatenate((codes[symbols], np.zeros(prefix_len, np.int64)))
    packed_len = 1
    while packed_len < prefix_len:
        step = min(packed_len, prefix_len - packed_len)
        packed = packed[:-step] << symbol_bits * step | packed[step:]
        packed_len = packed_len + step
    packed = packed[: len(symbols)]
    short_idx = np.flatnonzero(suffix_lengths < prefix_len)
    packed[short_idx] &= -1 << symbol_bits * (prefix_len - suffix_lengths[short_idx])
    return packed, prefix_len


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _in_shared_block(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block contains more than one row."""
    is_tied = ~is_block_start
    is_tied[:-1] |= is_tied[1:]
    return is_tied
