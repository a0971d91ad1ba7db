"""Task-level helpers for processing size-bounded Arrow text batches as NumPy arrays of bytes and word hashes."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 finalizer multipliers, and the odd integer nearest to 2**64 divided by the golden ratio.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def make_byte_mask(members: str | Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    mask = np.zeros(256, bool)
    mask[list(members.encode() if isinstance(members, str) else members)] = True
    return mask


IS_SPACE = make_byte_mask(string.whitespace)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive part sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts wherever any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(changed)


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` each. Texts are never split, so a long one can exceed that size."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(starts // chunk_bytes).tolist(), len(texts)]
        )
    )


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` of any dtype. This is the inverse of `flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values = (values ^ (values >> shift)) * multiplier
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def find_byte_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of maximal runs of true values in `mask`, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def hash_runs(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte run, processing it in 8-byte blocks."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.astype(np.uint64)
        return mix64(
            (blocks[positions] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, sizes)
    long_runs = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_runs] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = hash_blocks(
        np.repeat(starts[long_runs], tail_counts) + tail_offsets,
        np.repeat(sizes[long_runs], tail_counts) - tail_offsets,
    )
    hashes[long_runs] += np.add.reduceat(
        tail_hashes, sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes
