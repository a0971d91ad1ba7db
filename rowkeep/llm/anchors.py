"""Segment texts by minimizer so that identical windows always fall in segments with the same anchor.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash. It depends only on the window's
bytes, and adjacent windows usually share it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowkeep.llm.batches import GOLDEN_GAMMA, sliding_uint64, find_run_starts

MAX_WINDOW_BYTES = 1 << 15

# A substring's offset within its chunk must fit in 16 bits.
_CHUNK_WINDOWS = 1 << 15
_PERIODIC_WINDOWS = 256


class Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor.

    Attributes:
        owner: Index of the text containing the segment.
        start: Offset of the segment's first window within that text.
        windows: Number of windows in the segment.
        anchor: Hash of the shared anchor.
        recurs: Whether the anchor occurs more than once in the segment; only then can it contain duplicate windows.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Group windows into segments, excluding windows that cross a text boundary."""
    run_starts, anchor_positions, anchor_hashes = _minimizers(
        data, window_bytes, anchor_bytes
    )
    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate((run_starts, offsets, start_limits)), kind="stable"
    )
    boundaries = boundaries[find_run_starts(boundaries)]
    text_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    window_counts = np.diff(boundaries)[in_bounds]
    run_idx = np.searchsorted(run_starts, starts, side="right") - 1
    # In periodic text the same anchor repeats every few bytes. Merge those runs to limit the number of segments.
    segment_starts = find_run_starts(
        text_idx,
        anchor_hashes[run_idx],
        (anchor_positions[run_idx] - offsets[text_idx]) // _PERIODIC_WINDOWS,
    )
    return Segments(
        text_idx[segment_starts],
        (starts - offsets[text_idx])[segment_starts].astype(np.int32),
        np.add.reduceat(window_counts, segment_starts).astype(np.int32),
        anchor_hashes[run_idx[segment_starts]].view(np.int64),
        np.diff(segment_starts, append=len(starts)) > 1,
    )


def _minimizers(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the window offset, anchor position and anchor hash at each anchor change. Ties pick the leftmost."""
    chunk_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    indices = np.arange(1 << 16, dtype=np.uint32)
    for chunk_start in range(0, len(data) - window_bytes + 1, _CHUNK_WINDOWS):
        hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + window_bytes - 1],
            anchor_bytes,
        )
        min_keys = (hashes >> 48).astype(np.uint32) << 16 | indices[: len(hashes)]
        for shift in _doubling_steps(1, window_bytes - anchor_bytes + 1):
            min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        run_starts = find_run_starts(min_keys)
        positions = (min_keys[run_starts] & 0xFFFF).astype(np.int64)
        chunk_results.append(
            (chunk_start + run_starts, chunk_start + positions, hashes[positions])
        )
    columns = [np.concatenate(parts) for parts in zip(*chunk_results, strict=True)]
    change_idx = find_run_starts(columns[1])
    return [values[change_idx] for values in columns]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (sliding_uint64(data) << 8 * max(8 - length, 0)) * GOLDEN_GAMMA
    for shift in _doubling_steps(8, length):
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 29)) * GOLDEN_GAMMA + hashes[
            shift:
        ]
    return hashes[: len(data) - length + 1]


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the increments that grow `width` to `target_width`, at most doubling it at each step."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps
