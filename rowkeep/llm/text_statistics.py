"""Language-agnostic document statistics for quality filtering: character composition, structure and repetition."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rowkeep.llm.batches import (
    IS_SPACE,
    make_byte_mask,
    flatten_texts,
    hash_runs,
    iter_chunk_slices,
    find_run_starts,
    find_byte_runs,
    mix64,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop_and_comma": ".,",
    "symbol": string.punctuation.replace(".", "").replace(",", ""),
    "non_ascii": range(0x80, 0x100),
}
_CLASS_MEMBERS = np.column_stack(
    [make_byte_mask(members) for members in _BYTE_CLASSES.values()]
).astype(np.float32)
_ENDS_SENTENCE = make_byte_mask('.!?"')
_IS_PUNCTUATION = make_byte_mask(string.punctuation)
_CHUNK_BYTES = 1 << 19

STATISTICS = (
    "bytes",
    "byte_entropy",
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "words",
    "mean_word_bytes",
    "word_bytes_deviation",
    "short_word_share",
    "long_word_share",
    "marked_word_share",
    "bare_mark_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_triple_share",
    "top_triple_share",
    "lines",
    "mean_line_bytes",
    "closed_line_share",
    "distinct_line_share",
    "top_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Texts must not be null; an empty text yields all zeros."""
    stats = np.empty((len(texts), len(STATISTICS)), np.float32)
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        data, offsets = flatten_texts(texts[chunk])
        stats[chunk] = np.column_stack(
            [
                *_compute_byte_stats(data, offsets),
                *_compute_word_stats(data, offsets),
                *_compute_line_stats(data, offsets),
            ]
        )
    return stats


def _compute_byte_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    sizes = np.diff(offsets)
    counts = np.array(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )
    frequencies = counts / np.maximum(sizes, 1)[:, None]
    entropy = -(
        frequencies
        * np.log2(frequencies, out=np.zeros_like(frequencies), where=counts > 0)
    ).sum(axis=1)
    return [sizes, entropy, *(counts @ _CLASS_MEMBERS).T / np.maximum(sizes, 1)]


def _compute_word_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, sizes = find_byte_runs(~IS_SPACE[data], offsets)
    words = _TextUnits(starts, offsets)
    hashes = hash_runs(data, starts, sizes)
    in_same_text = words.owners[2:] == words.owners[:-2]
    trigram_hashes = mix64(hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:])[
        in_same_text
    ]
    mean_size = words.mean(sizes)
    return [
        words.counts,
        mean_size,
        np.sqrt(
            np.maximum(words.mean(np.square(sizes, dtype=float)) - mean_size**2, 0)
        ),
        words.mean(sizes <= 3),
        words.mean(sizes > 20),
        words.mean(_IS_PUNCTUATION[data[starts + sizes - 1]]),
        words.mean(_IS_PUNCTUATION[data[starts]]),
        *words.variety(hashes),
        *_TextUnits(starts[:-2][in_same_text], offsets).variety(trigram_hashes),
    ]


def _compute_line_stats(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    starts, sizes = find_byte_runs((data != ord("\n")) & (data != ord("\r")), offsets)
    lines = _TextUnits(starts, offsets)
    ends_sentence = _ENDS_SENTENCE[data[starts + sizes - 1]]
    return [
        lines.counts,
        lines.mean(sizes),
        lines.mean(ends_sentence),
        *lines.variety(hash_runs(data, starts, sizes)),
    ]


class _TextUnits:
    """Maps units (words, word trigrams or lines) to their source texts for per-text aggregation."""

    def __init__(self, starts: np.ndarray, offsets: np.ndarray):
        self.counts = np.diff(np.searchsorted(starts, offsets))
        self.owners = np.repeat(np.arange(len(self.counts)), self.counts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self.counts)) / np.maximum(
            self.counts, 1
        )

    def variety(self, hashes: np.ndarray) -> np.ndarray:
        """Return, per text, the fraction of distinct units and the relative frequency of the most common unit."""
        sorted_hashes = np.concatenate(
            [
                np.sort(text_hashes)
                for text_hashes in np.split(hashes, np.cumsum(self.counts)[:-1])
            ]
        )
        run_starts = find_run_starts(sorted_hashes, self.owners)
        max_counts = np.zeros(len(self.counts), np.int64)
        np.maximum.at(
            max_counts,
            self.owners[run_starts],
            np.diff(run_starts, append=len(sorted_hashes)),
        )
        distinct_counts = np.bincount(
            self.owners[run_starts], minlength=len(self.counts)
        )
        return np.array([distinct_counts, max_counts]) / np.maximum(self.counts, 1)
