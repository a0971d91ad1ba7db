"""Word k-mer hashing, Order MinHash sketches (Marçais et al., 2019), and banded sequence alignment."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowkeep.llm.batches import (
    GOLDEN_GAMMA,
    IS_SPACE,
    flatten_texts,
    hash_runs,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
    find_byte_runs,
    mix64,
)

_CHUNK_BYTES = 1 << 19
_MIN_BAND_WIDTH = 32
_STRIP_ROWS = 128
_COLUMN_BATCH_SIZE = 4096


def word_kmers(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Return the hashes of every `k` consecutive words in each text, in order.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than `k` words yields a single k-mer.
    """
    kmer_arrays = []
    for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
        data, offsets = flatten_texts(pc.utf8_lower(texts[chunk]))
        word_starts, word_sizes = find_byte_runs(~IS_SPACE[data], offsets)
        word_counts = np.diff(np.searchsorted(word_starts, offsets))
        bounds = sizes_to_offsets(np.maximum(word_counts, k))
        word_hashes = np.zeros(bounds[-1] + k, np.uint64)
        word_hashes[concat_ranges(bounds[:-1], word_counts)] = hash_runs(
            data, word_starts, word_sizes
        )
        hashes = np.zeros(bounds[-1], np.uint64)
        for i in range(k):
            hashes = (hashes ^ (hashes >> 29)) * GOLDEN_GAMMA + word_hashes[i : i - k]
        kmer_arrays += [
            hashes[start : end - k + 1]
            for start, end in zip(bounds[:-1], bounds[1:], strict=True)
        ]
    return kmer_arrays


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers become distinct."""
    order = np.argsort(kmers, kind="stable")
    run_starts = find_run_starts(kmers[order])
    occurrence_indices = np.zeros(len(kmers), np.uint64)
    if len(run_starts) < len(kmers):
        occurrence_indices[order] = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(kmers))
        )
    return mix64(kmers + occurrence_indices * GOLDEN_GAMMA)


class OrderMinHash:
    """Order-sensitive MinHash with one random permutation for each of `tables` hash tables.

    Each permutation selects a text's `picks` smallest labelled k-mers, which are then hashed in text order. Two texts
    collide in a table only if they share those k-mers in the same order.
    """

    def __init__(self, tables: int, picks: int):
        odd_multipliers = (
            mix64(np.arange(1, tables + picks + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
        )
        self._orders = odd_multipliers[:tables]
        self._place_values = odd_multipliers[tables:]

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        labelled = label_occurrences(kmers)
        picks = min(len(self._place_values), len(labelled))
        batches = (
            np.array_split(self._orders, len(self._orders))
            if len(labelled) > 1 << 16
            else [self._orders]
        )
        min_positions = [
            np.sort(
                np.argpartition(np.outer(multipliers, labelled), picks - 1)[:, :picks]
            )
            for multipliers in batches
        ]
        return (
            labelled[np.concatenate(min_positions)] @ self._place_values[:picks]
            + self._orders
        ).view(np.int64)


def min_required_matches(total_kmers, threshold: float):
    """Return the matches needed for two texts with `total_kmers` combined to be similar, with a rounding tolerance."""
    return total_kmers * (threshold / (1 + threshold) * (1 - 1e-12))


def are_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Return whether at least `threshold` of the columns in the best alignment of two k-mer sequences are matches.

    The number of allowed gaps bounds how far such an alignment can deviate from the diagonal. The search starts with a
    narrow band and widens it up to that bound.
    """
    min_matches = math.ceil(min_required_matches(len(left) + len(right), threshold))
    if min(len(left), len(right)) < min_matches:
        return False
    band = abs(len(left) - len(right)) + _MIN_BAND_WIDTH
    max_band = max(len(left), len(right)) - min_matches
    while count_banded_matches(left, right, min(band, max_band)) < min_matches:
        if band >= max_band or count_shared_kmers([left, right])[0, 1] < min_matches:
            return False
        band *= 4
    return True


def count_banded_matches(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Count the matches in an alignment at least as good as any within `band` positions of the diagonal.

    Uses bit-parallel LCS (Hyyrö, 2004): each row of the dynamic programming table is one integer, with a 0 bit
    wherever the match count increases.
    """
    prefix_matches, row, low, high = 0, 0, 0, 0
    for strip_start in range(0, len(left), _STRIP_ROWS):
        new_low = min(max(strip_start - band, 0), high)
        new_high = min(strip_start + _STRIP_ROWS + band, len(right))
        prefix_matches += new_low - low - (row & ((1 << new_low - low) - 1)).bit_count()
        window_mask = (1 << new_high - new_low) - 1
        row = row >> new_low - low | window_mask >> high - new_low << high - new_low
        low, high = new_low, new_high
        for match_mask in np.packbits(
            left[strip_start : strip_start + _STRIP_ROWS, None] == right[low:high],
            axis=1,
            bitorder="little",
        ):
            matched = row & int.from_bytes(match_mask, "little")
            row = (row + matched | row - matched) & window_mask
    return prefix_matches + high - low - row.bit_count()


def count_shared_kmers(kmer_arrays: list[np.ndarray]) -> np.ndarray:
    """Count the k-mers shared by each pair of texts, ignoring order. This is an upper bound on alignment matches."""
    labelled = np.concatenate([label_occurrences(kmers) for kmers in kmer_arrays])
    order = np.argsort(labelled)
    doc_freqs = np.diff(find_run_starts(labelled[order]), append=len(order))
    text_indices = np.repeat(
        np.arange(len(kmer_arrays)), [len(kmers) for kmers in kmer_arrays]
    )[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    bounds = sizes_to_offsets(doc_freqs)
    shared_counts = np.zeros((len(kmer_arrays), len(kmer_arrays)))
    for start in range(0, len(doc_freqs), _COLUMN_BATCH_SIZE):
        batch_freqs = doc_freqs[start : start + _COLUMN_BATCH_SIZE]
        incidence = np.zeros((len(kmer_arrays), len(batch_freqs)), np.float32)
        incidence[
            text_indices[bounds[start] : bounds[start + len(batch_freqs)]],
            np.repeat(np.arange(len(batch_freqs)), batch_freqs),
        ] = 1
        shared_counts += incidence @ incidence.T
    return shared_counts
