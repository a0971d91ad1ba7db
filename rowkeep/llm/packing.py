"""Pack pieces of documents into as few fixed-length sequences as possible: best fit, then swap-based local search."""

from __future__ import annotations

import bisect
import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from rowkeep.llm.batches import sizes_to_offsets
from rowkeep.llm.frames import column, save

# The low bits of a sequence id hold its index within the group; the high bits hold the group number.
_SEQUENCE_BITS = 24
_MAX_SWAP_CANDIDATES = 16


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    group_pieces: int = 8192,
    length_col: str = "length",
) -> DataFrame:
    """Assign every piece to a sequence of at most `capacity` tokens.

    Pieces are randomly partitioned into groups of about `group_pieces`, regardless of id and length, and each group is
    packed by `pack_bins`. The partitioning overhead is each group's last sequence: about one in thousands.

    Adds `sequence_id` and `offset` (contiguous from 0). Every row is assigned, including duplicates. A null length is
    treated as 0, and a piece that exceeds `capacity` gets its own sequence.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = coalesce(column(length_col).cast("long"), lit(0))
    row_id = monotonically_increasing_id()
    indexed = save(
        pieces.select(
            struct("*").alias("piece"), length.alias("length"), row_id.alias("row")
        )
    )
    num_groups = max(1, math.ceil(indexed.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        input_order = np.argsort(group["row"])
        bins = pack_bins(lengths[input_order].tolist(), capacity)
        packed_order = input_order[np.concatenate(bins)]
        bin_sizes = np.array([len(bin_items) for bin_items in bins])
        starts = sizes_to_offsets(lengths[packed_order])[:-1]
        sequence_ids = (group["group"][0].as_py() << _SEQUENCE_BITS) + np.repeat(
            np.arange(len(bins)), bin_sizes
        )
        offsets = starts - np.repeat(
            starts[sizes_to_offsets(bin_sizes)[:-1]], bin_sizes
        )
        return pa.table(
            {
                "piece": group["piece"].take(packed_order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    output_schema = (
        StructType([indexed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    grouped = indexed.withColumn(
        "group", pmod(xxhash64("row"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(pack_group, output_schema).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated token `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


def pack_bins(
    lengths: Sequence[int], capacity: int, restarts: int = 4
) -> list[list[int]]:
    """Partition the indexes of `lengths` into bins using best-fit decreasing followed by swap-based local search.

    If the search stalls with at least one bin's worth of free space, the underfull bins and an equal number of full
    bins are repacked in random order and searched again. The new packing is kept if it uses fewer bins.
    """

    def pack_items(items: Sequence[int]) -> list[list[int]]:
        return improve_by_swaps(best_fit(items, lengths, capacity), lengths, capacity)

    def free_space(bin_items: Sequence[int]) -> int:
        return max(capacity - sum(lengths[item] for item in bin_items), 0)

    bins = pack_items(sorted(range(len(lengths)), key=lambda item: -lengths[item]))
    rng = np.random.default_rng(0)
    for _ in range(restarts):
        if sum(map(free_space, bins)) < capacity:
            break
        rng.shuffle(bins)
        bins.sort(key=free_space, reverse=True)
        to_repack = bins[: 2 * sum(free_space(bin_items) > 0 for bin_items in bins)]
        bins[: len(to_repack)] = min(
            to_repack,
            pack_items(rng.permutation(np.concatenate(to_repack)).tolist()),
            key=len,
        )
    return bins


def best_fit(
    items: Sequence[int], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Assign each item, in order, to the bin with the least free space that fits it, or to a new bin if none does."""
    bins: list[list[int]] = []
    free_list: list[tuple[int, int]] = []
    for item in items:
        position = bisect.bisect_left(free_list, (lengths[item], 0))
        free_space, bin_id = (
            free_list.pop(position)
            if position < len(free_list)
            else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        bisect.insort(free_list, (free_space - lengths[item], bin_id))
    return bins


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int, max_passes: int = 48
) -> list[list[int]]:
    """Swap items between underfull bins as long as doing so increases the sum of squared bin loads.

    This objective shifts load from lighter bins to fuller ones until the lighter bins are empty. The search stops when
    no improving swap is found, when the total free space is less than one bin, or after `max_passes` passes.
    """
    bins = [list(bin_items) for bin_items in bins]
    loads = np.array(
        [sum(lengths[item] for item in bin_items) for bin_items in bins], np.int64
    )
    for _ in range(max_passes):
        underfull = np.flatnonzero((loads > 0) & (loads < capacity))
        if (capacity - loads[underfull]).sum() < capacity or not _run_swap_pass(
            bins, loads, underfull, lengths, capacity
        ):
            break
    return [bin_items for bin_items in bins if bin_items]


def _run_swap_pass(
    bins: list[list[int]],
    loads: np.ndarray,
    underfull: np.ndarray,
    lengths: Sequence[int],
    capacity: int,
) -> bool:
    """Apply the best swaps in place, at most one per bin, and return whether any were applied."""
    subsets = [
        (bin_id, size, items)
        for bin_id in underfull
        for size, items in _swap_subsets_by_size(bins[bin_id], lengths).items()
    ]
    bin_ids, sizes = np.array([subset[:2] for subset in subsets]).T
    modified_bins = set()
    for out_index, in_index in _rank_swaps(bin_ids, sizes, loads, capacity):
        (target, out_size, out_items), (source, in_size, in_items) = (
            subsets[out_index],
            subsets[in_index],
        )
        if modified_bins.isdisjoint((target, source)):
            modified_bins.update((target, source))
            bins[target] = [
                *(item for item in bins[target] if item not in out_items),
                *in_items,
            ]
            bins[source] = [
                *(item for item in bins[source] if item not in in_items),
                *out_items,
            ]
            loads[target] += in_size - out_size
            loads[source] -= in_size - out_size
    return bool(modified_bins)


def _swap_subsets_by_size(
    bin_items: Sequence[int], lengths: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Return a bin's subsets of up to two items, keyed by total length. The empty subset turns a swap into a move."""
    first_by_size, last_by_size = (
        {lengths[item]: item for item in order}
        for order in (reversed(bin_items), bin_items)
    )
    pairs = {
        lengths[a] + lengths[b]: (a, b)
        for a, b in combinations({*first_by_size.values(), *last_by_size.values()}, 2)
    }
    return pairs | {size: (item,) for size, item in first_by_size.items()} | {0: ()}


def _rank_swaps(
    bin_ids: np.ndarray, sizes: np.ndarray, loads: np.ndarray, capacity: int
) -> list[list[int]]:
    """Return index pairs of an outgoing subset and a larger incoming subset, by descending gain in squared load.

    Each subset is evaluated against the largest subsets that could replace it without exceeding `capacity`.
    """
    by_size = np.lexsort((-loads[bin_ids], sizes))
    largest_fit = (
        np.searchsorted(sizes[by_size], sizes + capacity - loads[bin_ids], side="right")
        - 1
    )
    candidates = by_size[
        np.maximum(largest_fit[:, None] - np.arange(_MAX_SWAP_CANDIDATES), 0)
    ]
    size_deltas = sizes[candidates] - sizes[:, None]
    gains = size_deltas * (
        size_deltas + loads[bin_ids][:, None] - loads[bin_ids[candidates]]
    )
    gains[(size_deltas <= 0) | (bin_ids[candidates] == bin_ids[:, None])] = 0
    best_gains = gains.max(axis=1)
    out_indices = np.argsort(-best_gains, kind="stable")[
        : np.count_nonzero(best_gains > 0)
    ]
    return np.column_stack(
        (out_indices, candidates[out_indices, gains[out_indices].argmax(axis=1)])
    ).tolist()
