"""Remove long substrings that already occur earlier in the corpus, by merging Burrows-Wheeler transforms (BWTs).

A single corpus-wide index would be shuffled on every merge pass. Instead, windows are first partitioned so that equal
windows are co-located, and each partition is merged locally. No step loses a match:

1. Split texts into segments by anchor. A segment whose anchor is unique in the corpus cannot contain a duplicate.
2. Reduce skew for anchors with too many segments for one task: deduplicate identical segments, keeping the earliest,
   and if that is not enough, split them again with longer anchors, up to the full window.
3. Partition segments by anchor into groups, and split each group into shards. Merging the shards' BWTs yields
   intervals of equal windows, of which only the earliest is kept. A segment with many copies is indexed once.

Hashes are only used to partition windows; equality is always checked on the bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rowkeep.llm.anchors import MAX_WINDOW_BYTES, Segments, split_into_segments
from rowkeep.llm.batches import (
    to_binary_array,
    flatten_texts,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
    find_byte_runs,
)
from rowkeep.llm.burrows_wheeler import merge_bwts, build_bwt
from rowkeep.llm.expressions import slices_outside_spans
from rowkeep.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    Save,
    join_results,
    document_key_exprs,
    select_keyed_texts,
    save,
    temporary_checkpoints,
    text_or_empty,
    union_all,
)

_RUNS_SCHEMA = "doc_id long, variant int, start int, windows int"
_SEGMENTS_SCHEMA = f"{_RUNS_SCHEMA}, anchor long, recurs boolean, data binary"
_SPANS_TYPE = "array<struct<start: int, end: int>>"

# Anchor lengths as fractions of the window size.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8, 0.95, 1.0)
_SCAN_BYTES = 1 << 23
_SLICE_BYTES = 1 << 19
_SHARD_BYTES = 1 << 16
# A segment with more copies than this in its group would appear in every shard, so it is indexed only once.
_FEW_COPIES = 4


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    window_bytes: int = 100,
    group_segments: int = 2048,
    crowded_segments: int = 8192,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the same text or in one with a smaller id.

    Texts are compared as UTF-8 bytes. Windows may overlap, never cross documents, and are all evaluated against the
    original input. Each task merges about `group_segments` segments at a time, with at most `crowded_segments` per
    anchor; neither setting affects the result. `docs` should be a stored table, so that a retried task reads its rows
    in the same order.

    Adds `removed_spans` (maximal byte ranges, end exclusive) and `kept_bytes`, whose ranges may start or end inside a
    multi-byte character. Nothing is removed from texts shorter than a window (including null or empty ones) or from
    rows without an id. Duplicate rows count as one document and are not matched against each other.
    """
    if not 0 < window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"window_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    shortest_anchor, *longer_anchors = sorted(
        {math.ceil(ratio * window_bytes) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    texts = select_keyed_texts(docs, id_col, text_col).select(
        *DOCUMENT_KEY_COLUMNS, col("text").cast("binary").alias("data")
    )
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        candidates = checkpoint(
            _find_candidate_segments(texts, window_bytes, shortest_anchor)
        )
        segments = checkpoint(
            _fetch_segment_bytes(
                texts.join(candidates, list(DOCUMENT_KEY_COLUMNS)), window_bytes
            )
        )
        balanced = _reduce_anchor_skew(
            segments, window_bytes, longer_anchors, crowded_segments, checkpoint
        )
        first_occurrences = _find_first_occurrences(
            balanced, window_bytes, math.ceil(balanced.count() / group_segments) or 1
        )
        joined = candidates.join(
            _collect_per_document(first_occurrences, "new", "start", "windows"),
            list(DOCUMENT_KEY_COLUMNS),
            "left",
        )
        spans = save(
            joined.select(
                *DOCUMENT_KEY_COLUMNS,
                _removed_spans(window_bytes).alias("removed_spans"),
            )
        )

    annotated = join_results(
        docs,
        spans.filter("size(removed_spans) > 0"),
        document_key_exprs(id_col, text_col),
    )
    annotated = annotated.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(_SPANS_TYPE))
    )
    kept_slices = slices_outside_spans(
        text_or_empty(text_col).cast("binary"), col("removed_spans")
    )
    return annotated.withColumn(
        "kept_bytes", array_join(kept_slices.cast("array<string>"), "").cast("binary")
    )


def _collect_per_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Collect distinct `fields` structs into one array per document. The array is shorter than the document's text."""
    return (
        df.repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct(*fields)).alias(output_col))
    )


def _find_candidate_segments(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Find each document's segments whose anchor occurs more than once in the corpus. Only positions are shuffled.

    When a task sees an anchor several times, one segment is partitioned by anchor to match those from other tasks.
    The rest are partitioned by a hash of their position to avoid skew.
    """

    def scan_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _SCAN_BYTES):
            row_indices, *fields = segments = split_into_segments(
                *flatten_texts(batch["data"]), window_bytes, anchor_bytes
            )
            is_first, counts = _flag_first_and_count(segments.anchor)
            seen_twice = (counts > 1) | segments.recurs
            should_scatter = ~is_first
            columns = [
                *(batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS),
                *fields,
                seen_twice,
                should_scatter,
            ]
            yield pa.record_batch(
                columns,
                [
                    *DOCUMENT_KEY_COLUMNS,
                    *Segments._fields[1:],
                    "seen_twice",
                    "scatters",
                ],
            )

    segments = texts.mapInArrow(
        scan_segments,
        f"{_RUNS_SCHEMA}, anchor long, recurs boolean, seen_twice boolean, scatters boolean",
    )
    anchor_window = Window.partitionBy(
        when(col("scatters"), xxhash64("doc_id", "start")).otherwise(col("anchor"))
    )
    candidates = segments.withColumn("met", count("*").over(anchor_window)).filter(
        "seen_twice OR met > 1"
    )
    return _collect_per_document(candidates, "suspects", *Segments._fields[1:])


def _fetch_segment_bytes(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return one row per candidate segment, including its bytes."""

    def fetch_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, _SLICE_BYTES):
            row_indices = np.repeat(
                np.arange(len(batch)), batch["suspects"].value_lengths()
            )
            fields = (
                values.to_numpy(zero_copy_only=False)
                for values in batch["suspects"].flatten().flatten()
            )
            yield _build_segment_batch(
                batch, Segments(row_indices, *fields), window_bytes
            )

    return texts.withColumn("start", lit(0)).mapInArrow(fetch_bytes, _SEGMENTS_SCHEMA)


def _resegment(segments: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(
            batches, _SLICE_BYTES * (window_bytes - anchor_bytes + 1) // window_bytes
        ):
            yield _build_segment_batch(
                batch,
                split_into_segments(
                    *flatten_texts(batch["data"]), window_bytes, anchor_bytes
                ),
                window_bytes,
            )

    return segments.mapInArrow(split_segments, _SEGMENTS_SCHEMA)


def _split_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["data"], chunk_bytes)
    )


def _build_segment_batch(
    batch: pa.RecordBatch, segments: Segments, window_bytes: int
) -> pa.RecordBatch:
    """Build a batch of `segments` from `batch`, where each row's `data` begins at offset `start` in its document."""
    data, offsets = flatten_texts(batch["data"])
    sizes = segments.windows + (window_bytes - 1)
    return pa.record_batch(
        {name: batch[name].take(segments.owner) for name in DOCUMENT_KEY_COLUMNS}
        | {
            "start": batch["start"].to_numpy()[segments.owner] + segments.start,
            "windows": segments.windows,
            "anchor": segments.anchor,
            "recurs": segments.recurs,
            "data": to_binary_array(
                data[concat_ranges(offsets[segments.owner] + segments.start, sizes)],
                sizes_to_offsets(sizes),
            ),
        }
    )


def _reduce_anchor_skew(
    segments: DataFrame,
    window_bytes: int,
    longer_anchors: list[int],
    crowded_segments: int,
    checkpoint: Save,
) -> DataFrame:
    """Deduplicate and re-split segments until no anchor is skewed, preserving the first occurrence of every window."""
    parts = []
    for anchor_bytes in (None, *longer_anchors):
        skewed_anchors = checkpoint(
            segments.groupBy("anchor").count().filter(col("count") > crowded_segments)
        )
        if skewed_anchors.isEmpty():
            break
        parts.append(segments.join(skewed_anchors, "anchor", "left_anti"))
        segments = segments.join(skewed_anchors, "anchor", "left_semi")
        if anchor_bytes:
            segments = _resegment(segments, window_bytes, anchor_bytes)
        earliest = F.min(
            struct(*DOCUMENT_KEY_COLUMNS, "start", "windows", "recurs")
        ).alias("first")
        segments = checkpoint(
            segments.groupBy("anchor", "data")
            .agg(earliest)
            .select("first.*", "anchor", "data")
        )
    return union_all([*parts, segments])


def _find_first_occurrences(
    segments: DataFrame, window_bytes: int, num_groups: int
) -> DataFrame:
    """Return the runs of windows in `segments` that do not duplicate an earlier window."""

    def find_first_runs(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
        )
        window_offsets = sizes_to_offsets(group["windows"].to_numpy())
        run_starts, run_lengths = find_byte_runs(
            _flag_first_windows(
                group["data"].combine_chunks(), window_offsets, window_bytes
            ),
            window_offsets,
        )
        row_indices = np.searchsorted(window_offsets, run_starts, side="right") - 1
        start = (
            group["start"].to_numpy()[row_indices]
            + run_starts
            - window_offsets[row_indices]
        )
        runs = {
            "start": start.astype(np.int32),
            "windows": run_lengths.astype(np.int32),
        }
        return pa.table(
            {name: group[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}
            | runs
        )

    grouped = segments.withColumn(
        "group", pmod(xxhash64("anchor"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(find_first_runs, _RUNS_SCHEMA)


def _flag_first_windows(
    strings: pa.Array, window_offsets: np.ndarray, window_bytes: int
) -> np.ndarray:
    """Flag first-occurrence windows. Windows are numbered in corpus order, starting at each segment's offset."""
    is_first, counts = _flag_first_and_count(strings)
    is_indexed = is_first | (counts <= _FEW_COPIES)
    strings = strings.filter(is_indexed)
    shards = [
        build_bwt(*flatten_texts(strings[chunk]))
        for chunk in iter_chunk_slices(strings, _SHARD_BYTES)
    ]
    repeats = merge_bwts(shards, window_bytes)
    window_indices = window_offsets[:-1][is_indexed][repeats.string] + repeats.offset
    interval_starts = find_run_starts(repeats.interval)
    is_first_window = np.repeat(is_indexed, np.diff(window_offsets))
    is_first_window[window_indices] = False
    is_first_window[np.minimum.reduceat(window_indices, interval_starts)] = True
    return is_first_window


def _flag_first_and_count(
    values: pa.Array | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each element, whether it is the first occurrence of its value and how often that value occurs."""
    codes = pc.dictionary_encode(values).indices.to_numpy()
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes],
    )


def _removed_spans(window_bytes: int) -> Column:
    """Return the byte spans covered by candidate windows (`suspects`) that are not first occurrences (`new`)."""

    @arrow_udf(_SPANS_TYPE)
    def compute_spans(candidates: pa.Array, first_occurrences: pa.Array) -> pa.Array:
        # First-occurrence runs lie within candidate runs, so the boundaries that do not cancel out delimit duplicates.
        boundaries, counts = np.unique(
            np.concatenate((_edges(candidates), _edges(first_occurrences))),
            return_counts=True,
        )
        starts, ends = boundaries[counts % 2 == 1].reshape(-1, 2).T + [
            [0],
            [window_bytes - 1],
        ]
        merge_indices = np.flatnonzero(starts[1:] <= ends[:-1])
        starts = np.delete(starts, merge_indices + 1)
        ends = np.delete(ends, merge_indices)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, np.arange(len(candidates) + 1)), spans
        )

    return compute_spans("suspects", "new")


def _edges(run_lists: pa.ListArray) -> np.ndarray:
    """Return the start and end positions of all runs, with the list index packed into the upper 32 bits."""
    runs = run_lists.flatten()
    starts = (
        np.repeat(
            np.arange(len(run_lists)) << 32, run_lists.value_lengths().fill_null(0)
        )
        + runs.field("start").to_numpy()
    )
    return np.concatenate((starts, starts + runs.field("windows").to_numpy()))
