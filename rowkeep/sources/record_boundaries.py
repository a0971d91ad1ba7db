"""Split large delimited files into record-aligned byte ranges, in parallel.

A newline inside a quoted field does not end a record, and a task that scans one chunk of a file cannot know whether
the chunk starts inside such a field. Each task therefore scans for both initial quote states, and window functions
over the small per-chunk results resolve the actual state. Ge et al. discuss the problem in "Speculative Distributed
CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rowkeep.functions.sql import quote_identifiers
from rowkeep.sources.landing import FileListing
from rowkeep.sources.layout import FileLayout

# These patterns behave the same in Java and Python, and never backtrack, so field length is unlimited.
QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'

_CHUNK_STATE_SCHEMA = pa.schema(
    {
        "start_if_outside": pa.int64(),
        "start_if_inside": pa.int64(),
        "ends_inside_if_outside": pa.bool_(),
        "ends_inside_if_inside": pa.bool_(),
    }
)


def quote_pattern(delimiter: str) -> str:
    """Return a regex that matches a literal quote within an unquoted field, or a complete quoted field."""
    return rf'(?<=[^\n])(?<!{re.escape(delimiter)})"|"{QUOTED_BODY_PATTERN}"'


def balanced_quotes_pattern(delimiter: str) -> str:
    """Return a regex that matches text in which every quoted field is closed."""
    return rf'(?:[^"]++|{quote_pattern(delimiter)})*+'


def compute_record_ranges(
    listing: FileListing, layout: FileLayout, chunk_bytes: int, num_partitions: int
) -> DataFrame:
    """Return one row per range of about `chunk_bytes`, with the listing's columns, `start`, `stop` and `is_closed`.

    The ranges exclude the byte order mark and skipped leading lines. A file that ends inside a quoted field gets a
    single empty range with `is_closed` set to false.
    """
    chunks_df = listing.files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {chunk_bytes}L)) AS offset"
    )
    filesystem = listing.filesystem

    def scan_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states = []
            for chunk in batch.select(["path", "offset", "size"]).to_pylist():
                stop = min(chunk["offset"] + chunk_bytes, chunk["size"])
                with io.BufferedReader(
                    filesystem.open_input_file(chunk["path"])
                ) as file:
                    start, lines = _read_chunk_lines(
                        file, chunk["offset"], stop, layout.leading_rows
                    )
                states.append(
                    _scan_both_quote_states(
                        lines, start, layout.delimiter, is_first=chunk["offset"] == 0
                    )
                )
            state_batch = pa.RecordBatch.from_pylist(states, _CHUNK_STATE_SCHEMA)
            yield pa.record_batch(
                [*batch.columns, *state_batch.columns],
                [*batch.schema.names, *_CHUNK_STATE_SCHEMA.names],
            )

    scanned_df = chunks_df.repartition(num_partitions).mapInArrow(
        scan_chunks,
        StructType([*chunks_df.schema, *from_arrow_schema(_CHUNK_STATE_SCHEMA)]),
    )
    return _resolve_chunk_boundaries(scanned_df).selectExpr(
        *quote_identifiers(listing.files.columns), "start", "stop", "is_closed"
    )


def _read_chunk_lines(
    file: BinaryIO, offset: int, stop: int, skip_lines: int
) -> tuple[int, bytes]:
    """Return the start position and bytes of the complete lines that begin in `[offset, stop)`.

    The byte order mark and the first `skip_lines` lines of the file are excluded.
    """
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    for _ in range(skip_lines):
        file.readline()
    if file.tell() < offset:
        file.seek(offset - 1)
        file.readline(stop - offset + 1)
    start = file.tell()
    lines = file.read(max(stop - start, 0))
    if lines and not lines.endswith(b"\n"):
        lines += file.readline()
    return start, lines


def _scan_both_quote_states(
    lines: bytes, start: int, delimiter: str, is_first: bool
) -> dict:
    """For each initial quote state, find the first record's offset, if any, and whether `lines` ends inside quotes."""
    balanced_regex = re.compile(balanced_quotes_pattern(delimiter).encode())
    record_tail_pattern = (
        rf'{QUOTED_BODY_PATTERN}"(?:[^"\n]++|{quote_pattern(delimiter)})*+(?:\n|\Z)'
    )
    tail_match = re.match(record_tail_pattern.encode(), lines)
    return {
        "start_if_outside": start if lines or is_first else None,
        "start_if_inside": (
            start + tail_match.end()
            if tail_match and tail_match.end() < len(lines)
            else None
        ),
        "ends_inside_if_outside": b'"' in lines and not balanced_regex.fullmatch(lines),
        "ends_inside_if_inside": not (
            tail_match and balanced_regex.fullmatch(lines, tail_match.end())
        ),
    }


def _resolve_chunk_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Resolve each chunk's actual start offset, and use the next chunk's start as its stop offset.

    A chunk either preserves the quote state, flips it, or resets it to a fixed value. The state after a chunk is
    therefore the value of the most recent reset, inverted once for each flip since then.
    """
    file_window = "OVER (PARTITION BY path)"
    running_window = "OVER (PARTITION BY path ORDER BY offset)"
    flips_state = "ends_inside_if_outside AND NOT ends_inside_if_inside"
    resets_state = "ends_inside_if_outside = ends_inside_if_inside"
    last_reset = f"last(IF({resets_state}, ends_inside_if_inside != is_flipped, NULL), true) {running_window}"
    return (
        chunks_df.selectExpr(
            "*",
            f"getbit(count_if({flips_state}) {running_window}, 0) = 1 AS is_flipped",
        )
        .selectExpr("*", f"coalesce({last_reset}, false) != is_flipped AS ends_inside")
        .selectExpr(
            "*",
            f"IF(lag(ends_inside) {running_window}, start_if_inside, start_if_outside) AS start",
            f"NOT max_by(ends_inside, offset) {file_window} AS is_closed",
        )
        .selectExpr("*", f"min(start) {file_window} AS first_start")
        .where("offset = 0 OR (is_closed AND start > first_start)")
        .selectExpr(
            "*",
            f"IF(is_closed, coalesce(lead(start) {running_window}, size), start) AS stop",
        )
    )
