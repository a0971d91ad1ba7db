"""Parse delimited text into blocks of rows (see `rowkeep.sources.files`).

Lines end in LF or CRLF. A field that starts with a quote extends to its closing quote and may contain delimiters and
line breaks; a doubled quote inside it is an escaped quote. There are no other escapes, and nothing is trimmed.

Spark's CSV reader maps fields by position, cannot report an unterminated quote, and reads each file in a single task
in multiline mode. This module instead tokenizes with built-in regex functions and splits large files at record
boundaries so that they are parsed in parallel. File contents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import BinaryType, StructField, StructType

from rowkeep.functions.parsing import full_match_sql
from rowkeep.functions.sql import literal, quote_identifiers
from rowkeep.operators.sieve import broadcast_if_small
from rowkeep.session import materialize, get_parallelism
from rowkeep.sources.landing import FileListing, write_scratch_files
from rowkeep.sources.layout import FileLayout
from rowkeep.sources.record_boundaries import (
    QUOTED_BODY_PATTERN,
    balanced_quotes_pattern,
    quote_pattern,
    compute_record_ranges,
)

BLOCK_BYTES_CONF = "spark.rowkeep.files.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_BYTES_PER_ARROW_BATCH = 4 << 20


def content_blocks(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the files stored in the `content` column into blocks.

    Files larger than `spark.rowkeep.files.blockBytes` are first written to shared scratch storage, so that tasks can
    read their byte ranges in parallel.
    """
    is_large = f"octet_length(content) > {_get_block_bytes(files)}"
    if files.filter(is_large).isEmpty():
        return _parse_whole_files(files, layout)
    small_file_blocks = _parse_whole_files(files.filter(f"NOT {is_large}"), layout)
    large_file_blocks = _parse_large_files(
        write_scratch_files(files.filter(is_large)), layout
    )
    return small_file_blocks.union(
        large_file_blocks.selectExpr(*quote_identifiers(small_file_blocks.columns))
    )


def listing_blocks(listing: FileListing, layout: FileLayout) -> DataFrame:
    """Parse the listed files into blocks, splitting those larger than `spark.rowkeep.files.blockBytes`."""
    block_bytes = _get_block_bytes(listing.files)
    small_files = listing.spread(
        listing.files.filter(f"size <= {block_bytes}")
    ).selectExpr("*", "0L AS start", "size AS stop")
    blocks = _parse_whole_files(
        _read_byte_ranges(small_files, listing.filesystem), layout
    )
    if listing.largest_bytes > block_bytes:
        large_listing = listing.only(listing.files.filter(f"size > {block_bytes}"))
        blocks = blocks.unionByName(_parse_large_files(large_listing, layout))
    return blocks.drop("start", "stop")


def _get_block_bytes(files: DataFrame) -> int:
    return int(files.sparkSession.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))


def _parse_whole_files(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse each row into one block. `content` holds a whole file, including any byte order mark and preamble lines.

    As with large files, these are stripped as raw bytes, so a preamble in a different encoding is harmless.
    """
    preamble_pattern = literal(
        rf"\A(?:\xEF\xBB\xBF)?+(?:[^\n]*+\n?+){{{layout.leading_rows}}}"
    )
    head_sql = "content" if layout.leading_rows else "substring(content, 1, 3)"
    body_sql = f"substring(content, length(regexp_extract(decode({head_sql}, 'ISO-8859-1'), {preamble_pattern}, 0)) + 1)"
    binary_df = files.withColumn("content", col("content").cast("binary"))
    return _parse_blocks(
        binary_df.withColumn("content", expr(body_sql)), layout.delimiter
    )


def _parse_large_files(listing: FileListing, layout: FileLayout) -> DataFrame:
    """Parse each record-aligned byte range once, materialize the blocks, and join file-level metadata onto them.

    The metadata is computed with window functions over one small row per range.
    """
    block_bytes = _get_block_bytes(listing.files)
    file_columns = quote_identifiers(listing.files.columns)
    block_count = math.ceil(listing.total_bytes / block_bytes)
    num_partitions = max(
        listing.tasks, min(block_count, get_parallelism(listing.files.sparkSession))
    )
    ranges = compute_record_ranges(
        listing, layout, block_bytes, num_partitions
    ).repartition(num_partitions)
    blocks = materialize(
        _parse_blocks(_read_byte_ranges(ranges, listing.filesystem), layout.delimiter)
    )
    metadata_df = blocks.selectExpr(
        "path",
        "start",
        """struct(
            bool_and(is_readable AND is_closed) OVER (PARTITION BY path) AS is_readable,
            start = min(start) OVER (PARTITION BY path) AS is_first_block,
            sum(file_rows) OVER (PARTITION BY path ORDER BY start) - file_rows AS rows_before,
            sum(file_rows) OVER (PARTITION BY path) AS file_rows,
            min_by(first_row, IF(first_row IS NULL, NULL, start)) OVER (PARTITION BY path) AS first_row,
            max(widest) OVER (PARTITION BY path) AS widest
        ) AS file_facts""",
    )
    # Every file here fills at least one block, so trailing partial blocks at most double the block count.
    joined_df = blocks.join(
        broadcast_if_small(metadata_df, at_most=2 * block_count), ["path", "start"]
    )
    return joined_df.selectExpr(*file_columns, "start", "stop", "rows", "file_facts.*")


def _read_byte_ranges(ranges: DataFrame, filesystem: FileSystem) -> DataFrame:
    """Add a `content` column with the bytes of `path` from `start` (inclusive) to `stop` (exclusive)."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for ranges_read, byte_range in enumerate(
                batch.select(["path", "start", "stop"]).to_pylist(), 1
            ):
                with filesystem.open_input_file(byte_range["path"]) as file:
                    contents.append(
                        file.read_at(
                            byte_range["stop"] - byte_range["start"],
                            byte_range["start"],
                        )
                    )
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_ARROW_BATCH or ranges_read == len(
                    batch
                ):
                    batch_slice = batch.slice(
                        ranges_read - len(contents), len(contents)
                    )
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    return ranges.mapInArrow(
        read_partition,
        StructType([*ranges.schema, StructField("content", BinaryType())]),
    )


def _parse_blocks(df: DataFrame, delimiter: str) -> DataFrame:
    """Parse each row's `content` into a block, treating it as a standalone file."""
    passthrough_columns = quote_identifiers(
        name for name in df.columns if name != "content"
    )
    has_balanced_quotes = f"""(NOT contains(text, '"') OR {full_match_sql("text", balanced_quotes_pattern(delimiter))})"""
    is_readable = f"is_valid_utf8(text) AND {has_balanced_quotes}"
    # Wrap the parse in a generator so that the optimizer cannot duplicate it into every downstream filter.
    parse_sql = f"inline(array(struct({_rows_sql(delimiter)} AS rows, {is_readable} AS is_readable)))"
    return (
        df.selectExpr(*passthrough_columns, "CAST(content AS STRING) AS text")
        .selectExpr(*passthrough_columns, parse_sql)
        .selectExpr(
            "*",
            "true AS is_first_block",
            "0L AS rows_before",
            "CAST(size(rows) AS BIGINT) AS file_rows",
            "get(rows, 0) AS first_row",
            "array_max(transform(rows, cells -> size(cells))) AS widest",
        )
    )


def _rows_sql(delimiter: str) -> str:
    """Return SQL that splits each non-empty record in `text` into fields. Records without quotes use a plain split."""
    escaped_delimiter = re.escape(delimiter)
    record_pattern = (
        rf'\G(?:\r?\n)*+((?:[^"\r\n]++|\r(?!\n)|{quote_pattern(delimiter)})++)'
    )
    field_pattern = (
        rf'{escaped_delimiter}(?:"({QUOTED_BODY_PATTERN})")?+([^{escaped_delimiter}]*+)'
    )
    quoted_parts, unquoted_parts = (
        f"regexp_extract_all(concat({literal(delimiter)}, record), {literal(field_pattern)}, {group})"
        for group in (1, 2)
    )
    return f"""transform(
        regexp_extract_all(text, {literal(record_pattern)}, 1),
        record -> IF(
            contains(record, '"'),
            zip_with({quoted_parts}, {unquoted_parts}, (quoted, bare) -> concat(replace(quoted, '""', '"'), bare)),
            split(record, {literal(escaped_delimiter)})
        )
    )"""
