"""Decode workbooks into blocks of rows (see `rowkeep.sources.files`).

A workbook is a non-splittable compressed archive, so a single task must decode it. However, the format limits a sheet
to about a million rows, and a feed's workbooks are distributed across all executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rowkeep.session import get_parallelism
from rowkeep.sources.landing import FileListing
from rowkeep.sources.layout import FileLayout
from rowkeep.sources.sheets import DECODING_ERRORS, read_xlsx

_ROWS_PER_BLOCK = 20_000
_BLOCK_SCHEMA = pa.schema(
    {
        "rows": pa.list_(pa.list_(pa.string())),
        "is_readable": pa.bool_(),
        "is_first_block": pa.bool_(),
        "rows_before": pa.int64(),
        "file_rows": pa.int64(),
        "first_row": pa.list_(pa.string()),
        "widest": pa.int32(),
    }
)


def content_blocks(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode the workbooks in the `content` column into row blocks."""
    spark = files.sparkSession
    # Decoding costs far more than shuffling the compressed bytes, so repartition first.
    num_partitions = max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return _decode_workbooks(
        files.repartition(num_partitions, "file_name"), layout, "content", bytes
    )


def listing_blocks(listing: FileListing, layout: FileLayout) -> DataFrame:
    """Read the workbooks in `listing` and decode them into row blocks."""
    filesystem = listing.filesystem

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(path) as file:
            return file.read()

    return _decode_workbooks(listing.spread(listing.files), layout, "path", read_file)


def _decode_workbooks(
    files: DataFrame,
    layout: FileLayout,
    source: str,
    read_content: Callable[..., bytes],
) -> DataFrame:
    """Decode workbooks into row blocks. `read_content` maps a value of the `source` column to a workbook's bytes."""
    passthrough_fields = [field for field in files.schema if field.name != "content"]
    passthrough_columns = [field.name for field in passthrough_fields]
    leading_rows = layout.leading_rows

    def iter_blocks(content: bytes) -> Iterator[dict]:
        try:
            rows, is_readable = [
                cells
                for row_number, cells in read_xlsx(content)
                if row_number > leading_rows
            ], True
        except DECODING_ERRORS:
            rows, is_readable = [], False
        file_metadata = {
            "is_readable": is_readable,
            "file_rows": len(rows),
            "first_row": rows[0] if rows else None,
            "widest": max(map(len, rows), default=None),
        }
        for start in range(0, max(len(rows), 1), _ROWS_PER_BLOCK):
            yield (
                {
                    "rows": rows[start : start + _ROWS_PER_BLOCK],
                    "is_first_block": not start,
                    "rows_before": start,
                }
                | file_metadata
            )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_output_batch(
            batch: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
        ) -> pa.RecordBatch:
            file_batch = batch.select(passthrough_columns).take(file_indices)
            block_batch = pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
            return pa.record_batch(
                [*file_batch.columns, *block_batch.columns],
                [*passthrough_columns, *_BLOCK_SCHEMA.names],
            )

        for batch in batches:
            file_indices, blocks, buffered_row_count = [], [], 0
            for file_index, value in enumerate(batch.column(source)):
                for block in iter_blocks(read_content(value.as_py())):
                    file_indices.append(file_index)
                    blocks.append(block)
                    buffered_row_count += len(block["rows"])
                    if buffered_row_count >= _ROWS_PER_BLOCK:
                        yield build_output_batch(batch, file_indices, blocks)
                        file_indices, blocks, buffered_row_count = [], [], 0
            if blocks:
                yield build_output_batch(batch, file_indices, blocks)

    return files.mapInArrow(
        decode_batches,
        StructType([*passthrough_fields, *from_arrow_schema(_BLOCK_SCHEMA)]),
    )
