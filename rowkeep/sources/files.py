"""Read records from delimited files and workbooks: validate each file, then map its fields to the feed's columns.

Both formats are first parsed into blocks. A block is a DataFrame row with its file's columns plus:

    rows            consecutive rows of the file, each an array of cells, excluding preamble lines and empty rows
    rows_before     the number of such rows that precede this block in the file
    is_first_block  true for exactly one block per file, including empty files

Each block also carries file-level metadata, so it can be validated and mapped without a shuffle:

    is_readable, file_rows, first_row, widest (the maximum number of cells in a row)
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rowkeep.functions.parsing import full_match_sql, nullify_markers_sql
from rowkeep.functions.sql import literal, quote_identifier, quote_identifiers
from rowkeep.sources import delimited, workbooks
from rowkeep.sources.landing import LandingZone, FileListing
from rowkeep.sources.layout import DELIMITED, FileLayout

SOURCE_FILE_NAME = "source_file_name"

_INITIAL_SAMPLE_FILES = 16
_BLOCK_COLUMNS = (
    "rows",
    "rows_before",
    "is_first_block",
    "is_readable",
    "file_rows",
    "first_row",
    "widest",
)


@dataclass(frozen=True)
class FileScan:
    """The parsed blocks of a set of files that share a layout.

    A file is valid unless it fails one of these checks. The first failure is reported as its `fault`:

        UNREADABLE   an unterminated quote, invalid UTF-8, or content that is not a workbook
        NO_HEADER    the expected header row is missing
        BAD_HEADER   a column name is duplicated or is not one of the feed's columns
        LONG_RECORD  a record has more fields than the header, or than the columns of a headerless feed

    An invalid file yields no records and never affects other files.
    """

    blocks: DataFrame
    layout: FileLayout

    def report(self) -> DataFrame:
        """Return one row per file with its own columns and `fault`. For valid files, also populate `records`,
        `header`, `missing_columns` (comma-separated) and `is_reordered`."""
        missing_column_exprs = [
            f"IF(array_contains(column_nos, {index}), NULL, {literal(name)})"
            for index, name in enumerate(self.layout.columns)
        ]
        report_exprs = {
            "records": "records",
            "header": (
                "first_row" if self.layout.has_header else "CAST(NULL AS ARRAY<STRING>)"
            ),
            "missing_columns": f"concat_ws(',', array({', '.join(missing_column_exprs)}))",
            "is_reordered": "column_nos != sort_array(column_nos)",
        }
        return (
            self._checked()
            .filter("is_first_block")
            .selectExpr(
                *quote_identifiers(
                    name for name in self.blocks.columns if name not in _BLOCK_COLUMNS
                ),
                "fault",
                *(
                    f"IF(fault IS NULL, {expr}, NULL) AS {name}"
                    for name, expr in report_exprs.items()
                ),
            )
        )

    def records(self, *extra_exprs: str, keep_empty_files: bool = False) -> DataFrame:
        """Return the records of all valid files: `source_file_name`, then the feed's columns as strings.

        Null markers, missing columns and missing fields become null. `extra_exprs` are SQL expressions for additional
        columns; they can reference the file's own columns, `record_no` (1-based within the file) and `records`. With
        `keep_empty_files`, a valid file with no records yields one row of nulls.
        """
        header_rows = int(self.layout.has_header)
        column_indices = range(len(self.layout.columns))
        position_exprs = [
            f"CAST(array_position(column_nos, {index}) AS INT) - 1 AS place_{index}"
            for index in column_indices
        ]
        value_exprs = [
            f"{nullify_markers_sql(f'get(cells, place_{index})')} AS {quote_identifier(name)}"
            for index, name in enumerate(self.layout.columns)
        ]
        is_empty_file_placeholder = (
            f"{keep_empty_files} AND records = 0 AND is_first_block"
        )
        return (
            self._checked()
            .filter("fault IS NULL")
            .selectExpr("*", *position_exprs)
            .selectExpr(
                "* EXCEPT (rows)",
                "posexplode_outer(IF(records > 0, rows, NULL)) AS (row_no, cells)",
            )
            .selectExpr("*", f"rows_before + row_no + 1 - {header_rows} AS record_no")
            .filter(
                f"(record_no >= 1 AND record_no <= records) OR ({is_empty_file_placeholder})"
            )
            .selectExpr(f"file_name AS {SOURCE_FILE_NAME}", *extra_exprs, *value_exprs)
        )

    def first_columns(self) -> tuple[str, ...]:
        """Return the header of the first valid file in name order, or an empty tuple if there is no such file.

        For headerless files, return the layout's columns or, if it has none, generate `column_1`, `column_2`, ...
        from the first record found.
        """
        layout = self.layout
        has_columns = "true" if layout.columns else "first_row IS NOT NULL"
        valid_df = self._checked().filter(
            f"is_first_block AND fault IS NULL AND {has_columns}"
        )
        if (
            first_file := valid_df.orderBy("file_name").select("first_row").first()
        ) is None:
            return ()
        if layout.has_header:
            return tuple(first_file.first_row)
        return layout.columns or tuple(
            f"column_{position}" for position, _ in enumerate(first_file.first_row, 1)
        )

    def _checked(self) -> DataFrame:
        """Validate the blocks, adding `fault`, `records` and `column_nos` (each field's index in the feed's columns)."""
        layout = self.layout
        if not layout.has_header:
            column_nos_sql = f"sequence(0, {len(layout.columns) or 'greatest(size(first_row), 1)'} - 1)"
        elif layout.columns:
            when_clauses = (
                f"WHEN {full_match_sql('name', '(?iu)' + re.escape(name))} THEN {index}"
                for index, name in enumerate(layout.columns)
            )
            column_nos_sql = (
                f"transform(first_row, name -> CASE {' '.join(when_clauses)} END)"
            )
        else:
            lowercase_header = "transform(first_row, other -> lower(other))"
            column_nos_sql = f"transform(first_row, name -> array_position({lowercase_header}, nullif(lower(name), '')) - 1)"
        return self.blocks.selectExpr(
            "*", f"{column_nos_sql} AS column_nos"
        ).selectExpr(
            "*",
            """CASE
                WHEN NOT is_readable THEN 'UNREADABLE'
                WHEN column_nos IS NULL THEN 'NO_HEADER'
                WHEN size(array_distinct(array_compact(column_nos))) < size(column_nos) THEN 'BAD_HEADER'
                WHEN widest > size(column_nos) THEN 'LONG_RECORD'
            END AS fault""",
            f"greatest(file_rows - {layout.has_header + layout.trailing_rows}, 0) AS records",
        )


def scan_contents(files: DataFrame, layout: FileLayout) -> FileScan:
    """Scan files stored as DataFrame rows with `file_name` and `content` columns."""
    reader = delimited if layout.kind == DELIMITED else workbooks
    return FileScan(reader.content_blocks(files, layout), layout)


def scan_listing(listing: FileListing, layout: FileLayout) -> FileScan:
    """Scan the listed files in place."""
    reader = delimited if layout.kind == DELIMITED else workbooks
    return FileScan(reader.listing_blocks(listing, layout), layout)


def scan_folder(landing_zone: LandingZone, folder: str, layout: FileLayout) -> FileScan:
    """Scan every file directly in `folder` that has one of the layout's extensions."""
    return scan_listing(landing_zone.list(folder, layout.extensions), layout)


def find_first_columns(
    files: DataFrame, scan_fn: Callable[[DataFrame], FileScan]
) -> tuple[str, ...]:
    """Return `scan_fn(files).first_columns()`, scanning the whole feed only if none of its first few files is valid."""
    sample_names = [
        row.file_name
        for row in files.select("file_name")
        .orderBy("file_name")
        .take(_INITIAL_SAMPLE_FILES)
    ]
    if not sample_names:
        return ()
    in_sample = col("file_name") <= sample_names[-1]
    return (
        scan_fn(files.filter(in_sample)).first_columns()
        or scan_fn(files.filter(~in_sample)).first_columns()
    )
