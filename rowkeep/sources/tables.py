"""Source table abstractions that expose a primary key, a current change version and incremental extracts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from rowkeep.functions.sql import literal, quote_identifiers
from rowkeep.functions.text import format_rowversion
from rowkeep.functions.types import ROW_VERSION_TYPES
from rowkeep.operators import changes
from rowkeep.operators.catalog import Descriptor, key_names, table_descriptors


@dataclass(frozen=True)
class TableAddress:
    server: str
    database: str
    schema: str
    name: str


class SourceTable(Protocol):
    """A table that can be extracted in full or incrementally by change version."""

    database: str
    name: str
    keys: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        """The schema that `extract` returns, with columns in table order."""

    def current_version(self) -> int | None:
        """Return the database's latest change version, or None if the table's changes are not tracked."""

    def min_valid_version(self) -> int:
        """Return the oldest version after which the source still retains all changes."""

    def extract(self, since: int | None) -> DataFrame:
        """Return the current rows that changed after version `since`, without duplicates, or all rows if it is None."""


# Returns the table at an address, or None if it does not exist in the source.
TableOpener = Callable[[TableAddress], SourceTable | None]


@dataclass(frozen=True)
class ReplicatedTable:
    """A table backed by DataFrames of its rows and of the database's change feed, which has a `table_name` column."""

    database: str
    name: str
    keys: tuple[str, ...]
    rows: DataFrame
    database_changes: DataFrame | None = None
    retention: timedelta | None = None

    @property
    def schema(self) -> StructType:
        return self.rows.schema

    @property
    def changes(self) -> DataFrame:
        return self.database_changes.filter(f"table_name = {literal(self.name)}")

    def current_version(self) -> int | None:
        if self.database_changes is None or not self.keys:
            return None
        return changes.current_version(self.database_changes)

    def min_valid_version(self) -> int:
        return (
            0
            if self.retention is None
            else changes.min_valid_version(self.database_changes, self.retention)
        )

    def extract(self, since: int | None) -> DataFrame:
        return (
            self.rows
            if since is None
            else changes.scan_incremental(self.rows, self.changes, self.keys, since)
        )


def conform_to_catalog(df: DataFrame, descriptors: list[Descriptor]) -> DataFrame:
    """Select the columns in `descriptors` in catalog order, formatting binary rowversion columns as strings."""
    projected_df = df.selectExpr(
        *quote_identifiers(column.column_name for column in descriptors)
    )
    rowversion_columns = [
        column.column_name
        for column, field in zip(descriptors, projected_df.schema, strict=True)
        if column.data_type in ROW_VERSION_TYPES and field.dataType == BinaryType()
    ]
    return projected_df.withColumns(
        {name: format_rowversion(name) for name in rowversion_columns}
    )


def make_replicated_table_opener(
    catalog: DataFrame,
    read_rows: Callable[[TableAddress], DataFrame],
    read_changes: Callable[[TableAddress], DataFrame | None],
) -> TableOpener:
    """Return a `TableOpener` that looks up a table's columns and primary key in `catalog`, ignoring case.

    `read_rows` and `read_changes` receive the address with the catalog's casing.
    """

    def open_table(address: TableAddress) -> ReplicatedTable | None:
        descriptors = table_descriptors(
            catalog, address.database, address.schema, address.name
        )
        if not descriptors:
            return None
        first_column = descriptors[0]
        resolved_address = TableAddress(
            address.server,
            first_column.database_name,
            first_column.schema_name,
            first_column.table_name,
        )
        df = conform_to_catalog(read_rows(resolved_address), descriptors)
        return ReplicatedTable(
            resolved_address.database,
            resolved_address.name,
            key_names(descriptors),
            df,
            read_changes(resolved_address),
        )

    return open_table
