"""Live source tables that use the database's native change tracking."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowkeep.operators.catalog import Descriptor, key_names, split_columns
from rowkeep.session import materialize
from rowkeep.sources.jdbc import Database
from rowkeep.sources.tables import TableAddress, TableOpener, conform_to_catalog

_LOG = logging.getLogger(__name__)

_KEY_HASH = "_key_hash"


class ChangeTracking(Protocol):
    """Database-specific operations for tracking changed keys."""

    # SQL statement that makes each subsequent query on the connection read a consistent snapshot.
    consistent_reads: str

    def is_enabled(self, table: LiveTable) -> bool: ...

    def enable(self, table: LiveTable) -> None: ...

    def current_version(self, table: LiveTable) -> int: ...

    def min_valid_version(self, table: LiveTable) -> int: ...

    def changed_keys_sql(self, table: LiveTable, since: int) -> str:
        """Return a table expression with the distinct keys of the rows changed after version `since`."""

    def copy_sql(self, columns: str, source: str, target: str) -> list[str]:
        """Return the statements that create `target` from `SELECT columns FROM source`."""

    def hash_sql(self, columns: str) -> str | None:
        """Return an integer hash of `columns` for partitioning tables with no integer key, or None if unsupported."""


class SqlServerChangeTracking:
    """SQL Server change tracking. Both change tracking and snapshot isolation must be enabled on the database."""

    consistent_reads = "SET TRANSACTION ISOLATION LEVEL SNAPSHOT"

    def is_enabled(self, table: LiveTable) -> bool:
        return bool(
            table.connection.query(
                f"SELECT 1 FROM sys.change_tracking_tables WHERE object_id = {self._id(table)}"
            )
        )

    def enable(self, table: LiveTable) -> None:
        table.connection.execute(f"ALTER TABLE {table.sql} ENABLE CHANGE_TRACKING")

    def current_version(self, table: LiveTable) -> int:
        return table.connection.query("SELECT CHANGE_TRACKING_CURRENT_VERSION()")[0][0]

    def min_valid_version(self, table: LiveTable) -> int:
        return table.connection.query(
            f"SELECT CHANGE_TRACKING_MIN_VALID_VERSION({self._id(table)})"
        )[0][0]

    def changed_keys_sql(self, table: LiveTable, since: int) -> str:
        return f"CHANGETABLE(CHANGES {table.sql}, {since:d})"

    def copy_sql(self, columns: str, source: str, target: str) -> list[str]:
        return [f"SELECT {columns} INTO {target} FROM {source}"]

    def hash_sql(self, columns: str) -> str | None:
        return f"CHECKSUM({columns})"

    @staticmethod
    def _id(table: LiveTable) -> str:
        return "OBJECT_ID(N'" + table.sql.replace("'", "''") + "')"


@dataclass(frozen=True)
class LiveTable:
    """A `SourceTable` in a live database. The join of changed keys to rows is pushed down to the database.

    Partitions are read over separate connections, each with its own snapshot. This is sufficient for a history table:
    the version is captured first, so the next load re-reads any concurrent changes. With `one_view`, the database first
    copies the extract to a scratch table in a single statement, so that all rows come from the same snapshot.
    """

    connection: Database
    database: str
    descriptors: list[Descriptor]
    tracking: ChangeTracking
    one_view: bool = False

    @property
    def name(self) -> str:
        return self.descriptors[0].table_name

    @property
    def schema_name(self) -> str:
        return self.descriptors[0].schema_name

    @property
    def keys(self) -> tuple[str, ...]:
        return key_names(self.descriptors)

    @property
    def sql(self) -> str:
        return self.connection.table_sql(self.schema_name, self.name)

    @property
    def keys_sql(self) -> list[str]:
        return [self.connection.name_sql(key) for key in self.keys]

    @cached_property
    def schema(self) -> StructType:
        return conform_to_catalog(
            self.connection.read(self.sql), self.descriptors
        ).schema

    def ensure_tracking(self) -> bool:
        """Enable change tracking if needed, and return whether this call enabled it. Tracking needs a primary key."""
        if not self.keys or self.tracking.is_enabled(self):
            return False
        _LOG.info("Switching on change tracking for %s", self.sql)
        self.tracking.enable(self)
        if not self.tracking.is_enabled(self):
            raise RuntimeError(
                f"Change tracking could not be switched on for {self.sql}"
            )
        return True

    def current_version(self) -> int | None:
        return self.tracking.current_version(self) if self.keys else None

    def min_valid_version(self) -> int:
        return self.tracking.min_valid_version(self)

    def extract(self, since: int | None) -> DataFrame:
        source = f"{self.sql} present"
        if since is not None:
            join_condition = " AND ".join(
                f"present.{key} = changed.{key}" for key in self.keys_sql
            )
            source += f" JOIN {self.tracking.changed_keys_sql(self, since)} changed ON {join_condition}"
        df = self._read_copy(source) if self.one_view else self._read_live(source)
        return conform_to_catalog(df, self.descriptors)

    def _read_live(self, source: str) -> DataFrame:
        """Read `source` directly, partitioning only by the primary key if there is one.

        With any other partition column, a concurrent update could make a row appear in two partitions.
        """
        columns = "present.*"
        partition_columns = split_columns(self.descriptors)
        if self.keys:
            partition_columns = partition_columns[: len(self.keys)]
            if key_hash := self.tracking.hash_sql(
                ", ".join(f"present.{key}" for key in self.keys_sql)
            ):
                columns += f", {key_hash} AS {self.connection.name_sql(_KEY_HASH)}"
                partition_columns.append(_KEY_HASH)
        query = f"(SELECT {columns} FROM {source}) extracted"
        return self.connection.read(
            query, partition_columns, self.tracking.consistent_reads
        )

    def _read_copy(self, source: str) -> DataFrame:
        with self.connection.scratch_table(self.schema_name) as snapshot_table:
            with self.connection.transaction(
                self.tracking.consistent_reads
            ) as transaction:
                for statement in self.tracking.copy_sql(
                    "present.*", source, snapshot_table
                ):
                    transaction.execute(statement)
            return materialize(
                self.connection.read(snapshot_table, split_columns(self.descriptors))
            )


def make_live_table_opener(
    connect: Callable[[TableAddress], Database],
    tracking: ChangeTracking,
    one_view: bool = False,
) -> TableOpener:
    """Return a `TableOpener` for live databases that enables change tracking on each table if needed."""

    def open_table(address: TableAddress) -> LiveTable | None:
        connection = connect(address)
        if not (descriptors := connection.describe(address.schema, address.name)):
            return None
        table = LiveTable(connection, address.database, descriptors, tracking, one_view)
        table.ensure_tracking()
        return table

    return open_table
