"""Control tables that register feeds with their tables and assign ids to vendors and source databases."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rowkeep.functions.names import HISTORY_PREFIX, STAGE_PREFIX, table_name
from rowkeep.functions.sql import literal_list
from rowkeep.operators.control import upsert_registry
from rowkeep.session import from_records
from rowkeep.warehouse.table import Table

REGISTRY_SCHEMA = StructType(
    [
        StructField("logical_id", LongType()),
        StructField("stg_table_name", StringType()),
        StructField("psa_table_name", StringType()),
        StructField("batch_size", IntegerType()),
        StructField("action", StringType()),
    ]
)
DATA_SOURCES_SCHEMA = StructType(
    [
        StructField("data_source_id", LongType()),
        StructField("data_source_name", StringType()),
    ]
)


@dataclass(frozen=True)
class Feed:
    """A vendor process or database table. A positive `batch_size` limits the number of rows per history file."""

    vendor: str
    process: str
    batch_size: int | None = None

    @property
    def stage_name(self) -> str:
        return table_name(STAGE_PREFIX, self.vendor, self.process)

    @property
    def history_name(self) -> str:
        return table_name(HISTORY_PREFIX, self.vendor, self.process)


@dataclass(frozen=True)
class Registration:
    logical_id: int
    stage_name: str
    history_name: str
    batch_size: int | None


def _get_max_id(table: Table, column: str) -> int:
    return (
        table.read().selectExpr(f"coalesce(max({column}), 0)").first()[0]
        if table.may_have_rows()
        else 0
    )


class Registry:
    """Maps each logical id to a staging table and its history table."""

    def __init__(self, table: Table):
        self._table = table
        self._known: dict[str, Registration] = {}
        self._writing = threading.RLock()

    def exists(self) -> bool:
        return self._table.exists()

    def adopt(self, location: str) -> None:
        """Adopt a legacy Parquet registry in place."""
        self._table.adopt(location, REGISTRY_SCHEMA)

    def read(self) -> DataFrame:
        """Return all rows. The `action` column records how the latest write affected each row."""
        self._table.create(REGISTRY_SCHEMA)
        return self._table.read()

    def sync(self, feeds_df: DataFrame) -> None:
        """Upsert every feed in `feeds_df`; see `upsert_registry`."""
        with self._writing:
            self._table.replace(upsert_registry(self.read(), feeds_df))
            self._known.clear()

    def register(self, *feeds: Feed) -> list[Registration]:
        """Get or create each feed's registration, matching on exact table names.

        A feed without a batch size keeps its stored value.
        """
        requested = {feed.stage_name: feed for feed in feeds}
        with self._writing:
            found = {
                name: self._known[name] for name in requested if name in self._known
            }
            found |= self._stored(
                [feed for name, feed in requested.items() if name not in found]
            )
            found |= self._insert(
                [feed for name, feed in sorted(requested.items()) if name not in found]
            )
            batch_sizes = {
                name: feed.batch_size
                for name, feed in requested.items()
                if feed.batch_size is not None
            }
            updated = found | {
                name: replace(found[name], batch_size=size)
                for name, size in batch_sizes.items()
            }
            if changed_rows := [
                astuple(row)[1:] for name, row in updated.items() if row != found[name]
            ]:
                schema = "stage_name STRING, history_name STRING, batch_size INT"
                self.sync(from_records(self._table.spark, changed_rows, schema))
            self._known |= updated
        return [updated[feed.stage_name] for feed in feeds]

    def find(self, logical_id: int) -> Registration:
        with self._writing:
            cached_rows = [
                row for row in self._known.values() if row.logical_id == logical_id
            ]
        if not (matches := cached_rows or self._select(f"logical_id = {logical_id:d}")):
            raise LookupError(f"No tables are registered under logical id {logical_id}")
        return matches[0]

    def _select(self, condition: str) -> list[Registration]:
        if not self._table.may_have_rows():
            return []
        return [
            Registration(*row[:4])
            for row in self._table.read().filter(condition).collect()
        ]

    def _stored(self, feeds: list[Feed]) -> dict[str, Registration]:
        """Return the stored registrations for `feeds`, keeping the lowest id for duplicate table pairs."""
        if not feeds:
            return {}
        table_pairs = {(feed.stage_name, feed.history_name) for feed in feeds}
        rows = self._select(
            f"stg_table_name IN ({literal_list(feed.stage_name for feed in feeds)})"
        )
        rows.sort(key=lambda row: row.logical_id, reverse=True)
        return {
            row.stage_name: row
            for row in rows
            if (row.stage_name, row.history_name) in table_pairs
        }

    def _insert(self, feeds: list[Feed]) -> dict[str, Registration]:
        if not feeds:
            return {}
        self._table.create(REGISTRY_SCHEMA)
        rows = [
            Registration(
                logical_id, feed.stage_name, feed.history_name, feed.batch_size
            )
            for logical_id, feed in enumerate(
                feeds, _get_max_id(self._table, "logical_id") + 1
            )
        ]
        self._table.append_records([(*astuple(row), "INSERTED") for row in rows])
        return {row.stage_name: row for row in rows}


class DataSources:
    """Maps each vendor or source database to the `data_source_id` on its history rows. Names are uppercased."""

    def __init__(self, table: Table):
        self._table = table
        self._known: dict[str, int] = {}
        self._writing = threading.RLock()

    def exists(self) -> bool:
        return self._table.exists()

    def adopt(self, location: str) -> None:
        """Adopt a legacy Parquet data sources table in place."""
        self._table.adopt(location, DATA_SOURCES_SCHEMA)

    def read(self) -> DataFrame:
        self._table.create(DATA_SOURCES_SCHEMA)
        return self._table.read()

    def id_of(self, vendor: str) -> int | None:
        """Return the lowest id registered for the vendor, or None if the vendor is unknown."""
        with self._writing:
            self._look_up({vendor.upper()})
            return self._known.get(vendor.upper())

    def register(self, vendors: Iterable[str]) -> None:
        """Assign an id to each vendor that is not yet registered."""
        names = {vendor.upper() for vendor in vendors}
        with self._writing:
            self._look_up(names)
            if missing := sorted(names - self._known.keys()):
                self._table.create(DATA_SOURCES_SCHEMA)
                records = list(
                    enumerate(missing, _get_max_id(self._table, "data_source_id") + 1)
                )
                self._table.append_records(records)
                self._known |= {name: source_id for source_id, name in records}

    def _look_up(self, names: set[str]) -> None:
        if (uncached := names - self._known.keys()) and self._table.may_have_rows():
            rows = (
                self._table.read()
                .filter(f"data_source_name IN ({literal_list(uncached)})")
                .collect()
            )
            self._known |= {
                name: source_id for source_id, name in sorted(rows, reverse=True)
            }
