"""The load log. Marking an entry complete commits everything its load wrote."""

from __future__ import annotations

import hashlib
import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowkeep import storage
from rowkeep.functions.sql import literal
from rowkeep.operators.control import COMPLETE, STARTED
from rowkeep.operators.ordering import latest_per_key
from rowkeep.session import from_records
from rowkeep.warehouse.journal import Journal
from rowkeep.warehouse.table import Table

LOG_SCHEMA = StructType(
    [
        StructField("change_log_id", LongType()),
        StructField("database_name", StringType()),
        StructField("table_name", StringType()),
        StructField("change_version", LongType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Load:
    """One attempt to load a table or feed. `change_version` is the source's version at the start of the load."""

    id: int
    database: str
    table: str
    change_version: int | None
    started_at: datetime


class LoadLog:
    """An append-only log with one small file for the start of each load and one for its completion.

    Start events are also indexed by table, so only `entries` has to list or scan the whole log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._starts = Journal(f"{path}/starts")
        self._ends_folder = f"{path}/ends"
        self._starts_by_tag = cache(
            lambda table_hash: Journal(f"{path}/tables/{table_hash}")
        )
        self._adopted = Table(spark, f"{path}/adopted")
        self._numbering = threading.Lock()

    def exists(self) -> bool:
        return bool(self._starts) or self._adopted.exists()

    def adopt(self, location: str) -> None:
        """Adopt a legacy Parquet load log, preserving its ids and resume versions."""
        if self._starts:
            raise RuntimeError("A log can only be adopted before the first load")
        self._adopted.adopt(location, LOG_SCHEMA)

    def start(
        self,
        database: str,
        table: str,
        change_version: int | None = None,
        *,
        merges: bool = True,
    ) -> Load:
        """Start a log entry. Stage-only loads must pass `merges=False`, or later merges would skip their rows."""
        with self._numbering:
            latest = next(self._starts.newest_first(), None)
            load_id = (
                latest["change_log_id"] if latest else self._highest_adopted_id
            ) + 1
            load = Load(load_id, database, table, change_version, _utc_now())
            self._starts.append(_build_log_entry(load, STARTED))
            self._starts_by_tag(_hash_table_name(database, table)).append(
                _build_log_entry(load, STARTED) | {"merges": merges}
            )
        return load

    def complete(self, load: Load) -> None:
        storage.write_json_atomic(
            self._end_file(load.id), _build_log_entry(load, COMPLETE, _utc_now())
        )

    @contextmanager
    def load(
        self,
        database: str,
        table: str,
        change_version: int | None = None,
        *,
        merges: bool = True,
    ) -> Iterator[Load]:
        """Start a log entry and mark it complete if the block exits without an exception."""
        load = self.start(database, table, change_version, merges=merges)
        yield load
        self.complete(load)

    def is_complete(self, load_id: int) -> bool:
        """Return True if the load was completed in this warehouse. Adopted entries are not considered."""
        return storage.exists(self._end_file(load_id))

    def status(self, load: Load) -> str:
        return COMPLETE if self.is_complete(load.id) else STARTED

    def last_complete(
        self, database: str, table: str, *, merged: bool = False
    ) -> Load | None:
        """Return the table's latest completed load, skipping stage-only loads if `merged` is set.

        Database and table names are matched case-insensitively.
        """
        for entry in self._starts_by_tag(
            _hash_table_name(database, table)
        ).newest_first():
            if (entry["merges"] or not merged) and self.is_complete(
                entry["change_log_id"]
            ):
                entry = entry | {
                    "started_at": datetime.fromisoformat(entry["started_at"])
                }
                break
        else:
            entry = self._latest_adopted(
                f"status = '{COMPLETE}' AND lower(database_name) = {literal(database.lower())}"
                f" AND lower(table_name) = {literal(table.lower())}"
            )
        return entry and Load(
            entry["change_log_id"],
            database,
            table,
            entry["change_version"],
            entry["started_at"],
        )

    def resume_version(
        self, database: str, table: str, *, merged: bool = False
    ) -> int | None:
        """Return the last change version extracted (and merged, if `merged`), or None if a full load is needed."""
        last_load = self.last_complete(database, table, merged=merged)
        return last_load and last_load.change_version

    @property
    def is_own_sql(self) -> str:
        """SQL predicate that is true for `entries` written by this warehouse and false for adopted ones."""
        return f"change_log_id > {self._highest_adopted_id}"

    def entries(self) -> DataFrame:
        """Return one row per load with its latest status."""
        adopted_df = (
            self._adopted.read()
            if self._adopted.exists()
            else from_records(self._spark, [], LOG_SCHEMA)
        )
        if not (
            folders := list(
                filter(storage.exists, (self._starts.folder, self._ends_folder))
            )
        ):
            return adopted_df
        events_df = self._spark.read.schema(LOG_SCHEMA).json(folders)
        return adopted_df.unionByName(
            latest_per_key(events_df, ["change_log_id"], ["ended_at"])
        )

    @cached_property
    def _highest_adopted_id(self) -> int:
        entry = self._latest_adopted("true")
        return entry["change_log_id"] if entry else 0

    def _latest_adopted(self, condition: str) -> dict | None:
        if not self._adopted.exists():
            return None
        entry = (
            self._adopted.read()
            .filter(condition)
            .orderBy(desc("change_log_id"))
            .first()
        )
        return entry and entry.asDict()

    def _end_file(self, load_id: int) -> str:
        return f"{self._ends_folder}/{load_id:010d}.json"


def _build_log_entry(load: Load, status: str, ended_at: datetime | None = None) -> dict:
    timestamps = [load.started_at.isoformat(), ended_at and ended_at.isoformat()]
    values = [
        load.id,
        load.database,
        load.table,
        load.change_version,
        status,
        *timestamps,
    ]
    return dict(zip(LOG_SCHEMA.names, values, strict=True))


def _hash_table_name(database: str, table: str) -> str:
    return hashlib.sha256(
        json.dumps([database.lower(), table.lower()]).encode()
    ).hexdigest()[:32]


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
