"""A Parquet table with atomic writes.

Parquet does not support updates, and overwriting a folder loses data if the job fails midway. Each write therefore
goes to a new numbered folder and is committed by publishing a manifest that references it. Files are never modified
or deleted, so existing DataFrames keep reading the same snapshot and a failed write leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rowkeep import storage
from rowkeep.operators.columns import conform_to_schema
from rowkeep.session import to_arrow_table, from_records
from rowkeep.warehouse.journal import Journal

COMPACTION_THRESHOLD_PARTS = 8

_SIZE_RATIO = 4


@dataclass(frozen=True)
class Part:
    """The output of one write. `rows` is None for adopted data; `load_id` is set only if a single load appended it."""

    number: int
    rows: int | None
    load_id: int | None = None
    adopted_from: str | None = None


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its schema, properties and data parts, oldest first."""

    schema: StructType
    properties: Mapping[str, Any]
    parts: tuple[Part, ...] = ()

    @property
    def written_rows(self) -> int:
        return sum(part.rows or 0 for part in self.parts)

    @property
    def parts_worth_folding(self) -> tuple[Part, ...]:
        """The parts to compact, starting at the first with at most `_SIZE_RATIO` times the rows of all later parts.

        Compacting only these rewrites each row O(log n) times over n writes.
        """
        remaining_rows = self.written_rows
        for index, part in enumerate(self.parts[:-1]):
            remaining_rows -= part.rows or 0
            if (part.rows or 0) <= _SIZE_RATIO * remaining_rows:
                return self.parts[index:]
        return ()


class Table:
    """A table stored under `path`. Supports one writer at a time.

    If `is_complete` is given, every write belongs to a load and is visible to other readers only once that load
    completes. This lets a single load update several tables atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        is_complete: Callable[[int], bool] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._is_complete = is_complete
        self._manifests = Journal(f"{path}/manifests")
        self._known_complete: int | None = None

    def exists(self) -> bool:
        return bool(self._manifests)

    def create(
        self, schema: StructType, properties: Mapping[str, Any] | None = None
    ) -> bool:
        """Create an empty table if it does not exist. Return True if it was created."""
        if self.exists():
            return False
        self._write_records([], schema.toNullable(), 0)
        self._publish(Manifest(schema.toNullable(), properties or {}))
        return True

    def adopt(
        self,
        location: str,
        schema: StructType,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        """Create the table from existing Parquet data at `location`, without copying or modifying it."""
        if self.exists():
            raise FileExistsError(f"Table {self.path} already exists")
        adopted_part = Part(
            0, None, adopted_from=storage.qualify_path(self.spark, location)
        )
        self._publish(Manifest(schema.toNullable(), properties or {}, (adopted_part,)))

    def manifest(self, load_id: int | None = None) -> Manifest:
        """Return the latest committed manifest, including any uncommitted writes of the running load `load_id`."""
        for entry in self._manifests.newest_first():
            if entry["load_id"] in (None, load_id) or self._has_completed(
                entry["load_id"]
            ):
                parts = tuple(Part(**part) for part in entry["parts"])
                return Manifest(
                    StructType.fromJson(entry["schema"]), entry["properties"], parts
                )
        raise FileNotFoundError(f"Table {self.path} does not exist")

    @property
    def schema(self) -> StructType:
        return self.manifest().schema

    @property
    def properties(self) -> Mapping[str, Any]:
        return self.manifest().properties

    def parts(self) -> tuple[Part, ...]:
        return self.manifest().parts

    def may_have_rows(self) -> bool:
        """Return False if the manifest shows the table is empty. Avoids planning and running a Spark job."""
        return self.exists() and bool(self.parts())

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given parts, which may be uncommitted."""
        manifest = self.manifest()
        parts, reader = (
            manifest.parts if parts is None else parts
        ), self.spark.read.schema(manifest.schema)
        dfs = [reader.parquet(part.adopted_from) for part in parts if part.adopted_from]
        if part_paths := [self._folder(part.number) for part in parts if part.rows]:
            dfs.append(reader.parquet(*part_paths))
        if not dfs:
            return from_records(self.spark, [], manifest.schema)
        return dfs[0] if len(dfs) == 1 else dfs[1].unionByName(dfs[0])

    def append(
        self,
        df: DataFrame,
        load_id: int | None = None,
        rows_per_file: int | None = None,
    ) -> Part:
        """Append `df`, matching columns by name. Compact the small parts first if the table has too many parts."""
        manifest = self.manifest(load_id)
        if len(manifest.parts) > COMPACTION_THRESHOLD_PARTS and (
            small_parts := manifest.parts_worth_folding
        ):
            self.fold(small_parts, self.read(small_parts), load_id)
            manifest = self.manifest(load_id)
        return self._add(
            manifest,
            replace(self._write(df, manifest, rows_per_file), load_id=load_id),
            load_id,
        )

    def replace(self, df: DataFrame, load_id: int | None = None) -> Part:
        """Overwrite the table with `df`, matching columns by name. `df` may be derived from the table itself."""
        return self.fold(self.manifest(load_id).parts, df, load_id)

    def fold(
        self, parts: Sequence[Part], df: DataFrame, load_id: int | None = None
    ) -> Part:
        """Replace `parts` with a single new part containing `df`."""
        manifest = self.manifest(load_id)
        retained_parts = tuple(part for part in manifest.parts if part not in parts)
        return self._add(
            replace(manifest, parts=retained_parts), self._write(df, manifest), load_id
        )

    def truncate(self, load_id: int | None = None) -> None:
        """Remove all rows, keeping the schema and properties."""
        if (manifest := self.manifest(load_id)).parts:
            self._publish(replace(manifest, parts=()), load_id)

    def alter(
        self,
        load_id: int | None = None,
        schema: StructType | None = None,
        **properties: Any,
    ) -> None:
        """Update the schema or properties without rewriting data. New columns read as null for existing rows."""
        current = self.manifest(load_id)
        updated = Manifest(
            (schema or current.schema).toNullable(),
            {**current.properties, **properties},
            current.parts,
        )
        if updated != current:
            self._publish(updated, load_id)

    def append_records(self, records: Sequence[Sequence]) -> Part:
        """Append a small number of in-memory control records without running a Spark job."""
        manifest = self.manifest()
        part_number = self._free_number(manifest)
        self._write_records(records, manifest.schema, part_number)
        return self._add(manifest, Part(part_number, len(records)), None)

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes. Safe to delete once no reader uses an older snapshot."""
        active = {part.number for part in self.parts()}
        existing = [
            int(entry.base_name)
            for entry in storage.list_folder(self.path)
            if entry.base_name.isdigit()
        ]
        return [
            self._folder(number)
            for number in sorted(set(existing) - active)
            if number < max(active, default=0)
        ]

    def _has_completed(self, load_id: int) -> bool:
        is_complete = load_id == self._known_complete or self._is_complete(load_id)
        if is_complete:
            self._known_complete = load_id
        return is_complete

    def _write(
        self, df: DataFrame, manifest: Manifest, rows_per_file: int | None = None
    ) -> Part:
        part_number = self._free_number(manifest)
        observation = Observation()
        writer = (
            conform_to_schema(df, manifest.schema)
            .observe(observation, expr("count(*) AS rows"))
            .write
        )
        if rows_per_file and rows_per_file > 0:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(self._folder(part_number))
        return Part(part_number, observation.get["rows"])

    def _write_records(
        self, records: Sequence[Sequence], schema: StructType, part_number: int
    ) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table(records, schema), buffer)
        storage.write_bytes_atomic(
            f"{self._folder(part_number)}/records.parquet",
            buffer.getvalue().to_pybytes(),
        )

    def _add(self, manifest: Manifest, part: Part, load_id: int | None) -> Part:
        self._publish(
            replace(manifest, parts=(*manifest.parts, part)) if part.rows else manifest,
            load_id,
        )
        return part

    def _publish(self, manifest: Manifest, load_id: int | None = None) -> None:
        if self.exists() and (load_id is None) != (self._is_complete is None):
            raise ValueError(
                f"Table {self.path} takes {'a' if self._is_complete else 'no'} load id with each write"
            )
        entry = {
            "schema": manifest.schema.jsonValue(),
            "properties": dict(manifest.properties),
            "load_id": load_id,
        }
        self._manifests.append(
            entry | {"parts": [asdict(part) for part in manifest.parts]}
        )

    def _free_number(self, manifest: Manifest) -> int:
        """Return a part number higher than all existing ones, skipping folders left by failed writes."""
        part_number = max(
            [len(self._manifests), *(part.number + 1 for part in manifest.parts)]
        )
        while storage.exists(self._folder(part_number)):
            part_number += 1
        return part_number

    def _folder(self, part_number: int) -> str:
        return f"{self.path}/{part_number:010d}"
