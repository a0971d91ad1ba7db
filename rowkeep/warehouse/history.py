"""A history table that stores every version of every record.

A load writes only its new versions and the ids of the versions they supersede, regardless of the history's size.
Readers apply these expiries to `is_current` (merge-on-read). Both writes become visible only when the load commits.

Every few loads, a merge first compacts the expiries into the recent versions and moves superseded versions to a
separate table. Merges and current-row reads never scan that table, so their cost does not grow as it accumulates.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import LongType, StructField, StructType

from rowkeep.functions.digests import DigestStyle
from rowkeep.functions.sql import quote_identifier, quote_identifiers
from rowkeep.operators import merge, temporal
from rowkeep.operators.columns import conform_to_schema
from rowkeep.operators.merge import SYSTEM_COLUMNS, RecordSpec
from rowkeep.operators.ordering import SkewAwareWindow, earliest_per_key
from rowkeep.operators.sieve import can_broadcast
from rowkeep.operators.skew import HotKeys
from rowkeep.session import cached, run_concurrently
from rowkeep.warehouse.load_log import Load, LoadLog
from rowkeep.warehouse.table import COMPACTION_THRESHOLD_PARTS, Manifest, Part, Table

_EXPIRIES_SCHEMA = StructType([SYSTEM_COLUMNS["version_uid"]])
_INTERNAL_DATABASE = "(history)"


@dataclass(frozen=True)
class MergeCounts:
    appended: int = 0
    expired: int = 0


class _HistorySnapshot(NamedTuple):
    """A consistent snapshot of the manifests of a history's tables."""

    versions: Manifest
    expiries: Manifest
    replaced: Manifest
    archive: Manifest | None


class History:
    """A history with system columns, source columns and tags (metadata, such as a file name, that is not compared)."""

    def __init__(
        self,
        name: str,
        log: LoadLog,
        versions: Table,
        expiries: Table,
        replaced: Table,
        archive: Table,
    ):
        self.name = name
        self._spark = versions.spark
        self._log = log
        self._versions = versions
        self._expiries = expiries
        self._replaced = replaced
        self._archive = archive

    def exists(self) -> bool:
        return self._versions.exists()

    def may_have_versions(self) -> bool:
        return self._versions.may_have_rows() or self._replaced.may_have_rows()

    def create(self, spec: RecordSpec, tags: Sequence[StructField] = ()) -> bool:
        """Create an empty history if it does not exist. Return True if it was created."""
        return self._versions.create(
            self._create_side_tables(spec, tags), _spec_to_properties(spec)
        )

    def adopt(
        self, location: str, spec: RecordSpec, version_column: str = "version_id"
    ) -> None:
        """Adopt a legacy Parquet history in place, without copying it.

        The data must have the source columns, `load_id`, `is_current`, `data_source_id`, and a unique numeric
        `version_column` that orders versions within a load and is retained as a tag. Digests are computed on read
        until the data is first compacted or rewritten.
        """
        schema = self._create_side_tables(
            spec, [StructField(version_column, LongType())]
        )
        self._versions.adopt(
            location, schema, _spec_to_properties(spec) | {"version_id": version_column}
        )

    @property
    def schema(self) -> StructType:
        return self._versions.schema

    @property
    def spec(self) -> RecordSpec:
        return _read_record_spec(self._versions.manifest())

    @property
    def is_own_sql(self) -> str:
        """SQL predicate that is true for versions written by this library and false for adopted ones."""
        version_column = self._versions.properties.get("version_id")
        return (
            f"{quote_identifier(version_column)} IS NULL" if version_column else "true"
        )

    def only_merged_since(self, load_id: int) -> bool:
        """Return True if `load_id` is a completed load of this warehouse and only merges have run since."""
        return load_id > self._versions.properties.get(
            "last_revision", 0
        ) and self._log.is_complete(load_id)

    def read(self) -> DataFrame:
        """Return all committed versions, excluding archived ones."""
        return self._unarchived(self._state())

    def read_with_archive(self) -> DataFrame:
        """Return all versions, including archived ones, with an `is_archived` flag. Required for historical queries."""
        state = self._state()
        versions = self._unarchived(state).withColumn("is_archived", lit(False))
        if not (state.archive and state.archive.parts):
            return versions
        archived = conform_to_schema(
            self._archive.read(state.archive.parts).drop("replaced_at"),
            state.versions.schema,
        )
        # Recompute digests, since the columns or digest style may have changed after these versions were archived.
        archived = merge.add_digests(archived, _read_record_spec(state.versions))
        return versions.unionByName(archived.withColumn("is_archived", lit(True)))

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return each record's latest version from loads started by `timestamp`, including archived versions."""
        return temporal.as_of(*self._with_log(), self.spec.identity, timestamp).drop(
            temporal.ORIGIN_COLUMN
        )

    def validity_periods(self) -> DataFrame:
        """Return every version, including archived ones, with its version number and validity period."""
        return temporal.validity_periods(*self._with_log(), self.spec.identity).drop(
            temporal.ORIGIN_COLUMN
        )

    def current(
        self, keys_df: DataFrame | None = None, key_count: int | None = None
    ) -> DataFrame:
        """Return the current versions, optionally filtered to `keys_df`, which has at most `key_count` rows."""
        return self._current(self._state(), keys_df, key_count)

    def touched_by(self, load: Load) -> DataFrame:
        """Return the versions changed by `load`, the latest completed load, with `action` APPENDED or EXPIRED."""
        state = self._state()
        appended_parts = [
            part for part in state.versions.parts if part.load_id == load.id
        ]
        expiry_parts = [
            part for part in state.expiries.parts if part.load_id == load.id
        ]
        stored = self._as_written(state.versions, state.versions.parts)
        count = sum(part.rows for part in expiry_parts)
        expired = merge.lookup_current(
            stored, self._expiries.read(expiry_parts), ["version_uid"], at_most=count
        )
        return (
            self._versions.read(appended_parts)
            .withColumn("action", lit("APPENDED"))
            .unionByName(
                expired.withColumns({"is_current": lit(0), "action": lit("EXPIRED")})
            )
        )

    def merge(
        self,
        df: DataFrame,
        load: Load,
        *,
        data_source_id: int | None = None,
        batch_order: SkewAwareWindow | None = None,
        key_count: int | None = None,
        rows_per_file: int | None = None,
    ) -> MergeCounts:
        """Merge `df` into the history using the rules in `rowkeep.operators.merge`. Call at most once per load.

        `df` must have one row per key, or one per key and batch if `batch_order` orders several batches. If it is
        small relative to the table and cheap to read twice, pass `key_count` as an upper bound on its row count.
        Versions of all other keys are then filtered out before any shuffle.
        """
        self._fold_if_due(load)
        state = self._state(load.id)
        df = merge.with_stored_names(df)
        spec = _read_record_spec(state.versions)
        batch = self._as_batch(df, spec, batch_order)

        def append_versions(changes_df: DataFrame) -> Part:
            versions = merge.add_system_columns(
                changes_df, spec, load.id, data_source_id
            )
            return self._versions.append(versions, load.id, rows_per_file)

        if not state.versions.parts:
            return MergeCounts(append_versions(batch).rows)
        keys_df = df if spec.keys and key_count is not None else None
        columns = dict.fromkeys(
            [
                *spec.identity,
                *merge.VERSION_ORDER,
                "version_uid",
                "record_hash",
                "is_current",
            ]
        )
        current = self._current(state, keys_df, key_count).selectExpr(
            *quote_identifiers(columns)
        )
        # The current versions of a batch's keys are about the size of the batch. Cache them to save a history scan.
        with nullcontext() if keys_df is None else cached(current):
            appended = append_versions(
                merge.filter_new_or_changed(batch, current, spec.identity)
            )
            if not (appended.rows and spec.keys):
                return MergeCounts(appended.rows)
            # Derive expiries from the written rows, so the two stay consistent even if the source has changed since.
            written = self._versions.read([appended])
            hot_keys = self._crowded_keys(state, appended.rows)
            superseded = merge.find_superseded_versions(
                current, written, spec.identity, hot_keys, appended.rows
            )
            return MergeCounts(
                appended.rows, self._expiries.append(superseded, load.id).rows
            )

    def expire(self, versions: DataFrame, load: Load) -> int:
        """Set `is_current` to 0 for `versions`, which must be current, and return the number expired."""
        self._versions.alter(load.id, last_revision=load.id)
        return self._expiries.append(versions.select("version_uid"), load.id).rows

    def rewrite(
        self, versions: DataFrame, load: Load, spec: RecordSpec | None = None
    ) -> None:
        """Overwrite the history with `versions`, preserving their flags. Columns dropped from `spec` become tags."""
        spec, old_schema = spec or self.spec, self.schema
        schema = StructType(
            [
                *old_schema,
                *(
                    field
                    for field in spec.columns
                    if field.name not in old_schema.names
                ),
            ]
        )
        self._versions.alter(
            load.id, schema, last_revision=load.id, **_spec_to_properties(spec)
        )
        self._replaced.alter(load.id, schema)
        self._replaced.truncate(load.id)
        self._expiries.truncate(load.id)
        with cached(versions):
            self._divide(versions, self._versions.parts(), load)

    def change(self) -> AbstractContextManager[Load]:
        """Open a log entry for a change to this history that does not affect the source's resume version."""
        return self._log.load(_INTERNAL_DATABASE, self.name)

    def unused_folders(self) -> list[str]:
        tables = (self._versions, self._expiries, self._replaced)
        return [folder for table in tables for folder in table.unused_folders()]

    def _create_side_tables(
        self, spec: RecordSpec, tags: Sequence[StructField]
    ) -> StructType:
        schema = StructType([*SYSTEM_COLUMNS, *tags, *spec.columns])
        self._expiries.create(_EXPIRIES_SCHEMA)
        self._replaced.create(schema)
        return schema

    def _state(self, load_id: int | None = None) -> _HistorySnapshot:
        """Return a consistent snapshot. Retry until two reads match, since a load may commit between tables."""
        tables = (self._versions, self._expiries, self._replaced, self._archive)
        previous = None
        while (
            state := _HistorySnapshot(
                *(
                    table.manifest(load_id) if table.exists() else None
                    for table in tables
                )
            )
        ) != previous:
            previous = state
        if state.versions is None:
            raise FileNotFoundError(f"History {self.name} does not exist")
        return state

    def _with_log(self) -> tuple[DataFrame, DataFrame]:
        """Return all versions and log entries, each with an origin column to disambiguate load ids.

        An adopted version may reference a load id that is missing from the legacy log and has since been reused here.
        """
        versions = self.read_with_archive().withColumn(
            temporal.ORIGIN_COLUMN, expr(self.is_own_sql)
        )
        return versions, self._log.entries().withColumn(
            temporal.ORIGIN_COLUMN, expr(self._log.is_own_sql)
        )

    def _unarchived(self, state: _HistorySnapshot) -> DataFrame:
        versions = self._flagged(state, state.versions.parts)
        return (
            versions.unionByName(self._replaced.read(state.replaced.parts))
            if state.replaced.parts
            else versions
        )

    def _flagged(self, state: _HistorySnapshot, parts: Sequence[Part]) -> DataFrame:
        df = self._as_written(state.versions, parts)
        expiries = state.expiries
        if not expiries.parts:
            return df
        return merge.expire_versions(
            df, self._expiries.read(expiries.parts), expiries.written_rows
        )

    def _current(
        self, state: _HistorySnapshot, keys_df: DataFrame | None, key_count: int | None
    ) -> DataFrame:
        df = merge.get_current_rows(
            self._as_written(state.versions, state.versions.parts)
        )
        expiries = state.expiries
        if keys_df is not None:
            join_keys = _read_record_spec(state.versions).identity
            hot_keys = self._crowded_keys(state, key_count)
            df = merge.lookup_current(df, keys_df, join_keys, hot_keys, key_count)
        if not expiries.parts:
            return df
        return merge.exclude_versions(
            df, self._expiries.read(expiries.parts), expiries.written_rows
        )

    def _fold_if_due(self, load: Load) -> None:
        """Compact the history if it has too many parts, or too many pending expiries to broadcast.

        Any part that is skipped has had less than a quarter of its rows superseded by later parts.
        """
        state = self._state()
        parts = state.versions.parts_worth_folding
        expiries = state.expiries
        is_due = len(
            state.versions.parts
        ) >= COMPACTION_THRESHOLD_PARTS or not can_broadcast(
            self._spark, expiries.written_rows
        )
        if not (parts and is_due):
            return
        self._divide(self._flagged(state, parts), parts, load)
        if parts == state.versions.parts or not expiries.parts:
            self._expiries.truncate(load.id)
        else:
            compacted = self._versions.read(parts)
            self._expiries.replace(
                self._expiries.read().join(compacted, "version_uid", "left_anti"),
                load.id,
            )

    def _divide(
        self, versions: DataFrame, parts_to_replace: Sequence[Part], load: Load
    ) -> None:
        writes = [
            partial(
                self._versions.fold,
                parts_to_replace,
                merge.get_current_rows(versions),
                load.id,
            ),
            partial(
                self._replaced.append,
                versions.filter("is_current IS DISTINCT FROM 1"),
                load.id,
            ),
        ]
        run_concurrently(self._spark, writes)

    def _crowded_keys(
        self, state: _HistorySnapshot, join_row_count: int | None
    ) -> HotKeys | None:
        """Find hot keys with many current versions. They occur only in adopted data and skew only shuffle joins."""
        if (
            can_broadcast(self._spark, join_row_count)
            or "version_id" not in state.versions.properties
        ):
            return None
        adopted_or_compacted = self._versions.read(
            [part for part in state.versions.parts if part.load_id is None]
        )
        return HotKeys.find(
            merge.get_current_rows(adopted_or_compacted),
            _read_record_spec(state.versions).identity,
        )

    def _as_batch(
        self, df: DataFrame, spec: RecordSpec, batch_order: SkewAwareWindow | None
    ) -> DataFrame:
        data_schema = StructType(
            [field for field in self.schema if field.name not in SYSTEM_COLUMNS.names]
        )
        hashed_df = merge.add_digests(conform_to_schema(df, data_schema), spec)
        if not spec.keys:
            order_by = batch_order.order if batch_order else ["record_hash"]
            return merge.as_single_batch(
                earliest_per_key(hashed_df, spec.identity, order_by)
            )
        return (
            merge.replay_batches(hashed_df, batch_order)
            if batch_order
            else merge.as_single_batch(hashed_df)
        )

    def _as_written(self, manifest: Manifest, parts: Sequence[Part]) -> DataFrame:
        """Read the versions in `parts` with their stored flags, without applying pending expiries."""
        if not (parts and parts[0].adopted_from):
            return self._versions.read(parts)
        version_column = quote_identifier(manifest.properties["version_id"])
        adopted = merge.add_digests(
            self._versions.read(parts[:1]), _read_record_spec(manifest)
        ).withColumns(
            {
                "version_uid": expr(
                    f"lpad(replace(CAST({version_column} AS STRING), '-', 'f'), 40, '0')"
                ),
                "load_seq": expr(version_column),
            }
        )
        return (
            adopted.unionByName(self._versions.read(parts[1:]))
            if parts[1:]
            else adopted
        )


def _spec_to_properties(spec: RecordSpec) -> dict[str, Any]:
    return {
        "columns": spec.columns.names,
        "keys": list(spec.keys),
        "digest": spec.digest.value,
    }


def _read_record_spec(manifest: Manifest) -> RecordSpec:
    properties = manifest.properties
    columns = StructType([manifest.schema[name] for name in properties["columns"]])
    return RecordSpec(
        columns, tuple(properties["keys"]), DigestStyle(properties["digest"])
    )
