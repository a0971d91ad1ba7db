"""Validate a JSON configuration and parse it into table and file feeds."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Row, SparkSession

from rowkeep.functions.digests import DigestStyle
from rowkeep.operators.configs import DATABASE, config_entries, config_problems
from rowkeep.operators.records import KeyColumn
from rowkeep.plans.file_load import FileFeed
from rowkeep.session import from_records, run_concurrently
from rowkeep.sources.layout import FileLayout
from rowkeep.sources.tables import TableAddress
from rowkeep.warehouse import Feed


class ConfigError(ValueError):
    """Raised for an invalid configuration. `problems` holds (source number, entry number, problem) tuples."""

    def __init__(self, problems: list[tuple[int, int, str]]):
        self.problems = problems
        super().__init__(
            "; ".join(
                f"{problem} at source {source}, entry {entry}"
                for source, entry, problem in problems
            )
        )


@dataclass(frozen=True, kw_only=True)
class TableFeed(Feed):
    """A feed from a database table. `vendor` is the database name and `process` is the table name."""

    address: TableAddress
    skip_stage: bool = False


@dataclass(frozen=True)
class Destination:
    """The target database that a run can publish to, and the schema that holds its staging tables."""

    server: str
    database: str
    schema: str


@dataclass(frozen=True)
class LegacySystem:
    """Parquet paths of a legacy system's tables. Each is migrated unless the warehouse already has it.

    Attributes:
        histories: The path of each database table's history, by history name.
        digest: The digest style that these history tables use.
        version_id: The name of their version id column.
    """

    load_log: str | None = None
    table_registry: str | None = None
    data_sources: str | None = None
    histories: Mapping[str, str] = field(default_factory=dict)
    digest: DigestStyle = DigestStyle.PLAIN
    version_id: str = "version_id"


@dataclass(frozen=True)
class LoadConfig:
    """The settings and feeds of one run, with the feeds in their configured order.

    Attributes:
        promote: Whether staged rows are merged into the history tables.
        digest: The digest style for history tables that the run creates for database sources.
        follows_columns: Whether to evolve the table schemas when a source adds columns. If not, its load is rejected.
        predecessor: The legacy system to migrate from before loading.
        destination: None unless the configuration specifies its server, database and schema.
        logging: The `file_path`, `file_name` and `log_level` for the run's log file.
    """

    feeds: tuple[TableFeed | FileFeed, ...]
    promote: bool = True
    digest: DigestStyle = DigestStyle.FRAMED
    follows_columns: bool = False
    predecessor: LegacySystem = field(default_factory=LegacySystem)
    destination: Destination | None = None
    logging: Mapping[str, str] = field(default_factory=dict)


def parse_config(spark: SparkSession, config_json: str) -> LoadConfig:
    """Parse a JSON configuration, or raise a `ConfigError` listing all validation errors."""
    config_df = from_records(
        spark, [(1, config_json)], "config_id BIGINT, config_json STRING"
    )
    problems, entries = run_concurrently(
        spark,
        [
            lambda: config_problems(config_df).collect(),
            lambda: config_entries(config_df).collect(),
        ],
    )
    if problems:
        raise ConfigError(
            sorted((row.source_no, row.entry_no, row.problem) for row in problems)
        )
    settings = json.loads(config_json)
    destination = settings.get("destination") or {}
    address = [destination.get(key) for key in ("server", "database", "schema")]
    entries.sort(key=lambda entry: (entry.source_no, entry.entry_no))
    return LoadConfig(
        feeds=tuple(
            (
                _parse_table_feed(entry)
                if entry.type == DATABASE
                else _parse_file_feed(entry)
            )
            for entry in entries
        ),
        promote=destination.get("load_psa") is not False,
        digest=DigestStyle(destination.get("digest", DigestStyle.FRAMED)),
        follows_columns=bool(destination.get("follow_columns")),
        predecessor=_parse_legacy_system(destination.get("continue_from") or {}),
        destination=Destination(*address) if all(address) else None,
        logging=settings.get("logging") or {},
    )


def _parse_legacy_system(settings: Mapping[str, Any]) -> LegacySystem:
    histories = {
        name.upper(): path for name, path in (settings.get("histories") or {}).items()
    }
    digest = DigestStyle(settings.get("digest", LegacySystem.digest))
    return LegacySystem(**{**settings, "histories": histories, "digest": digest})


def _parse_table_feed(entry: Row) -> TableFeed:
    address = TableAddress(entry.server, entry.vendor, entry["schema"], entry.process)
    return TableFeed(
        entry.vendor,
        entry.process,
        entry.psa_batch_size,
        address=address,
        skip_stage=bool(entry.psa_only),
    )


def _parse_file_feed(entry: Row) -> FileFeed:
    layout = FileLayout(
        kind=entry.type,
        columns=tuple(entry.columns or ()),
        delimiter=entry.delimiter or FileLayout.delimiter,
        has_header=entry.first_row_header is not False,
        skip_rows=entry.skip_rows or 0,
    )
    return FileFeed(
        entry.vendor,
        entry.process,
        entry.psa_batch_size,
        path=entry.path,
        layout=layout,
        keys=tuple(
            _parse_key_column(key)
            for key in entry.primary_key or ()
            if key and key.column_name
        ),
        archive_path=entry.archive_file_path if entry.archive_file else None,
        delete_files=bool(entry.delete_file),
        rejected_path=entry.rejected_file_path,
    )


def _parse_key_column(key: Row) -> KeyColumn:
    type_params = (
        int(value) if value and value.removeprefix("-").isdigit() else None
        for value in (key.length, key.precision, key.scale)
    )
    return KeyColumn(
        key.column_name, key.data_type or KeyColumn.data_type, *type_params
    )
