"""Migrate from a legacy system by adopting its control and history tables in place, without copying data."""

from __future__ import annotations

from dataclasses import replace

from rowkeep.operators.columns import resolve_stored_schema
from rowkeep.operators.merge import RecordSpec
from rowkeep.plans.config import LegacySystem
from rowkeep.sources.tables import SourceTable
from rowkeep.warehouse import Feed, Warehouse


def migrate_control_tables(warehouse: Warehouse, legacy_system: LegacySystem) -> None:
    """Adopt the legacy load log, table registry and data sources, skipping any that the warehouse already has."""
    for table, location in (
        (warehouse.log, legacy_system.load_log),
        (warehouse.registry, legacy_system.table_registry),
        (warehouse.data_sources, legacy_system.data_sources),
    ):
        if location and not table.exists():
            table.adopt(location)


def migrate_history(
    warehouse: Warehouse, legacy_system: LegacySystem, source: SourceTable
) -> None:
    """Adopt the legacy history table for `source`, if there is one and the warehouse does not have its own.

    The key and column order come from the source. The stored column types are kept, and later loads cast to them.
    """
    history = warehouse.history(Feed(source.database, source.name).history_name)
    if (location := legacy_system.histories.get(history.name)) and not history.exists():
        spec = RecordSpec.of_source(source.schema, source.keys, legacy_system.digest)
        columns = resolve_stored_schema(
            spec.columns, warehouse.spark.read.parquet(location).schema
        )
        history.adopt(
            location, replace(spec, columns=columns), legacy_system.version_id
        )
