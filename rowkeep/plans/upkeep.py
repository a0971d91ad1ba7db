"""History table maintenance. Each operation is a single load log entry, so it is atomic for readers."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from rowkeep.functions.digests import DigestStyle
from rowkeep.functions.sql import quote_identifiers
from rowkeep.operators.columns import resolve_stored_schema
from rowkeep.operators.merge import RecordSpec, add_digests
from rowkeep.operators.repair import repair_versions, roll_back_versions
from rowkeep.session import cached
from rowkeep.warehouse import Feed, History, Load, Warehouse


def compact(history: History) -> None:
    """Compact all loads and their expirations so that reads need no join. Merges only compact incrementally.

    Versions are sorted by key within each file, which lets scans that filter on keys skip unrelated pages.
    """
    with history.change() as load:
        history.rewrite(
            history.read().sortWithinPartitions(
                *quote_identifiers(history.spec.identity)
            ),
            load,
        )


def repair(history: History) -> None:
    """Deduplicate versions and mark the latest version of each key as its only current one."""
    with history.change() as load:
        history.rewrite(repair_versions(history.read(), history.spec.identity), load)


def roll_back_incomplete_loads(warehouse: Warehouse, feed: Feed) -> None:
    """Roll back what incomplete loads wrote to an adopted history table since the feed's last completed load.

    Loads written by this library are not rolled back, because their rows are only visible once committed.
    """
    history = warehouse.history(feed.history_name)
    last_completed = warehouse.log.last_complete(feed.vendor, feed.process)
    remaining_df = roll_back_versions(
        history.read(),
        history.spec.identity,
        last_completed and last_completed.id,
        history.is_own_sql,
    )
    with history.change() as load:
        history.rewrite(remaining_df, load)


def expire_keys(history: History, keys_df: DataFrame) -> Load:
    """Expire the given keys, leaving them with no current version. Regular loads never do this, even for deletes."""
    with history.change() as load:
        history.expire(history.current(keys_df), load)
    return load


def rehash_history(history: History, digest_style: DigestStyle) -> None:
    """Recompute the digests of all versions with `digest_style`, which subsequent loads also use."""
    spec = replace(history.spec, digest=digest_style)
    with history.change() as load:
        history.rewrite(add_digests(history.read(), spec), load, spec)


def evolve_schema(warehouse: Warehouse, feed: Feed, source_schema: StructType) -> None:
    """Update a feed's staging and history tables for added or dropped source columns, matched case-insensitively.

    Existing versions get null in added columns and keep their values in dropped ones. Their digests are recomputed
    over the current source columns, so that neither change creates a new version of an unchanged row. The operation
    is logged without a source version, which forces the table's next load to be a full load.
    """
    stage = warehouse.stage(feed.stage_name)
    history = warehouse.history(feed.history_name)
    if stage.exists():
        added_fields = [
            field
            for field in resolve_stored_schema(source_schema, stage.schema)
            if field.name not in stage.schema.names
        ]
        stage.alter(schema=StructType([*stage.schema, *added_fields]))
    if not history.exists():
        return
    old_spec = history.spec
    new_spec = replace(
        old_spec,
        columns=resolve_stored_schema(
            RecordSpec.of_source(source_schema, ()).columns, history.schema
        ),
    )
    if set(new_spec.columns.names) != set(old_spec.columns.names):
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in new_spec.columns
            if field not in history.schema
        }
        with warehouse.log.load(feed.vendor, feed.process) as load:
            history.rewrite(
                add_digests(history.read().withColumns(null_columns), new_spec),
                load,
                new_spec,
            )


def archive_expired(warehouse: Warehouse, history: History, cutoff: datetime) -> int:
    """Move versions superseded before `cutoff` to the archive table and return how many were moved.

    A version is superseded at the start of the load that wrote its successor. Current versions and the latest version
    of each key are never archived. `History.as_of` and `History.validity_periods` read both tables, so point-in-time
    results are unaffected.
    """
    archive = warehouse.archive(history.name)
    schema = StructType(
        [*history.schema, StructField("replaced_at", TimestampNTZType())]
    )
    archive.create(schema)
    periods_df = history.validity_periods().filter("NOT is_archived")
    versions_df = periods_df.selectExpr(
        *quote_identifiers(history.schema.names), "valid_to AS replaced_at"
    )
    should_archive = f"(is_current != 1 AND replaced_at < TIMESTAMP_NTZ '{cutoff}')"
    with history.change() as load, cached(versions_df):
        archive.alter(load.id, schema)
        append_result = archive.append(versions_df.filter(should_archive), load.id)
        history.rewrite(
            versions_df.filter(f"{should_archive} IS NOT TRUE").drop("replaced_at"),
            load,
        )
    return append_result.rows
