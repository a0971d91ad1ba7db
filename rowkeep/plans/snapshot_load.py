"""Maintain the history of a table without change tracking from full snapshots, including late-arriving ones.

`snapshots_df` has at most one row per key and snapshot, and `snapshot_col` identifies the snapshot a row belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rowkeep.functions.sql import quote_identifier, quote_identifiers
from rowkeep.operators.merge import (
    RecordSpec,
    add_digests,
    replay_batches,
    add_system_columns,
    with_stored_names,
)
from rowkeep.operators.ordering import SkewAwareWindow, latest_per_key
from rowkeep.session import cached
from rowkeep.warehouse import Feed, MergeCounts, Warehouse


def load_snapshots(
    warehouse: Warehouse,
    feed: Feed,
    snapshots_df: DataFrame,
    keys: Sequence[str],
    snapshot_col: str,
) -> MergeCounts:
    """Merge a backlog of snapshots as if loaded sequentially. All must be newer than those already loaded."""
    history = warehouse.history(feed.history_name)
    source_schema = StructType(
        [field for field in snapshots_df.schema if field.name != snapshot_col]
    )
    history.create(
        RecordSpec.of_source(source_schema, keys),
        tags=[snapshots_df.schema[snapshot_col]],
    )
    [registration] = warehouse.registry.register(feed)
    with warehouse.log.load(feed.vendor, feed.process) as load:
        return history.merge(
            snapshots_df,
            load,
            data_source_id=warehouse.data_sources.id_of(feed.vendor),
            batch_order=SkewAwareWindow(history.spec.identity, [snapshot_col]),
            rows_per_file=registration.batch_size,
        )


def backfill_snapshot(
    warehouse: Warehouse,
    feed: Feed,
    snapshots_df: DataFrame,
    snapshot_col: str,
    late_snapshot: object,
) -> None:
    """Backfill `late_snapshot` so that the history matches the result of loading all of `snapshots_df` in order.

    A late row that equals the version in effect at its time changes nothing, so only the other keys are replayed. This
    needs their rows from every snapshot, since a later row that used to duplicate its predecessor may now be a version.
    """
    history = warehouse.history(feed.history_name)
    snapshots_df = with_stored_names(snapshots_df)
    spec = history.spec
    versions_df = history.read()
    snapshot_time = col(quote_identifier(snapshot_col))
    keys = spec.identity
    compare_columns = [*spec.identity, "record_hash"]
    effective_df = latest_per_key(
        versions_df.filter(snapshot_time < lit(late_snapshot)).selectExpr(
            *quote_identifiers([*compare_columns, snapshot_col])
        ),
        keys,
        [snapshot_col],
    )
    late_df = add_digests(
        snapshots_df.filter(snapshot_time == lit(late_snapshot)), spec
    )
    affected_keys_df = late_df.join(
        effective_df, compare_columns, "left_anti"
    ).selectExpr(*quote_identifiers(keys))
    with history.change() as load, cached(affected_keys_df):
        replayed_df = replay_batches(
            add_digests(snapshots_df.join(affected_keys_df, keys, "left_semi"), spec),
            SkewAwareWindow(keys, [snapshot_col]),
        )
        corrected_df = add_system_columns(
            replayed_df, spec, load.id, warehouse.data_sources.id_of(feed.vendor)
        )
        history.rewrite(
            versions_df.join(affected_keys_df, keys, "left_anti").unionByName(
                corrected_df
            ),
            load,
        )
