"""Jobs that replay the stored files and change feed through the streaming loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.jobs.change_feed import NET_OPERATION_SQL
from rowkeep.jobs.file_loads import read_feed_versions
from rowkeep.plans.file_load import FileFeed
from rowkeep.sources.landing import ScratchLandingZone
from rowkeep.streaming import changes
from rowkeep.streaming.files import drain_feed
from rowkeep.streaming.upserts import KeyedTable
from rowkeep.warehouse import Warehouse

_NUM_DELIVERIES = 2


def _stream_files(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    """Stream the files from the first half of the arrival period, then restart the stream to process the rest."""
    zone = ScratchLandingZone(spark)
    warehouse = Warehouse.scratch(spark)
    files = dataset.read_folder_files(spark, data_dir, feed.layout.kind, feed.path)
    midpoint = files.selectExpr(
        "min(arrived_at) + (max(arrived_at) - min(arrived_at)) / 2"
    ).scalar()
    for arrival_filter in (files.arrived_at <= midpoint, files.arrived_at > midpoint):
        zone.deliver(files.filter(arrival_filter))
        drain_feed(
            warehouse.reopened(),
            zone,
            feed,
            arrivals=files.select("file_name", "arrived_at"),
        )
    return read_feed_versions(warehouse, feed)


def stream_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pharmacy files as they arrive, across a restart, and return the history."""
    return _stream_files(spark, data_dir, dataset.PHARMACY_FILLS)


def stream_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the invoice workbooks (excluding total rows) as they arrive, across a restart, and return the history."""
    return _stream_files(spark, data_dir, dataset.FINANCE_INVOICES)


def _create_feed_replay(spark: SparkSession, data_dir: str) -> changes.FeedReplay:
    return changes.FeedReplay(
        dataset.read_table(spark, data_dir, "tracked_changes"), _NUM_DELIVERIES
    )


def stream_changes_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change feed to the claim history in micro-batches, across a restart, and return all versions."""
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "claim_history")
    replay = _create_feed_replay(spark, data_dir)
    for is_restart in (False, True):
        replay.deliver(everything=is_restart)
        changes.stream_to_history(
            warehouse.reopened(),
            dataset.CLAIMS,
            replay.stream().filter("table_name = 'claims'"),
            present_rows=lambda: dataset.read_table(spark, data_dir, "claims"),
        ).awaitTermination()
    versions = dataset.claim_history(warehouse).read()
    return versions.selectExpr(
        "claim_id", "version_id AS stored_version_id", "record_hash", "is_current"
    )


_EVER_CHANGED_CLAIMS = "claims SEMI JOIN (SELECT * FROM tracked_changes WHERE table_name = 'claims') USING (claim_id)"
STREAMED_HISTORY_SQL = f"""
WITH {sql.claim_merge_ctes(_EVER_CHANGED_CLAIMS)}
SELECT claim_id, version_id AS stored_version_id, record_hash, if(is_expired, 0, is_current) AS is_current FROM kept
UNION ALL
SELECT claim_id, NULL, record_hash, 1 FROM appended
"""


def stream_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each key's net operation from a feed with late, duplicate and out-of-order events; return the table."""
    warehouse = Warehouse.scratch(spark)
    replay = _create_feed_replay(spark, data_dir)
    replay.deliver(everything=True)
    changes.stream_net_changes(
        warehouse, "net_changes", replay.stream(), dataset.CHANGE_KEY
    ).awaitTermination()
    return KeyedTable(warehouse.derived("net_changes")).read()


NET_CHANGES_SQL = f"""
SELECT table_name, claim_id, line_no, {NET_OPERATION_SQL} AS operation, min(change_version) AS first_version,
       max(change_version) AS last_version, arg_max(committed_at, change_version) AS last_committed_at
FROM tracked_changes GROUP BY table_name, claim_id, line_no
"""


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream and return the counts of inserts, updates and deletes per table and hour."""
    warehouse = Warehouse.scratch(spark)
    replay = _create_feed_replay(spark, data_dir)
    replay.deliver(everything=True)
    changes.stream_hourly_volume(
        warehouse, "change_volume", replay.stream()
    ).awaitTermination()
    return KeyedTable(warehouse.derived("change_volume")).read()


HOURLY_VOLUME_SQL = """
SELECT table_name, date_trunc('hour', committed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (operation = 'I') AS inserts, count(*) FILTER (operation = 'U') AS updates,
       count(*) FILTER (operation = 'D') AS deletes, max(change_version) AS last_version
FROM (SELECT DISTINCT * FROM tracked_changes) GROUP BY ALL
"""
