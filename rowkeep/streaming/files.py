"""Watch a landing folder, and merge each file into the feed's history table exactly once, in arrival order."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.streaming import StreamingQuery

from rowkeep import storage
from rowkeep.plans.file_load import (
    ORDER_BY_ARRIVAL,
    FileFeed,
    commit_files,
    provision_feed,
    clean_up_files,
    find_new_files,
)
from rowkeep.session import (
    LISTING_PARALLELISM_CONF,
    with_default_settings,
    get_parallelism,
    scratch_scope,
)
from rowkeep.sources.landing import LandingZone, FileListing
from rowkeep.streaming import AVAILABLE_NOW, Trigger
from rowkeep.warehouse import Warehouse

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)


def stream_feed(
    warehouse: Warehouse,
    zone: LandingZone,
    feed: FileFeed,
    *,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load the feed's files as they arrive, ordered by arrival time and then name, regardless of batch boundaries.

    A file's arrival time defaults to its modification time. If the transfer system logs arrivals, pass them as
    `arrivals` to use the `arrived_at` recorded for each `file_name` instead.

    Spark's file source discovers new files, but breaks ties arbitrarily and skips empty files, hidden files and names
    it has already seen. The folder is therefore listed once at startup, and each micro-batch loads the discovered files
    plus any backlog files that arrived no later than the newest of them. A file that arrives after startup and is
    skipped by Spark waits for the next run. The file ledger, committed with the history table, prevents duplicate loads.
    """
    initial_listing = find_new_files(
        warehouse, feed, zone.list(feed.path, feed.layout.extensions)
    )
    backlog_df, high_water_mark = (
        _with_arrival_times(initial_listing, arrivals).files,
        "0001-01-01",
    )

    def look_up_files(file_names_df: DataFrame) -> FileListing:
        return _with_arrival_times(zone.look_up(feed.path, file_names_df), arrivals)

    @scratch_scope(warehouse.spark)
    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal high_water_mark
        file_names_df = batch_df.selectExpr(
            "substring_index(path, '/', -1) AS file_name"
        )
        if (
            max_arrived_at := look_up_files(file_names_df)
            .files.selectExpr("CAST(max(arrived_at) AS STRING)")
            .first()[0]
        ):
            eligible_df = backlog_df.filter(
                f"arrived_at > TIMESTAMP_NTZ '{high_water_mark}' AND arrived_at <= TIMESTAMP_NTZ '{max_arrived_at}'"
            )
            _load_file_batch(
                warehouse,
                zone,
                feed,
                look_up_files(eligible_df.select("file_name").union(file_names_df)),
            )
            high_water_mark = max(high_water_mark, max_arrived_at)

    provision_feed(warehouse, feed)
    folder = zone.uri(feed.path)
    filesystem, path = storage.resolve_filesystem(folder)
    filesystem.create_dir(path)
    options = {
        "pathGlobFilter": _case_insensitive_glob(feed.layout.extensions),
        "ignoreMissingFiles": "true",
    }
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    paths_df = warehouse.spark.readStream.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, **options
    ).select("path")
    return (
        paths_df.writeStream.foreachBatch(load_batch)
        .option(
            "checkpointLocation", warehouse.checkpoint(f"files_{feed.history_name}")
        )
        .trigger(**trigger)
        .start()
    )


def drain_feed(
    warehouse: Warehouse,
    zone: LandingZone,
    feed: FileFeed,
    *,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run `stream_feed` to completion, then load any remaining files that Spark's file source skipped."""
    with with_default_settings(
        warehouse.spark,
        {LISTING_PARALLELISM_CONF: str(get_parallelism(warehouse.spark))},
    ):
        query = stream_feed(
            warehouse,
            zone,
            feed,
            arrivals=arrivals,
            max_files_per_trigger=max_files_per_trigger,
        )
        query.awaitTermination()
    with scratch_scope(warehouse.spark):
        remaining_files = zone.list(feed.path, feed.layout.extensions)
        if (new_files := find_new_files(warehouse, feed, remaining_files)).count:
            commit_files(
                warehouse,
                feed,
                _with_arrival_times(new_files, arrivals),
                ORDER_BY_ARRIVAL,
            )
        clean_up_files(warehouse, zone, feed, remaining_files)


def _with_arrival_times(
    listing: FileListing, arrivals: DataFrame | None
) -> FileListing:
    if arrivals is None:
        return listing
    latest_arrivals_df = arrivals.groupBy("file_name").agg(
        expr("max(arrived_at) AS recorded_at")
    )
    files_df = listing.files.join(latest_arrivals_df, "file_name", "left")
    files_df = files_df.withColumn(
        "arrived_at", coalesce("recorded_at", "arrived_at")
    ).drop("recorded_at")
    return listing.only(files_df)


def _case_insensitive_glob(extensions: tuple[str, ...]) -> str:
    extension_patterns = re.sub(
        "[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", ",".join(extensions)
    )
    return f"*{{{extension_patterns}}}"


def _load_file_batch(
    warehouse: Warehouse, zone: LandingZone, feed: FileFeed, listing: FileListing
) -> None:
    commit_files(warehouse, feed, listing, ORDER_BY_ARRIVAL)
    clean_up_files(warehouse, zone, feed, listing)
