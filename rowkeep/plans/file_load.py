"""Load a folder of delimited files or workbooks in one pass, with the same result as loading them sequentially."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowkeep import storage
from rowkeep.operators.merge import RecordSpec, get_stored_names, with_stored_names
from rowkeep.operators.ordering import SkewAwareWindow
from rowkeep.operators.records import (
    KeyColumn,
    drop_conflicting_records,
    deduplicate_file_keys,
    rejected_records,
    filter_valid_keys,
)
from rowkeep.operators.sieve import filter_by_keys
from rowkeep.plans.result import LoadResult
from rowkeep.session import cached, run_concurrently, scratch_scope
from rowkeep.sources.files import SOURCE_FILE_NAME, find_first_columns, scan_listing
from rowkeep.sources.landing import FILE_IDENTITY_COLUMNS, LandingZone, FileListing
from rowkeep.sources.layout import FileLayout
from rowkeep.warehouse import Feed, Load, Table, Warehouse

_LOG = logging.getLogger(__name__)

ARRIVED_AT = "source_arrived_at"
ORDER_BY_NAME = (SOURCE_FILE_NAME, ARRIVED_AT)
ORDER_BY_ARRIVAL = (ARRIVED_AT, SOURCE_FILE_NAME)

_FILE_METADATA_FIELDS = [
    StructField(SOURCE_FILE_NAME, StringType()),
    StructField(ARRIVED_AT, TimestampNTZType()),
]
_REJECT_REASON_FIELD = StructField("reject_reason", StringType())
_LOAD_ID_FIELD = StructField("load_id", LongType())
_LEDGER_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("size", LongType()),
        StructField("modified_ns", LongType()),
        StructField("digest", StringType()),
        StructField("fault", StringType()),
        StructField("records", LongType()),
        StructField("is_repeat", BooleanType()),
        _LOAD_ID_FIELD,
    ]
)


@dataclass(frozen=True, kw_only=True)
class FileFeed(Feed):
    """A feed of files that a vendor delivers to the folder `path`.

    Attributes:
        layout: How to parse the files. If it has no columns, the header of the first valid file by name is used.
        keys: The key columns and their types. Without a key, the history stores each distinct record once.
        archive_path: Where loaded files are moved. Takes precedence over `delete_files`.
        delete_files: Whether to delete loaded files; see `LandingZone.delete`.
        rejected_path: Where invalid files are moved. Defaults to `rejected/<vendor>/<process>` in the landing zone.
    """

    path: str
    layout: FileLayout
    keys: tuple[KeyColumn, ...] = ()
    archive_path: str | None = None
    delete_files: bool = False
    rejected_path: str | None = None

    @property
    def rejected_folder(self) -> str:
        return (
            self.rejected_path
            or f"rejected/{storage.encode_folder_name(self.vendor)}/{storage.encode_folder_name(self.process)}"
        )


def load_feed(
    warehouse: Warehouse, zone: LandingZone, feed: FileFeed, *, promote: bool = True
) -> LoadResult:
    """Load the feed's new files in name order, then clean them up along with any left by an earlier run."""
    with scratch_scope(warehouse.spark):
        listing = zone.list(feed.path, feed.layout.extensions)
        result = commit_files(warehouse, feed, listing, promote=promote)
        return replace(
            result, files_left=clean_up_files(warehouse, zone, feed, listing)
        )


def find_new_files(
    warehouse: Warehouse, feed: FileFeed, listing: FileListing
) -> FileListing:
    """Return the listed files that no completed load has processed with the same size and modification time."""
    ledger = warehouse.file_ledger(feed.history_name)
    if not (listing.count and ledger.may_have_rows()):
        return listing
    return listing.only(
        listing.files.join(
            _lookup_ledger_entries(ledger, listing), FILE_IDENTITY_COLUMNS, "left_anti"
        )
    ).stored()


def commit_files(
    warehouse: Warehouse,
    feed: FileFeed,
    listing: FileListing,
    order: Sequence[str] = ORDER_BY_NAME,
    *,
    promote: bool = True,
) -> LoadResult:
    """Stage the listed files that were not loaded before and, with `promote`, merge them in the given order.

    Files are deduplicated by name and content, so one that was only touched or restored never reintroduces old values.
    Invalid files are rejected entirely. Records are quarantined if their key is invalid or if their file contains a
    different record with the same key. Without `promote`, the records are also appended to a backlog, which is merged
    by the next load that promotes. The history, quarantine, backlog and file ledger commit atomically, so every file
    is merged exactly once even if a run is interrupted.
    """
    [registration] = warehouse.registry.register(feed)
    ledger = warehouse.file_ledger(feed.history_name)
    backlog = warehouse.backlog(feed.history_name)
    ledger.create(_LEDGER_SCHEMA)

    with warehouse.log.load(feed.vendor, feed.process, merges=promote) as load:
        listing = _skip_duplicate_files(
            ledger, find_new_files(warehouse, feed, listing), load
        )
        feed = replace(
            provision_feed(warehouse, feed, listing), batch_size=registration.batch_size
        )
        result, stage = LoadResult(load, registration), warehouse.stage(feed.stage_name)
        if listing.count:
            result = _stage_files(warehouse, feed, listing, result)
        if promote and backlog.may_have_rows():
            (stage.append if result.rows_read else stage.replace)(backlog.read())
            backlog.truncate(load.id)
            result = _promote(warehouse, feed, result, order, file_count=None)
        elif promote and result.rows_read:
            result = _promote(warehouse, feed, result, order, result.files_loaded)
        elif result.rows_read:
            backlog.append(stage.read(), load.id)
    _LOG.info(
        "Loaded %s (%d files, %d more rejected): %s",
        feed.path,
        result.files_loaded,
        result.files_rejected,
        result,
    )
    return result


def clean_up_files(
    warehouse: Warehouse, zone: LandingZone, feed: FileFeed, listing: FileListing
) -> int:
    """Archive or delete the listed files that a completed load processed, and move invalid ones to the rejected folder.

    Returns the number of loaded files that remain in the landing folder.
    """
    ledger = warehouse.file_ledger(feed.history_name)
    if not (listing.count and ledger.may_have_rows()):
        return 0
    processed_df = listing.files.join(
        _lookup_ledger_entries(ledger, listing), FILE_IDENTITY_COLUMNS
    )
    rejected_route = {"fault IS NOT NULL": feed.rejected_folder}
    loaded_files = listing.only(processed_df.filter("fault IS NULL"))
    if feed.archive_path:
        zone.move(
            listing.only(processed_df),
            rejected_route | {"fault IS NULL": feed.archive_path},
        )
        return 0
    delete_or_count = (
        partial(zone.delete, loaded_files)
        if feed.delete_files
        else loaded_files.files.count
    )
    remaining_count, _ = run_concurrently(
        warehouse.spark,
        [
            delete_or_count,
            partial(zone.move, listing.only(processed_df), rejected_route),
        ],
    )
    if remaining_count and feed.delete_files:
        _LOG.warning(
            "%d loaded files stay in %s, since this run did not create them",
            remaining_count,
            feed.path,
        )
    return remaining_count


def provision_feed(
    warehouse: Warehouse, feed: FileFeed, listing: FileListing | None = None
) -> FileFeed:
    """Create the feed's missing tables once its columns are known, and return the feed with those columns.

    The columns come from the layout, falling back to the existing staging or history table, then to the first valid
    file in `listing`.
    """
    stage = warehouse.stage(feed.stage_name)
    history = warehouse.history(feed.history_name)
    columns = feed.layout.columns
    if not columns and stage.exists():
        columns = tuple(stage.schema.names[len(_FILE_METADATA_FIELDS) :])
    if not columns and history.exists():
        columns = tuple(history.spec.columns.names)
    if not columns and listing and listing.count:
        columns = find_first_columns(
            listing.files,
            lambda files_df: scan_listing(listing.only(files_df), feed.layout),
        )
    if not columns:
        return feed

    canonical_names = {name.lower(): name for name in columns}
    keys = tuple(
        replace(key, name=canonical_names.get(key.name.lower(), key.name))
        for key in feed.keys
    )
    key_types = {key.name: key.spark_type for key in keys}
    typed_schema = StructType(
        [StructField(name, key_types.get(name, StringType())) for name in columns]
    )
    raw_fields, stored_fields = (
        [*_FILE_METADATA_FIELDS, *(StructField(name, StringType()) for name in names)]
        for names in (columns, get_stored_names(columns).values())
    )
    history.create(
        RecordSpec.of_source(typed_schema, tuple(key_types)), _FILE_METADATA_FIELDS
    )
    warehouse.backlog(feed.history_name).create(StructType(raw_fields))
    warehouse.quarantine(feed.history_name).create(
        StructType([*stored_fields, _REJECT_REASON_FIELD, _LOAD_ID_FIELD])
    )
    stage.create(StructType(raw_fields))
    return replace(feed, layout=replace(feed.layout, columns=columns), keys=keys)


def _lookup_ledger_entries(ledger: Table, listing: FileListing) -> DataFrame:
    """Return the ledger entries for the listed file names, without shuffling the rest of the ever-growing ledger."""
    return filter_by_keys(
        ledger.read(), listing.files.select("file_name"), listing.count
    )


def _skip_duplicate_files(
    ledger: Table, listing: FileListing, load: Load
) -> FileListing:
    """Return the files, with their `digest`, that were not already loaded with the same name and content.

    Duplicates get their own ledger entry, so that they are cleaned up like the originals and never read again.
    """
    files_df = listing.with_digests()
    if not (listing.count and ledger.may_have_rows()):
        return listing.only(files_df)
    loaded_df = _lookup_ledger_entries(ledger, listing).filter(
        "fault IS NULL AND NOT is_repeat"
    )
    originals_df = loaded_df.select("file_name", "digest", "load_id")
    joined_df = (
        listing.only(files_df.join(originals_df, ["file_name", "digest"], "left"))
        .stored()
        .files
    )
    duplicates_df = joined_df.filter("load_id IS NOT NULL").select(
        *FILE_IDENTITY_COLUMNS, "digest"
    )
    write_result = ledger.append(
        duplicates_df.selectExpr("*", "true AS is_repeat", f"{load.id}L AS load_id"),
        load.id,
    )
    new_files_df = joined_df.filter("load_id IS NULL").drop("load_id")
    return replace(listing, files=new_files_df, count=listing.count - write_result.rows)


def _stage_files(
    warehouse: Warehouse, feed: FileFeed, listing: FileListing, result: LoadResult
) -> LoadResult:
    """Write each file's entry to the ledger and its records to the staging table, decoding it only once."""
    scan = scan_listing(listing, feed.layout)
    observation = Observation()
    load_id = result.load.id

    def write_ledger_entries() -> None:
        ledger_columns = (
            "digest",
            "fault",
            "records",
            "false AS is_repeat",
            f"{load_id}L AS load_id",
        )
        metrics = (
            expr("count(fault) AS rejected"),
            expr("count_if(fault IS NULL) AS sound"),
        )
        entries_df = (
            scan.report()
            .selectExpr(*FILE_IDENTITY_COLUMNS, *ledger_columns)
            .observe(observation, *metrics)
        )
        warehouse.file_ledger(feed.history_name).append(entries_df, load_id)

    def stage_records() -> int:
        if not feed.layout.columns:
            return 0
        return (
            warehouse.stage(feed.stage_name)
            .replace(scan.records(f"arrived_at AS {ARRIVED_AT}"))
            .rows
        )

    with cached(scan.blocks):
        _, rows_read = run_concurrently(
            warehouse.spark, [write_ledger_entries, stage_records]
        )
    return replace(
        result,
        rows_read=rows_read,
        files_loaded=observation.get["sound"],
        files_rejected=observation.get["rejected"],
    )


def _promote(
    warehouse: Warehouse,
    feed: FileFeed,
    result: LoadResult,
    order: Sequence[str],
    file_count: int | None,
) -> LoadResult:
    """Merge the staging table into the history, and return `result` with the merge and quarantine counts."""
    stage = warehouse.stage(feed.stage_name)
    history = warehouse.history(feed.history_name)
    load = result.load
    staged_df = with_stored_names(stage.read())
    stored_names = get_stored_names(stage.schema.names)
    keys = [replace(key, name=stored_names[key.name]) for key in feed.keys]
    identity_columns = history.spec.identity
    source_id = warehouse.data_sources.id_of(feed.vendor)
    merge = partial(
        history.merge,
        load=load,
        data_source_id=source_id,
        rows_per_file=feed.batch_size,
    )
    if not keys:
        return replace(
            result,
            merged=merge(
                staged_df, batch_order=SkewAwareWindow(identity_columns, order)
            ),
        )

    record_count = stage.manifest().written_rows
    batch_order = SkewAwareWindow.fit(
        filter_valid_keys(staged_df, keys),
        identity_columns,
        order,
        max_rows_per_key=file_count,
    )
    with cached(
        deduplicate_file_keys(staged_df, keys, ORDER_BY_NAME)
    ) as deduplicated_df:
        rejected_df = rejected_records(
            staged_df, keys, deduplicated_df, ORDER_BY_NAME
        ).selectExpr("*", f"{load.id}L AS load_id")
        merge_counts, quarantine_result = run_concurrently(
            warehouse.spark,
            [
                lambda: merge(
                    drop_conflicting_records(deduplicated_df),
                    batch_order=batch_order,
                    key_count=record_count,
                ),
                lambda: warehouse.quarantine(feed.history_name).append(
                    rejected_df, load.id
                ),
            ],
        )
    return replace(result, merged=merge_counts, rows_quarantined=quarantine_result.rows)
