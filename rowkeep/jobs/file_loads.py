"""Jobs that read and load vendor files from landing folders. Each job first sets up an isolated landing zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit

from rowkeep.jobs import dataset
from rowkeep.plans.file_load import FileFeed, commit_files, load_feed
from rowkeep.sources.files import SOURCE_FILE_NAME, scan_folder
from rowkeep.sources.landing import ScratchLandingZone
from rowkeep.warehouse import Warehouse

_FIRST_RUN_FILTER = "arrived_at < TIMESTAMP_NTZ '2024-03-15'"


def _scan_records(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    return scan_folder(
        dataset.create_landing_zone(spark, data_dir, feed), feed.path, feed.layout
    ).records()


def _load_into_new_warehouse(
    spark: SparkSession, data_dir: str, feed: FileFeed
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_feed(warehouse, dataset.create_landing_zone(spark, data_dir, feed), feed)
    return warehouse


def read_feed_versions(warehouse: Warehouse, feed: FileFeed) -> DataFrame:
    """Read a file feed's history: key columns, source file name, non-key columns and `is_current`."""
    key_columns = [key.name for key in feed.keys] or feed.layout.columns
    value_columns = [name for name in feed.layout.columns if name not in key_columns]
    return (
        warehouse.history(feed.history_name)
        .read()
        .selectExpr(*key_columns, SOURCE_FILE_NAME, *value_columns, "is_current")
    )


def scan_delimited_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pipe-delimited pharmacy files as strings, mapping columns by each file's header and adding its name."""
    return _scan_records(spark, data_dir, dataset.PHARMACY_FILLS)


def scan_headerless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-delimited bank files, mapping columns by position and skipping each file's footer total."""
    return _scan_records(spark, data_dir, dataset.BANK_PAYMENTS)


def scan_files_after_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker files, skipping the two banner lines before the header."""
    return _scan_records(spark, data_dir, dataset.BROKER_ENROLMENTS)


def scan_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of every provider roster as strings."""
    return _scan_records(spark, data_dir, dataset.NETWORK_ROSTERS)


def scan_workbooks_after_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fee workbooks, skipping the two title rows before the header."""
    return _scan_records(spark, data_dir, dataset.NETWORK_FEES)


def scan_workbooks_without_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the invoice workbooks, skipping each workbook's total row."""
    return _scan_records(spark, data_dir, dataset.FINANCE_INVOICES)


def load_delimited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pharmacy files, merge them into a keyed history table, archive them, and return the history."""
    return read_feed_versions(
        _load_into_new_warehouse(spark, data_dir, dataset.PHARMACY_FILLS),
        dataset.PHARMACY_FILLS,
    )


def load_keyless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then delete the keyless lab files, and return each distinct record with its first source file."""
    return read_feed_versions(
        _load_into_new_warehouse(spark, data_dir, dataset.LAB_RESULTS),
        dataset.LAB_RESULTS,
    )


def load_workbook_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the provider rosters, merge them into a keyed history table, archive them, and return the history."""
    return read_feed_versions(
        _load_into_new_warehouse(spark, data_dir, dataset.NETWORK_ROSTERS),
        dataset.NETWORK_ROSTERS,
    )


def list_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pharmacy files and return the quarantined records with reject reasons, to send back to the vendor."""
    feed = dataset.PHARMACY_FILLS
    quarantine = _load_into_new_warehouse(spark, data_dir, feed).quarantine(
        feed.history_name
    )
    return quarantine.read().selectExpr(
        SOURCE_FILE_NAME, "reject_reason", *feed.layout.columns
    )


def resume_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery of a broker load that is interrupted between commit and archiving, after more files arrive.

    Returns one row per file after the second run: its location (`place`), the run that loaded it and its version count.
    """
    feed = dataset.BROKER_ENROLMENTS
    zone = ScratchLandingZone(spark)
    warehouse = Warehouse.scratch(spark)
    files = dataset.read_folder_files(spark, data_dir, feed.layout.kind, feed.path)
    zone.deliver(files.filter(_FIRST_RUN_FILTER))
    first_run = commit_files(
        warehouse, feed, zone.list(feed.path, feed.layout.extensions)
    )
    zone.deliver(files.filter(f"NOT {_FIRST_RUN_FILTER}"))
    load_feed(warehouse.reopened(), zone, feed)

    folders = {
        "LANDING": feed.path,
        "ARCHIVED": feed.archive_path,
        "REJECTED": feed.rejected_folder,
    }
    location_dfs = [
        zone.list(folder).files.selectExpr("file_name", f"'{location}' AS place")
        for location, folder in folders.items()
    ]
    loaded_files = (
        warehouse.file_ledger(feed.history_name)
        .read()
        .filter("fault IS NULL AND NOT is_repeat")
    )
    file_runs = loaded_files.selectExpr(
        "file_name", f"IF(load_id = {first_run.load.id}, 1, 2) AS loaded_in_run"
    )
    version_counts = (
        warehouse.history(feed.history_name)
        .read()
        .groupBy(expr(f"{SOURCE_FILE_NAME} AS file_name"))
        .count()
    )
    return (
        reduce(DataFrame.union, location_dfs)
        .join(file_runs, "file_name", "left")
        .join(version_counts, "file_name", "left")
        .selectExpr(
            "file_name",
            "place",
            "loaded_in_run",
            "coalesce(count, 0) AS versions_added",
        )
    )


def load_retained_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bank folder, which retains its files, three times and return each version with the run that added it.

    Before the second and third runs, all files are redelivered with new modification times. This must not reintroduce
    stale values: the second run loads only the files that arrived since the first, and the third is a no-op.
    """
    feed = dataset.BANK_PAYMENTS
    zone = ScratchLandingZone(spark)
    warehouse = Warehouse.scratch(spark)
    files = dataset.read_folder_files(spark, data_dir, feed.layout.kind, feed.path)
    load_ids = []
    for available_files in (files.filter(_FIRST_RUN_FILTER), files, files):
        zone.deliver(available_files)
        load_ids.append(load_feed(warehouse.reopened(), zone, feed).load.id)
    key_column, *value_columns = feed.layout.columns
    run_no = (
        array_position(lit(load_ids), col("load_id")).cast("int").alias("loaded_in_run")
    )
    return (
        warehouse.history(feed.history_name)
        .read()
        .select(key_column, SOURCE_FILE_NAME, *value_columns, run_no, "is_current")
    )
