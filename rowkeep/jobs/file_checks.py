"""Jobs that validate and profile vendor files before they are loaded."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from rowkeep.functions.parsing import parse_as
from rowkeep.jobs import dataset
from rowkeep.jobs.nightly import build_nightly_config
from rowkeep.operators import records
from rowkeep.operators.audit import orphan_references
from rowkeep.operators.profiling import discover_keys, profile_columns
from rowkeep.plans.file_load import FileFeed
from rowkeep.session import from_records, run_concurrently
from rowkeep.sources.files import SOURCE_FILE_NAME, find_first_columns, scan_contents

_FEED_COLUMNS = """
    vendor STRING, process STRING, columns ARRAY<STRING>, keys ARRAY<STRUCT<name STRING, data_type STRING, length INT>>
"""


def validate_inbound_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a `verdict` for every inbound file: OK, its first validation error, or IGNORED if it matches no feed.

    Valid files also report their record count and any schema drift between their header and the feed's columns.
    """
    report_dfs = [
        dataset.scan_feed(spark, data_dir, feed)
        .report()
        .selectExpr(
            f"'{feed.layout.kind}' AS kind",
            "folder",
            "file_name",
            "coalesce(fault, 'OK') AS verdict",
            "records",
            "missing_columns",
            "is_reordered",
        )
        for feed in dataset.FILE_FEEDS
    ]
    for kind, table_name in dataset.FILE_TABLES.items():
        matches_feed_sql = " OR ".join(
            dataset.is_feed_file_sql(feed)
            for feed in dataset.FILE_FEEDS
            if feed.layout.kind == kind
        )
        ignored_df = dataset.read_table(spark, data_dir, table_name).filter(
            f"NOT ({matches_feed_sql})"
        )
        report_dfs.append(
            ignored_df.selectExpr(
                f"'{kind}'", "folder", "file_name", "'IGNORED'", "NULL", "NULL", "NULL"
            )
        )
    return reduce(DataFrame.union, report_dfs)


def find_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are byte-identical to an earlier delivery. Loading them could restore stale values."""
    file_dfs = [
        dataset.read_table(spark, data_dir, table_name).selectExpr(
            f"'{kind}' AS kind",
            "folder",
            "file_name",
            "arrived_at",
            "file_id",
            "CAST(content AS BINARY) AS content",
        )
        for kind, table_name in dataset.FILE_TABLES.items()
    ]
    return records.resent_files(
        reduce(DataFrame.union, file_dfs),
        ["kind", "folder"],
        ["arrived_at", "file_name", "file_id"],
    )


DUPLICATE_FILES_SQL = """
SELECT kind, folder, file_name, first_value(file_name) OVER deliveries AS original_name,
       octet_length(content) AS size_bytes, count(*) OVER (PARTITION BY kind, folder, content) AS copies
FROM (
    SELECT 'csv' AS kind, folder, file_name, arrived_at, encode(content) AS content FROM inbound_files
    UNION ALL
    SELECT 'excel', folder, file_name, arrived_at, content FROM inbound_workbooks
)
WHERE octet_length(content) > 0
WINDOW deliveries AS (PARTITION BY kind, folder, content ORDER BY arrived_at, file_name)
QUALIFY row_number() OVER deliveries > 1
"""


def describe_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column descriptors used to create the initial tables for each nightly file feed."""

    def describe_feed(feed: FileFeed) -> tuple:
        scan_fn = partial(scan_contents, layout=feed.layout)
        columns = (
            find_first_columns(dataset.read_feed_files(spark, data_dir, feed), scan_fn)
            or None
        )
        keys = [(key.name, key.data_type, key.length) for key in feed.keys]
        return feed.vendor.upper(), feed.process.upper(), columns, keys

    feeds = {
        feed.history_name: feed
        for feed in build_nightly_config(spark, data_dir).feeds
        if isinstance(feed, FileFeed)
    }
    feed_rows = run_concurrently(
        spark, [partial(describe_feed, feed) for feed in feeds.values()]
    )
    return records.describe_file_columns(from_records(spark, feed_rows, _FEED_COLUMNS))


def cast_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each broker record's key, both raw and cast to its configured types, with a validation `verdict`."""
    feed = dataset.BROKER_ENROLMENTS
    return records.validate_keys(
        dataset.scan_feed(spark, data_dir, feed).records(), feed.keys
    ).selectExpr(
        SOURCE_FILE_NAME,
        "member_id AS member_text",
        "plan_code AS plan_text",
        "typed_key.*",
        "key_verdict AS verdict",
    )


def find_conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fill keys that are duplicated within a pharmacy file, and flag those whose records conflict."""
    feed = dataset.PHARMACY_FILLS
    return records.find_duplicate_keys(
        dataset.scan_feed(spark, data_dir, feed).records(), feed.keys
    )


def check_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bank file against the count and sum in its trailer record, which is dropped during loading."""
    feed_with_trailer = replace(
        dataset.BANK_PAYMENTS, layout=replace(dataset.BANK_PAYMENTS.layout, skip_rows=0)
    )
    scan = dataset.scan_feed(spark, data_dir, feed_with_trailer)
    return records.validate_control_totals(
        scan, label="payment_ref", count="claim_id", amount="amount"
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the delimited feeds: nulls, distinct values, lengths and numeric formats."""
    profile_dfs = [
        profile_columns(
            dataset.scan_feed(spark, data_dir, feed).records(), feed.layout.columns
        ).selectExpr(f"'{feed.vendor}/{feed.process}' AS feed", "*")
        for feed in dataset.FILE_FEEDS
        if feed.layout.kind == dataset.DELIMITED
    ]
    return reduce(DataFrame.union, profile_dfs)


def discover_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys for the lab feed: the minimal column sets that are at least 90% unique."""
    feed = dataset.LAB_RESULTS
    return discover_keys(
        dataset.scan_feed(spark, data_dir, feed).records(), feed.layout.columns
    )


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing claims and members, which can occur because sources are extracted independently."""
    claims_df, lines_df, members_df = (
        dataset.read_table(spark, data_dir, name)
        for name in ("claims", "claim_lines", "member_snapshots")
    )
    payments_df = dataset.scan_feed(spark, data_dir, dataset.BANK_PAYMENTS).records()
    paid_claims_df = payments_df.select(
        parse_as("claim_id", LongType()).alias("claim_id")
    )
    orphans_by_check = {
        "line_claim": orphan_references(lines_df, "claim_id", claims_df, "claim_id"),
        "claim_member": orphan_references(
            claims_df, "member_id", members_df, "member_id"
        ),
        "payment_claim": orphan_references(
            paid_claims_df, "claim_id", claims_df, "claim_id"
        ),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{name}' AS check_name", "*")
            for name, df in orphans_by_check.items()
        ),
    )
