"""Table schemas, feed definitions and readers for the health plan dataset.

The source database `careplan` has the change-tracked tables `claims` and `claim_lines`, with their change feed in
`tracked_changes`; `claims_altered` is a later snapshot of the claims with a different schema. Members arrive as monthly
snapshots in `member_snapshots`, and raw vendor files are stored in `inbound_files` and `inbound_workbooks`. The
remaining tables hold state from previous loads.
"""

from __future__ import annotations

from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowkeep.functions.digests import DigestStyle
from rowkeep.functions.sql import literal, literal_list
from rowkeep.operators.columns import normalize_columns
from rowkeep.operators.merge import RecordSpec
from rowkeep.operators.ordering import latest_per_key
from rowkeep.operators.records import KeyColumn
from rowkeep.plans.file_load import FileFeed
from rowkeep.session import run_concurrently
from rowkeep.sources.files import FileScan, scan_contents
from rowkeep.sources.landing import ScratchLandingZone
from rowkeep.sources.layout import DELIMITED, WORKBOOK, FileLayout, has_extension_sql
from rowkeep.sources.tables import (
    ReplicatedTable,
    TableOpener,
    make_replicated_table_opener,
)
from rowkeep.warehouse import Feed, History, Warehouse

_CLAIM_COLUMNS = """
    claim_id BIGINT, member_id BIGINT, provider_id BIGINT, status STRING, priority SMALLINT, is_electronic BOOLEAN,
    charged_amt DECIMAL(18, 2), paid_amt DECIMAL(18, 2), service_date DATE, received_dt TIMESTAMP_NTZ,
    closed_dt TIMESTAMP_NTZ, onset_dt STRING, note STRING, row_version BINARY
"""
_FILE_COLUMNS = (
    "file_id BIGINT, folder STRING, file_name STRING, arrived_at TIMESTAMP_NTZ"
)

TABLES = {
    "claims": _CLAIM_COLUMNS,
    "claim_lines": """
        claim_id BIGINT, line_no INT, provider_id BIGINT, service_code STRING, units INT, charged_amt DECIMAL(18, 2),
        service_dt TIMESTAMP_NTZ
    """,
    "tracked_changes": """
        change_version BIGINT, table_name STRING, claim_id BIGINT, line_no INT, operation STRING,
        committed_at TIMESTAMP_NTZ
    """,
    "claim_history": f"version_id BIGINT, load_id BIGINT, is_current INT, data_source_id BIGINT, {_CLAIM_COLUMNS}",
    "claims_altered": """
        claim_id BIGINT, member_id BIGINT, provider_id BIGINT, status STRING, denial_code STRING, is_electronic BOOLEAN,
        charged_amt DECIMAL(18, 2), paid_amt DECIMAL(18, 2), service_date DATE, received_dt TIMESTAMP_NTZ,
        closed_dt TIMESTAMP_NTZ, onset_dt STRING, note STRING, row_version BINARY, copay_amt DECIMAL(18, 2),
        reviewed_dt TIMESTAMP_NTZ, load_id BIGINT, load_seq INT
    """,
    "member_snapshots": """
        row_id BIGINT, snapshot_date DATE, member_id BIGINT, full_name STRING, birth_date DATE, plan_code STRING,
        region_code STRING, premium_amt DECIMAL(18, 2)
    """,
    "inbound_files": f"{_FILE_COLUMNS}, content STRING",
    "inbound_workbooks": f"{_FILE_COLUMNS}, content BINARY",
    "catalog_columns": """
        database_name STRING, schema_name STRING, table_name STRING, column_id INT, column_name STRING,
        data_type STRING, max_length INT, num_precision INT, num_scale INT, key_ordinal INT, is_tracked BOOLEAN
    """,
    "load_log": """
        change_log_id BIGINT, database_name STRING, table_name STRING, change_version BIGINT, status STRING,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ
    """,
    "table_registry": "logical_id BIGINT, stg_table_name STRING, psa_table_name STRING, batch_size INT",
    "data_sources": "data_source_id BIGINT, data_source_name STRING",
    "load_configs": "config_id BIGINT, config_name STRING, config_json STRING",
}
FILE_TABLES = {DELIMITED: "inbound_files", WORKBOOK: "inbound_workbooks"}

SOURCE_DATABASE = "careplan"
SOURCE_SCHEMA = "dbo"
DESTINATION_DATABASE = "warehouse"
TRACKED_KEYS = {"claims": ("claim_id",), "claim_lines": ("claim_id", "line_no")}
CHANGE_KEY = ["table_name", "claim_id", "line_no"]

# As-of timestamp for point-in-time queries, and the cutoff before which superseded versions are archived.
REPORTING_CUTOFF = datetime(2024, 3, 16)

CLAIMS = Feed(SOURCE_DATABASE, "claims")
CLAIM_LINES = Feed(SOURCE_DATABASE, "claim_lines")
MEMBERS = Feed(SOURCE_DATABASE, "members")

PHARMACY_FILLS = FileFeed(
    "pharmacy",
    "fills",
    path="landing/pharmacy/fills",
    layout=FileLayout(
        DELIMITED,
        ("fill_id", "member_id", "drug_code", "quantity", "cost", "fill_dt", "remark"),
    ),
    keys=(KeyColumn("fill_id", "bigint"),),
    archive_path="archive/pharmacy/fills",
)
LAB_RESULTS = FileFeed(
    "lab",
    "results",
    path="landing/lab/results",
    layout=FileLayout(
        DELIMITED, ("member_id", "test_code", "result_value", "taken_dt")
    ),
    delete_files=True,
)
BANK_PAYMENTS = FileFeed(
    "bank",
    "payments",
    path="landing/bank/payments",
    layout=FileLayout(
        DELIMITED,
        ("payment_ref", "claim_id", "amount", "payer"),
        delimiter=",",
        has_header=False,
        skip_rows=-1,
    ),
    keys=(KeyColumn("payment_ref", "varchar", 12),),
)
BROKER_ENROLMENTS = FileFeed(
    "broker",
    "enrolments",
    path="landing/broker/enrolments",
    layout=FileLayout(
        DELIMITED, ("member_id", "plan_code", "start_dt", "agent"), skip_rows=2
    ),
    keys=(KeyColumn("member_id", "bigint"), KeyColumn("plan_code", "varchar", 4)),
    archive_path="archive/broker/enrolments",
)
NETWORK_ROSTERS = FileFeed(
    "network",
    "rosters",
    path="landing/network/rosters",
    layout=FileLayout(
        WORKBOOK,
        ("provider_id", "provider_name", "specialty", "accepts_new", "signed_dt"),
    ),
    keys=(KeyColumn("provider_id", "bigint"),),
    archive_path="archive/network/rosters",
)
NETWORK_FEES = FileFeed(
    "network",
    "fees",
    path="landing/network/fees",
    layout=FileLayout(
        WORKBOOK, ("fee_code", "description", "amount", "start_dt"), skip_rows=2
    ),
    keys=(KeyColumn("fee_code", "varchar", 10),),
)
FINANCE_INVOICES = FileFeed(
    "finance",
    "invoices",
    path="landing/finance/invoices",
    layout=FileLayout(
        WORKBOOK, ("invoice_no", "provider_id", "amount", "due_dt"), skip_rows=-1
    ),
    keys=(KeyColumn("invoice_no", "bigint"),),
)
FILE_FEEDS = (
    PHARMACY_FILLS,
    LAB_RESULTS,
    BANK_PAYMENTS,
    BROKER_ENROLMENTS,
    NETWORK_ROSTERS,
    NETWORK_FEES,
    FINANCE_INVOICES,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


@cache
def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLES[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns").filter(
        f"database_name != '{DESTINATION_DATABASE}'"
    )


def read_destination_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns").filter(
        f"database_name = '{DESTINATION_DATABASE}'"
    )


def open_tracked_table(
    spark: SparkSession, data_dir: str, name: str
) -> ReplicatedTable:
    source_df = read_table(spark, data_dir, name)
    changes_df = read_table(spark, data_dir, "tracked_changes")
    return ReplicatedTable(
        SOURCE_DATABASE, name, TRACKED_KEYS[name], source_df, changes_df
    )


def make_table_opener(spark: SparkSession, data_dir: str) -> TableOpener:
    """Return a function that opens source tables using the columns and keys defined in the catalog."""
    return make_replicated_table_opener(
        read_source_catalog(spark, data_dir),
        read_rows=lambda address: read_table(spark, data_dir, address.name.lower()),
        read_changes=lambda address: read_table(spark, data_dir, "tracked_changes"),
    )


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables from previous loads, referencing them in place."""
    warehouse = Warehouse.scratch(spark)
    stored_spec = RecordSpec(
        table_schema("claims"), TRACKED_KEYS["claims"], DigestStyle.PLAIN
    )
    seeders = {
        "load_log": warehouse.log.adopt,
        "table_registry": warehouse.registry.adopt,
        "data_sources": warehouse.data_sources.adopt,
        "claim_history": lambda path: claim_history(warehouse).adopt(path, stored_spec),
    }
    for name in table_names:
        seeders[name](table_path(data_dir, name))
    return warehouse


def claim_history(warehouse: Warehouse) -> History:
    return warehouse.history(CLAIMS.history_name)


def open_stored_claim_history(spark: SparkSession, data_dir: str) -> History:
    return claim_history(create_seeded_warehouse(spark, data_dir, "claim_history"))


def format_claims(df: DataFrame, *leading_exprs: str) -> DataFrame:
    """Select `leading_exprs` followed by the claim columns, formatting timestamps and the row version as strings."""
    return normalize_columns(
        df.selectExpr(*leading_exprs, *table_schema("claims").names),
        row_versions=["row_version"],
    )


def read_member_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the member snapshots, deduplicated to the last delivered row per member and snapshot date."""
    snapshots_df = read_table(spark, data_dir, "member_snapshots")
    return latest_per_key(
        snapshots_df, ["member_id", "snapshot_date"], ["row_id"]
    ).drop("row_id")


def read_folder_files(
    spark: SparkSession, data_dir: str, kind: str, *folders: str
) -> DataFrame:
    """Read all files in the given folders (non-recursively) from the table for `kind`, regardless of extension."""
    return read_table(spark, data_dir, FILE_TABLES[kind]).filter(
        f"folder IN ({literal_list(folders)})"
    )


def is_feed_file_sql(feed: FileFeed) -> str:
    return f"(folder = {literal(feed.path)} AND {has_extension_sql(feed.layout.kind)})"


def read_feed_files(spark: SparkSession, data_dir: str, feed: FileFeed) -> DataFrame:
    files_df = read_table(spark, data_dir, FILE_TABLES[feed.layout.kind])
    return files_df.filter(is_feed_file_sql(feed)).selectExpr(
        "folder", "file_name", "content"
    )


def scan_feed(spark: SparkSession, data_dir: str, feed: FileFeed) -> FileScan:
    """Scan a feed's files directly from the table that stores them."""
    return scan_contents(read_feed_files(spark, data_dir, feed), feed.layout)


def create_landing_zone(
    spark: SparkSession, data_dir: str, *feeds: FileFeed
) -> ScratchLandingZone:
    """Create a scratch landing zone populated with all files delivered to the given feeds' folders."""
    landing_zone = ScratchLandingZone(spark)
    folders_by_kind = {
        kind: [feed.path for feed in feeds if feed.layout.kind == kind]
        for kind in FILE_TABLES
    }
    file_dfs = [
        read_folder_files(spark, data_dir, kind, *paths)
        for kind, paths in folders_by_kind.items()
        if paths
    ]
    run_concurrently(
        spark, [partial(landing_zone.deliver, files_df) for files_df in file_dfs]
    )
    return landing_zone
