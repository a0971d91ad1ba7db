"""Maintenance jobs that repair, migrate, archive and compact the claim history. Each reads back what it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowkeep.functions.digests import DigestStyle, record_hash
from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.operators.columns import normalize_columns
from rowkeep.operators.repair import find_deleted_keys
from rowkeep.plans import upkeep
from rowkeep.plans.table_load import WriteTarget, load_table
from rowkeep.session import materialize
from rowkeep.sources.tables import ReplicatedTable

# Earlier than the reporting cutoff, so an as-of query at this time has to read archived versions.
AUDIT_TIMESTAMP = datetime(2024, 3, 8)

_LOCATION_EXPR = "IF(is_archived, 'ARCHIVE', 'HISTORY') AS place"


def _compare_current_flags(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return after_df.join(
        before_df.selectExpr("version_id", "is_current AS was_current"), "version_id"
    ).selectExpr(
        "version_id",
        "claim_id",
        "load_id",
        "is_current",
        "is_current != was_current AS flag_changed",
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate consecutive versions, keep one current version per claim, and return the remaining versions."""
    history = dataset.open_stored_claim_history(spark, data_dir)
    before_df = history.read()
    upkeep.repair(history)
    return _compare_current_flags(before_df, history.read())


REPAIRED_HISTORY_SQL = f"""
SELECT version_id, claim_id, load_id, flag AS is_current, flag != was_current AS flag_changed
FROM (
    SELECT *, is_current AS was_current, (lead(version_id) OVER {sql.VERSION_WINDOW} IS NULL)::INT AS flag
    FROM (
        SELECT * FROM {sql.HASHED_HISTORY}
        QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER {sql.VERSION_WINDOW}
    )
)
"""


def roll_back_incomplete_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back writes from incomplete loads since the last complete load, and return the remaining versions."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    history = dataset.claim_history(warehouse)
    before_df = history.read()
    upkeep.roll_back_incomplete_loads(warehouse, dataset.CLAIMS)
    return _compare_current_flags(before_df, history.read())


ROLLED_BACK_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(load_id <= (
        SELECT max(change_log_id) FROM load_log
        WHERE status = 'COMPLETE' AND lower(database_name) = 'careplan' AND lower(table_name) = 'claims'
    ), false) AS is_kept
    FROM claim_history
)
SELECT version_id, claim_id, load_id, flag AS is_current, flag != was_current AS flag_changed
FROM (
    SELECT *, is_current AS was_current,
           if(claim_id IN (SELECT claim_id FROM marked WHERE NOT is_kept),
              (lead(version_id) OVER {sql.VERSION_WINDOW} IS NULL)::INT, is_current) AS flag
    FROM marked WHERE is_kept
)
"""


def expire_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire the current versions of claims deleted at the source, and return them with the delete version and time."""
    history = dataset.open_stored_claim_history(spark, data_dir)
    changes = dataset.read_table(spark, data_dir, "tracked_changes").filter(
        "table_name = 'claims'"
    )
    deleted_keys = materialize(
        find_deleted_keys(changes, ["claim_id"], order=["change_version", "line_no"])
    )
    expired_df = history.touched_by(upkeep.expire_keys(history, deleted_keys))
    return expired_df.join(deleted_keys, "claim_id").selectExpr(
        "version_id", "claim_id", "load_id", "deleted_version", "deleted_at"
    )


EXPIRED_BY_DELETE_SQL = """
SELECT version_id, claim_id, load_id, change_version AS deleted_version, committed_at AS deleted_at
FROM claim_history JOIN (
    SELECT * FROM tracked_changes WHERE table_name = 'claims'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY change_version DESC, line_no DESC) = 1
) USING (claim_id)
WHERE is_current = 1 AND operation = 'D'
"""


def rehash_history_framed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the history to framed (length-prefixed) digests, and return each version with its old and new digests."""
    history = dataset.open_stored_claim_history(spark, data_dir)
    old_spec = history.spec
    upkeep.rehash_history(history, DigestStyle.FRAMED)
    migrated_df = history.read().withColumn(
        "old_hash", record_hash(old_spec.columns, old_spec.digest)
    )
    return migrated_df.selectExpr(
        "version_id",
        "claim_id",
        "is_current",
        "old_hash AS record_hash",
        "record_uid AS framed_uid",
        "record_hash AS framed_hash",
    )


REHASHED_HISTORY_SQL = f"""
SELECT version_id, claim_id, is_current, record_hash, {sql.framed_digest(["claim_id::VARCHAR"])} AS framed_uid,
       {sql.framed_digest(sql.CLAIM_TEXT_EXPRS.values())} AS framed_hash
FROM {sql.HASHED_HISTORY}
"""


def archive_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the versions superseded before the reporting cutoff, and return the location of every version."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    history = dataset.claim_history(warehouse)
    upkeep.archive_expired(warehouse, history, dataset.REPORTING_CUTOFF)
    return history.validity_periods().selectExpr(
        "version_id", "claim_id", "load_id", "valid_to AS replaced_at", _LOCATION_EXPR
    )


VERSION_LOCATIONS_SQL = f"""
SELECT version_id, claim_id, load_id, lead(started_at) OVER {sql.VERSION_WINDOW} AS replaced_at,
       if(is_current != 1 AND replaced_at < '{dataset.REPORTING_CUTOFF}', 'ARCHIVE', 'HISTORY') AS place
FROM claim_history LEFT JOIN load_log ON load_id = change_log_id
"""


def read_history_across_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive expired versions, then read the claims as of `AUDIT_TIMESTAMP` from the history and archive tables."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    upkeep.archive_expired(
        warehouse, dataset.claim_history(warehouse), dataset.REPORTING_CUTOFF
    )
    snapshot_df = dataset.claim_history(warehouse.reopened()).as_of(AUDIT_TIMESTAMP)
    return dataset.format_claims(snapshot_df, "version_id", "load_id", _LOCATION_EXPR)


CLAIMS_ACROSS_ARCHIVE_SQL = f"""
SELECT version_id, load_id, place, {sql.CLAIM_OUTPUT_COLUMNS}
FROM claim_history JOIN ({VERSION_LOCATIONS_SQL}) USING (version_id, claim_id, load_id)
WHERE load_id IN (SELECT change_log_id FROM load_log WHERE started_at <= '{AUDIT_TIMESTAMP}')
QUALIFY lead(version_id) OVER {sql.VERSION_WINDOW} IS NULL
"""


def evolve_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a later claims snapshot with added and dropped columns, and return all versions after schema evolution.

    Two of the added columns collide with system column names, so the history stores them as `source_load_id` and
    `source_load_seq`. `stored_version_id` and `stored_load_id` are null for the versions added by this load.
    """
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "claim_history")
    old_schema = dataset.table_schema("claims")
    stage = warehouse.stage(dataset.CLAIMS.stage_name)
    stage.create(old_schema)
    stage.append(dataset.read_table(spark, data_dir, "claims"))
    altered_df = dataset.read_table(spark, data_dir, "claims_altered")
    altered_table = ReplicatedTable(
        dataset.SOURCE_DATABASE, "claims", dataset.TRACKED_KEYS["claims"], altered_df
    )
    load_table(
        warehouse, altered_table, WriteTarget.THROUGH_STAGE, follows_columns=True
    )

    history = dataset.claim_history(warehouse)
    lineage_exprs = (
        "version_id AS stored_version_id",
        f"IF({history.is_own_sql}, NULL, load_id) AS stored_load_id",
    )
    columns = dict.fromkeys([*old_schema.names, *history.spec.columns.names])
    return normalize_columns(
        history.read().selectExpr(*lineage_exprs, "is_current", *columns),
        row_versions=["row_version"],
    )


EVOLVED_HISTORY_SQL = f"""
WITH both_shapes AS (
    SELECT *, {sql.plain_digest(sql.ALTERED_CLAIM_TEXT_EXPRS.values())} AS record_hash FROM (
        SELECT * FROM claim_history
        UNION ALL BY NAME
        SELECT * RENAME (load_id AS source_load_id, load_seq AS source_load_seq) FROM claims_altered
    )
),
appended AS (
    SELECT * FROM both_shapes ANTI JOIN (SELECT * FROM both_shapes WHERE is_current = 1) USING (claim_id, record_hash)
    WHERE version_id IS NULL
)
SELECT version_id AS stored_version_id, load_id AS stored_load_id,
       if(is_current = 1 AND claim_id IN (SELECT claim_id FROM appended), 0, coalesce(is_current, 1)) AS is_current,
       {sql.CLAIM_OUTPUT_COLUMNS}, denial_code, copay_amt, {sql.format_timestamp_millis("reviewed_dt")} AS reviewed_dt,
       source_load_id, source_load_seq
FROM (SELECT * FROM both_shapes WHERE version_id IS NOT NULL UNION ALL SELECT * FROM appended)
"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the changed claims, compact the history and the load's expirations into one write, and count rows per load."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    load_table(
        warehouse,
        dataset.open_tracked_table(spark, data_dir, "claims"),
        WriteTarget.HISTORY_ONLY,
    )
    history = dataset.claim_history(warehouse)
    upkeep.compact(history)
    return (
        history.read()
        .groupBy("load_id", "is_current")
        .count()
        .withColumnRenamed("count", "versions")
    )


COMPACTED_SIZES_SQL = f"""
WITH {sql.claim_merge_ctes(sql.EXTRACTED_CLAIMS)}
SELECT *, count(*) AS versions FROM (
    SELECT load_id, if(is_expired, 0, is_current) AS is_current FROM kept
    UNION ALL
    SELECT (SELECT coalesce(max(change_log_id), 0) + 1 FROM load_log), 1 FROM appended
)
GROUP BY ALL
"""
