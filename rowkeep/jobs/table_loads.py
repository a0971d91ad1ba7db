"""Jobs that load the change-tracked tables of the source database."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from rowkeep.functions.digests import DigestStyle
from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.operators import merge
from rowkeep.operators.columns import normalize_columns
from rowkeep.operators.control import with_resumed_from
from rowkeep.plans.catch_up import catch_up
from rowkeep.plans.table_load import WriteTarget, load_table
from rowkeep.session import from_records
from rowkeep.sources.tables import ReplicatedTable, TableAddress

CATCH_UP_BATCHES = 8


def load_table_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial claims load into an empty warehouse and return the history with the logged change version."""
    address = TableAddress("", dataset.SOURCE_DATABASE, dataset.SOURCE_SCHEMA, "claims")
    if (claims := dataset.make_table_opener(spark, data_dir)(address)) is None:
        raise LookupError(f"The catalog does not list {address}")
    claims = replace(claims, keys=claims.keys or dataset.TRACKED_KEYS["claims"])
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "data_sources")
    load_table(warehouse, claims, WriteTarget.HISTORY_ONLY, digest=DigestStyle.PLAIN)
    logged_version = warehouse.log.resume_version(claims.database, claims.name)
    return dataset.format_claims(
        dataset.claim_history(warehouse).read(),
        "version_uid",
        "record_uid",
        "record_hash",
        "data_source_id",
        "is_current",
        f"{logged_version}L AS logged_version",
    )


INITIAL_HISTORY_SQL = f"""
SELECT sha1(concat_ws('/', length(claim_id::VARCHAR) || ':' || claim_id, record_hash, 1, 1)) AS version_uid,
       sha1(claim_id::VARCHAR) AS record_uid, record_hash, {sql.CAREPLAN_ID} AS data_source_id, 1 AS is_current,
       {sql.CURRENT_VERSION} AS logged_version, {sql.CLAIM_OUTPUT_COLUMNS}
FROM (SELECT *, {sql.CLAIM_HASH} AS record_hash FROM claims)
"""


def load_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge claims changed since the last completed load directly into the history table and return all versions.

    `stored_version_id` is null for versions inserted by this load.
    """
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log", "data_sources"
    )
    load_table(
        warehouse,
        dataset.open_tracked_table(spark, data_dir, "claims"),
        WriteTarget.HISTORY_ONLY,
    )
    history_df = dataset.claim_history(warehouse).read()
    return history_df.selectExpr(
        "claim_id",
        "version_id AS stored_version_id",
        "load_id",
        "data_source_id",
        "record_uid",
        "record_hash",
        "is_current",
    )


INCREMENTAL_HISTORY_SQL = f"""
WITH {sql.claim_merge_ctes(sql.EXTRACTED_CLAIMS)}
SELECT claim_id, version_id AS stored_version_id, load_id, data_source_id, sha1(claim_id::VARCHAR) AS record_uid,
       record_hash, if(is_expired, 0, is_current) AS is_current
FROM kept
UNION ALL
SELECT claim_id, NULL, (SELECT coalesce(max(change_log_id), 0) + 1 FROM load_log), {sql.CAREPLAN_ID},
       sha1(claim_id::VARCHAR), record_hash, 1
FROM appended
"""


def load_table_through_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changed claims, promote the registered staging table, and return the appended and expired versions."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log", "table_registry"
    )
    result = load_table(
        warehouse,
        dataset.open_tracked_table(spark, data_dir, "claims"),
        WriteTarget.THROUGH_STAGE,
    )
    affected_df = dataset.claim_history(warehouse).touched_by(result.load)
    return affected_df.selectExpr(
        "claim_id",
        "action",
        "version_id AS stored_version_id",
        "record_hash",
        f"{result.registration.logical_id}L AS logical_id",
    )


PROMOTED_VERSIONS_SQL = f"""
WITH {sql.claim_merge_ctes(sql.EXTRACTED_CLAIMS)}
SELECT *, (
    SELECT coalesce(
        min(logical_id) FILTER (stg_table_name = 'STG_CAREPLAN_CLAIMS' AND psa_table_name = 'PSA_CAREPLAN_CLAIMS'),
        max(logical_id) + 1,
        1
    ) FROM table_registry
) AS logical_id
FROM (
    SELECT claim_id, 'EXPIRED' AS action, version_id AS stored_version_id, record_hash FROM kept WHERE is_expired
    UNION ALL
    SELECT claim_id, 'APPENDED', NULL, record_hash FROM appended
)
"""


def reload_table_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all claims into the history table, as when there is no resume version, and return the affected versions."""
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "claim_history")
    source_df = dataset.read_table(spark, data_dir, "claims")
    claims = ReplicatedTable(
        dataset.SOURCE_DATABASE, "claims", dataset.TRACKED_KEYS["claims"], source_df
    )
    result = load_table(warehouse, claims, WriteTarget.HISTORY_ONLY, in_full=True)
    affected_df = dataset.claim_history(warehouse).touched_by(result.load)
    output_df = affected_df.selectExpr(
        "claim_id",
        "action",
        "version_id AS stored_version_id",
        "record_hash",
        "row_version",
    )
    return normalize_columns(output_df, row_versions=["row_version"])


RELOADED_VERSIONS_SQL = f"""
WITH {sql.claim_merge_ctes("claims")}
SELECT claim_id, 'EXPIRED' AS action, version_id AS stored_version_id, record_hash,
       '0x' || hex(row_version) AS row_version
FROM kept WHERE is_expired
UNION ALL
SELECT claim_id, 'APPENDED', NULL, record_hash, '0x' || hex(row_version) FROM appended
"""


def stage_changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the claim lines changed since the last completed load, without writing history."""
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "load_log")
    claim_lines = dataset.open_tracked_table(spark, data_dir, "claim_lines")
    load_table(warehouse, claim_lines, WriteTarget.STAGE_ONLY)
    logged_version = warehouse.log.resume_version(
        claim_lines.database, claim_lines.name
    )
    staged_df = warehouse.stage(dataset.CLAIM_LINES.stage_name).read()
    return normalize_columns(staged_df).selectExpr(
        "*", f"{logged_version}L AS logged_version"
    )


STAGED_LINES_SQL = f"SELECT {sql.LINE_OUTPUT_COLUMNS}, {sql.CURRENT_VERSION} AS logged_version FROM {sql.EXTRACTED_LINES}"


def preview_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next incremental claims load and return the merge action for each row."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    history = dataset.claim_history(warehouse)
    claims = dataset.open_tracked_table(spark, data_dir, "claims")
    extract_df = claims.extract(
        warehouse.log.resume_version(claims.database, claims.name)
    )
    return merge.preview_merge(
        history.read(),
        merge.add_digests(extract_df, history.spec),
        claims.keys,
        "version_id",
    )


MERGE_PREVIEW_SQL = f"""
SELECT claim_id, batch.record_hash,
       CASE WHEN count(version_id) = 0 THEN 'NEW'
            WHEN bool_or(stored.record_hash = batch.record_hash) THEN 'UNCHANGED'
            ELSE 'CHANGED' END AS action,
       count(version_id) AS current_versions,
       if(action = 'CHANGED', current_versions, 0) AS versions_to_expire,
       last(version_id ORDER BY load_id, version_id) AS latest_version_id
FROM (SELECT claim_id, {sql.CLAIM_HASH} AS record_hash FROM {sql.EXTRACTED_CLAIMS}) batch
LEFT JOIN (SELECT * FROM {sql.HASHED_HISTORY} WHERE is_current = 1) stored USING (claim_id)
GROUP BY claim_id, batch.record_hash
"""


def resume_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop a claims load just before it commits, then rerun it twice.

    Returns one row per attempt with the state visible to readers afterwards. The first attempt must leave no visible
    changes, the second must match an uninterrupted load, and the third must be a no-op.
    """
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    claims = dataset.open_tracked_table(spark, data_dir, "claims")
    report_df = None
    for attempt, commit in enumerate((False, True, True), 1):
        result = load_table(
            warehouse.reopened(), claims, WriteTarget.HISTORY_ONLY, commit=commit
        )
        reader = warehouse.reopened()
        resume_version = reader.log.resume_version(claims.database, claims.name)
        history_df = dataset.claim_history(reader).read()
        attempt_df = history_df.selectExpr(
            f"{attempt} AS attempt",
            f"'{reader.log.status(result.load)}' AS status",
            f"{result.rows_read}L AS rows_extracted",
            f"CAST({'NULL' if resume_version is None else resume_version} AS BIGINT) AS resume_version",
            "count(*) AS versions",
            "count_if(is_current = 1) AS current_versions",
        )
        report_df = attempt_df if report_df is None else report_df.union(attempt_df)
    return report_df


RECOVERY_ATTEMPTS_SQL = f"""
WITH {sql.claim_merge_ctes(sql.EXTRACTED_CLAIMS)}
SELECT attempt, if(attempt = 1, 'STARTED', 'COMPLETE') AS status,
       if(attempt = 3, 0, (SELECT count(*) FROM {sql.EXTRACTED_CLAIMS})) AS rows_extracted,
       if(attempt = 1, {sql.resume_version("claims")}, {sql.CURRENT_VERSION}) AS resume_version,
       (SELECT count(*) FROM kept) + if(attempt = 1, 0, (SELECT count(*) FROM appended)) AS versions,
       (SELECT count(*) FROM kept WHERE is_current = 1 AND (attempt = 1 OR NOT is_expired))
           + if(attempt = 1, 0, (SELECT count(*) FROM appended)) AS current_versions
FROM (VALUES (1), (2), (3)) attempts(attempt)
"""


def record_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage changes for both tracked tables and return the resulting load log.

    Each entry includes `resumed_from`, the change version of the table's previous completed load, so the version
    range covered by each load can be audited.
    """
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "load_log")
    for table_name in dataset.TRACKED_KEYS:
        load_table(
            warehouse,
            dataset.open_tracked_table(spark, data_dir, table_name),
            WriteTarget.STAGE_ONLY,
        )
    return with_resumed_from(warehouse.log.entries()).selectExpr(
        "change_log_id",
        "database_name",
        "table_name",
        "status",
        "resumed_from",
        "change_version",
    )


UPDATED_LOAD_LOG_SQL = f"""
WITH entries AS (
    SELECT change_log_id, database_name, table_name, status, change_version FROM load_log
    UNION ALL
    SELECT (SELECT coalesce(max(change_log_id), 0) FROM load_log) + place, 'careplan', name, 'COMPLETE',
           {sql.CURRENT_VERSION}
    FROM (VALUES (1, 'claims'), (2, 'claim_lines')) loaded(place, name)
)
SELECT entry.* EXCLUDE (change_version), earlier.change_version AS resumed_from, entry.change_version
FROM entries entry ASOF LEFT JOIN (SELECT * FROM entries WHERE status = 'COMPLETE') earlier
    ON lower(entry.database_name) = lower(earlier.database_name) AND lower(entry.table_name) = lower(earlier.table_name)
    AND entry.change_log_id > earlier.change_log_id
"""


def catch_up_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the claim line backlog about an eighth at a time, keeping transactions whole. Return one row per batch."""
    warehouse = dataset.create_seeded_warehouse(spark, data_dir, "load_log")
    steps = catch_up(
        warehouse,
        dataset.open_tracked_table(spark, data_dir, "claim_lines"),
        CATCH_UP_BATCHES,
        promote=False,
    )
    return from_records(
        spark,
        [(round_no, *astuple(step)) for round_no, step in enumerate(steps, 1)],
        "round_no INT, first_version BIGINT, last_version BIGINT, changes BIGINT, changed_keys BIGINT,"
        " rows_staged BIGINT",
    )


CATCH_UP_STEPS_SQL = f"""
WITH RECURSIVE
backlog AS (SELECT DISTINCT * FROM {sql.pending_changes("claim_lines")}),
versions AS (
    SELECT change_version, count(*) AS changes, sum(count(*)) OVER (ORDER BY change_version) AS through
    FROM backlog GROUP BY change_version
),
steps(round_no, done_before, done) AS (
    SELECT 0, 0::HUGEINT, 0::HUGEINT
    UNION ALL
    SELECT round_no + 1, done, (
        SELECT max(through) FROM versions
        WHERE through <= done + (SELECT ceil(count(*) / {CATCH_UP_BATCHES}) FROM backlog) OR through - changes = done
    )
    FROM steps WHERE done < (SELECT count(*) FROM backlog)
)
SELECT round_no, min(change_version) AS first_version, max(change_version) AS last_version, count(*) AS changes,
       count(DISTINCT (claim_id, line_no)) AS changed_keys,
       count(DISTINCT (claim_id, line_no)) FILTER (is_present) AS rows_staged
FROM backlog JOIN versions USING (change_version)
JOIN steps ON through > done_before AND through <= done
LEFT JOIN (SELECT claim_id, line_no, true AS is_present FROM claim_lines) USING (claim_id, line_no)
GROUP BY round_no
"""
