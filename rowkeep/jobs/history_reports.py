"""Reporting and audit jobs that read the existing claim history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.operators import audit, merge, temporal
from rowkeep.operators.changes import changes_after

_KEYS = ["claim_id"]


def _read_versions_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return dataset.open_stored_claim_history(
        spark, data_dir
    ).read(), dataset.read_table(spark, data_dir, "load_log")


def get_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions flagged as current, for downstream consumers."""
    current_df = merge.get_current_rows(
        dataset.read_table(spark, data_dir, "claim_history")
    )
    return dataset.format_claims(current_df, "version_id", "load_id")


CURRENT_CLAIMS_SQL = f"SELECT version_id, load_id, {sql.CLAIM_OUTPUT_COLUMNS} FROM claim_history WHERE is_current = 1"


def get_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the claims loaded as of the reporting cutoff."""
    versions, load_log = _read_versions_and_log(spark, data_dir)
    snapshot_df = temporal.as_of(
        versions.drop("version_uid", "record_uid", "record_hash"),
        load_log,
        _KEYS,
        dataset.REPORTING_CUTOFF,
    )
    return dataset.format_claims(snapshot_df, "version_id", "load_id")


CLAIMS_AS_OF_SQL = f"""
SELECT version_id, load_id, {sql.CLAIM_OUTPUT_COLUMNS} FROM claim_history
WHERE load_id IN (SELECT change_log_id FROM load_log WHERE started_at <= '{dataset.REPORTING_CUTOFF}')
QUALIFY lead(version_id) OVER {sql.VERSION_WINDOW} IS NULL
"""


def get_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version number and validity period (`valid_from`, `valid_to`) of every claim version."""
    return temporal.validity_periods(
        *_read_versions_and_log(spark, data_dir), _KEYS
    ).selectExpr(
        "version_id",
        "claim_id",
        "CAST(version_no AS INT) AS version_no",
        "valid_from",
        "valid_to",
        "is_latest",
    )


VALIDITY_PERIODS_SQL = f"""
SELECT version_id, claim_id, (row_number() OVER versions)::INT AS version_no, started_at AS valid_from,
       lead(started_at) OVER versions AS valid_to, lead(version_id) OVER versions IS NULL AS is_latest
FROM claim_history LEFT JOIN load_log ON load_id = change_log_id
WINDOW versions AS {sql.VERSION_WINDOW}
"""


def get_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level audit trail with the claim, load, old value and new value of each change."""
    history = dataset.open_stored_claim_history(spark, data_dir)
    return temporal.column_changes(
        history.read(), history.spec, ["version_id", "claim_id", "load_id"]
    )


_CLAIM_VALUES = " UNION ALL ".join(
    f"SELECT version_id, claim_id, load_id, '{name}' AS column_name, {expr} AS new_value FROM claim_history"
    for name, expr in sql.CLAIM_TEXT_EXPRS.items()
)
COLUMN_CHANGES_SQL = f"""
SELECT version_id, claim_id, load_id, column_name, lag(new_value) OVER versions AS old_value, new_value
FROM ({_CLAIM_VALUES})
WINDOW versions AS (PARTITION BY claim_id, column_name ORDER BY load_id, version_id)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
"""


def count_versions_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions and new claims each load added, and how many of its versions are still current."""
    load_counts = temporal.versions_per_load(
        *_read_versions_and_log(spark, data_dir), _KEYS
    )
    return load_counts.withColumnsRenamed(
        {"keys_touched": "claims_touched", "new_keys": "new_claims"}
    )


VERSIONS_PER_LOAD_SQL = """
SELECT load_id, load_log.status, started_at, count(*) AS versions_added, count(DISTINCT claim_id) AS claims_touched,
       count(DISTINCT claim_id) FILTER (load_id = first_load_id) AS new_claims,
       count(*) FILTER (is_current = 1) AS still_current
FROM (SELECT *, min(load_id) OVER (PARTITION BY claim_id) AS first_load_id FROM claim_history)
LEFT JOIN load_log ON load_id = change_log_id
GROUP BY ALL
"""


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history integrity violations caused by interrupted or repeated loads, one row per claim and violation."""
    return audit.find_history_violations(
        dataset.open_stored_claim_history(spark, data_dir).read(), _KEYS
    )


HISTORY_VIOLATIONS_SQL = f"""
SELECT * FROM (
    SELECT claim_id,
           unnest([
               if(count(*) FILTER (is_current = 1) = 0, 'NO_CURRENT', NULL),
               if(count(*) FILTER (is_current = 1) > 1, 'MANY_CURRENT', NULL),
               if(max(load_id) FILTER (is_current = 1) < max(load_id), 'OUTDATED_CURRENT', NULL),
               if(bool_or(is_repeat), 'REPEATED_VERSION', NULL)
           ]) AS fault,
           count(*) AS versions, count(*) FILTER (is_current = 1) AS current_versions, max(load_id) AS last_load_id
    FROM (SELECT *, record_hash = lag(record_hash) OVER {sql.VERSION_WINDOW} AS is_repeat FROM {sql.HASHED_HISTORY})
    GROUP BY claim_id
) WHERE fault IS NOT NULL
"""


def reconcile_source_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that differ between source and history. Those without a pending change indicate data loss."""
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    history = dataset.claim_history(warehouse)
    claims = dataset.open_tracked_table(spark, data_dir, "claims")
    pending_changes = changes_after(
        claims.changes, warehouse.log.resume_version(claims.database, claims.name)
    )
    return audit.reconcile(
        claims.rows, history.read(), pending_changes, history.spec, "version_id"
    )


_CLAIM_AS_TEXT = ", ".join(
    f"{expr} AS {name}_text" for name, expr in sql.CLAIM_TEXT_EXPRS.items()
)
_MISMATCHED_COLUMNS = ", ".join(
    f"if(source.{name}_text IS DISTINCT FROM stored.{name}_text, '{name}', NULL)"
    for name in sql.CLAIM_TEXT_EXPRS
)
SOURCE_MISMATCHES_SQL = f"""
SELECT claim_id,
       CASE WHEN version_id IS NULL THEN 'MISSING_IN_HISTORY'
            WHEN source.claim_id IS NULL THEN 'MISSING_IN_SOURCE'
            ELSE 'DIFFERENT' END AS finding,
       if(finding = 'DIFFERENT', concat_ws(',', {_MISMATCHED_COLUMNS}), NULL) AS differing_columns,
       version_id, claim_id IN (SELECT claim_id FROM {sql.pending_changes("claims")}) AS is_pending
FROM (SELECT claim_id, {_CLAIM_AS_TEXT} FROM claims) source
FULL JOIN (
    SELECT claim_id, version_id, {_CLAIM_AS_TEXT} FROM claim_history WHERE is_current = 1
    QUALIFY lead(version_id) OVER {sql.VERSION_WINDOW} IS NULL
) stored USING (claim_id)
WHERE differing_columns IS DISTINCT FROM ''
"""
