"""Jobs that read the source database's change feed to plan and size loads."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.operators import changes, estimates
from rowkeep.operators.columns import normalize_columns
from rowkeep.plans.table_load import can_resume
from rowkeep.session import from_records, run_concurrently

CHANGE_RETENTION = timedelta(days=7)
EXTRACT_SLICES = 32
_LINE_KEY = ["claim_id", "line_no"]


def get_net_change_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys fetched by each tracked table's initial (FIRST) and NEXT load, with their net operation."""
    load_log = dataset.create_seeded_warehouse(spark, data_dir, "load_log").log
    key_dfs = []
    for table_name in dataset.TRACKED_KEYS:
        table = dataset.open_tracked_table(spark, data_dir, table_name)
        source_df = (
            table.rows
            if "line_no" in table.keys
            else table.rows.selectExpr("*", "0 AS line_no")
        )
        for run_kind, since_version in (
            ("FIRST", None),
            ("NEXT", load_log.resume_version(table.database, table_name)),
        ):
            keys_df = changes.scan_change_keys(
                source_df, table.changes, _LINE_KEY, since_version
            )
            key_dfs.append(
                keys_df.selectExpr(
                    f"'{run_kind}' AS run_kind", f"'{table_name}' AS table_name", "*"
                )
            )
    return reduce(DataFrame.union, key_dfs)


NET_OPERATION_SQL = """
    CASE WHEN arg_max(operation, change_version) = 'D' THEN 'D'
         WHEN arg_min(operation, change_version) = 'I' THEN 'I'
         ELSE 'U' END
"""
KEYS_TO_FETCH_SQL = f"""
WITH present AS (
    SELECT 'claims' AS table_name, claim_id, 0 AS line_no FROM claims
    UNION ALL
    SELECT 'claim_lines', claim_id, line_no FROM claim_lines
),
resumes AS (
    SELECT 'claims' AS table_name, coalesce({sql.resume_version("claims")}, 0) AS since
    UNION ALL
    SELECT 'claim_lines', coalesce({sql.resume_version("claim_lines")}, 0)
)
SELECT 'FIRST' AS run_kind, *, 'I' AS operation, NULL::BIGINT AS last_version FROM present
UNION ALL
SELECT 'NEXT', present.*, 'I', NULL FROM present JOIN resumes USING (table_name) WHERE since = 0
UNION ALL
SELECT 'NEXT', table_name, claim_id, line_no, {NET_OPERATION_SQL}, max(change_version)
FROM tracked_changes JOIN resumes USING (table_name)
WHERE since != 0 AND change_version > since
GROUP BY table_name, claim_id, line_no
"""


def lookup_rows_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current row for every claim line in the change feed, flagging those that no longer exist."""
    claim_lines = dataset.open_tracked_table(spark, data_dir, "claim_lines")
    return normalize_columns(
        changes.lookup_rows(claim_lines.rows, claim_lines.changes, claim_lines.keys)
    )


LINES_BY_KEY_SQL = f"""
SELECT {sql.LINE_OUTPUT_COLUMNS}, claim_lines.claim_id IS NOT NULL AS is_found
FROM (SELECT DISTINCT claim_id, line_no FROM tracked_changes WHERE table_name = 'claim_lines')
LEFT JOIN claim_lines USING (claim_id, line_no)
"""


def plan_next_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode and size of each tracked table's next extract. Falls back to FULL if required changes expired."""
    load_log = dataset.create_seeded_warehouse(spark, data_dir, "load_log").log
    changes_df = dataset.read_table(spark, data_dir, "tracked_changes")
    current_version, min_valid_version = run_concurrently(
        spark,
        [
            lambda: changes.current_version(changes_df),
            lambda: changes.min_valid_version(changes_df, CHANGE_RETENTION),
        ],
    )
    plan_dfs = []
    for table_name in dataset.TRACKED_KEYS:
        table = dataset.open_tracked_table(spark, data_dir, table_name)
        resume_version = load_log.resume_version(table.database, table_name)
        since_version = (
            resume_version if can_resume(resume_version, min_valid_version) else None
        )
        pending_keys_df = changes.get_changed_keys(
            changes.changes_after(table.changes, resume_version), _LINE_KEY
        )
        plan_df = from_records(
            spark,
            [
                (
                    table_name,
                    resume_version,
                    current_version,
                    min_valid_version,
                    "FULL" if since_version is None else "INCREMENTAL",
                )
            ],
            "table_name STRING, resume_version BIGINT, current_version BIGINT, min_valid_version BIGINT,"
            " extract_mode STRING",
        )
        dfs_to_count = {
            "pending_keys": pending_keys_df,
            "rows_to_extract": table.extract(since_version),
        }
        plan_dfs.append(
            plan_df.withColumns(
                {
                    name: df.selectExpr("count(*)").scalar()
                    for name, df in dfs_to_count.items()
                }
            )
        )
    return reduce(DataFrame.union, plan_dfs)


def _extract_plan_sql(table_name: str, incremental_extract_sql: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, *,
           if(resume_version >= min_valid_version, 'INCREMENTAL', 'FULL') AS extract_mode,
           (SELECT count(DISTINCT (claim_id, line_no)) FROM {sql.pending_changes(table_name)}) AS pending_keys,
           if(extract_mode = 'FULL', (SELECT count(*) FROM {table_name}), (SELECT count(*) FROM {incremental_extract_sql}))
               AS rows_to_extract
    FROM (
        SELECT {sql.resume_version(table_name)} AS resume_version, {sql.CURRENT_VERSION} AS current_version,
               coalesce(max(change_version), 0) AS min_valid_version
        FROM tracked_changes
        WHERE committed_at < (SELECT max(committed_at) FROM tracked_changes) - INTERVAL {CHANGE_RETENTION.days} DAYS
    )
    """


EXTRACT_PLAN_SQL = f"""
{_extract_plan_sql("claims", sql.EXTRACTED_CLAIMS)} UNION ALL {_extract_plan_sql("claim_lines", sql.EXTRACTED_LINES)}
"""


def measure_key_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how regularly each key changes, to find hot rows and choose a load interval."""
    return changes.compute_key_churn(
        dataset.read_table(spark, data_dir, "tracked_changes"), dataset.CHANGE_KEY
    )


KEY_CHURN_SQL = """
SELECT table_name, claim_id, line_no, count(*) AS changes, min(committed_at) AS first_at, max(committed_at) AS last_at,
       min(gap) // 1000 AS shortest_gap_ms, max(gap) // 1000 AS longest_gap_ms,
       count(DISTINCT committed_at::DATE) AS active_days
FROM (
    SELECT *, epoch_us(committed_at) - lag(epoch_us(committed_at))
                  OVER (PARTITION BY table_name, claim_id, line_no ORDER BY committed_at) AS gap
    FROM (SELECT DISTINCT * FROM tracked_changes)
)
GROUP BY ALL
"""


def estimate_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many keys changed each day, and how many an extract resuming from that day would fetch."""
    return estimates.estimate_daily_changed_keys(
        dataset.read_table(spark, data_dir, "tracked_changes"), _LINE_KEY
    )


def estimate_extract_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the claim id bounds that split each large table into 32 even partitions for parallel extraction."""
    bounds_dfs = [
        estimates.estimate_partition_bounds(
            dataset.read_table(spark, data_dir, table_name), "claim_id", EXTRACT_SLICES
        ).selectExpr(f"'{table_name}' AS source_table", "*")
        for table_name in (*dataset.TRACKED_KEYS, "tracked_changes")
    ]
    return reduce(DataFrame.union, bounds_dfs)


def estimate_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between each completed load and the commits of the changes it covered."""
    load_log_df = dataset.read_table(spark, data_dir, "load_log").filter(
        lower("database_name") == dataset.SOURCE_DATABASE
    )
    return estimates.load_lag(
        dataset.read_table(spark, data_dir, "tracked_changes"), load_log_df
    )


def detect_change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each table's forecast and actual hourly change volume over the last week, flagging bulk updates."""
    return estimates.forecast_hourly_volume(
        dataset.read_table(spark, data_dir, "tracked_changes")
    )
