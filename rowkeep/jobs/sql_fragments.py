"""DuckDB SQL fragments shared by the jobs' queries."""

from __future__ import annotations

from collections.abc import Iterable


def format_timestamp_millis(column: str) -> str:
    return f"left(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), 23)"


def _build_text_exprs(column_names: str, **overrides: str) -> dict[str, str]:
    return {
        name: overrides.get(name, f"{name}::VARCHAR") for name in column_names.split()
    }


CLAIM_TEXT_EXPRS = _build_text_exprs(
    "claim_id member_id provider_id status priority is_electronic charged_amt paid_amt service_date received_dt"
    " closed_dt onset_dt note row_version",
    is_electronic="is_electronic::INT::VARCHAR",
    received_dt=format_timestamp_millis("received_dt"),
    closed_dt=format_timestamp_millis("closed_dt"),
    row_version="'0x' || hex(row_version)",
)
ALTERED_CLAIM_TEXT_EXPRS = _build_text_exprs(
    "claim_id member_id provider_id status denial_code is_electronic charged_amt paid_amt service_date received_dt"
    " closed_dt onset_dt note row_version copay_amt reviewed_dt source_load_id source_load_seq",
    **CLAIM_TEXT_EXPRS,
    reviewed_dt=format_timestamp_millis("reviewed_dt"),
)
LINE_TEXT_EXPRS = _build_text_exprs(
    "claim_id line_no provider_id service_code units charged_amt service_dt",
    service_dt=format_timestamp_millis("service_dt"),
)
MEMBER_TEXT_EXPRS = _build_text_exprs(
    "member_id full_name birth_date plan_code region_code premium_amt"
)


def plain_digest(exprs: Iterable[str]) -> str:
    return f"sha1(concat({', '.join(exprs)}))"


def framed_digest(exprs: Iterable[str]) -> str:
    full_precision_exprs = (expr.replace("%f'), 23)", "%f'), 26)") for expr in exprs)
    return plain_digest(
        f"coalesce(length({expr}) || ':' || ({expr}), '-')"
        for expr in full_precision_exprs
    )


def resume_version(table: str) -> str:
    return f"""(
        SELECT change_version FROM load_log
        WHERE status = 'COMPLETE' AND lower(database_name) = 'careplan' AND lower(table_name) = '{table}'
        ORDER BY change_log_id DESC LIMIT 1
    )"""


def pending_changes(table: str) -> str:
    return f"""(
        SELECT * FROM tracked_changes
        WHERE table_name = '{table}' AND coalesce(change_version > {resume_version(table)}, true)
    )"""


CLAIM_HASH = plain_digest(CLAIM_TEXT_EXPRS.values())
CLAIM_OUTPUT_COLUMNS = ", ".join(
    f"{expr} AS {name}" if name in ("received_dt", "closed_dt", "row_version") else name
    for name, expr in CLAIM_TEXT_EXPRS.items()
)
LINE_OUTPUT_COLUMNS = f"claim_id, line_no, provider_id, service_code, units, charged_amt, {LINE_TEXT_EXPRS['service_dt']} AS service_dt"

CURRENT_VERSION = "(SELECT coalesce(max(change_version), 0) FROM tracked_changes)"
CAREPLAN_ID = (
    "(SELECT min(data_source_id) FROM data_sources WHERE data_source_name = 'CAREPLAN')"
)
HASHED_HISTORY = f"(SELECT *, {CLAIM_HASH} AS record_hash FROM claim_history)"
VERSION_WINDOW = "(PARTITION BY claim_id ORDER BY load_id, version_id)"
EXTRACTED_CLAIMS = f"""(
    SELECT * FROM claims
    WHERE {resume_version("claims")} IS NULL OR claim_id IN (SELECT claim_id FROM {pending_changes("claims")})
)"""
EXTRACTED_LINES = f"""(
    SELECT * FROM claim_lines line
    WHERE {resume_version("claim_lines")} IS NULL OR EXISTS (
        SELECT 1 FROM {pending_changes("claim_lines")} pending
        WHERE pending.claim_id = line.claim_id AND pending.line_no = line.line_no
    )
)"""

MEMBER_ATTRIBUTES = "full_name, birth_date, plan_code, region_code, premium_amt"
DEDUPED_MEMBER_SNAPSHOTS = """(
    SELECT * FROM member_snapshots
    QUALIFY row_number() OVER (PARTITION BY member_id, snapshot_date ORDER BY row_id DESC) = 1
)"""
SNAPSHOT_WINDOW = "(PARTITION BY member_id ORDER BY snapshot_date)"


def member_versions(condition: str = "true") -> str:
    """Return a subquery that builds the SCD Type 2 member history from the snapshots matching `condition`."""
    return f"""(
        SELECT *, lead(snapshot_date) OVER {SNAPSHOT_WINDOW} AS valid_to, (valid_to IS NULL)::INT AS is_current
        FROM (
            SELECT * FROM {DEDUPED_MEMBER_SNAPSHOTS} WHERE {condition}
            QUALIFY lag(({MEMBER_ATTRIBUTES})) OVER {SNAPSHOT_WINDOW} IS DISTINCT FROM ({MEMBER_ATTRIBUTES})
        )
    )"""


def claim_merge_ctes(batch: str) -> str:
    """Return CTEs for merging a claims batch: `appended` (new versions) and `kept` (existing ones with `is_expired`)."""
    return f"""
        stored AS {HASHED_HISTORY},
        appended AS (
            SELECT * FROM (SELECT *, {CLAIM_HASH} AS record_hash FROM {batch})
            ANTI JOIN (SELECT * FROM stored WHERE is_current = 1) USING (claim_id, record_hash)
        ),
        kept AS (SELECT *, is_current = 1 AND claim_id IN (SELECT claim_id FROM appended) AS is_expired FROM stored)
    """
