"""Operators for tables without change tracking, which arrive as a series of full snapshots.

`snapshot_col` names the column that identifies and orders the snapshots, such as a date. The input has at most one row
per key and snapshot (see `latest_per_key`), so a key's window has no more rows than there are snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr

from rowkeep.functions.digests import record_hash
from rowkeep.functions.sql import literal, quote_identifier, quote_identifiers
from rowkeep.operators.merge import RecordSpec
from rowkeep.operators.ordering import SkewAwareWindow


def _column_changed_sql(name: str) -> str:
    return f"NOT {quote_identifier(name)} <=> previous.{quote_identifier(name)}"


def _any_column_changed_sql(names: Sequence[str]) -> str:
    return " OR ".join(map(_column_changed_sql, names)) or "false"


def capture_changes(
    snapshots_df: DataFrame, keys: Sequence[str], snapshot_col: str
) -> DataFrame:
    """Derive a change feed from snapshots, with the keys, `snapshot_col`, `change_version` and `operation`.

    Snapshots are numbered from 1, and each is compared with the one directly before it.
    """
    value_columns = [
        name for name in snapshots_df.columns if name not in (*keys, snapshot_col)
    ]
    quoted_col = quote_identifier(snapshot_col)
    snapshot_index_df = (
        snapshots_df.selectExpr(f"sort_array(collect_set({quoted_col})) AS copies")
        .selectExpr("copies", f"posexplode(copies) AS (place, {quoted_col})")
        .selectExpr(
            quoted_col,
            "place + 1L AS change_version",
            "get(copies, place + 1) AS _next_copy",
        )
    )
    numbered_df = snapshots_df.join(snapshot_index_df, snapshot_col)
    annotated_df = SkewAwareWindow(keys, [snapshot_col]).annotate(
        numbered_df,
        previous=["change_version", *value_columns],
        following=["change_version"],
    )
    upsert_sql = f"""CASE
        WHEN change_version = 1 THEN NULL
        WHEN NOT previous.change_version <=> change_version - 1 THEN 'I'
        WHEN {_any_column_changed_sql(value_columns)} THEN 'U'
    END"""
    delete_sql = "IF(_next_copy IS NOT NULL AND NOT following.change_version <=> change_version + 1, 'D', NULL)"
    events_sql = f"""inline(array(
        struct({quoted_col}, change_version, {upsert_sql} AS operation),
        struct(_next_copy AS {quoted_col}, change_version + 1 AS change_version, {delete_sql} AS operation)
    ))"""
    return annotated_df.selectExpr(*quote_identifiers(keys), events_sql).filter(
        "operation IS NOT NULL"
    )


def build_snapshot_versions(
    snapshots_df: DataFrame, keys: Sequence[str], snapshot_col: str
) -> DataFrame:
    """Return each key's first row and subsequent changed rows as versions, valid over [`valid_from`, `valid_to`).

    A version is not closed when its key is missing from a snapshot.
    """
    value_columns = [
        name for name in snapshots_df.columns if name not in (*keys, snapshot_col)
    ]
    window = SkewAwareWindow(keys, [snapshot_col])
    changed_df = window.annotate(
        snapshots_df, previous=[snapshot_col, *value_columns]
    ).filter(f"previous IS NULL OR {_any_column_changed_sql(value_columns)}")
    return window.annotate(changed_df, following=[snapshot_col]).selectExpr(
        *quote_identifiers(keys),
        f"{quote_identifier(snapshot_col)} AS valid_from",
        f"following.{quote_identifier(snapshot_col)} AS valid_to",
        *quote_identifiers(value_columns),
    )


def find_changes_missed_by_digest(
    snapshots_df: DataFrame, spec: RecordSpec, snapshot_col: str
) -> DataFrame:
    """Find rows that differ from their key's previous row but have the same `record_hash`, so a merge skips them.

    Returns the keys, `snapshot_col`, `previous_copy`, `record_hash` and a comma-separated `changed_columns`.
    """
    value_columns = [name for name in spec.columns.names if name not in spec.keys]
    hashed_df = snapshots_df.withColumn(
        "record_hash", record_hash(spec.columns, spec.digest)
    )
    changed_names = (
        expr(f"IF({_column_changed_sql(name)}, {literal(name)}, NULL)")
        for name in value_columns
    )
    return (
        SkewAwareWindow(spec.keys, [snapshot_col])
        .annotate(hashed_df, previous=[snapshot_col, "record_hash", *value_columns])
        .filter(
            f"record_hash = previous.record_hash AND ({_any_column_changed_sql(value_columns)})"
        )
        .select(
            *quote_identifiers([*spec.keys, snapshot_col]),
            expr(f"previous.{quote_identifier(snapshot_col)} AS previous_copy"),
            "record_hash",
            concat_ws(",", *changed_names).alias("changed_columns"),
        )
    )
