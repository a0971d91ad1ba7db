"""Change feed operators: find the changed keys and fetch their rows.

A feed has the key columns, `change_version` (a monotonically increasing transaction number), `operation` (I, U or D)
and `committed_at`. Rows may be duplicated or arrive out of order. These operators pre-aggregate the feed to one row
per key within each task, so hot keys add almost no shuffle cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rowkeep.functions.sql import identifier_list, quote_identifier, quote_identifiers
from rowkeep.operators.ordering import SkewAwareWindow


def current_version(changes: DataFrame) -> int:
    """Return the highest version in the feed, or 0 if it is empty."""
    return changes.selectExpr("coalesce(max(change_version), 0)").first()[0]


def min_valid_version(changes: DataFrame, retention: timedelta) -> int:
    """Return the lowest version a load can resume from, with `retention` measured back from the latest commit."""
    cutoff = changes.select(F.max("committed_at") - lit(retention)).scalar()
    return current_version(changes.filter(col("committed_at") < cutoff))


def changes_after(changes: DataFrame, version: int | None) -> DataFrame:
    """Return the changes after `version`, or all changes if it is None. Version 0 is not treated specially."""
    return (
        changes if version is None else changes.filter(f"change_version > {version:d}")
    )


def get_changed_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return changes.selectExpr(*quote_identifiers(keys)).distinct()


def join_changed_keys(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the current row for each changed key, once per key. Deleted keys have no matching row."""
    return df.join(get_changed_keys(changes, keys), list(keys), "left_semi").selectExpr(
        *quote_identifiers(df.columns)
    )


def scan_incremental(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], since: int | None
) -> DataFrame:
    """Return the rows changed after version `since`, or all rows if it is None."""
    return (
        df
        if since is None
        else join_changed_keys(df, changes_after(changes, since), keys)
    )


def compute_net_changes(
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("change_version",),
) -> DataFrame:
    """Return one row per key with its net `operation`, `first_version`, `last_version` and `last_committed_at`.

    The operation is D if the last change is a delete, I if the first is an insert, and otherwise U. Duplicates and
    arrival order do not affect the result, and `changes` may be a streaming DataFrame.
    """
    # When ordering by version alone, every aggregate below has a fixed-width buffer, which allows hash aggregation.
    sort_key = (
        identifier_list(order_by)
        if len(order_by) == 1
        else f"struct({identifier_list(order_by)})"
    )
    operation = f"""CASE
        WHEN max_by(operation = 'D', {sort_key}) THEN 'D'
        WHEN min_by(operation = 'I', {sort_key}) THEN 'I'
        ELSE 'U'
    END"""
    return changes.groupBy(*quote_identifiers(keys)).agg(
        expr(f"{operation} AS operation"),
        expr("min(change_version) AS first_version"),
        expr("max(change_version) AS last_version"),
        expr(f"max_by(committed_at, {sort_key}) AS last_committed_at"),
    )


def scan_change_keys(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], since: int | None
) -> DataFrame:
    """Return the keys that a load must fetch, with `operation` and `last_version`.

    On an initial load (`since` is None or 0), every key in the table is returned as an insert.
    """
    if not since:
        return df.selectExpr(
            *quote_identifiers(keys),
            "'I' AS operation",
            "CAST(NULL AS BIGINT) AS last_version",
        )
    return compute_net_changes(changes_after(changes, since), keys).selectExpr(
        *quote_identifiers(keys), "operation", "last_version"
    )


def lookup_by_key(df: DataFrame, key: Mapping[str, object]) -> DataFrame:
    """Return the rows matching all of `key`. The filter is pushed down, and values are never interpolated into SQL."""
    return df.filter(
        reduce(
            and_,
            (col(quote_identifier(name)) == lit(value) for name, value in key.items()),
        )
    )


def lookup_rows(
    df: DataFrame, requested_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the distinct `requested_keys` to `df` and add `is_found`. Unmatched keys have null values."""
    joined = get_changed_keys(requested_keys, keys).join(
        df.selectExpr("*", "true AS is_found"), list(keys), "left"
    )
    return joined.withColumn("is_found", expr("is_found IS NOT NULL"))


def compute_key_churn(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute how often and how regularly each key changes.

    Returns `changes`, `first_at`, `last_at`, `shortest_gap_ms`, `longest_gap_ms` and `active_days` per key.
    """
    commits = changes.selectExpr(
        *quote_identifiers(keys), "committed_at", "change_version"
    )
    window = SkewAwareWindow.fit(commits, keys, ["committed_at", "change_version"])
    with_previous = window.annotate(commits.distinct(), previous=["committed_at"])

    def gap_ms_sql(agg_func: str) -> str:
        return f"CAST(CAST({agg_func}(committed_at - previous.committed_at) AS DECIMAL(18, 6)) * 1000 AS BIGINT)"

    return with_previous.groupBy(*quote_identifiers(keys)).agg(
        expr("count(*) AS changes"),
        expr("min(committed_at) AS first_at"),
        expr("max(committed_at) AS last_at"),
        expr(f"{gap_ms_sql('min')} AS shortest_gap_ms"),
        expr(f"{gap_ms_sql('max')} AS longest_gap_ms"),
        expr(
            "count_if(NOT CAST(committed_at AS DATE) <=> CAST(previous.committed_at AS DATE)) AS active_days"
        ),
    )


def hour_start() -> Column:
    """Truncate `committed_at` to the hour, independent of the session time zone."""
    midnight = "CAST(CAST(committed_at AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + CAST(committed_at - {midnight} AS INTERVAL HOUR)")


def compute_hourly_volume(changes: DataFrame) -> DataFrame:
    """Count distinct changes per `table_name` and hour, broken down by operation."""
    return (
        changes.distinct()
        .groupBy("table_name", hour_start().alias("hour_start"))
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(operation = 'I') AS inserts"),
            expr("count_if(operation = 'U') AS updates"),
            expr("count_if(operation = 'D') AS deletes"),
            expr("max(change_version) AS last_version"),
        )
    )
