"""Temporal queries on history tables: point-in-time state, validity periods, column changes and as-of joins.

A record's versions are ordered by `load_id`, then `load_seq`. A version's time is the start of the load that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from rowkeep.functions.sql import (
    literal,
    identifier_list,
    quote_identifier,
    quote_identifiers,
)
from rowkeep.functions.text import format_value_sql
from rowkeep.operators.merge import VERSION_ORDER, RecordSpec
from rowkeep.operators.ordering import SkewAwareWindow, latest_per_key
from rowkeep.operators.skew import HotKeys

# Optional column in both the history and the load log that distinguishes loads of different systems with the same id.
ORIGIN_COLUMN = "_origin"


def _with_load_start(
    versions_df: DataFrame, log_df: DataFrame, output_col: str
) -> DataFrame:
    origin_columns = [ORIGIN_COLUMN] if ORIGIN_COLUMN in log_df.columns else []
    load_starts_df = log_df.selectExpr(
        "change_log_id AS load_id", *origin_columns, f"started_at AS {output_col}"
    )
    return versions_df.join(load_starts_df, ["load_id", *origin_columns], "left")


def as_of(
    history_df: DataFrame, log_df: DataFrame, keys: Sequence[str], timestamp: datetime
) -> DataFrame:
    """Return the latest version of each record among the loads that started at or before `timestamp`."""
    visible_df = _with_load_start(history_df, log_df, "_started_at").filter(
        f"_started_at <= TIMESTAMP_NTZ '{timestamp}'"
    )
    return latest_per_key(visible_df.drop("_started_at"), keys, VERSION_ORDER)


def validity_periods(
    history_df: DataFrame, log_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `version_no`, `valid_from`, `valid_to` (exclusive) and `is_latest` to every version."""
    window = SkewAwareWindow.fit(history_df, keys, VERSION_ORDER)
    timestamped_df = _with_load_start(history_df, log_df, "valid_from")
    return window.annotate(
        timestamped_df, following=["valid_from"], totals={"version_no": "1"}
    ).selectExpr(
        "* EXCEPT (following)",
        "following.valid_from AS valid_to",
        "following IS NULL AS is_latest",
    )


def column_changes(
    history_df: DataFrame, spec: RecordSpec, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per column value whose string representation differs from the previous version.

    The result has the `passthrough_columns` of the later version, `column_name`, `old_value` and `new_value`.
    """
    fields = [field for field in spec.columns if field.name not in spec.keys]
    window = SkewAwareWindow.fit(history_df, spec.identity, VERSION_ORDER)
    annotated_df = window.annotate(
        history_df, previous=[field.name for field in fields]
    ).filter("previous IS NOT NULL")

    def build_change_sql(field: StructField) -> str:
        old = f"previous.{quote_identifier(field.name)}"
        new = quote_identifier(field.name)
        values_sql = f"{format_value_sql(old, field.dataType)} AS old_value, {format_value_sql(new, field.dataType)} AS new_value"
        return f"IF({old} <=> {new}, NULL, struct({literal(field.name)} AS column_name, {values_sql}))"

    changes_sql = f"inline(array({', '.join(map(build_change_sql, fields))}))"
    return annotated_df.selectExpr(
        *quote_identifiers(passthrough_columns), changes_sql
    ).filter("NOT old_value <=> new_value")


def versions_per_load(
    history_df: DataFrame, log_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per `load_id` with its `status`, `started_at` and the counts `versions_added`, `keys_touched`,
    `new_keys` and `still_current` (versions from that load that are still current)."""
    load_counts_df = history_df.groupBy("load_id").agg(
        expr("count(*) AS versions_added"),
        expr(f"count(DISTINCT {identifier_list(keys)}) AS keys_touched"),
        expr("count_if(is_current = 1) AS still_current"),
    )
    first_loads_df = history_df.groupBy(*quote_identifiers(keys)).agg(
        expr("min(load_id) AS load_id")
    )
    return (
        load_counts_df.join(
            first_loads_df.groupBy("load_id").count(), "load_id", "left"
        )
        .join(
            log_df.selectExpr("change_log_id AS load_id", "status", "started_at"),
            "load_id",
            "left",
        )
        .selectExpr(
            "load_id",
            "status",
            "started_at",
            "versions_added",
            "keys_touched",
            "coalesce(count, 0) AS new_keys",
            "still_current",
        )
    )


def join_as_of(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each row to the version that was valid at its `time_col`, with nulls if there was none.

    `versions_df` has the keys, `valid_from` and `valid_to`. This is an equi-join that tests each row against all of its
    key's versions, so it suits dimensions that gain at most one version per load.
    """
    event_time = f"many.{quote_identifier(time_col)}"
    in_period = (
        f"few.valid_from <= {event_time} AND ({event_time} < few.valid_to) IS NOT FALSE"
    )
    return HotKeys.find(df, keys).join(
        df, versions_df, "left", scatter_by=df.columns, condition=in_period
    )
