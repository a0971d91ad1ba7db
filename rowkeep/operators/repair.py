"""Repair and rollback transformations that return the corrected rows of a history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeep.functions.sql import identifier_list, quote_identifiers
from rowkeep.operators.changes import compute_net_changes
from rowkeep.operators.merge import VERSION_ORDER, flag_latest_as_current
from rowkeep.operators.ordering import SkewAwareWindow
from rowkeep.operators.skew import HotKeys


def repair_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate versions, and mark only each key's latest version as current."""
    window = SkewAwareWindow.fit(history_df, keys, VERSION_ORDER)
    lagged_df = window.annotate(history_df, previous=["record_hash"])
    return flag_latest_as_current(
        lagged_df.filter("NOT record_hash <=> previous.record_hash").drop("previous"),
        window,
    )


def roll_back_versions(
    history_df: DataFrame,
    keys: Sequence[str],
    last_good_load: int | None,
    retain_condition: str = "false",
) -> DataFrame:
    """Drop versions written after `last_good_load`, and mark each affected key's latest remaining version as current.

    Other keys keep their `is_current` flags. Versions matching the SQL predicate `retain_condition` are always
    retained; if `last_good_load` is None, only those are.
    """
    is_retained = (
        f"({retain_condition})"
        if last_good_load is None
        else f"(load_id <= {last_good_load:d} OR {retain_condition})"
    )
    sort_key = f"struct({identifier_list(VERSION_ORDER)})"
    retained_df = history_df.filter(is_retained)
    affected_keys_df = (
        history_df.filter(f"NOT {is_retained}")
        .selectExpr(*quote_identifiers(keys))
        .distinct()
    )
    hot_keys = HotKeys.find(retained_df, keys)
    latest_versions_df = (
        hot_keys.join(
            retained_df, affected_keys_df, "left_semi", scatter_by=VERSION_ORDER
        )
        .groupBy(*quote_identifiers(keys))
        .agg(expr(f"max({sort_key}) AS _last"))
    )
    is_current = expr(f"IF(_last IS NULL, is_current, IF({sort_key} = _last, 1, 0))")
    return (
        hot_keys.join(retained_df, latest_versions_df, "left", scatter_by=VERSION_ORDER)
        .withColumn("is_current", is_current)
        .drop("_last")
    )


def find_deleted_keys(
    changes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("change_version",),
) -> DataFrame:
    """Return the keys whose latest change is a delete, with its `deleted_version` and `deleted_at`."""
    deleted_df = compute_net_changes(changes_df, keys, order).filter("operation = 'D'")
    return deleted_df.selectExpr(
        *quote_identifiers(keys),
        "last_version AS deleted_version",
        "last_committed_at AS deleted_at",
    )
