"""Data quality checks for history tables: version integrity, source reconciliation and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField

from rowkeep.functions.digests import DigestStyle, digest_input_sql
from rowkeep.functions.sql import (
    literal,
    identifier_list,
    quote_identifier,
    quote_identifiers,
)
from rowkeep.functions.text import format_value_sql
from rowkeep.operators.changes import get_changed_keys
from rowkeep.operators.merge import VERSION_ORDER, RecordSpec, get_current_rows
from rowkeep.operators.ordering import SkewAwareWindow, latest_per_key

_VIOLATION_CONDITIONS = {
    "NO_CURRENT": "current_versions = 0",
    "MANY_CURRENT": "current_versions > 1",
    "OUTDATED_CURRENT": "last_current_load_id < last_load_id",
    "REPEATED_VERSION": "has_repeat",
}


def find_history_violations(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and violation (`fault`), with `versions`, `current_versions` and `last_load_id`.

    NO_CURRENT and MANY_CURRENT mean the key has zero or multiple current versions. OUTDATED_CURRENT means no current
    version comes from the key's latest load. REPEATED_VERSION means two consecutive versions have the same content.
    """
    with_previous = SkewAwareWindow.fit(history, keys, VERSION_ORDER).annotate(
        history, previous=["record_hash"]
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{violation}', NULL)"
        for violation, condition in _VIOLATION_CONDITIONS.items()
    )
    return (
        with_previous.groupBy(*quote_identifiers(keys))
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current = 1) AS current_versions"),
            expr("max(load_id) AS last_load_id"),
            expr("max(load_id) FILTER (WHERE is_current = 1) AS last_current_load_id"),
            expr("bool_or(record_hash = previous.record_hash) AS has_repeat"),
        )
        .selectExpr(
            *quote_identifiers(keys),
            f"explode(array({violations_sql})) AS fault",
            "versions",
            "current_versions",
            "last_load_id",
        )
        .filter("fault IS NOT NULL")
    )


def reconcile(
    source: DataFrame,
    history: DataFrame,
    pending: DataFrame,
    spec: RecordSpec,
    version_id_col: str = "version_uid",
) -> DataFrame:
    """Return the keys where the source differs from the latest current history version, comparing values as strings.

    The result has `finding` (MISSING_IN_HISTORY, MISSING_IN_SOURCE or DIFFERENT), `differing_columns`, the history
    row's `version_id_col`, and `is_pending`, which is true if `pending` has a change for the key yet to be loaded.
    """
    keys = list(spec.keys)
    value_fields = [field for field in spec.columns if field.name not in keys]
    value_cols = [field.name for field in value_fields]
    current = get_current_rows(history).selectExpr(
        *quote_identifiers([*keys, *VERSION_ORDER, version_id_col, *value_cols])
    )
    history_rows = latest_per_key(current, keys, VERSION_ORDER).selectExpr(
        *quote_identifiers(keys),
        f"struct({identifier_list([version_id_col, *value_cols])}) AS _stored",
    )
    source_rows = source.selectExpr(
        *quote_identifiers(keys), f"struct({identifier_list(value_cols)}) AS _present"
    )

    def name_if_different(field: StructField) -> str:
        history_col = f"_stored.{quote_identifier(field.name)}"
        source_col = f"_present.{quote_identifier(field.name)}"
        same_text = f"{format_value_sql(history_col, field.dataType)} <=> {format_value_sql(source_col, field.dataType)}"
        return f"IF({history_col} <=> {source_col} OR {same_text}, NULL, {literal(field.name)})"

    differing_cols_sql = (
        f"concat_ws({', '.join([literal(','), *map(name_if_different, value_fields)])})"
    )
    findings = (
        source_rows.join(history_rows, keys, "full")
        .selectExpr(
            *quote_identifiers(keys),
            """CASE
                WHEN _stored IS NULL THEN 'MISSING_IN_HISTORY'
                WHEN _present IS NULL THEN 'MISSING_IN_SOURCE'
                ELSE 'DIFFERENT'
            END AS finding""",
            f"IF(_stored IS NULL OR _present IS NULL, NULL, {differing_cols_sql}) AS differing_columns",
            f"_stored.{quote_identifier(version_id_col)}",
        )
        .filter("NOT differing_columns <=> ''")
    )
    pending_keys = get_changed_keys(pending, keys).selectExpr("*", "true AS is_pending")
    return findings.join(pending_keys, keys, "left").withColumn(
        "is_pending", expr("is_pending IS NOT NULL")
    )


def key_digest_collisions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose plain-style `record_uid` collides with another key's, with the count in `keys_sharing`.

    `df` must have one row per key. Each window partition is then bounded by the number of ways to split one
    concatenated string into key values.
    """
    concatenated_key = digest_input_sql(
        (field for field in df.schema if field.name in keys), DigestStyle.PLAIN
    )
    return (
        df.selectExpr(*quote_identifiers(keys), f"{concatenated_key} AS _joined")
        .selectExpr("*", "count(*) OVER (PARTITION BY _joined) AS keys_sharing")
        .filter("keys_sharing > 1")
        .selectExpr(
            *quote_identifiers(keys), "sha1(_joined) AS record_uid", "keys_sharing"
        )
    )


def orphan_references(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each `foreign_key` value with no matching `parent_key` as `missing_id`, with its `referring_rows` count."""
    reference_counts = (
        child_df.filter(f"{quote_identifier(foreign_key)} IS NOT NULL")
        .groupBy(expr(f"{quote_identifier(foreign_key)} AS missing_id"))
        .agg(expr("count(*) AS referring_rows"))
    )
    return reference_counts.join(
        parent_df.selectExpr(
            f"{quote_identifier(parent_key)} AS missing_id"
        ).distinct(),
        "missing_id",
        "left_anti",
    )
