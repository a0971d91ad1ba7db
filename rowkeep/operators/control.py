"""Queries over the control tables: the load log, the table registry and the data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lower

STARTED = "STARTED"
COMPLETE = "COMPLETE"


def get_resume_versions(load_log: DataFrame) -> DataFrame:
    """Return each table's resume version, taken from its latest completed load. Names are case-insensitive."""
    table_keys = ["database_name", "table_name"]
    entries = load_log.withColumns({name: lower(name) for name in table_keys})
    latest_completed = (
        entries.filter(f"status = '{COMPLETE}'")
        .groupBy(*table_keys)
        .agg(expr("max(struct(change_log_id, change_version, ended_at)) AS latest"))
    )
    return (
        entries.join(latest_completed, table_keys, "left")
        .groupBy(*table_keys, "latest")
        .agg(
            expr("count(*) AS attempts"),
            expr(
                "count_if(latest IS NULL OR change_log_id > latest.change_log_id) AS unfinished_since"
            ),
        )
        .selectExpr(
            *table_keys,
            "latest.change_log_id AS last_complete_id",
            "latest.change_version AS resume_version",
            "latest.ended_at AS completed_at",
            "latest.change_version IS NULL AS needs_full_load",
            "attempts",
            "unfinished_since",
        )
    )


def with_resumed_from(load_log: DataFrame) -> DataFrame:
    """Add `resumed_from` to each log entry: the version of the previous completed load of the same table."""
    window_spec = """PARTITION BY lower(database_name), lower(table_name) ORDER BY change_log_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    completed_version = f"IF(status = '{COMPLETE}', struct(change_version), NULL)"
    return load_log.selectExpr(
        "*",
        f"(last({completed_version}, true) OVER ({window_spec})).change_version AS resumed_from",
    )


def upsert_registry(registry: DataFrame, feeds: DataFrame) -> DataFrame:
    """Upsert `feeds` (`stage_name`, `history_name`, `batch_size`; one row per feed) into the registry.

    Names are matched case-insensitively. `action` records each row's outcome: INSERTED, UPDATED, UNCHANGED or
    NOT_CONFIGURED. New ids continue from the highest existing id, in stage name order.
    """
    join_condition = expr(
        "upper(stg_table_name) = stage_name AND upper(psa_table_name) = history_name"
    )
    configured = feeds.selectExpr(
        "stage_name", "history_name", "batch_size AS wanted_size"
    )
    existing = registry.join(configured, join_condition, "left").selectExpr(
        "logical_id",
        "stg_table_name",
        "psa_table_name",
        "IF(stage_name IS NULL, batch_size, wanted_size) AS batch_size",
        """CASE
            WHEN stage_name IS NULL THEN 'NOT_CONFIGURED'
            WHEN batch_size <=> wanted_size THEN 'UNCHANGED'
            ELSE 'UPDATED'
        END AS action""",
    )
    max_id = registry.selectExpr("coalesce(max(logical_id), 0)").scalar()
    # The unpartitioned window is safe: it has one row per newly configured feed, regardless of data volume.
    inserted = configured.join(registry, join_condition, "left_anti").select(
        (max_id + expr("row_number() OVER (ORDER BY stage_name)")).alias("logical_id"),
        expr("stage_name AS stg_table_name"),
        expr("history_name AS psa_table_name"),
        expr("wanted_size AS batch_size"),
        expr("'INSERTED' AS action"),
    )
    return existing.unionByName(inserted)


def lookup_data_sources(feeds: DataFrame, data_sources: DataFrame) -> DataFrame:
    """Add the lowest `data_source_id` whose name equals the upper-cased `vendor`, and the number of `matches`."""
    sources_by_name = data_sources.groupBy("data_source_name").agg(
        expr("min(data_source_id) AS data_source_id"), expr("count(*) AS matches")
    )
    joined = feeds.join(
        sources_by_name, expr("upper(vendor) = data_source_name"), "left"
    )
    return joined.withColumn("matches", expr("coalesce(matches, 0)")).drop(
        "data_source_name"
    )
