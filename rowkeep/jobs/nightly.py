"""Nightly jobs that load every table and feed listed in a configuration."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from rowkeep.jobs import dataset
from rowkeep.plans.config import LoadConfig, LegacySystem, parse_config
from rowkeep.plans.configured_load import load_sources, summarize_outcomes
from rowkeep.plans.file_load import FileFeed, load_feed
from rowkeep.plans.table_load import WriteTarget, load_table
from rowkeep.session import run_concurrently, new_scratch_path
from rowkeep.sources.landing import ScratchLandingZone
from rowkeep.warehouse import Warehouse

NIGHTLY = "nightly"

_FILE_RUN_NUMBER_EXPR = """CASE
    WHEN arrived_at < TIMESTAMP_NTZ '2024-03-10' THEN 1 WHEN arrived_at < TIMESTAMP_NTZ '2024-03-20' THEN 2 ELSE 3
END"""


def build_nightly_config(spark: SparkSession, data_dir: str) -> LoadConfig:
    """Return the validated nightly configuration. File feeds without columns default to the agreed vendor columns."""
    config_row = (
        dataset.read_table(spark, data_dir, "load_configs")
        .filter(f"config_name = '{NIGHTLY}'")
        .orderBy("config_id")
        .first()
    )
    if config_row is None:
        raise LookupError(f"No configuration is named {NIGHTLY!r}")
    config = parse_config(spark, config_row.config_json)
    default_columns = {
        feed.history_name: feed.layout.columns for feed in dataset.FILE_FEEDS
    }
    feeds = [
        (
            replace(
                feed,
                layout=replace(
                    feed.layout, columns=default_columns.get(feed.history_name, ())
                ),
            )
            if isinstance(feed, FileFeed) and not feed.layout.columns
            else feed
        )
        for feed in config.feeds
    ]
    return replace(config, feeds=tuple(feeds))


def run_configured_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every table and feed in the nightly configuration into an empty warehouse; return a summary row for each."""
    return _run_and_summarize(
        spark, data_dir, build_nightly_config(spark, data_dir)
    ).drop("versions_added", "files_left")


def run_nightly_from_legacy_state(
    spark: SparkSession, data_dir: str, line_history: DataFrame
) -> DataFrame:
    """Run the nightly load on top of the legacy system's history tables, log and registry; return one row per feed.

    Each table resumes from its last complete load. Existing IDs are preserved, and missing feeds are registered.
    `line_history` supplies the claim line history, which is not one of the stored tables.
    """
    line_history.write.parquet(
        line_history_path := new_scratch_path(spark, "line_history")
    )
    metadata_paths = {
        name: dataset.table_path(data_dir, name)
        for name in ("load_log", "table_registry", "data_sources")
    }
    history_paths = {
        dataset.CLAIMS.history_name: dataset.table_path(data_dir, "claim_history"),
        dataset.CLAIM_LINES.history_name: line_history_path,
    }
    config = replace(
        build_nightly_config(spark, data_dir),
        predecessor=LegacySystem(**metadata_paths, histories=history_paths),
    )
    summary = _run_and_summarize(spark, data_dir, config)
    return summary.select(
        "vendor",
        "process",
        "rows_read",
        "versions_added",
        "versions",
        "current_versions",
    )


def _run_and_summarize(
    spark: SparkSession, data_dir: str, config: LoadConfig
) -> DataFrame:
    zone = dataset.create_landing_zone(
        spark, data_dir, *(feed for feed in config.feeds if isinstance(feed, FileFeed))
    )
    warehouse = Warehouse.scratch(spark)
    return summarize_outcomes(
        warehouse,
        load_sources(
            warehouse, config, dataset.make_table_opener(spark, data_dir), zone
        ),
    )


def promote_after_stage_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a stage-only run between two normal runs, and count the versions in both history tables after each run.

    Pharmacy files arrive across all three runs, and claims are loaded from the second run onward. The third run must
    merge the rows that the second only staged.
    """
    feed = dataset.PHARMACY_FILLS
    zone = ScratchLandingZone(spark)
    warehouse = dataset.create_seeded_warehouse(
        spark, data_dir, "claim_history", "load_log"
    )
    files = dataset.read_folder_files(spark, data_dir, feed.layout.kind, feed.path)
    count_dfs = []
    for run_no, claims_target in enumerate(
        (None, WriteTarget.STAGE_ONLY, WriteTarget.THROUGH_STAGE), 1
    ):
        warehouse = warehouse.reopened()
        zone.deliver(files.filter(f"{_FILE_RUN_NUMBER_EXPR} = {run_no}"))
        load_tasks = [
            partial(
                load_feed,
                warehouse,
                zone,
                feed,
                promote=claims_target != WriteTarget.STAGE_ONLY,
            )
        ]
        if claims_target:
            load_tasks.append(
                partial(
                    load_table,
                    warehouse,
                    dataset.open_tracked_table(spark, data_dir, "claims"),
                    claims_target,
                )
            )
        run_concurrently(spark, load_tasks)
        for loaded_feed in (dataset.CLAIMS, feed):
            label_exprs = (
                f"{run_no} AS run_no",
                f"'{loaded_feed.process.upper()}' AS process",
            )
            count_exprs = (
                "count(*) AS versions",
                "count_if(is_current = 1) AS current_versions",
            )
            count_dfs.append(
                warehouse.history(loaded_feed.history_name)
                .read()
                .selectExpr(*label_exprs, *count_exprs)
            )
    return reduce(DataFrame.union, count_dfs)
