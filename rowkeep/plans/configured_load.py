"""Load every database table, delimited file feed and workbook feed in a configuration."""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeep.operators.configs import DATABASE
from rowkeep.plans.config import LoadConfig, TableFeed
from rowkeep.plans.database_load import publish_feed
from rowkeep.plans.file_load import FileFeed, load_feed
from rowkeep.plans.result import LoadResult
from rowkeep.plans.table_load import WriteTarget, load_table
from rowkeep.plans.takeover import migrate_control_tables, migrate_history
from rowkeep.session import from_records, run_concurrently
from rowkeep.sources.jdbc import Database
from rowkeep.sources.landing import LandingZone
from rowkeep.sources.tables import TableOpener
from rowkeep.warehouse import Warehouse

_LOG = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    feed_no INT, vendor STRING, process STRING, source_type STRING, status STRING,
    files_rejected BIGINT, rows_read BIGINT, rows_quarantined BIGINT, versions_added BIGINT, files_left BIGINT
"""


@dataclass(frozen=True)
class FeedOutcome:
    """The outcome of loading one configured feed. `result` is None if the table does not exist in the source."""

    feed: TableFeed | FileFeed
    result: LoadResult | None


def load_sources(
    warehouse: Warehouse,
    config: LoadConfig,
    open_table: TableOpener,
    zone: LandingZone,
    *,
    destination: Database | None = None,
    max_concurrent_feeds: int = 8,
) -> list[FeedOutcome]:
    """Load all feeds in `config` concurrently. Feeds that share a history table run in their configured order.

    Each feed commits independently. A failure does not stop the other feeds; the errors are raised together at the end,
    and rerunning the configuration loads what is left. Given a connection to the configured `destination`, each feed's
    staging table and history changes are published there as soon as the feed commits.
    """
    migrate_control_tables(warehouse, config.predecessor)
    warehouse.data_sources.register(feed.vendor for feed in config.feeds)
    warehouse.registry.register(*config.feeds)
    results: dict[int, LoadResult | None] = {}
    errors: list[Exception] = []

    def load_sequentially(feed_indices: list[int]) -> None:
        for feed_index in feed_indices:
            feed = config.feeds[feed_index]
            try:
                results[feed_index] = _run_feed_load(
                    warehouse, config, feed, open_table, zone
                )
                if destination:
                    publish_feed(
                        warehouse, feed, destination, config.destination.schema
                    )
            except Exception as error:
                _LOG.exception("Loading %s failed", feed.history_name)
                error.add_note(f"while loading {feed.history_name}")
                errors.append(error)

    run_concurrently(
        warehouse.spark,
        [
            partial(load_sequentially, group)
            for group in _group_feeds_by_history(config)
        ],
        max_concurrent_feeds,
    )
    if errors:
        raise ExceptionGroup(
            f"{len(errors)} of {len(config.feeds)} feeds failed to load", errors
        )
    return [
        FeedOutcome(feed, results[feed_index])
        for feed_index, feed in enumerate(config.feeds)
    ]


def summarize_outcomes(warehouse: Warehouse, outcomes: list[FeedOutcome]) -> DataFrame:
    """Return one row per feed with its `status` (LOADED or MISSING), load metrics and current history row counts."""
    records = []
    history_dfs = [from_records(warehouse.spark, [], "feed_no INT, is_current INT")]
    for feed_index, outcome in enumerate(outcomes):
        feed, result = outcome.feed, outcome.result
        source_type = DATABASE if isinstance(feed, TableFeed) else feed.layout.kind
        counts = _get_summary_counts(result) if result else (0,) * 5
        records.append(
            (
                feed_index,
                feed.vendor.upper(),
                feed.process.upper(),
                source_type,
                "LOADED" if result else "MISSING",
                *counts,
            )
        )
        history = warehouse.history(feed.history_name)
        if result and history.may_have_versions():
            history_dfs.append(
                history.read().selectExpr(f"{feed_index} AS feed_no", "is_current")
            )
    version_counts_df = (
        reduce(DataFrame.union, history_dfs)
        .groupBy("feed_no")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current = 1) AS current_versions"),
        )
    )
    summary_df = from_records(warehouse.spark, records, _SUMMARY_SCHEMA).join(
        version_counts_df, "feed_no", "left"
    )
    return summary_df.fillna(0, ["versions", "current_versions"]).drop("feed_no")


def _get_summary_counts(result: LoadResult) -> tuple[int, ...]:
    return (
        result.files_rejected,
        result.rows_read,
        result.rows_quarantined,
        result.merged.appended,
        result.files_left,
    )


def _run_feed_load(
    warehouse: Warehouse,
    config: LoadConfig,
    feed: TableFeed | FileFeed,
    open_table: TableOpener,
    zone: LandingZone,
) -> LoadResult | None:
    if isinstance(feed, FileFeed):
        return load_feed(warehouse, zone, feed, promote=config.promote)
    if (source := open_table(feed.address)) is None:
        _LOG.warning("The source has no table %s", feed.address)
        return None
    staged_target = (
        WriteTarget.THROUGH_STAGE if config.promote else WriteTarget.STAGE_ONLY
    )
    write_target = WriteTarget.HISTORY_ONLY if feed.skip_stage else staged_target
    migrate_history(warehouse, config.predecessor, source)
    options = {
        "digest": config.digest,
        "batch_size": feed.batch_size,
        "follows_columns": config.follows_columns,
    }
    return load_table(warehouse, source, write_target, **options)


def _group_feeds_by_history(config: LoadConfig) -> list[list[int]]:
    """Return the feed indices grouped by history table."""
    indices_by_history = defaultdict(list)
    for feed_index, feed in enumerate(config.feeds):
        indices_by_history[feed.history_name].append(feed_index)
    return list(indices_by_history.values())
