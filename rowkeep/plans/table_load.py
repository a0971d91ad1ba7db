"""Load one database table: extract changes since its last completed load, then stage them, merge them, or both."""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from rowkeep.functions.digests import DigestStyle
from rowkeep.operators.merge import RecordSpec
from rowkeep.plans.result import LoadResult
from rowkeep.plans.upkeep import evolve_schema
from rowkeep.session import cached, run_concurrently
from rowkeep.sources.tables import SourceTable
from rowkeep.warehouse import Feed, Load, MergeCounts, Warehouse

_LOG = logging.getLogger(__name__)


class WriteTarget(Enum):
    """Whether a load writes to the feed's staging table, its history table, or both."""

    THROUGH_STAGE = auto()
    HISTORY_ONLY = auto()
    STAGE_ONLY = auto()


def load_table(
    warehouse: Warehouse,
    source: SourceTable,
    route: WriteTarget = WriteTarget.THROUGH_STAGE,
    *,
    digest: DigestStyle = DigestStyle.FRAMED,
    batch_size: int | None = None,
    in_full: bool = False,
    follows_columns: bool = False,
    commit: bool = True,
) -> LoadResult:
    """Load `source`, creating and registering its tables if needed. `digest` applies only to a new history table.

    The source version is captured before the extract. A row that changes in between is therefore extracted again by
    the next load, where the merge skips it if it is unchanged. The final step commits the load log entry, which both
    makes the merge visible to readers and advances the resume version. If `commit` is false, the caller is responsible
    for committing and can inspect the counts first. If the load is never committed, the next one reprocesses the same
    changes.

    A load that merges resumes from the last merged load, so it also covers changes that were only staged since then.
    A source with new columns is rejected unless `follows_columns` enables schema evolution. In that case the columns
    are added to the target tables first and a full load runs, because backfilling a new column may not be tracked as
    a change.
    """
    feed = Feed(source.database, source.name, batch_size)
    stage = warehouse.stage(feed.stage_name)
    history = warehouse.history(feed.history_name)
    if route != WriteTarget.HISTORY_ONLY:
        stage.create(source.schema)
    if route != WriteTarget.STAGE_ONLY:
        history.create(RecordSpec.of_source(source.schema, source.keys, digest))
    if follows_columns:
        evolve_schema(warehouse, feed, source.schema)

    should_merge = route != WriteTarget.STAGE_ONLY
    lookups = [
        partial(warehouse.registry.register, feed),
        partial(
            warehouse.log.resume_version,
            source.database,
            source.name,
            merged=should_merge,
        ),
        partial(warehouse.data_sources.id_of, source.database),
        source.current_version,
    ]
    [registration], since_version, source_id, current_version = run_concurrently(
        warehouse.spark, lookups
    )
    load = warehouse.log.start(
        source.database, source.name, current_version, merges=should_merge
    )
    is_initial_load = should_merge and not history.may_have_versions()
    if (
        in_full
        or is_initial_load
        or current_version is None
        or not can_resume(since_version, source.min_valid_version())
    ):
        since_version = None
    source_df = source.extract(since_version)
    merge_counts = MergeCounts()
    if route == WriteTarget.HISTORY_ONLY:
        merge_fn = partial(
            history.merge,
            load=load,
            data_source_id=source_id,
            rows_per_file=registration.batch_size,
        )
        rows_read, merge_counts = _merge_directly(
            merge_fn, source_df, is_partial=since_version is not None
        )
    else:
        stage.truncate()
        rows_read = stage.append(source_df).rows
    if route == WriteTarget.THROUGH_STAGE:
        merge_counts = promote_stage(
            warehouse,
            registration.logical_id,
            load,
            is_partial=since_version is not None,
        )

    if commit:
        warehouse.log.complete(load)
    result = LoadResult(load, registration, rows_read, merge_counts)
    _LOG.info(
        "Loaded %s %s: %s",
        source.name,
        "in full" if since_version is None else f"since version {since_version}",
        result,
    )
    return result


def promote_stage(
    warehouse: Warehouse, logical_id: int, load: Load, *, is_partial: bool = True
) -> MergeCounts:
    """Merge the staging table registered under `logical_id` into its history table."""
    registration = warehouse.registry.find(logical_id)
    stage = warehouse.stage(registration.stage_name)
    history = warehouse.history(registration.history_name)
    if not stage.may_have_rows():
        return MergeCounts()
    return history.merge(
        stage.read(),
        load,
        data_source_id=warehouse.data_sources.id_of(load.database),
        key_count=stage.manifest().written_rows if is_partial else None,
        rows_per_file=registration.batch_size,
    )


def can_resume(resume_version: int | None, min_valid_version: int) -> bool:
    """Return whether the source still retains every change since `resume_version`."""
    return resume_version is not None and resume_version >= min_valid_version


def _merge_directly(
    merge_fn: Callable[..., MergeCounts], df: DataFrame, *, is_partial: bool
) -> tuple[int, MergeCounts]:
    """Merge an extract without staging it, and count its rows. Only incremental extracts are worth caching."""
    if is_partial:
        with cached(df):
            row_count = df.count()
            return row_count, (
                merge_fn(df, key_count=row_count) if row_count else MergeCounts()
            )
    observation = Observation()
    merge_counts = merge_fn(df.observe(observation, expr("count(*) AS rows")))
    return observation.get["rows"], merge_counts
