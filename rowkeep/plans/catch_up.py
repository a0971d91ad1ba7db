"""Process a large backlog of changes in steps of bounded size, each committed independently."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from rowkeep.functions.sql import quote_identifiers
from rowkeep.operators.changes import changes_after
from rowkeep.operators.merge import RecordSpec
from rowkeep.operators.ordering import SkewAwareWindow
from rowkeep.plans.table_load import promote_stage
from rowkeep.session import materialize, temporary_folder
from rowkeep.sources.tables import ReplicatedTable
from rowkeep.warehouse import Feed, Warehouse


@dataclass(frozen=True)
class CatchUpStep:
    first_version: int
    last_version: int
    changes: int
    changed_keys: int
    rows_staged: int


def catch_up(
    warehouse: Warehouse, source: ReplicatedTable, parts: int, *, promote: bool = True
) -> Iterator[CatchUpStep]:
    """Load the changes after the resume version in steps of about 1/`parts`, yielding each step once committed.

    A step includes as many whole versions as fit its target size, and at least one, so no transaction is split. It
    overwrites the staging table with the current source rows for its keys, merges them if `promote` is set, and is
    logged at its last version. The load log alone determines the next step, so it is safe to stop at any point.

    The source table is read and joined once for all steps; each step then reads only its own partition.
    """
    feed = Feed(source.database, source.name)
    stage = warehouse.stage(feed.stage_name)
    stage.create(source.schema)
    if promote:
        warehouse.history(feed.history_name).create(
            RecordSpec.of_source(source.schema, source.keys)
        )
    [registration] = warehouse.registry.register(feed)

    def get_resume_version() -> int | None:
        return warehouse.log.resume_version(
            source.database, source.name, merged=promote
        )

    with temporary_folder(warehouse.spark, "backlog") as temp_dir:
        start_version = get_resume_version()
        backlog_df = changes_after(source.changes, start_version).selectExpr(
            "change_version", *quote_identifiers(source.keys)
        )
        if not (step_sizes := _plan_steps(backlog_df, parts, temp_dir)):
            return
        rows_df = materialize(
            _assign_rows_to_steps(source, backlog_df, list(step_sizes)),
            f"{temp_dir}/rows",
            partition_by="_last_version",
        )
        step_stats = _collect_step_stats(rows_df)
        next_step_by_version = dict(
            zip([start_version, *step_sizes], step_sizes, strict=False)
        )

        while (
            last_version := next_step_by_version.get(get_resume_version())
        ) is not None:
            with warehouse.log.load(
                source.database, source.name, last_version, merges=promote
            ) as load:
                step_df = rows_df.filter(
                    f"_last_version = {last_version} AND _is_present"
                )
                write_result = stage.replace(
                    step_df.selectExpr(*quote_identifiers(source.schema.names))
                )
                if promote:
                    promote_stage(warehouse, registration.logical_id, load)
            yield CatchUpStep(
                step_stats[last_version].first_version,
                last_version,
                step_sizes[last_version],
                step_stats[last_version].keys,
                write_result.rows,
            )


def _plan_steps(backlog_df: DataFrame, parts: int, temp_dir: str) -> dict[int, int]:
    """Map each step's last version to its distinct change count, in order. There are at most 2 * `parts` steps."""
    version_counts_df = (
        backlog_df.distinct().groupBy("change_version").agg(expr("count(*) AS changes"))
    )
    version_counts_df = materialize(version_counts_df, f"{temp_dir}/versions")
    cumulative_df = SkewAwareWindow.fit(
        version_counts_df, [], ["change_version"]
    ).annotate(version_counts_df, totals={"through": "changes"})
    cumulative_df = materialize(cumulative_df, f"{temp_dir}/running")
    total_changes = cumulative_df.selectExpr("coalesce(max(through), 0)").first()[0]
    target_size = math.ceil(total_changes / parts)
    offset = 0
    step_sizes = {}
    while offset < total_changes:
        candidates_df = cumulative_df.filter(
            f"through > {offset} AND (through <= {offset + target_size} OR through - changes = {offset})"
        )
        last_row = candidates_df.orderBy(desc("through")).first()
        step_sizes[last_row.change_version], offset = (
            last_row.through - offset,
            last_row.through,
        )
    return step_sizes


def _assign_rows_to_steps(
    source: ReplicatedTable, backlog_df: DataFrame, last_versions: Sequence[int]
) -> DataFrame:
    """Return one row per step and key, left joined to the current source row. `_is_present` marks a match."""
    when_clauses = " ".join(
        f"WHEN change_version <= {version} THEN {version}L" for version in last_versions
    )
    return (
        backlog_df.groupBy(
            *quote_identifiers(source.keys),
            expr(f"CASE {when_clauses} END AS _last_version"),
        )
        .agg(expr("min(change_version) AS _first_version"))
        .join(
            source.rows.selectExpr("*", "true AS _is_present"),
            list(source.keys),
            "left",
        )
    )


def _collect_step_stats(rows_df: DataFrame) -> dict[int, Row]:
    stats_df = rows_df.groupBy("_last_version").agg(
        expr("min(_first_version) AS first_version"), expr("count(*) AS keys")
    )
    return {step["_last_version"]: step for step in stats_df.collect()}
