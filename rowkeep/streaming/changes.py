"""Change feed streams. `changes` is any streaming DataFrame with the schema used by `rowkeep.operators.changes`."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from rowkeep import storage
from rowkeep.operators.changes import (
    hour_start,
    compute_hourly_volume,
    join_changed_keys,
    compute_net_changes,
)
from rowkeep.operators.sieve import broadcast_if_small
from rowkeep.session import cached, new_scratch_path
from rowkeep.streaming import AVAILABLE_NOW, Trigger
from rowkeep.streaming.upserts import KeyedTable, stream_upserts
from rowkeep.warehouse import Feed, Warehouse

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def stream_to_history(
    warehouse: Warehouse,
    feed: Feed,
    changes: DataFrame,
    present_rows: Callable[[], DataFrame],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """For each micro-batch of one table's changes, merge the current rows for its keys into the existing history table.

    The history table is the only state. A late or duplicate change fetches a row that is already current, which the
    merge ignores. Batches may arrive out of version order, so they do not update the table's resume version.
    """
    history = warehouse.history(feed.history_name)
    data_source_id = warehouse.data_sources.id_of(feed.vendor)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            join_changed_keys(present_rows(), batch_df, history.spec.keys)
        ) as changed_df, history.change() as load:
            if row_count := changed_df.count():
                history.merge(
                    changed_df,
                    load,
                    data_source_id=data_source_id,
                    key_count=row_count,
                    rows_per_file=feed.batch_size,
                )

    return (
        changes.writeStream.foreachBatch(merge_batch)
        .option(
            "checkpointLocation", warehouse.checkpoint(f"changes_{feed.history_name}")
        )
        .trigger(**trigger)
        .start()
    )


def stream_net_changes(
    warehouse: Warehouse,
    name: str,
    changes: DataFrame,
    keys: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the net operation per key in the derived table `name`. Late changes are never dropped."""
    return stream_upserts(
        warehouse, name, compute_net_changes(changes, keys), keys, trigger
    )


def stream_hourly_volume(
    warehouse: Warehouse,
    name: str,
    changes: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the count of distinct changes per table and hour in the derived table `name`.

    To deduplicate redelivered rows however late they arrive, changes are stored in a table partitioned by day, and each
    micro-batch recomputes only the affected hours. The query is stateless, and replaying a batch changes no counts.
    """
    table = KeyedTable(warehouse.derived(name))
    table.create(compute_hourly_volume(changes).schema, ["table_name", "hour_start"])
    changes_path = f"{warehouse.derived(name).path}/changes"

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduplicated_df:
            dated_df = deduplicated_df.withColumn(
                "day", expr("unix_date(CAST(committed_at AS DATE))")
            )
            dated_df.hint("rebalance", "day").write.mode("append").parquet(
                changes_path, partitionBy="day"
            )
            if days := [row.day for row in dated_df.select("day").distinct().collect()]:
                partition_paths = (
                    f"{changes_path}/day={_NULL_PARTITION if day is None else day}"
                    for day in days
                )
                stored_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                    *partition_paths
                )
                affected_hours_df = deduplicated_df.select(
                    hour_start().alias("_hour")
                ).distinct()
                join_condition = hour_start().eqNullSafe(col("_hour"))
                table.upsert(
                    compute_hourly_volume(
                        stored_df.join(
                            broadcast_if_small(affected_hours_df, 24 * len(days)),
                            join_condition,
                            "left_semi",
                        )
                    )
                )

    writer = changes.writeStream.foreachBatch(update_hourly_counts)
    return (
        writer.option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


class FeedReplay:
    """Replays a stored change feed as a stream, in stored order, to rebuild the tables derived from it."""

    def __init__(self, changes: DataFrame, deliveries: int):
        self._spark = changes.sparkSession
        self._schema = changes.schema
        root = new_scratch_path(self._spark, "feed")
        self._outbox = f"{root}/outbox"
        self._inbox = f"{root}/inbox"
        changes.write.option(
            "maxRecordsPerFile", math.ceil(changes.count() / deliveries)
        ).parquet(self._outbox)
        file_names = sorted(
            file.base_name
            for file in storage.list_folder(self._outbox)
            if file.extension == "parquet"
        )
        self._files_per_delivery = max(math.ceil(len(file_names) / deliveries), 1)
        self._waiting = file_names

    def deliver(self, everything: bool = False) -> None:
        """Move the next batch of files, or all remaining files if `everything` is set, to the stream's input folder."""
        (filesystem, outbox), (_, inbox) = storage.resolve_filesystem(
            self._outbox
        ), storage.resolve_filesystem(self._inbox)
        file_count = len(self._waiting) if everything else self._files_per_delivery
        file_names, self._waiting = (
            self._waiting[:file_count],
            self._waiting[file_count:],
        )
        filesystem.create_dir(inbox)
        for name in file_names:
            filesystem.move(f"{outbox}/{name}", f"{inbox}/{name}")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered changes, with one delivery per micro-batch."""
        reader = self._spark.readStream.schema(self._schema).option(
            "maxFilesPerTrigger", self._files_per_delivery
        )
        return reader.parquet(self._inbox)
