"""Keep a table in sync with a streaming aggregation using upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rowkeep.operators.ordering import latest_per_key
from rowkeep.session import with_default_settings
from rowkeep.streaming import AVAILABLE_NOW, Trigger
from rowkeep.warehouse import Table, Warehouse
from rowkeep.warehouse.table import COMPACTION_THRESHOLD_PARTS, Part

_WRITE_SEQ_COLUMN = "_write_no"
_WRITES_BETWEEN_COMPACTIONS = COMPACTION_THRESHOLD_PARTS

# Allowing arbitrarily late data means state grows with the number of keys, so store it on disk instead of the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append rows, and reads return the latest row for each key."""

    def __init__(self, table: Table):
        self._table = table

    def create(self, schema: StructType, keys: Sequence[str]) -> bool:
        return self._table.create(
            StructType([*schema, StructField(_WRITE_SEQ_COLUMN, LongType())]),
            {"keys": list(keys)},
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace `rows`, which must be unique by key. This operation is idempotent."""
        write_seq = max((part.number for part in self._table.parts()), default=0) + 1
        self._table.append(rows.selectExpr("*", f"{write_seq}L AS {_WRITE_SEQ_COLUMN}"))
        manifest = self._table.manifest()
        if len(manifest.parts) >= _WRITES_BETWEEN_COMPACTIONS and (
            parts_to_compact := manifest.parts_worth_folding
        ):
            self._table.fold(parts_to_compact, self._newest(parts_to_compact))

    def read(self) -> DataFrame:
        return self._newest(self._table.parts()).drop(_WRITE_SEQ_COLUMN)

    def _newest(self, parts: Sequence[Part]) -> DataFrame:
        return latest_per_key(
            self._table.read(parts), self._table.properties["keys"], [_WRITE_SEQ_COLUMN]
        )


def stream_upserts(
    warehouse: Warehouse,
    name: str,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the rows of `aggregated_df` that each micro-batch updates into the derived table `name`."""
    table = KeyedTable(warehouse.derived(name))
    table.create(aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df)
    )
    with with_default_settings(aggregated_df.sparkSession, _STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", warehouse.checkpoint(name))
            .trigger(**trigger)
            .start()
        )
