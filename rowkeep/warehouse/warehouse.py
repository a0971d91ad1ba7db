"""The storage layout of a warehouse and access to its tables."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from rowkeep import storage
from rowkeep.functions.sql import quote_identifier
from rowkeep.session import from_records, new_scratch_path
from rowkeep.warehouse.history import History
from rowkeep.warehouse.load_log import LoadLog
from rowkeep.warehouse.registry import DataSources, Registry
from rowkeep.warehouse.table import Table


class Warehouse:
    """The tables stored under `root`. Supports concurrent readers, but only one writing application at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = storage.qualify_path(spark, root).rstrip("/")
        self.log = LoadLog(spark, f"{self.root}/control/load_log")
        self.registry = Registry(Table(spark, f"{self.root}/control/table_registry"))
        self.data_sources = DataSources(
            Table(spark, f"{self.root}/control/data_sources")
        )
        # Reuse Table instances, since each one caches its position in the manifest journal.
        self._open = cache(partial(Table, spark))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch folder, for trial runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with no cached state, as a new application would see it."""
        return Warehouse(self.spark, self.root)

    def tables(self) -> DataFrame:
        """Return the `schema_name` (stg or psa) and `table_name` of every staging and history table."""
        records = [
            (layer, name) for layer in ("stg", "psa") for name in self._names(layer)
        ]
        return from_records(
            self.spark, records, "schema_name STRING, table_name STRING"
        )

    def create_views(self) -> None:
        """Register the current snapshot of every staging and history table as a temporary view of the same name."""
        for layer, get_table in (("stg", self.stage), ("psa", self.history)):
            for name in self._names(layer):
                get_table(name).read().createOrReplaceTempView(quote_identifier(name))

    def stage(self, name: str) -> Table:
        """Return the table with a feed's latest extract. Writes are visible immediately so promotion can read them."""
        return self._open(self._path("stg", name))

    def history(self, name: str) -> History:
        folders = (
            f"{self._path('psa', name)}/{table}"
            for table in ("versions", "expiries", "replaced")
        )
        tables = (self._open(folder, self.log.is_complete) for folder in folders)
        return History(name, self.log, *tables, archive=self.archive(name))

    def file_ledger(self, history_name: str) -> Table:
        """Return the table of files loaded into a history or rejected. It commits atomically with the history."""
        return self._committed_table("files", history_name)

    def backlog(self, history_name: str) -> Table:
        """Return the table of staged records awaiting a merge, kept because their source files may no longer exist."""
        return self._committed_table("backlog", history_name)

    def quarantine(self, history_name: str) -> Table:
        """Return the table of records rejected from a history, with their source file and rejection reason."""
        return self._committed_table("quarantine", history_name)

    def archive(self, history_name: str) -> Table:
        """Return the table of old versions archived from a history."""
        return self._committed_table("archive", history_name)

    def derived(self, name: str) -> Table:
        """Return a table that a batch job or stream derives from other tables."""
        return self._open(self._path("derived", name))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream `name`."""
        return self._path("checkpoints", name)

    def _names(self, layer: str) -> list[str]:
        return [
            storage.decode_folder_name(folder.base_name)
            for folder in storage.list_folder(f"{self.root}/{layer}")
        ]

    def _committed_table(self, layer: str, name: str) -> Table:
        return self._open(self._path(layer, name), self.log.is_complete)

    def _path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{storage.encode_folder_name(name)}"
