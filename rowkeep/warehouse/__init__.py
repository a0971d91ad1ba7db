"""The target warehouse: staging, history and control tables stored as Parquet folders under a single root."""

from rowkeep.warehouse.history import History, MergeCounts
from rowkeep.warehouse.load_log import Load, LoadLog
from rowkeep.warehouse.registry import DataSources, Feed, Registration, Registry
from rowkeep.warehouse.table import Table
from rowkeep.warehouse.warehouse import Warehouse

__all__ = [
    "DataSources",
    "Feed",
    "History",
    "Load",
    "LoadLog",
    "MergeCounts",
    "Registration",
    "Registry",
    "Table",
    "Warehouse",
]
