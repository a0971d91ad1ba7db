"""Spark session helpers and scratch space on the cluster's shared storage."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowkeep import storage

# By default, Spark launches one task per file in a micro-batch just to look up the file's size.
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RECOMMENDED_SETTINGS = {
    LISTING_PARALLELISM_CONF: "64",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Reuse generated code: loads repeat the same few dozen query plans, and streams run them in separate sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_scoped_root: ContextVar[str | None] = ContextVar("scoped_root", default=None)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("rowkeep").config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are unset in the session. Streams keep the settings they start with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return spark.sparkContext.defaultParallelism


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under `spark.checkpoint.dir`, which survives executor loss.

    The setting is optional only in local mode, where the fallback is a temp directory removed when Python exits.
    """
    root = (
        _scoped_root.get()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not (root or is_local_mode(spark)):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return storage.resolve_path(
        storage.qualify_path(spark, root or _get_local_scratch_root()),
        f"{label}-{uuid.uuid4().hex}",
    )


@cache
def _get_local_scratch_root() -> str:
    root = tempfile.mkdtemp(prefix="rowkeep-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return root


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it on exit. Works on any file system that Spark can write to."""
    folder = new_scratch_path(spark, label)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the block. Use for work returning no DataFrame."""
    with temporary_folder(spark, "scope") as folder:
        token = _scoped_root.set(folder)
        try:
            yield
        finally:
            _scoped_root.reset(token)


def materialize(
    rows: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet directory and read them back, computing them once and truncating their lineage."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits. Lineage is preserved, so partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[Result](
    spark: SparkSession,
    steps: Sequence[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent steps in a thread pool, so that one step's stages can use the cores another leaves idle."""
    with ThreadPoolExecutor(max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def to_arrow_table(records: Iterable[Sequence], schema: StructType) -> pa.Table:
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def from_records(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from records held on the driver, such as a run summary.

    Converting through Arrow gives the optimizer accurate size statistics and needs no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(records, schema), schema)
