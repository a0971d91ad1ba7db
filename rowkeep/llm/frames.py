"""DataFrame helpers shared by the operators: document keys, checkpointing and skew-aware joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from rowkeep.functions.sql import quote_identifier
from rowkeep.session import with_default_settings, materialize, temporary_folder

# Composite key of a document. `variant` distinguishes different texts that incorrectly share an id.
DOCUMENT_KEY_COLUMNS = ("doc_id", "variant")

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_HOT_KEY_ROWS = 200

type Save = Callable[[DataFrame], DataFrame]


def column(name: str) -> Column:
    return col(quote_identifier(name))


def text_or_empty(text_col: str) -> Column:
    return coalesce(column(text_col).cast("string"), lit(""))


def document_key_exprs(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the expressions that derive `DOCUMENT_KEY_COLUMNS` from the caller's id and text columns."""
    return {
        "doc_id": column(id_col).cast("long"),
        "variant": F.hash(text_or_empty(text_col)),
    }


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `DOCUMENT_KEY_COLUMNS` and `text` from the rows with a non-null id."""
    key_cols = [
        expr.alias(name) for name, expr in document_key_exprs(id_col, text_col).items()
    ]
    return docs.select(*key_cols, text_or_empty(text_col).alias("text")).filter(
        "doc_id IS NOT NULL"
    )


def join_results(
    rows: DataFrame, results: DataFrame, key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `results` onto `rows`; unmatched rows get nulls.

    `key_exprs` maps each join key in `results` to an expression over `rows`. The columns of `rows` are aliased during
    the join to avoid name collisions.
    """
    result_cols = [name for name in results.columns if name not in key_exprs]
    alias_to_name = {
        f"_{i}": name
        for i, name in enumerate(rows.columns)
        if name.lower() not in result_cols
    }
    aliased_cols = [column(name).alias(alias) for alias, name in alias_to_name.items()]
    joined_df = rows.select(
        *aliased_cols, *(expr.alias(name) for name, expr in key_exprs.items())
    ).join(results, list(key_exprs), "left")
    return joined_df.select(
        *(col(alias).alias(name) for alias, name in alias_to_name.items()), *result_cols
    )


def aggregate_for_skew_join(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate `rows` by `keys` so that the result can be joined back to data with hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The keys are
    therefore returned as aggregates, which prevents the join from reusing the aggregation's partitioning.
    """
    grouped = rows.groupBy(*(col(key).alias(f"_{key}") for key in keys))
    return grouped.agg(*(first(key).alias(key) for key in keys), *aggregates).drop(
        *(f"_{key}" for key in keys)
    )


def find_hot_keys(rows: DataFrame, key: Column) -> list:
    """Return the values of `key` with more rows than an average shuffle partition. There are fewer than partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = dict(
        rows.select(key.alias("key"))
        .rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    return [
        value
        for value, count in key_counts.items()
        if count > max(avg_partition_rows, _MIN_HOT_KEY_ROWS)
    ]


def hash_fraction(*values: Column | str) -> Column:
    """Hash `values` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def hash_sample(rows: DataFrame, id_col: str, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` rows with the lowest id hashes. Only about twice that many rows are sorted."""
    sampling_key = hash_fraction(id_col)
    return (
        rows.filter(sampling_key * rows.count() < 2 * sample_size)
        .orderBy(sampling_key)
        .limit(sample_size)
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already configures a limit.

    Several copies of each batch are held off-heap. The setting is not restored, because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 << 20)


def save(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to shared storage and read them back. Upstream shuffle files are released immediately."""
    limit_arrow_batch_size(rows.sparkSession)
    with with_default_settings(rows.sparkSession, _LOW_DISK_CONF):
        return materialize(rows, path)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[Save]:
    """Yield a function that checkpoints intermediate results. The checkpoints are deleted when the context exits."""
    with temporary_folder(spark, "steps") as checkpoint_dir:
        yield lambda rows: save(rows, f"{checkpoint_dir}/{uuid.uuid4().hex}")
