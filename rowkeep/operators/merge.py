"""SCD Type 2 history merge: append new and changed rows, and expire the versions they supersede.

| Incoming row                            | Result                                                |
| --------------------------------------- | ----------------------------------------------------- |
| Its key has no current version          | Appended                                              |
| It matches a current version            | Ignored, so reloading the same rows is idempotent     |
| Its content differs                     | Appended; every current version of the key expires    |
| It matches an expired version (A, B, A) | Appended as a third version                           |
| Its key is missing from the batch       | No change; the latest version stays current           |

Rows are joined on their key columns rather than `record_uid`, which can collide across keys in the plain digest style.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rowkeep.functions.digests import DigestStyle, record_hash, record_uid, version_uid
from rowkeep.functions.sql import identifier_list, quote_identifiers
from rowkeep.operators.ordering import SkewAwareWindow
from rowkeep.operators.sieve import prefiltered_join
from rowkeep.operators.skew import HotKeys

SYSTEM_COLUMNS = StructType(
    [
        StructField("version_uid", StringType()),
        StructField("record_uid", StringType()),
        StructField("record_hash", StringType()),
        StructField("data_source_id", LongType()),
        StructField("load_id", LongType()),
        StructField("load_seq", LongType()),
        StructField("is_current", IntegerType()),
    ]
)
VERSION_ORDER = ("load_id", "load_seq")


def get_stored_names(columns: Sequence[str]) -> dict[str, str]:
    """Map source columns to their history table names, prefixing `source_` to any that collide with a system column."""
    stored_names = {}
    reserved_names = {*SYSTEM_COLUMNS.names, *map(str.lower, columns)}
    for name in columns:
        stored_names[name] = name
        while (
            name.lower() in SYSTEM_COLUMNS.names
            and stored_names[name].lower() in reserved_names
        ):
            stored_names[name] = f"source_{stored_names[name]}"
    return stored_names


def with_stored_names(df: DataFrame) -> DataFrame:
    renames = {
        name: stored_name
        for name, stored_name in get_stored_names(df.columns).items()
        if name != stored_name
    }
    return df.withColumnsRenamed(renames) if renames else df


@dataclass(frozen=True)
class RecordSpec:
    """The record definition of a history table: source columns in table order, key columns and digest style.

    Without a key, a record is identified by its full content, so the history is a set of distinct records.
    """

    columns: StructType
    keys: tuple[str, ...] = ()
    digest: DigestStyle = DigestStyle.FRAMED

    def __post_init__(self) -> None:
        if unknown_keys := [key for key in self.keys if key not in self.columns.names]:
            raise ValueError(
                f"Key columns {unknown_keys} are not among {self.columns.names}"
            )
        if reserved_names := [
            name for name in self.columns.names if name.lower() in SYSTEM_COLUMNS.names
        ]:
            raise ValueError(
                f"Histories use the names {reserved_names} themselves; `RecordSpec.of_source` renames them"
            )
        if not self.keys and self.digest != DigestStyle.FRAMED:
            raise ValueError(
                "Records without a key are told apart by their digest, which must be framed"
            )

    @classmethod
    def of_source(
        cls,
        schema: StructType,
        keys: Sequence[str],
        digest: DigestStyle = DigestStyle.FRAMED,
    ) -> RecordSpec:
        """Build a spec, renaming reserved columns with `get_stored_names`. Keyless specs always use framed digests."""
        stored_names = get_stored_names(schema.names)
        stored_schema = StructType(
            [
                StructField(
                    stored_names[field.name], field.dataType, True, field.metadata
                )
                for field in schema
            ]
        )
        return cls(
            stored_schema,
            tuple(stored_names.get(key, key) for key in keys),
            digest if keys else DigestStyle.FRAMED,
        )

    @property
    def key_fields(self) -> list[StructField]:
        """The key columns in table order, which is the order that digests use."""
        return [field for field in self.columns if field.name in self.keys]

    @property
    def identity(self) -> list[str]:
        """The columns that identify a record across its versions."""
        return list(self.keys) or ["record_uid"]


def add_digests(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Add `record_hash` and `record_uid`. Columns outside `spec`, such as a file name, are not hashed."""
    hashed_df = df.withColumn("record_hash", record_hash(spec.columns, spec.digest))
    return hashed_df.withColumn(
        "record_uid",
        (
            record_uid(spec.key_fields, spec.digest)
            if spec.keys
            else hashed_df.record_hash
        ),
    )


def as_single_batch(df: DataFrame) -> DataFrame:
    """Mark each row as the first and current version of its key in the load. Keys must be unique."""
    return df.selectExpr("*", "1L AS load_seq", "1 AS is_current")


def replay_batches(df: DataFrame, window: SkewAwareWindow) -> DataFrame:
    """Compute in one pass the versions that merging multiple batches sequentially would produce.

    `df` must have digests and at most one row per key and batch. Consecutive duplicates within a key are dropped.
    `load_seq` starts at 1 for each key and increases, and the last remaining row has `is_current` 1.
    """
    lagged_df = window.annotate(df, previous=["record_hash"], totals={"load_seq": "1"})
    return flag_latest_as_current(
        lagged_df.filter("NOT record_hash <=> previous.record_hash").drop("previous"),
        window,
    )


def flag_latest_as_current(
    versions_df: DataFrame, window: SkewAwareWindow
) -> DataFrame:
    """Set `is_current` to 1 on each key's latest version and to 0 on all others."""
    with_next_df = window.annotate(versions_df, following=window.order[:1])
    return with_next_df.withColumn(
        "is_current", expr("IF(following IS NULL, 1, 0)")
    ).drop("following")


def add_system_columns(
    batch_df: DataFrame, spec: RecordSpec, load_id: int, data_source_id: int | None
) -> DataFrame:
    """Add the remaining system columns after `as_single_batch` or `replay_batches`, and move them all to the front."""
    data_columns = [
        name for name in batch_df.columns if name not in SYSTEM_COLUMNS.names
    ]
    return (
        batch_df.withColumns(
            {
                "load_id": lit(load_id).cast("long"),
                "data_source_id": lit(data_source_id).cast("long"),
            }
        )
        .withColumn("version_uid", version_uid(spec.key_fields))
        .selectExpr(*quote_identifiers([*SYSTEM_COLUMNS.names, *data_columns]))
    )


def add_history_columns(
    df: DataFrame, spec: RecordSpec, load_id: int, data_source_id: int | None
) -> DataFrame:
    """Convert source rows with unique keys into the current versions of one load."""
    return add_system_columns(
        as_single_batch(add_digests(df, spec)), spec, load_id, data_source_id
    )


def get_current_rows(history_df: DataFrame) -> DataFrame:
    return history_df.filter("is_current = 1")


def lookup_current(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Return the current versions of the keys in `batch_df`.

    `at_most` is an upper bound on the batch's row count; passing it avoids shuffling the rest of the history.
    `hot_keys` identifies keys with many current versions, which occur only in a corrupted history.
    """

    def semi_join(current_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if hot_keys and hot_keys.rows:
            return hot_keys.join(
                current_df, keys_df, "left_semi", scatter_by=VERSION_ORDER
            )
        return current_df.join(keys_df, list(keys), "left_semi")

    return prefiltered_join(
        get_current_rows(history_df),
        batch_df.selectExpr(*quote_identifiers(keys)),
        at_most,
        semi_join,
        keeps_others=False,
    )


def filter_new_or_changed(
    batch_df: DataFrame, current_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows of `batch_df` that duplicate a current version.

    Only a key's first row in the load is compared, since only that row directly follows the stored versions.
    """
    join_columns = quote_identifiers([*keys, "record_hash"])
    stored_df = current_df.selectExpr(*join_columns).distinct()
    is_unchanged = " AND ".join(
        [
            "batch.load_seq = 1",
            *(f"batch.{name} = stored.{name}" for name in join_columns),
        ]
    )
    return batch_df.alias("batch").join(
        stored_df.alias("stored"), expr(is_unchanged), "left_anti"
    )


def find_superseded_versions(
    history_df: DataFrame,
    appended_df: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Return the `version_uid` of every current version that an appended row supersedes."""
    return lookup_current(history_df, appended_df, keys, hot_keys, at_most).select(
        "version_uid"
    )


def expire_versions(
    history_df: DataFrame, expired_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Set `is_current` to 0 on the versions whose `version_uid` is in `expired_df`.

    The IDs in `expired_df` must be unique. `at_most` is an upper bound on their count, if known.
    """

    def mark_expired(versions_df: DataFrame, expired_ids_df: DataFrame) -> DataFrame:
        joined_df = versions_df.join(
            expired_ids_df.toDF("_expired_uid"),
            expr("version_uid = _expired_uid"),
            "left",
        )
        return joined_df.withColumn(
            "is_current", expr("IF(_expired_uid IS NULL, is_current, 0)")
        ).drop("_expired_uid")

    return prefiltered_join(
        history_df,
        expired_df.select("version_uid"),
        at_most,
        mark_expired,
        keeps_others=True,
    )


def exclude_versions(
    history_df: DataFrame, expired_df: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Drop the versions whose `version_uid` is in `expired_df`."""

    def anti_join(versions_df: DataFrame, expired_ids_df: DataFrame) -> DataFrame:
        return versions_df.join(expired_ids_df, "version_uid", "left_anti")

    return prefiltered_join(
        history_df,
        expired_df.select("version_uid"),
        at_most,
        anti_join,
        keeps_others=True,
    )


def merge_history(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the full merged history, for callers that write it themselves. Both inputs must have system columns."""
    appended_df = filter_new_or_changed(
        batch_df, lookup_current(history_df, batch_df, keys), keys
    )
    expired_df = find_superseded_versions(history_df, appended_df, keys)
    return expire_versions(history_df, expired_df).unionByName(
        appended_df, allowMissingColumns=True
    )


def preview_merge(
    history_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    version_id_column: str = "version_uid",
) -> DataFrame:
    """Dry-run the merge and report the action for each row of `batch_df`, which must have digests and unique keys.

    Returns the key, `record_hash`, `action` (NEW, CHANGED or UNCHANGED), `current_versions`, `versions_to_expire`
    and `latest_version_id`, which is the `version_id_column` value of the key's latest current version.
    """
    incoming_df = batch_df.selectExpr(*quote_identifiers(keys), "record_hash")
    stored_df = get_current_rows(history_df).selectExpr(
        *quote_identifiers(keys),
        "record_hash AS _stored_hash",
        f"struct({identifier_list(VERSION_ORDER)}, {identifier_list([version_id_column])} AS id) AS _stored",
    )
    comparison_df = (
        HotKeys.find(stored_df, keys)
        .join(stored_df, incoming_df, "inner", scatter_by=["_stored"])
        .groupBy(*quote_identifiers(keys))
        .agg(
            expr("count(*) AS _versions"),
            expr("bool_or(_stored_hash = record_hash) AS _is_same"),
            expr("max(_stored).id AS latest_version_id"),
        )
    )
    return incoming_df.join(comparison_df, list(keys), "left").selectExpr(
        *quote_identifiers(keys),
        "record_hash",
        "CASE WHEN _versions IS NULL THEN 'NEW' WHEN _is_same THEN 'UNCHANGED' ELSE 'CHANGED' END AS action",
        "coalesce(_versions, 0) AS current_versions",
        "IF(NOT _is_same, _versions, 0) AS versions_to_expire",
        "latest_version_id",
    )
