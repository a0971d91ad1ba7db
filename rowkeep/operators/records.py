"""Data quality checks for file feeds: key validation, duplicate detection and control totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct, unhex
from pyspark.sql.types import DataType, NumericType, StringType

from rowkeep.functions.digests import DigestStyle, record_hash
from rowkeep.functions.parsing import full_match_sql, parse_as
from rowkeep.functions.sql import (
    literal,
    identifier_list,
    quote_identifier,
    quote_identifiers,
)
from rowkeep.functions.types import spark_type
from rowkeep.operators.skew import HotKeys
from rowkeep.session import materialize
from rowkeep.sources.files import SOURCE_FILE_NAME, FileScan

KEY_IS_VALID = "OK"
CONFLICTING_KEY = "CONFLICTING_KEY"

_AMOUNT_PATTERN = r"-?[0-9]{1,12}\.[0-9]{2}"
_COUNT_PATTERN = r"[0-9]{1,18}"


@dataclass(frozen=True)
class KeyColumn:
    """A key column of a file feed with its configured type. Non-key columns remain strings."""

    name: str
    data_type: str = "varchar"
    length: int | None = None
    precision: int | None = None
    scale: int | None = None

    @property
    def spark_type(self) -> DataType:
        return spark_type(self.data_type.lower(), self.precision, self.scale)

    @property
    def typed(self) -> Column:
        """The column parsed as its configured type, or null if the value is invalid. A length below 1 is unlimited."""
        return parse_as(self.name, self.spark_type, max(self.length or 0, 0))

    @property
    def misfit(self) -> str:
        """The error code for a value that is invalid for this column's type or length."""
        if self.spark_type == StringType():
            return "TOO_LONG"
        return (
            "NOT_A_NUMBER" if isinstance(self.spark_type, NumericType) else "WRONG_TYPE"
        )


def validate_keys(df: DataFrame, keys: Sequence[KeyColumn]) -> DataFrame:
    """Add the `typed_key` struct and `key_verdict`: NULL_KEY, else the first invalid column's error code, else OK."""
    has_null = " OR ".join(f"{quote_identifier(key.name)} IS NULL" for key in keys)
    error_cases = " ".join(
        f"WHEN typed_key.{quote_identifier(key.name)} IS NULL THEN '{key.misfit}'"
        for key in keys
    )
    return df.withColumn(
        "typed_key", struct(*(key.typed.alias(key.name) for key in keys))
    ).selectExpr(
        "*",
        f"CASE WHEN {has_null} THEN 'NULL_KEY' {error_cases} ELSE '{KEY_IS_VALID}' END AS key_verdict",
    )


def filter_valid_keys(df: DataFrame, keys: Sequence[KeyColumn]) -> DataFrame:
    """Return the records with a valid key, casting the key columns so that `007` and `7` are the same key."""
    typed_df = df.withColumns({key.name: key.typed for key in keys})
    return typed_df.filter(
        " AND ".join(f"{quote_identifier(key.name)} IS NOT NULL" for key in keys)
    )


def deduplicate_file_keys(
    df: DataFrame,
    keys: Sequence[KeyColumn],
    file_columns: Sequence[str] = (SOURCE_FILE_NAME,),
) -> DataFrame:
    """Return one record per file and valid key, with typed keys and `is_conflict` set if its duplicates differ.

    Duplicates are identical if and only if their min and max digests match; both can be pre-aggregated map-side.
    """
    group_columns = [*(key.name for key in keys), *file_columns]
    value_fields = [field for field in df.schema if field.name not in group_columns]
    digest = (
        unhex(record_hash(value_fields, DigestStyle.FRAMED)) if value_fields else lit(0)
    )
    output_columns = [
        (
            quote_identifier(name)
            if name in group_columns
            else f"_record.{quote_identifier(name)}"
        )
        for name in df.columns
    ]
    return (
        filter_valid_keys(df, keys)
        .withColumn("_digest", digest)
        .groupBy(*quote_identifiers(group_columns))
        .agg(
            expr(
                f"any_value(struct({identifier_list(field.name for field in value_fields)})) AS _record"
            ),
            expr("min(_digest) != max(_digest) AS is_conflict"),
        )
        .selectExpr(*output_columns, "is_conflict")
    )


def drop_conflicting_records(deduplicated_df: DataFrame) -> DataFrame:
    """Drop the records that `deduplicate_file_keys` flagged as conflicting."""
    return deduplicated_df.filter("NOT is_conflict").drop("is_conflict")


def rejected_records(
    df: DataFrame,
    keys: Sequence[KeyColumn],
    deduplicated_df: DataFrame,
    file_columns: Sequence[str] = (SOURCE_FILE_NAME,),
) -> DataFrame:
    """Return the raw records whose key is invalid or has a conflict in `deduplicated_df`, with a `reject_reason`."""
    typed_key = f"struct({identifier_list(key.name for key in keys)}) AS typed_key"
    conflicts_df = deduplicated_df.filter("is_conflict").selectExpr(
        *file_columns, typed_key, "is_conflict"
    )
    # Joining on the struct reshuffles both sides, so adaptive execution can split a skewed key that dominates a file.
    return (
        validate_keys(df, keys)
        .join(conflicts_df, [*file_columns, "typed_key"], "left")
        .filter(f"is_conflict OR key_verdict != '{KEY_IS_VALID}'")
        .selectExpr(
            *quote_identifiers(df.columns),
            f"IF(is_conflict, '{CONFLICTING_KEY}', key_verdict) AS reject_reason",
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[KeyColumn]) -> DataFrame:
    """Return the valid keys that are duplicated within a file, with `records`, `variants` and `is_conflict`."""
    variants_df = (
        filter_valid_keys(df, keys)
        .groupBy(*quote_identifiers(df.columns))
        .agg(expr("count(*) AS _copies"))
    )
    return (
        variants_df.groupBy(
            SOURCE_FILE_NAME, *quote_identifiers(key.name for key in keys)
        )
        .agg(expr("sum(_copies) AS records"), expr("count(*) AS variants"))
        .filter("records > 1")
        .selectExpr("*", "variants > 1 AS is_conflict")
    )


def validate_control_totals(
    scan: FileScan, label: str, count: str, amount: str, total_label: str = "TOTAL"
) -> DataFrame:
    """Reconcile each well-formed file with its trailer: the last record, if its `label` column equals `total_label`.

    The trailer declares the record count in the `count` column and the sum of the `amount` column. Returns
    `records`, `declared_records`, `amount_sum`, `declared_sum` and a `verdict`: NO_TOTAL, COUNT_DIFFERS,
    SUM_DIFFERS or OK. The scan must not skip the files' last records.
    """

    def parse_number_sql(name: str, pattern: str, data_type: str) -> str:
        return f"IF({full_match_sql(quote_identifier(name), pattern)}, try_cast({quote_identifier(name)} AS {data_type}), NULL)"

    records_df = scan.records(
        "record_no = records AS _is_last", keep_empty_files=True
    ).selectExpr(
        SOURCE_FILE_NAME,
        f"IF(_is_last, {quote_identifier(label)} <=> {literal(total_label)}, _is_last) AS is_total",
        f"{parse_number_sql(count, _COUNT_PATTERN, 'BIGINT')} AS count",
        f"{parse_number_sql(amount, _AMOUNT_PATTERN, 'DECIMAL(18, 2)')} AS amount",
    )
    return (
        records_df.groupBy(SOURCE_FILE_NAME)
        .agg(
            expr("count_if(NOT is_total) AS records"),
            expr("max(count) FILTER (WHERE is_total) AS declared_records"),
            expr("coalesce(sum(amount) FILTER (WHERE NOT is_total), 0) AS amount_sum"),
            expr("sum(amount) FILTER (WHERE is_total) AS declared_sum"),
            expr("bool_or(is_total) AS has_total"),
        )
        .selectExpr(
            "* EXCEPT (has_total)",
            """CASE
                WHEN has_total IS NOT TRUE THEN 'NO_TOTAL'
                WHEN NOT records <=> declared_records THEN 'COUNT_DIFFERS'
                WHEN NOT amount_sum <=> declared_sum THEN 'SUM_DIFFERS'
                ELSE 'OK'
            END AS verdict""",
        )
    )


def describe_file_columns(feeds_df: DataFrame) -> DataFrame:
    """Build column descriptors for file feed tables from one row per feed with its `columns` and configured `keys`.

    `keys` is an array of structs of `name`, `data_type` and `length`; other input columns are passed through. The file
    name column comes first. Types are not inferred, so all non-key columns are `varchar`.
    """
    passthrough_columns = quote_identifiers(
        name for name in feeds_df.columns if name not in ("columns", "keys")
    )
    column_names = f"array_prepend(columns, '{SOURCE_FILE_NAME.upper()}')"
    key_ordinal = "nullif(array_position(transform(keys, key -> lower(key.name)), lower(column_name)), 0)"
    return (
        feeds_df.selectExpr(
            *passthrough_columns,
            "keys",
            f"posexplode({column_names}) AS (position, column_name)",
        )
        .selectExpr("*", f"CAST({key_ordinal} AS INT) AS key_ordinal")
        .selectExpr(
            *passthrough_columns,
            "position + 1 AS column_id",
            "column_name",
            "coalesce(element_at(keys, key_ordinal).data_type, 'varchar') AS data_type",
            "coalesce(element_at(keys, key_ordinal).length, 0) AS max_length",
            "0 AS num_precision",
            "0 AS num_scale",
            "key_ordinal",
        )
    )


def resent_files(
    files_df: DataFrame, partition_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Find non-empty files whose `content` duplicates an earlier file, by `order`, with the same `partition_columns`.

    Returns those columns, `file_name`, `original_name`, `size_bytes` and the number of `copies`, original included.
    Contents are read once and compared by size and SHA-256, so they are never shuffled.
    """
    passthrough_columns = quote_identifiers(
        dict.fromkeys([*partition_columns, "file_name", *order])
    )
    checksums_df = materialize(
        files_df.selectExpr(
            *passthrough_columns,
            "CAST(octet_length(content) AS BIGINT) AS size_bytes",
            "sha2(content, 256) AS digest",
        )
    ).filter("size_bytes > 0")
    group_columns = [*partition_columns, "size_bytes", "digest"]
    sort_key = f"struct({identifier_list(order)})"
    originals_df = (
        checksums_df.groupBy(*quote_identifiers(group_columns))
        .agg(
            expr(f"min({sort_key}) AS _first"),
            expr(f"min_by(file_name, {sort_key}) AS original_name"),
            expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    duplicates_df = (
        HotKeys.find(checksums_df, group_columns)
        .join(checksums_df, originals_df, "inner", scatter_by=order)
        .filter(f"{sort_key} != _first")
    )
    return duplicates_df.selectExpr(
        *quote_identifiers(partition_columns),
        "file_name",
        "original_name",
        "size_bytes",
        "copies",
    )
