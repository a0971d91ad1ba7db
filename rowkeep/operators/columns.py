"""Schema-driven column projections and type conversions."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowkeep.functions.parsing import parse_as
from rowkeep.functions.sql import quote_identifier
from rowkeep.functions.text import format_datetime, format_rowversion, format_column

DATE_COLUMN_PATTERN = "DATE|_DT|TIMESTAMP"

# The range of full days representable as 64-bit nanosecond timestamps, as used by pandas and many reporting tools.
NANOSECOND_DATE_RANGE = (date(1677, 9, 22), date(2262, 4, 10))


def normalize_columns(df: DataFrame, row_versions: Collection[str] = ()) -> DataFrame:
    """Format TIMESTAMP_NTZ and binary `row_versions` columns as strings for portability; leave the rest unchanged."""
    formatted = {
        field.name: format_datetime(field.name)
        for field in df.schema
        if field.dataType == TimestampNTZType()
    }
    for name in row_versions:
        if df.schema[name].dataType == BinaryType():
            formatted[name] = format_rowversion(name)
    return df.withColumns(formatted)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform `df` to a target schema, matching column names case-insensitively.

    Missing columns are filled with null, and values are formatted as strings where the target is a string column. A
    hex row version is decoded to bytes where the target is binary. Columns not in the target schema raise an error,
    since dropping them would silently lose data.
    """
    target_types = {field.name.lower(): field.dataType for field in schema}
    if extra_cols := [name for name in df.columns if name.lower() not in target_types]:
        raise ValueError(
            f"The table has no columns {extra_cols}; it has {schema.names}"
        )
    converted = {}
    for field in df.schema:
        target_type, name = target_types[field.name.lower()], quote_identifier(
            field.name
        )
        if target_type == StringType() != field.dataType:
            converted[field.name] = format_column(field)
        elif (field.dataType, target_type) == (StringType(), BinaryType()):
            converted[field.name] = expr(
                f"to_binary(regexp_replace({name}, '^0x', ''), 'hex')"
            )
    return (df.withColumns(converted) if converted else df).to(schema)


def resolve_stored_schema(schema: StructType, stored_schema: StructType) -> StructType:
    """Return `schema`, taking each field's name casing and type from `stored_schema` where it exists there."""
    stored_fields = {field.name.lower(): field for field in stored_schema}
    return StructType(
        [stored_fields.get(field.name.lower(), field) for field in schema]
    )


def coerce_datetimes(
    df: DataFrame,
    name_pattern: str = DATE_COLUMN_PATTERN,
    date_range: tuple[date, date] = NANOSECOND_DATE_RANGE,
) -> DataFrame:
    """Cast date and timestamp columns, and string columns whose name matches `name_pattern`, to TIMESTAMP_NTZ.

    Strings that are not valid timestamps become null, as do values outside `date_range`.
    """
    timestamp_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, DateType | TimestampNTZType | TimestampType):
            timestamp_cols[field.name] = expr(
                f"CAST({quote_identifier(field.name)} AS TIMESTAMP_NTZ)"
            )
        elif field.dataType == StringType() and re.search(
            name_pattern, field.name, re.IGNORECASE
        ):
            timestamp_cols[field.name] = parse_as(field.name, TimestampNTZType())
    in_range = f"BETWEEN DATE '{date_range[0]}' AND DATE '{date_range[1]}'"
    return df.withColumns(timestamp_cols).withColumns(
        {
            name: expr(
                f"IF(CAST({quote_identifier(name)} AS DATE) {in_range}, {quote_identifier(name)}, NULL)"
            )
            for name in timestamp_cols
        }
    )
