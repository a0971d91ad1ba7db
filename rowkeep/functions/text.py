"""Canonical string formatting of values, used for hash inputs and audit output.

Formatting is independent of session settings. Integers, decimals, bits, dates, `datetime` values and row versions match
SQL Server's output; floating-point numbers and `money` do not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowkeep.functions.sql import quote_identifier

MILLISECOND_DIGITS = 3
MICROSECOND_DIGITS = 6


def _format_timestamp_sql(expr: str, fraction_digits: int) -> str:
    # Avoid date_format: it converts through the session time zone and shifts timestamps that fall in a DST gap.
    unpadded_expr = f"CAST({expr} AS STRING)"
    padded_expr = f"concat({unpadded_expr}, IF(contains({unpadded_expr}, '.'), '00000', '.000000'))"
    return (
        f"substring({padded_expr}, 1, {len('yyyy-MM-dd HH:mm:ss.') + fraction_digits})"
    )


def format_value_sql(
    expr: str, data_type: DataType, fraction_digits: int = MILLISECOND_DIGITS
) -> str:
    """Return SQL that formats `expr` as a string. Nulls are preserved; fractional seconds are truncated, not rounded."""
    match data_type:
        case StringType():
            return expr
        case BooleanType():
            return f"CAST(CAST({expr} AS INT) AS STRING)"
        case TimestampNTZType():
            return _format_timestamp_sql(expr, fraction_digits)
        case TimestampType():
            utc_expr = f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({expr}) * INTERVAL '0.000001' SECOND"
            return _format_timestamp_sql(utc_expr, fraction_digits)
        case BinaryType():
            return f"concat('0x', hex({expr}))"
        case ArrayType() | MapType() | StructType():
            return f"to_json({expr})"
        case _:
            # Unlike CAST in non-ANSI mode, try_cast never formats a decimal in scientific notation.
            return f"try_cast({expr} AS STRING)"


def format_column(
    field: StructField, fraction_digits: int = MILLISECOND_DIGITS
) -> Column:
    """Format a column as strings, e.g. `1` or `0`, `-0.50`, `2024-03-01 08:30:00.250`, `0x00000000000007D1`."""
    return F.expr(
        format_value_sql(quote_identifier(field.name), field.dataType, fraction_digits)
    )


def format_datetime(
    column_name: str, fraction_digits: int = MILLISECOND_DIGITS
) -> Column:
    """Format a TIMESTAMP_NTZ column as `yyyy-MM-dd HH:mm:ss.SSS`. Supports years 1 to 9999."""
    return F.expr(_format_timestamp_sql(quote_identifier(column_name), fraction_digits))


def format_rowversion(column_name: str) -> Column:
    """Format an 8-byte row version as `0x` followed by 16 uppercase hex digits."""
    return F.expr(f"concat('0x', lpad(hex({quote_identifier(column_name)}), 16, '0'))")
