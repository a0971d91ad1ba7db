"""Strict parsing of strings from files and forms. Invalid values become null instead of raising or rolling over."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from rowkeep.functions.sql import literal, literal_list, quote_identifier

# Missing-value markers written by spreadsheets and export tools, matched in full. Same as pandas' default NA values.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_ISO_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
)
_US_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"


def full_match_sql(expr: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether `expr` fully matches `pattern`. A trailing newline is not ignored."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({expr} RLIKE {literal(anchored_pattern)})"


def nullify_markers_sql(expr: str) -> str:
    """Return SQL that replaces null markers in `expr` with null."""
    return f"IF({expr} IN ({literal_list(NULL_MARKERS)}), NULL, {expr})"


def _parse_timestamp_sql(expr: str) -> str:
    expr = f"trim({expr})"
    return f"""try_cast(CASE
        WHEN {full_match_sql(expr, _ISO_TIMESTAMP_PATTERN)} THEN {expr}
        WHEN {full_match_sql(expr, _US_DATE_PATTERN)} THEN regexp_replace({expr}, {literal(_US_DATE_PATTERN)}, '$3-$1-$2')
    END AS TIMESTAMP_NTZ)"""


def parse_as(
    column_name: str, data_type: DataType, max_length: int | None = None
) -> Column:
    """Parse a string column as `data_type`, returning null where the conversion would be lossy or ambiguous.

    Numbers may have a sign and surrounding spaces. `007` parses as 7, but `7.5` is not a valid integer. Strings longer
    than `max_length` code points become null instead of being truncated. Dates and timestamps must be ISO 8601 without
    a time zone, or `MM/dd/yyyy`.
    """
    expr = quote_identifier(column_name)
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return F.expr(
                f"IF(length({expr}) <= {max_length}, {expr}, NULL)"
                if max_length
                else expr
            )
        case IntegralType():
            return F.expr(
                f"IF({full_match_sql(expr, _INTEGER_PATTERN)}, {cast_expr}, NULL)"
            )
        case DecimalType(scale=scale):
            decimal_pattern = rf" *[+-]?[0-9]*(\.[0-9]{{0,{scale}}}0*)? *"
            return F.expr(
                f"IF({full_match_sql(expr, decimal_pattern)}, {cast_expr}, NULL)"
            )
        case TimestampNTZType():
            return F.expr(_parse_timestamp_sql(expr))
        case DateType():
            timestamp = F.expr(_parse_timestamp_sql(expr))
            return when(
                timestamp == timestamp.cast("date").cast("timestamp_ntz"),
                timestamp.cast("date"),
            )
        case _:
            return F.expr(cast_expr)
