"""JSON serialization of rows and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json
from pyspark.sql.types import BinaryType, StructType

from rowkeep.functions.sql import quote_identifier
from rowkeep.functions.text import MILLISECOND_DIGITS, format_value_sql


def json_options(fraction_digits: int) -> dict[str, str]:
    """Return `to_json` options that keep nulls and write ISO 8601 timestamps, regardless of session settings."""
    timestamp_format = "yyyy-MM-dd'T'HH:mm:ss." + "S" * fraction_digits
    return {
        "ignoreNullFields": "false",
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": timestamp_format + "XXX",
        "timeZone": "UTC",
    }


def row_to_json(
    schema: StructType, fraction_digits: int = MILLISECOND_DIGITS
) -> Column:
    """Serialize a row as a JSON object in column order, with explicit nulls, ISO dates and binary as `0x` hex."""
    field_exprs = [
        (
            f"{format_value_sql(quote_identifier(field.name), field.dataType)} AS {quote_identifier(field.name)}"
            if isinstance(field.dataType, BinaryType)
            else quote_identifier(field.name)
        )
        for field in schema
    ]
    return to_json(
        F.expr(f"struct({', '.join(field_exprs)})"), json_options(fraction_digits)
    )


def json_string_sql(expr: str) -> str:
    """Return SQL that serializes the string expression `expr` as a quoted, escaped JSON string."""
    return f"btrim(to_json(array({expr})), '[]')"
