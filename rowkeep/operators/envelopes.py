"""JSON envelopes: a fixed staging schema that supports any source table and tolerates schema evolution."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline
from pyspark.sql.types import (
    BinaryType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowkeep.functions.json import row_to_json
from rowkeep.functions.sql import quote_identifier
from rowkeep.functions.text import MILLISECOND_DIGITS
from rowkeep.functions.types import DECIMAL_TYPES
from rowkeep.operators.catalog import Descriptor, table_schema

ENVELOPE_SCHEMA = StructType(
    [
        StructField("change_dt", TimestampNTZType()),
        StructField("metadata", StringType()),
        StructField("record", StringType()),
    ]
)


def pack_envelopes(
    df: DataFrame, fraction_digits: int = MILLISECOND_DIGITS
) -> DataFrame:
    """Serialize each row to a JSON `record`, with its load timestamp and an empty `metadata` string."""
    return df.select(
        expr("localtimestamp() AS change_dt"),
        expr("'' AS metadata"),
        row_to_json(df.schema, fraction_digits).alias("record"),
    )


def unpack_envelopes(
    envelopes_df: DataFrame, descriptors: Iterable[Descriptor]
) -> DataFrame:
    """Parse each JSON `record` into the described columns. Malformed records fail the job instead of becoming null.

    Decimals with no precision or scale in the catalog are read as DECIMAL(38, 18).
    """
    schema = table_schema(
        (
            column._replace(num_precision=38, num_scale=18)
            if column.data_type in DECIMAL_TYPES
            and None in (column.num_precision, column.num_scale)
            else column
        )
        for column in descriptors
    )
    binary_columns = {field.name for field in schema if field.dataType == BinaryType()}
    json_schema = StructType(
        [
            StructField(
                field.name,
                StringType() if field.name in binary_columns else field.dataType,
            )
            for field in schema
        ]
    )
    parsed_record = from_json("record", json_schema, {"mode": "FAILFAST"})
    # Wrapping the parse in a generator evaluates it once per record, however its columns are used downstream.
    parsed_df = envelopes_df.select(inline(array(parsed_record)))
    return parsed_df.withColumns(
        {
            name: expr(f"unhex(substring({quote_identifier(name)}, 3))")
            for name in binary_columns
        }
    )
