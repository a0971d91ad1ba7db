"""Map the column types used in source catalogs and configurations to Spark types."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

# SQL Server's type names for the counter that changes on every row update. Neither is a date/time type.
ROW_VERSION_TYPES = ("timestamp", "rowversion")
DECIMAL_TYPES = ("decimal", "numeric")

# SQL Server's tinyint ranges from 0 to 255, which would overflow Spark's signed tinyint.
_FIXED_TYPES = {
    "bit": BooleanType(),
    "tinyint": ShortType(),
    "smallint": ShortType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "smallmoney": DecimalType(10, 4),
    "money": DecimalType(19, 4),
    "real": FloatType(),
    "float": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "datetime2": TimestampNTZType(),
    "binary": BinaryType(),
    "varbinary": BinaryType(),
}


def spark_type(
    data_type: str, precision: int | None = None, scale: int | None = None
) -> DataType:
    """Return the Spark type for a source column type. Unmapped types fall back to string."""
    if data_type in DECIMAL_TYPES:
        return DecimalType(18 if precision is None else precision, scale or 0)
    return _FIXED_TYPES.get(data_type, StringType())
