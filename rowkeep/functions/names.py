"""Table naming conventions for feeds. A feed is either a vendor process or a database table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, upper

STAGE_PREFIX = "STG"
HISTORY_PREFIX = "PSA"


def table_name(prefix: str, vendor: str, process: str) -> str:
    return f"{prefix}_{vendor}_{process}".upper()


def table_name_column(prefix: str, vendor_col: str, process_col: str) -> Column:
    """Column equivalent of `table_name`, built from `vendor_col` and `process_col`. Null if either value is null."""
    return upper(concat(lit(f"{prefix}_"), vendor_col, lit("_"), process_col))
