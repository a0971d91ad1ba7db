"""Data profiling for untyped feed columns, to help choose keys, data types and lengths."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from rowkeep.functions.parsing import full_match_sql
from rowkeep.functions.sql import (
    literal,
    literal_list,
    quote_identifier,
    quote_identifiers,
)
from rowkeep.session import cached, from_records


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact statistics with one row per string column, even if `df` is empty.

    Returns `records`, `null_values`, `distinct_values`, `min_length`, `max_length`, `whole_numbers` (which fit in 64
    bits) and `leading_zeros` (numbers that an integer cast would alter).
    """
    stack_args = ", ".join(
        f"{literal(name)}, {quote_identifier(name)}" for name in columns
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)", "1L AS copies"
    )
    placeholders_df = df.sparkSession.sql(
        f"SELECT explode(array({literal_list(columns)})) AS column_name, CAST(NULL AS STRING) AS value, 0L AS copies"
    )

    def count_where(condition: str, alias: str) -> Column:
        return expr(f"sum(IF({condition}, copies, 0)) AS {alias}")

    # Group by value first to distribute each column across all tasks and evaluate each distinct value only once.
    return (
        unpivoted_df.unionByName(placeholders_df)
        .groupBy("column_name", "value")
        .agg(expr("sum(copies) AS copies"))
        .groupBy("column_name")
        .agg(
            count_where("true", "records"),
            count_where("value IS NULL", "null_values"),
            expr("count(value) AS distinct_values"),
            expr("min(length(value)) AS min_length"),
            expr("max(length(value)) AS max_length"),
            count_where(full_match_sql("value", "[+-]?[0-9]{1,18}"), "whole_numbers"),
            count_where(full_match_sql("value", "0[0-9]+"), "leading_zeros"),
        )
    )


def discover_keys(
    df: DataFrame,
    columns: Sequence[str],
    min_percent: int = 90,
    max_width: int | None = None,
) -> DataFrame:
    """Find candidate keys: minimal column sets whose cardinality is at least `min_percent` of the distinct row count.

    Returns `key_columns`, `width`, `combinations` and `distinct_records`. Counts are exact. Column sets are tested in
    order of increasing width, and supersets of a key already found are pruned. Set `max_width` for wide feeds.
    """
    spark, key_counts = df.sparkSession, {}
    with cached(df.selectExpr(*quote_identifiers(columns)).distinct()) as distinct_df:
        distinct_count = distinct_df.count()
        for width in range(1, (max_width or len(columns)) + 1):
            subsets = combinations(columns, width)
            candidates = [
                subset
                for subset in subsets
                if not any(set(key) <= set(subset) for key in key_counts)
            ]
            if not (distinct_count and candidates):
                break
            candidate_counts = _count_distinct_combinations(distinct_df, candidates)
            key_counts |= {
                key: count
                for key, count in candidate_counts.items()
                if 100 * count >= min_percent * distinct_count
            }
    if distinct_count and not key_counts:
        key_counts[tuple(columns)] = distinct_count
    result_rows = [
        (",".join(key), len(key), count, distinct_count)
        for key, count in key_counts.items()
    ]
    return from_records(
        spark,
        result_rows,
        "key_columns STRING, width INT, combinations BIGINT, distinct_records BIGINT",
    )


def _count_distinct_combinations(
    df: DataFrame, candidates: Sequence[tuple[str, ...]]
) -> dict[tuple[str, ...], int]:
    """Count the distinct values of each column set in a single pass."""
    grouping_columns = [
        name for name in df.columns if any(name in subset for subset in candidates)
    ]
    # A grouping ID has one bit per column (the last is least significant), set when the grouping set omits the column.
    bitmasks = {
        name: 1 << position for position, name in enumerate(reversed(grouping_columns))
    }
    subsets_by_id = {
        sum(bitmasks[name] for name in grouping_columns if name not in subset): subset
        for subset in candidates
    }
    grouped = df.groupingSets(
        [quote_identifiers(subset) for subset in candidates],
        *quote_identifiers(grouping_columns),
    )
    counts_df = (
        grouped.agg(expr("grouping_id() AS _set")).groupBy("_set").agg(expr("count(*)"))
    )
    return {
        subsets_by_id[grouping_id]: count for grouping_id, count in counts_df.collect()
    }
