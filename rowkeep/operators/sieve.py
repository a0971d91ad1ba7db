"""Join a large table to a subset of its keys without shuffling the whole table.

Key sets known to be small are broadcast. Larger ones are aggregated into a Bloom filter of bounded size, and only the
rows that pass it are shuffled into the exact join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, broadcast, col, expr

from rowkeep.functions.sql import quote_identifier

BROADCAST_ROWS_CONF = "spark.rowkeep.broadcastRows"

_DEFAULT_BROADCAST_ROWS = 500_000
_MAX_BLOOM_FILTER_WORDS = 1 << 22


def can_broadcast(spark: SparkSession, row_count: int | None) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast threshold. None means the count is unknown."""
    return row_count is not None and row_count <= int(
        spark.conf.get(BROADCAST_ROWS_CONF, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, at_most: int | None) -> DataFrame:
    return broadcast(df) if can_broadcast(df.sparkSession, at_most) else df


def prefiltered_join(
    table_df: DataFrame,
    keys_df: DataFrame,
    at_most: int | None,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    keeps_others: bool,
) -> DataFrame:
    """Apply `join_fn(table_df, keys_df)`, using a broadcast or a Bloom filter where possible to reduce the shuffle.

    `join_fn` must join on all columns of `keys_df`. `at_most` is an upper bound on the number of keys, if known.
    `keeps_others` indicates whether the join passes unmatched rows through unchanged or drops them.
    """
    if at_most is None or can_broadcast(table_df.sparkSession, at_most):
        return join_fn(table_df, broadcast_if_small(keys_df, at_most))
    typed_keys = (
        f"try_cast({quote_identifier(key)} AS {table_df.schema[key].dataType.simpleString()})"
        for key in keys_df.columns
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    # Blocked Bloom filter: each key sets three bits of one 64-bit word.
    word_index = expr(
        f"pmod(shiftright({key_hash}, 18), {min(at_most // 2 + 1, _MAX_BLOOM_FILTER_WORDS)})"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright({key_hash}, {offset}) & 63 AS INT))"
            for offset in (0, 6, 12)
        )
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word_no")).agg(
        bit_or(bitmask).alias("_word")
    )
    probed_df = table_df.join(
        broadcast(bloom_filter_df), word_index == col("_word_no"), "left"
    )
    might_match = col("_word").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop(*bloom_filter_df.columns)
        for condition in (might_match, ~might_match)
    )
    return (
        join_fn(candidates_df, keys_df).unionByName(unmatched_df)
        if keeps_others
        else join_fn(candidates_df, keys_df)
    )


def filter_by_keys(
    table_df: DataFrame, keys_df: DataFrame, at_most: int | None
) -> DataFrame:
    """Return the rows of `table_df` whose key is in `keys_df`."""

    def semi_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.join(right_df, right_df.columns, "left_semi")

    return prefiltered_join(table_df, keys_df, at_most, semi_join, keeps_others=False)
