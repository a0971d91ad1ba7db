"""Detect hot keys and run salted joins so that their rows are not all sent to a single task.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It cannot do so when a
side ends in an aggregation or a window, as most do here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from rowkeep.functions.sql import identifier_list, quote_identifier, quote_identifiers

HOT_KEY_ROWS_CONF = "spark.rowkeep.hotKeyRows"
MAX_SLICES = 4096

_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 200
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """The keys with more than `spark.rowkeep.hotKeyRows` rows.

    Attributes:
        keys: The key columns.
        key_hash: SQL expression for the 64-bit hash of a row's key.
        rows: Estimated row count of each hot key, by key hash. Holds at most `slices` keys.
        slices: Number of salt buckets per hot key, sized for this cluster.
    """

    keys: Sequence[str]
    key_hash: str
    rows: Mapping[int, float]
    slices: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], max_rows_per_key: int | None = None
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns, unless a known `max_rows_per_key` rules them out.

        The result only affects partitioning, so a key that the sample misses hurts performance but not correctness.
        """
        conf = df.sparkSession.conf
        threshold = int(conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
        slices = min(
            _SLICES_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
        )
        # Cast so that a key gets the same hash in a table that stores it with a different type.
        cast_keys = (
            f"try_cast({quote_identifier(key)} AS {df.schema[key].dataType.simpleString()})"
            for key in keys
        )
        key_hash = f"xxhash64({', '.join(cast_keys)})" if keys else "0L"
        if max_rows_per_key is not None and max_rows_per_key <= threshold:
            return cls(keys, key_hash, {}, slices)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        key_counts_df = (
            df.selectExpr(f"{key_hash} AS key_hash")
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .count()
        )
        # A key outside the top `slices` has fewer rows than an even slice of the table, so it needs no salting.
        hot_key_counts = (
            key_counts_df.filter(f"count > {threshold * fraction}")
            .orderBy(desc("count"))
            .take(slices)
        )
        return cls(
            keys,
            key_hash,
            {key: count / fraction for key, count in hot_key_counts},
            slices,
        )

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        return f"{self.key_hash} IN ({', '.join(f'{key}L' for key in self.rows)})"

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        scatter_by: Sequence[str],
        condition: str = "true",
    ) -> DataFrame:
        """Join `left_df`, which is skewed on these keys, to `right_df`, which has few rows per key.

        Left rows with a hot key are salted with a hash of the `scatter_by` columns, and the matching right rows are
        replicated to every salt bucket. Other keys join as usual. `how` is inner, left, left_semi or left_anti.
        `condition` is an additional SQL join predicate, in which the left side is aliased `many` and the right side
        `few`. The key columns appear once in the result.
        """
        keys = list(self.keys)
        columns = [f"many.{name}" for name in quote_identifiers(left_df.columns)]
        if how in ("inner", "left"):
            columns += [
                f"few.{name}"
                for name in quote_identifiers(
                    name for name in right_df.columns if name not in keys
                )
            ]
        if self.rows:
            salt = f"pmod(hash({identifier_list(scatter_by)}), {self.slices})"
            left_df = left_df.selectExpr("*", f"IF({self.is_hot}, {salt}, 0) AS _salt")
            right_df = right_df.selectExpr(
                "*",
                f"explode(sequence(0, IF({self.is_hot}, {self.slices - 1}, 0))) AS _salt",
            )
            keys.append("_salt")
        join_condition = " AND ".join(
            [
                *(f"many.{name} = few.{name}" for name in quote_identifiers(keys)),
                f"({condition})",
            ]
        )
        return (
            left_df.alias("many")
            .join(right_df.alias("few"), expr(join_condition), how)
            .selectExpr(*columns)
        )
