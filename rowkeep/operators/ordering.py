"""Per-key deduplication and window operations that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from rowkeep.functions.json import json_options
from rowkeep.functions.sql import identifier_list, quote_identifier, quote_identifiers
from rowkeep.functions.text import MICROSECOND_DIGITS
from rowkeep.operators.skew import HotKeys


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's last row by `order`. With partial aggregation, a hot key shuffles only one row per task."""
    return _select_row_per_key(df, keys, order, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's first row by `order`."""
    return _select_row_per_key(df, keys, order, "min_by")


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = F.expr(
        f"{agg_function}(struct({identifier_list(value_columns)}), struct({identifier_list(order)})) AS _picked"
    )
    output_columns = [
        quote_identifier(name) if name in keys else f"_picked.{quote_identifier(name)}"
        for name in df.columns
    ]
    return (
        df.groupBy(*quote_identifiers(_order_string_keys_last(df, keys)))
        .agg(selected_row)
        .selectExpr(*output_columns)
    )


def _order_string_keys_last(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Put string keys last: Spark sorts fastest when the first key's 8-byte prefix is selective, rare for strings."""
    return sorted(keys, key=lambda key: df.schema[key].dataType == StringType())


@dataclass(frozen=True, eq=False)
class SkewAwareWindow:
    """A window partitioned by key, for computing lag, lead and running totals on skewed data.

    A regular window sorts all rows of a key in one task. `SkewAwareWindow.fit` therefore detects hot keys and
    range-partitions each into slices. Every slice is its own window partition, and one summary row per slice
    propagates values across slice boundaries. The results are exact: sampling only determines the split points.

    Construct a `SkewAwareWindow` directly, without `fit`, when the number of rows per key is known to be bounded.
    """

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: str = "false"
    slice_no: Column | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        max_rows_per_key: int | None = None,
    ) -> SkewAwareWindow:
        """Detect hot keys and sample their split points, reading only the key and order columns.

        The result is valid for any DataFrame with these columns, so fit it on the one that is cheapest to scan.
        Empty `keys` means a global ordering over the whole table.
        """
        hot_keys = HotKeys.find(df, keys, max_rows_per_key)
        if not hot_keys.rows:
            return cls(keys, order)
        sort_key = F.expr(
            f"struct({hot_keys.key_hash} AS _key_hash, {identifier_list(order)})"
        )
        fraction = min(1.0, hot_keys.slices / sum(hot_keys.rows.values()))
        max_split_points = 2 * hot_keys.slices
        sample_df = (
            df.filter(hot_keys.is_hot)
            .select(sort_key.alias("place"))
            .sample(fraction, seed=0)
            .limit(max_split_points)
        )
        sample_json = sample_df.select(
            to_json(collect_list("place"), json_options(MICROSECOND_DIGITS))
        ).first()[0]
        # Embed the split points in the plan as a literal, so a retried task assigns its rows to the same slices.
        split_points = sort_array(
            from_json(lit(sample_json), ArrayType(sample_df.schema["place"].dataType))
        )
        rank = transform(
            array(sort_key),
            lambda x: _count_at_or_below(split_points, x, max_split_points),
        )[0]
        return cls(
            keys,
            order,
            hot_keys.is_hot,
            when(F.expr(hot_keys.is_hot), rank + 1).otherwise(0),
        )

    def annotate(
        self,
        df: DataFrame,
        *,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag, lead and running total columns, computed within each key.

        `previous` and `following` list the columns to lag and lead. They are returned in structs of those two names,
        which are null for a key's first and last row respectively. `totals` maps new column names to SQL expressions
        that are summed up to and including the current row; `{"number": "1"}` yields row numbers. The ordering must
        have no ties within a key.
        """
        totals = {name: f"coalesce({expr}, 0)" for name, expr in (totals or {}).items()}
        keys = _order_string_keys_last(df, self.keys)
        if self.slice_no is None:
            return df.selectExpr("*", *self._windows(keys, previous, following, totals))

        sliced_df = df.withColumn("_slice", self.slice_no)
        windowed_df = sliced_df.selectExpr(
            "*", *self._windows([*keys, "_slice"], previous, following, totals)
        )
        boundaries_df = self._edges(
            sliced_df.filter(self.is_hot), previous, following, totals
        )
        join_condition = " AND ".join(
            f"{name} <=> _edge.{name}"
            for name in quote_identifiers([*self.keys, "_slice"])
        )
        adjusted_columns = {
            name: F.expr(
                f"{quote_identifier(name)} + coalesce(_edge.{quote_identifier(name)}, 0)"
            )
            for name in totals
        }
        for struct_name, columns in (("previous", previous), ("following", following)):
            if columns:
                adjusted_columns[struct_name] = F.expr(
                    f"coalesce({struct_name}, _edge.{struct_name})"
                )
        # Safe to broadcast: one row per hot key and per split point, so at most 3 * MAX_SLICES for any table size.
        return (
            windowed_df.join(broadcast(boundaries_df), F.expr(join_condition), "left")
            .withColumns(adjusted_columns)
            .drop("_slice", "_edge")
        )

    def _windows(
        self,
        keys: Sequence[str],
        previous: Sequence[str],
        following: Sequence[str],
        totals: Mapping[str, str],
    ) -> list[str]:
        window = _window_sql(keys, self.order)
        window_exprs = [
            f"sum({expr}) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {quote_identifier(name)}"
            for name, expr in totals.items()
        ]
        if previous:
            window_exprs.append(
                f"lag(struct({identifier_list(previous)})) OVER ({window}) AS previous"
            )
        if following:
            window_exprs.append(
                f"lead(struct({identifier_list(following)})) OVER ({window}) AS following"
            )
        return window_exprs

    def _edges(
        self,
        hot_df: DataFrame,
        previous: Sequence[str],
        following: Sequence[str],
        totals: Mapping[str, str],
    ) -> DataFrame:
        """Return each hot-key slice's boundary values: the preceding row, the following row and the prior totals."""
        sort_key = f"struct({identifier_list(self.order)})"
        window = _window_sql(self.keys, ["_slice"])
        agg_exprs = [
            f"sum({expr}) AS {quote_identifier(name)}" for name, expr in totals.items()
        ]
        boundary_exprs = [
            f"sum({name}) OVER ({window}) - {name} AS {name}"
            for name in quote_identifiers(totals)
        ]
        if previous:
            agg_exprs.append(
                f"max_by(struct({identifier_list(previous)}), {sort_key}) AS _last"
            )
            boundary_exprs.append(f"lag(_last) OVER ({window}) AS previous")
        if following:
            agg_exprs.append(
                f"min_by(struct({identifier_list(following)}), {sort_key}) AS _first"
            )
            boundary_exprs.append(f"lead(_first) OVER ({window}) AS following")
        slice_key = quote_identifiers([*self.keys, "_slice"])
        summaries_df = hot_df.groupBy(*slice_key).agg(*map(F.expr, agg_exprs))
        return summaries_df.selectExpr(*slice_key, *boundary_exprs).selectExpr(
            "struct(*) AS _edge"
        )


def _window_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {identifier_list(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {identifier_list(order)}"


def _count_at_or_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` by binary search in an ascending array of at most `max_size` elements."""
    steps = lit([1 << bit for bit in reversed(range(max_size.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
