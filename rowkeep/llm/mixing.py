"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each document's sampling key (the `ticket` column) is a hash of its id. A source is repeated in full as many times as
its target allows, and the remainder is filled with the documents whose key is below a threshold. The threshold is found
with histograms of size by source and key bucket: each level refines only the bucket in which the budget ran out.
Samples are nested, so a larger budget includes everything that a smaller one selects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from rowkeep.llm.frames import (
    Save,
    join_results,
    column,
    save,
    temporary_checkpoints,
    text_or_empty,
)
from rowkeep.operators.ordering import SkewAwareWindow

type Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLING_KEY_BITS = 60
_LEVEL_BITS = 10


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. A null text counts as 0."""
    return regexp_count(text_or_empty(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, `budget_share` times the sum of `size`, is allocated by weight. Each target is capped at `max_copies`
    times its source's size, and the excess is redistributed to the other sources. `weights` is either a mapping from
    source to weight, defaulting to 0, or a sequence assigned round-robin to the sources in code point order, nulls last.
    A source's sampled size differs from its rounded target by at most half the size of the document at the threshold.
    Results are deterministic regardless of partitioning.

    Adds `source_size`, `target` and `copies`. Null is treated as a separate source, a null size counts as 0, and sources
    of size 0 are not sampled. Every row counts, but rows with the same id, or a null id, share a sampling key.
    """
    source_key = _source_key(column(source_col))
    sampling_key = shiftrightunsigned(
        xxhash64(column(id_col), lit(seed)), 64 - _SAMPLING_KEY_BITS
    )
    size = coalesce(size.cast("long"), lit(0))
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        keyed_df = checkpoint(
            docs.select(
                source_key.alias("source_key"),
                sampling_key.alias("ticket"),
                size.alias("size"),
            )
        )
        sources = checkpoint(
            keyed_df.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        )
        targets = _allocate_budget(
            checkpoint(_assign_weights(sources, weights)), budget_share, max_copies
        )
        rounded_target_sql = "CAST(round(target) AS LONG)"
        budgets = targets.selectExpr(
            "source_key", f"{rounded_target_sql} % nullif(source_size, 0) AS budget"
        ).filter("budget > 0")
        sampling_rule = struct(
            expr(
                f"coalesce({rounded_target_sql} DIV nullif(source_size, 0), 0) AS passes"
            ),
            coalesce("threshold", lit(0)).alias("threshold"),
        )
        rules_df = targets.join(
            _find_sampling_thresholds(keyed_df, budgets, checkpoint),
            "source_key",
            "left",
        )
        rules_df = save(
            rules_df.select(
                "source_key", "source_size", "target", sampling_rule.alias("copies")
            )
        )
    num_copies = col("copies.passes") + (sampling_key < col("copies.threshold")).cast(
        "long"
    )
    return join_results(docs, rules_df, {"source_key": source_key}).withColumn(
        "copies", num_copies.cast("int")
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a zero-based `copy` index."""
    return mixed_df.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the sort order of `source`, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(weight_map, "source_key"), lit(0.0))
        )
    numbered_df = SkewAwareWindow.fit(sources, [], ["source_key"]).annotate(
        sources, totals={"number": "1"}
    )
    weight_array = lit([float(weight) for weight in weights])
    return numbered_df.withColumn(
        "weight", weight_array[(col("number") - 1) % len(weights)]
    ).drop("number")


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's `target`: its weight times a common rate, capped at `max_copies` times its size.

    Sources reach their caps in ascending order of cap / weight. Fixing any prefix of that order at the caps implies a
    rate for the remaining sources, and the largest such rate is the one at which the targets sum to the budget.
    """
    sources = sources.withColumn("most", col("source_size") * max_copies)
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    weighted_df = sources.filter("weight > 0").withColumn(
        "full_at", col("most") / col("weight")
    )
    cumulative_df = SkewAwareWindow.fit(
        weighted_df, [], ["full_at", "source_key"]
    ).annotate(weighted_df, totals={"most_so_far": "most", "weight_so_far": "weight"})
    remaining_budget = lit(budget_share * (total_size or 0)) - expr(
        "most_so_far - most"
    )
    remaining_weight = lit(total_weight) - expr("weight_so_far - weight")
    rate = (
        cumulative_df.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("most").cast("double"), col("weight") * rate)
    )


def _find_sampling_thresholds(
    keyed_df: DataFrame, budgets: DataFrame, checkpoint: Save
) -> DataFrame:
    """For each source, find the sampling key `threshold` below which the total row size is closest to its `budget`."""
    boundary_buckets = budgets.withColumn("bucket", lit(0).cast("long"))
    # Each window partition is one source's histogram, so it has at most 2 ** _LEVEL_BITS rows.
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - col("size")
    for shift in range(_SAMPLING_KEY_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        bucketed_df = keyed_df.withColumn(
            "bucket", shiftright("ticket", shift + _LEVEL_BITS)
        )
        histogram = (
            bucketed_df.join(
                boundary_buckets.select("source_key", "bucket", "budget"),
                ["source_key", "bucket"],
            )
            .groupBy(
                "source_key", "budget", shiftright("ticket", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("ticket").alias("lowest"),
                F.max("ticket").alias("highest"),
            )
        )
        remaining_budgets = histogram.withColumn(
            "budget", col("budget") - preceding_size
        )
        boundary_buckets = checkpoint(
            remaining_budgets.filter("0 <= budget AND budget < size")
        )
        if boundary_buckets.filter("lowest < highest").isEmpty():
            break
    return boundary_buckets.selectExpr(
        "source_key", "lowest + IF(2 * budget >= size, 1, 0) AS threshold"
    )
