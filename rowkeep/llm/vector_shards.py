"""Partition vectors into overlapping clusters of bounded size, even when many share a label or are identical."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from rowkeep.llm.batches import GOLDEN_GAMMA, mix64
from rowkeep.llm.frames import Save, hash_fraction, aggregate_for_skew_join, union_all
from rowkeep.llm.pruned_graph import normalize_vectors

_MAX_CENTROIDS = 1024
_BLOCK_ROWS = 2048


def extract_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the `vector` column as a matrix of unit vectors. All vectors must have the same dimension."""
    return normalize_vectors(
        pa.chunked_array(table["vector"])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), -1)
    )


def shard_vectors(
    vectors: DataFrame, shard_size: int, overlap: int, checkpoint: Save
) -> DataFrame:
    """Recursively split each `shard` of `vectors` around centroids sampled from it until none exceeds `shard_size`.

    Each vector's primary shard (`home`) is that of its nearest centroid. It is also replicated to the next
    `overlap` - 1 centroids, so that neighbours on opposite sides of a boundary still share a shard. In later splits a
    replica is assigned only to its nearest centroid, which limits the number of copies.
    """
    df = vectors.withColumn("at_home", lit(True))
    final_shards = []
    for depth in count():
        oversized = checkpoint(
            df.groupBy("shard").count().filter(col("count") > shard_size)
        )
        final_shards.append(df.join(oversized, "shard", "left_anti"))
        if oversized.isEmpty():
            break
        num_centroids = least(
            ceil(col("count") * 3 * overlap / shard_size), lit(_MAX_CENTROIDS)
        )
        candidates = df.join(oversized, "shard").withColumn(
            "draw", hash_fraction("vec_id", lit(depth))
        )
        rank = row_number().over(Window.partitionBy("shard").orderBy("draw", "vec_id"))
        centroids = candidates.filter(
            col("draw") * col("count") < 4 * num_centroids
        ).withColumn("rank", rank)
        centroids = centroids.filter(col("rank") <= num_centroids).select(
            "shard", "vec_id", "vector"
        )
        assigned = apply_in_blocks(
            df.join(oversized, "shard", "left_semi"),
            centroids,
            lambda block, centroids: _assign_to_centroids(block, centroids, overlap),
            f"{df.schema.toDDL().replace(' NOT NULL', '')}, centre long",
        )
        df = checkpoint(
            assigned.withColumn("shard", xxhash64("shard", "centre")).drop("centre")
        )
    primary_shard = F.max(when(col("at_home"), col("shard"))).over(
        Window.partitionBy("vec_id")
    )
    return union_all(final_shards).withColumn("home", primary_shard).drop("at_home")


def apply_in_blocks(
    df: DataFrame,
    lookup_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split each shard of the large `df` into blocks and call `func` on each with that shard's small `lookup_df`."""
    block_counts = aggregate_for_skew_join(
        df, ["shard"], ceil(F.count("*") / _BLOCK_ROWS).alias("blocks")
    )
    salted = df.join(block_counts, "shard").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    replicated = lookup_df.join(block_counts, "shard").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    left, right = (
        side.toDF(*side.columns).drop("blocks").groupBy("shard", "block")
        for side in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, lookup: func(block.drop_columns("block"), lookup), schema
    )


def _assign_to_centroids(
    block: pa.Table, centroids: pa.Table, overlap: int
) -> pa.Table:
    if not len(centroids):
        return block.append_column("centre", block["shard"])
    vector_ids, centroid_ids = (
        table["vec_id"].to_numpy().view(np.uint64) for table in (block, centroids)
    )
    # Break ties with jitter: near-identical vectors would all pick the same centroids, so their shard would never shrink.
    jitter = mix64(vector_ids[:, None] * GOLDEN_GAMMA + centroid_ids) * (1e-12 / 2**64)
    similarity = (
        extract_unit_vectors(block) @ extract_unit_vectors(centroids).T + jitter
    )
    row_indices = np.arange(len(block))
    assignments = []
    for rank in range(min(overlap, len(centroids))):
        nearest = similarity.argmax(axis=1)
        similarity[row_indices, nearest] = -np.inf
        assigned = block.append_column("centre", centroids["vec_id"].take(nearest))
        if rank:
            assigned = assigned.drop_columns("at_home").append_column(
                "at_home", pa.repeat(False, len(block))
            )
            assigned = assigned.filter(block["at_home"])
        assignments.append(assigned)
    return pa.concat_tables(assignments, promote_options="default")
