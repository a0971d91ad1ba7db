"""Cluster near-duplicate documents using Order MinHash for candidate generation and banded alignment for verification.

Documents with the same hash in a sketch table share a bucket. All pairs in a bucket are covered without materializing them:

1. Documents with identical word sequences are deduplicated up front.
2. Each text is aligned with its pivot, the most central text it shares a bucket with. This connects most of each cluster.
3. A bucket is resolved once all its texts are in one component. In unresolved buckets, texts with too many unique
   k-mers to reach the threshold are pruned.
4. The remaining texts are compared in tiles of bounded size, skipping pairs that are already connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from rowkeep.llm.batches import iter_chunk_slices
from rowkeep.llm.components import EDGE_SCHEMA, connected_components
from rowkeep.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    join_results,
    document_key_exprs,
    select_keyed_texts,
    save,
    temporary_checkpoints,
    aggregate_for_skew_join,
    union_all,
)
from rowkeep.llm.order_minhash import (
    OrderMinHash,
    are_similar,
    min_required_matches,
    count_shared_kmers,
    word_kmers,
)

_CHUNK_BYTES = 1 << 22
_TILE_KMERS = 1 << 19


class _SimilarityConfig(NamedTuple):
    shingle_words: int
    threshold: float

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        return word_kmers(texts, self.shingle_words)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tables: int = 16,
    picks: int = 3,
    tile_texts: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `class_id`, the smallest id in each connected component of similar documents, and `kept`, true for that id.

    Each text is represented as a sequence of lowercased shingles. Two texts are similar if at least `threshold` of the
    columns in their best alignment are matches. This equals Jaccard similarity for order-preserving edits and is lower
    when passages are moved. A pair at the threshold shares no bucket with probability about
    (1 - threshold ** picks) ** tables, or 1 in 100,000 by default; this is the only source of false negatives.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank texts form one
    cluster. Rows with the same id are treated as one document. Rows with a null id are kept, with a null `class_id`.
    """
    texts = select_keyed_texts(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )
    config = _SimilarityConfig(shingle_words, threshold)
    with temporary_checkpoints(docs.sparkSession) as checkpoint:
        sketches = checkpoint(
            _compute_sketches(texts, shingle_words, OrderMinHash(tables, picks))
        )
        min_key = F.min(struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
        sketches = checkpoint(
            sketches.join(
                aggregate_for_skew_join(sketches, ["digest"], min_key), "digest"
            ).drop("digest")
        )
        duplicate_edges = sketches.selectExpr(
            "doc_id AS node", "first.doc_id AS parent"
        ).filter("node != parent")
        members = checkpoint(
            _explode_shared_buckets(
                sketches.filter(struct(*DOCUMENT_KEY_COLUMNS) == col("first"))
            )
        )
        candidates = texts.join(
            members.select(*DOCUMENT_KEY_COLUMNS).distinct(), list(DOCUMENT_KEY_COLUMNS)
        )
        candidates = checkpoint(candidates.dropDuplicates(list(DOCUMENT_KEY_COLUMNS)))

        pivot_components = connected_components(
            checkpoint(_find_pivot_edges(members, candidates, config)), checkpoint
        )
        members = members.join(
            pivot_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        members = members.select(
            *DOCUMENT_KEY_COLUMNS,
            "bucket",
            "size",
            coalesce("parent", "doc_id").alias("core"),
        )
        unresolved = checkpoint(
            _prune_by_upper_bound(
                checkpoint(_filter_unresolved_buckets(members)), candidates, config
            )
        )
        edges = union_all(
            [
                duplicate_edges,
                pivot_components,
                checkpoint(
                    _find_tiled_edges(unresolved, candidates, config, tile_texts)
                ),
            ]
        )
        clusters = save(
            connected_components(edges, checkpoint).selectExpr(
                "node AS doc_id", "parent AS class_id"
            )
        )

    doc_id = document_key_exprs(id_col, text_col)["doc_id"]
    return join_results(docs, clusters, {"doc_id": doc_id}).withColumns(
        {"class_id": coalesce("class_id", doc_id), "kept": col("class_id").isNull()}
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, hasher: OrderMinHash
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                kmer_arrays = word_kmers(batch["text"][chunk], shingle_words)
                yield pa.record_batch(
                    {name: batch[name][chunk] for name in DOCUMENT_KEY_COLUMNS}
                    | {
                        "size": [len(kmers) for kmers in kmer_arrays],
                        "digest": [
                            hashlib.sha256(kmers).digest()[:16] for kmers in kmer_arrays
                        ],
                        "buckets": [hasher.sketch(kmers) for kmers in kmer_arrays],
                    }
                )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, variant int, size long, digest binary, buckets array<long>",
    )


def _explode_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per (text, bucket), excluding singleton buckets, with the bucket's text count in `texts`."""
    members = (
        sketches.select(*DOCUMENT_KEY_COLUMNS, "size", "buckets")
        .distinct()
        .withColumn("bucket", explode("buckets"))
    )
    shared_buckets = aggregate_for_skew_join(
        members, ["bucket"], count("*").alias("texts")
    ).filter("texts > 1")
    return members.drop("buckets").join(shared_buckets, "bucket")


def _find_pivot_edges(
    members: DataFrame, texts: DataFrame, config: _SimilarityConfig
) -> DataFrame:
    """Align each text with a single pivot and return an edge for each similar pair.

    The pivot is the neighbor with the largest total bucket size, since it is the most likely original of the others.
    """

    @arrow_udf("boolean")
    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for chunk in iter_chunk_slices(left_texts, _CHUNK_BYTES):
            pairs = zip(
                config.kmers(left_texts[chunk]),
                config.kmers(right_texts[chunk]),
                strict=True,
            )
            results += [are_similar(*pair, config.threshold) for pair in pairs]
        return pa.array(results)

    with_centrality = members.withColumn(
        "centrality", F.sum("texts").over(Window.partitionBy(*DOCUMENT_KEY_COLUMNS))
    )
    bucket_pivots = aggregate_for_skew_join(
        with_centrality,
        ["bucket"],
        F.max(struct("centrality", *DOCUMENT_KEY_COLUMNS)).alias("pivot"),
    )
    text_pivots = (
        members.join(bucket_pivots, "bucket")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.max("pivot").alias("pivot"))
    )
    non_pivots = text_pivots.filter("doc_id != pivot.doc_id").join(
        texts, list(DOCUMENT_KEY_COLUMNS)
    )
    pairs = non_pivots.selectExpr("doc_id AS node", "text AS own_text", "pivot.*").join(
        texts, list(DOCUMENT_KEY_COLUMNS)
    )
    return pairs.filter(is_similar("own_text", "text")).selectExpr(
        "node", "doc_id AS parent"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding the bucket's minimum text size as `least_size`."""
    is_unresolved = (F.min("core") != F.max("core")).alias("is_open")
    buckets = aggregate_for_skew_join(
        members, ["bucket"], is_unresolved, F.min("size").alias("least_size")
    )
    return members.join(buckets.filter("is_open").drop("is_open"), "bucket")


def _prune_by_upper_bound(
    members: DataFrame, texts: DataFrame, config: _SimilarityConfig
) -> DataFrame:
    """Drop a text from a bucket if it cannot reach the threshold there even if all its shared k-mers match.

    This removes texts that collide only on a common passage, and the heavily edited outliers of a large cluster.
    """

    @arrow_udf("array<long>")
    def extract_kmers(texts: pa.Array) -> pa.Array:
        return pa.array(
            [kmers.view(np.int64) for kmers in config.kmers(texts)],
            pa.list_(pa.int64()),
        )

    occurrences = texts.join(
        members, list(DOCUMENT_KEY_COLUMNS), "left_semi"
    ).withColumn("kmer", explode(extract_kmers("text")))
    kmer_stats = occurrences.groupBy("kmer").agg(
        *(F.min(name).alias(name) for name in DOCUMENT_KEY_COLUMNS),
        expr("min(doc_id) = max(doc_id) AND min(variant) = max(variant) AS is_private"),
        count("*").alias("times"),
    )
    unshared_counts = (
        kmer_stats.filter("is_private")
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.sum("times").alias("private"))
    )
    min_pair_size = col("size") + greatest("least_size", col("size") * config.threshold)
    can_reach_threshold = expr("size - coalesce(private, 0)") >= min_required_matches(
        min_pair_size, config.threshold
    )
    return (
        members.join(unshared_counts, list(DOCUMENT_KEY_COLUMNS), "left")
        .filter(can_reach_threshold)
        .drop("private", "least_size")
    )


def _find_tiled_edges(
    members: DataFrame, texts: DataFrame, config: _SimilarityConfig, tile_texts: int
) -> DataFrame:
    """Hash-partition each bucket into blocks and compare all block pairs, except those within its largest component."""
    load = greatest(
        lit(1 / tile_texts), least(col("size") / _TILE_KMERS, lit(1.0))
    ).cast("decimal(9, 8)")
    component_loads = members.groupBy("bucket", "core").agg(F.sum(load).alias("load"))
    buckets = aggregate_for_skew_join(
        component_loads,
        ["bucket"],
        F.max(struct("load", "core")).alias("main"),
        F.sum("load").alias("load"),
    )
    buckets = buckets.filter("load > main.load").selectExpr(
        "bucket",
        "main.core AS main_core",
        "CAST(ceil(main.load) AS INT) AS main_blocks",
        "CAST(ceil(load - main.load) AS INT) AS other_blocks",
    )
    hash_expr = "hash(doc_id, variant, bucket)"
    block_assignments = members.join(buckets, "bucket").selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "bucket",
        "core",
        f"IF(core = main_core, other_blocks + pmod({hash_expr}, main_blocks), pmod({hash_expr}, other_blocks)) AS block",
        "explode(sequence(0, other_blocks + IF(core = main_core, 0, main_blocks) - 1)) AS partner",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        kmer_arrays = config.kmers(tile["text"].combine_chunks())
        return _find_edges_in_tile(
            kmer_arrays, tile["core"].to_numpy(), config.threshold
        )

    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    tiles = block_assignments.select(
        *DOCUMENT_KEY_COLUMNS, "core", tile_id.alias("tile")
    ).join(texts, list(DOCUMENT_KEY_COLUMNS))
    return tiles.groupBy("tile").applyInArrow(compare_tile, EDGE_SCHEMA)


def _find_edges_in_tile(
    kmer_arrays: list[np.ndarray], component_ids: np.ndarray, threshold: float
) -> pa.Table:
    """Return enough edges to connect all components that contain similar texts."""
    sizes = np.array([len(kmers) for kmers in kmer_arrays])
    merged_ids = component_ids.copy()
    candidate_mask = np.triu(
        count_shared_kmers(kmer_arrays)
        >= min_required_matches(sizes[:, None] + sizes, threshold),
        1,
    )
    for i, row_mask in enumerate(candidate_mask):
        for j in np.flatnonzero(row_mask & (merged_ids != merged_ids[i])):
            if merged_ids[i] != merged_ids[j] and are_similar(
                kmer_arrays[i], kmer_arrays[j], threshold
            ):
                merged_ids[merged_ids == merged_ids[j]] = merged_ids[i]
    return pa.table(
        list(
            np.unique(
                [
                    component_ids[component_ids != merged_ids],
                    merged_ids[component_ids != merged_ids],
                ],
                axis=1,
            )
        ),
        ["node", "parent"],
    )
