"""Cluster near-duplicate embeddings by cosine similarity, using a robust-pruned graph index.

Graphs are built on overlapping cluster shards, and each vector's adjacency lists are merged. Every vector then searches
its home shard. If a match has a short edge into another shard, the search continues in that shard, so a dense cluster
can span any number of shards. Tasks return edge counts and spanning edges rather than every matching pair.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    forall,
    lit,
    size,
    struct,
    xxhash64,
)

from rowkeep.llm.batches import sizes_to_offsets
from rowkeep.llm.components import connected_components, spanning_edges
from rowkeep.llm.frames import (
    Save,
    join_results,
    column,
    hash_sample,
    save,
    temporary_checkpoints,
    union_all,
)
from rowkeep.llm.pruned_graph import build_graph, min_two_hop_cosine, range_search
from rowkeep.llm.vector_shards import (
    apply_in_blocks,
    extract_unit_vectors,
    shard_vectors,
)

log = logging.getLogger(__name__)

# Each result row holds one of: an edge count, a spanning edge, or the next shard to search and its entry point.
_SEARCH_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("vec_id", "links", "parent", "shard", "entry")]
)
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building the index, searching it and measuring its recall.

    Attributes:
        shard_size: Maximum number of vectors per shard.
        overlap: Number of nearest centroids a vector is assigned to when its home shard is split.
        degree: Number of neighbours a vector keeps per shard after pruning.
        alpha: Factor by which a selected neighbour must be closer to a candidate for that candidate to be pruned.
        beam: Number of greedy search steps before range expansion.
        audited: Number of vectors, sampled by id hash, that are also searched by brute force to measure recall.
        min_recall: Measured recall below which the index is rebuilt with more overlap and a wider beam.
        attempts: Maximum number of index builds.
    """

    shard_size: int = 2048
    overlap: int = 2
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    audited: int = 1024
    min_recall: float = 0.95
    attempts: int = 3


def find_similar_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link vectors of the same label and dimension whose double-precision cosine similarity is at least `threshold`.

    Adds `n_links` (the number of other vectors linked directly), `component_id` (the smallest id in the connected
    component), `kept` (true for the vector with that id) and `audited_recall` (the mean recall over the sampled vectors).

    A row gets no links if its id, label or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite element. Identical vectors are indexed once and always linked. Duplicate rows count once; if different
    vectors share an id, the minimum is used.
    """
    vec_id = column(id_col).cast("long")
    vector = column(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        vec_id.isNotNull()
        & column(label_col).isNotNull()
        & is_finite
        & exists(vector, lambda value: value != 0)
    )
    row_struct = struct(
        xxhash64(column(label_col), size(vector)).alias("shard"), vector.alias("vector")
    )
    vectors_df = embeddings.filter(is_valid).select(
        vec_id.alias("member"), row_struct.alias("row")
    )
    with temporary_checkpoints(embeddings.sparkSession) as checkpoint:
        vectors_df = checkpoint(
            vectors_df.groupBy("member")
            .agg(F.min("row").alias("row"))
            .select("member", "row.*")
        )
        nodes = checkpoint(
            vectors_df.groupBy("shard", "vector").agg(
                F.min("member").alias("vec_id"), count("*").alias("copies")
            )
        )
        search_results, recall = _search_with_recall_check(
            nodes, threshold, settings, checkpoint
        )
        edges = search_results.filter("parent IS NOT NULL").withColumnRenamed(
            "vec_id", "node"
        )
        components = connected_components(edges, checkpoint).withColumnRenamed(
            "node", "vec_id"
        )
        clustered_nodes = nodes.join(
            _count_edges(search_results), "vec_id", "left"
        ).join(components, "vec_id", "left")
        results = save(
            vectors_df.join(clustered_nodes, ["shard", "vector"]).selectExpr(
                "member",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(parent, vec_id) AS component_id",
            )
        )
    return join_results(embeddings, results, {"member": vec_id}).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", vec_id),
            "kept": coalesce(col("component_id") == vec_id, lit(True)),
            "audited_recall": lit(recall),
        }
    )


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, settings: GraphSettings, checkpoint: Save
) -> tuple[DataFrame, float]:
    ground_truth = checkpoint(_brute_force_counts(nodes, threshold, settings.audited))
    for _ in range(settings.attempts):
        shard_members = checkpoint(
            shard_vectors(nodes, settings.shard_size, settings.overlap, checkpoint)
        )
        search_results = _search_index(
            checkpoint(_build_index(shard_members, threshold, settings)),
            threshold,
            settings.beam,
            checkpoint,
        )
        sample_counts = ground_truth.join(
            _count_edges(search_results), "vec_id", "left"
        )
        recall = sample_counts.selectExpr(
            "coalesce(avg(least(coalesce(links, 0) / true_links, 1)), 1)"
        ).first()[0]
        if recall >= settings.min_recall:
            break
        log.warning(
            "An overlap of %d and a beam of %d gave a recall of %.3f",
            settings.overlap,
            settings.beam,
            recall,
        )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    return search_results, recall


def _count_edges(search_results: DataFrame) -> DataFrame:
    return (
        search_results.filter("links > 0")
        .groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
    )


def _brute_force_counts(
    nodes: DataFrame, threshold: float, sample_size: int
) -> DataFrame:
    """Return exact edge counts (`true_links`) for up to `sample_size` sampled vectors, omitting those with no edges."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        hash_sample(nodes, "vec_id", sample_size).toArrow()
    )

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = broadcast_sample.value
        shards = sample["shard"].to_numpy()
        ids = sample["vec_id"].to_numpy()
        edge_counts = np.zeros(len(sample), np.int64)
        for batch in batches:
            for shard in np.intersect1d(shards, batch["shard"]):
                shard_rows = batch.filter(pc.equal(batch["shard"], shard))
                points = extract_unit_vectors(shard_rows)
                sample_indices = np.flatnonzero(shards == shard)
                for chunk in np.split(
                    sample_indices,
                    range(_QUERY_BATCH_SIZE, len(sample_indices), _QUERY_BATCH_SIZE),
                ):
                    matches = (
                        extract_unit_vectors(sample.take(chunk)) @ points.T >= threshold
                    )
                    edge_counts[chunk] += (
                        matches & (ids[chunk, None] != shard_rows["vec_id"].to_numpy())
                    ) @ shard_rows["copies"].to_numpy()
        yield pa.record_batch(
            {"vec_id": ids[edge_counts > 0], "links": edge_counts[edge_counts > 0]}
        )

    return _count_edges(
        nodes.mapInArrow(count_matches, "vec_id long, links long")
    ).withColumnRenamed("links", "true_links")


def _build_index(
    shard_members: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Add each vector's `neighbours`, merged across shards, and `exits`, the home shards of its close neighbours."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = extract_unit_vectors(shard)
        ids = shard["vec_id"].to_numpy()
        home_shards = shard["home"].to_numpy()
        adjacency = build_graph(points, settings.degree, settings.alpha)
        is_near = points @ points.T >= min_two_hop_cosine(threshold)
        source, target = np.nonzero(adjacency & is_near | np.eye(len(ids), dtype=bool))
        _, unique_indices = np.unique(
            np.column_stack((source, home_shards[target])), axis=0, return_index=True
        )
        source = source[unique_indices]
        target = target[unique_indices]
        exits = pa.StructArray.from_arrays(
            [home_shards[target], ids[target]], ["shard", "entry"]
        )
        return pa.table(
            {
                "vec_id": ids,
                "neighbours": pa.ListArray.from_arrays(
                    sizes_to_offsets(adjacency.sum(axis=1)),
                    ids[np.nonzero(adjacency)[1]],
                ),
                "exits": pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(source)), exits
                ),
            }
        )

    def merge_arrays(array_col: str) -> Column:
        return array_sort(array_distinct(flatten(collect_list(array_col)))).alias(
            array_col
        )

    schema = "vec_id long, neighbours array<long>, exits array<struct<shard: long, entry: long>>"
    graphs = shard_members.groupBy("shard").applyInArrow(build_shard_graph, schema)
    return shard_members.join(
        graphs.groupBy("vec_id").agg(merge_arrays("neighbours"), merge_arrays("exits")),
        "vec_id",
    )


def _search_index(
    index: DataFrame, threshold: float, beam: int, checkpoint: Save
) -> DataFrame:
    """Search each vector's home shard, then every shard reachable through its matches, visiting each shard once."""
    home_rows = index.filter("shard = home")
    queries = home_rows.select("vec_id", "copies", "vector")
    frontiers = [home_rows.selectExpr("vec_id", "shard", "vec_id AS entry")]
    search_results = []
    while True:
        round_results = apply_in_blocks(
            frontiers[-1].join(queries, "vec_id"),
            index,
            lambda query_block, shard: _search_shard(
                query_block, shard.sort_by("vec_id"), threshold, beam
            ),
            ", ".join(f"{name} long" for name in _SEARCH_RESULT_SCHEMA.names),
        )
        search_results.append(checkpoint(round_results))
        next_hops = (
            search_results[-1]
            .filter("shard IS NOT NULL")
            .groupBy("vec_id", "shard")
            .agg(F.min("entry").alias("entry"))
        )
        frontiers.append(
            checkpoint(
                next_hops.join(union_all(frontiers), ["vec_id", "shard"], "left_anti")
            )
        )
        if frontiers[-1].isEmpty():
            return union_all(search_results)


def _search_shard(
    query_block: pa.Table, shard: pa.Table, threshold: float, beam: int
) -> pa.Table:
    ids = shard["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    points = extract_unit_vectors(shard)
    queries = extract_unit_vectors(query_block)
    entry_points = np.searchsorted(ids, query_block["entry"])
    search = partial(
        range_search,
        points,
        _build_shard_adjacency(shard),
        threshold=threshold,
        beam=beam,
    )
    chunks = (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
    )
    matches = np.vstack(
        [search(queries[chunk], entry_points[chunk]) for chunk in chunks]
    )

    # Count each pair once, for both vectors: only when the smaller id finds the larger id in the latter's home shard.
    query_idx, point_idx = np.nonzero(
        matches
        & (query_ids[:, None] < ids)
        & pc.equal(shard["home"], shard["shard"]).to_numpy()
    )
    query_counts = np.bincount(
        query_idx, shard["copies"].to_numpy()[point_idx], len(query_ids)
    )
    point_counts = np.bincount(
        point_idx, query_block["copies"].to_numpy()[query_idx], len(ids)
    )
    counts = pa.table(
        {
            "vec_id": np.append(query_ids, ids),
            "links": np.append(query_counts, point_counts).astype(np.int64),
        }
    )
    spanning_forest = pa.table(
        list(spanning_edges(query_ids[query_idx], ids[point_idx])), ["vec_id", "parent"]
    )
    result_tables = [
        _SEARCH_RESULT_SCHEMA.empty_table(),
        counts.filter(pc.greater(counts["links"], 0)),
        spanning_forest,
    ]
    return pa.concat_tables(
        [*result_tables, *_route_to_other_shards(shard, query_ids, matches)],
        promote_options="default",
    )


def _build_shard_adjacency(shard: pa.Table) -> np.ndarray:
    neighbours = shard["neighbours"].combine_chunks()
    source = np.repeat(np.arange(len(shard)), neighbours.value_lengths())
    target = (
        pc.index_in(neighbours.flatten(), value_set=shard["vec_id"])
        .fill_null(-1)
        .to_numpy()
    )
    adjacency = np.zeros((len(shard), len(shard)), bool)
    adjacency[source[target >= 0], target[target >= 0]] = True
    return adjacency


def _route_to_other_shards(
    shard: pa.Table, query_ids: np.ndarray, matches: np.ndarray
) -> Iterator[pa.Table]:
    """For each other shard, yield the queries that matched a vector with an edge into it, and their entry points."""
    exits = shard["exits"].combine_chunks()
    source = np.repeat(np.arange(len(shard)), exits.value_lengths())
    target_shards, entry_points = (
        values.to_numpy() for values in exits.flatten().flatten()
    )
    for target_shard in np.setdiff1d(target_shards, shard["shard"][0].as_py()):
        exit_matches = matches[:, source[target_shards == target_shard]]
        is_routed = exit_matches.any(axis=1)
        routed_entries = entry_points[target_shards == target_shard][
            exit_matches[is_routed].argmax(axis=1)
        ]
        yield pa.table(
            {
                "vec_id": query_ids[is_routed],
                "shard": np.full(len(routed_entries), target_shard),
                "entry": routed_entries,
            }
        )
