"""Distributed connected components over an edge list that is never collected to the driver or into a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from rowkeep.llm.frames import Save, aggregate_for_skew_join

EDGE_SCHEMA = "node long, parent long"

_LINKS_AT_ONCE = 1 << 20


def connected_components(links: DataFrame, checkpoint: Save) -> DataFrame:
    """Reduce (`node`, `parent`) edges to one edge from each node to its component's root, the smallest node.

    Roots get no output row. Each iteration contracts edges within partitions, repartitions by node and contracts
    again, then points each node at its grandparent (pointer jumping), which halves the length of long chains.
    """
    while True:
        forest_df = checkpoint(
            contract_within_partitions(
                contract_within_partitions(links).repartition("node")
            )
        )
        if _is_star_forest(forest_df):
            return forest_df
        grandparents_df = aggregate_for_skew_join(
            forest_df, ["node"], F.min("parent").alias("grandparent")
        ).withColumnRenamed("node", "parent")
        links = forest_df.join(grandparents_df, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def contract_within_partitions(links: DataFrame) -> DataFrame:
    """Reduce the number of edges in each partition while preserving connectivity.

    The output depends on edge order, which is nondeterministic after a shuffle. Sorting first ensures that a task
    retried after executor loss produces identical output, since downstream tasks may have already read part of it.
    """
    return (
        links.select("node", "parent")
        .sortWithinPartitions("node", "parent")
        .mapInArrow(_contract_partition, EDGE_SCHEMA)
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Contract edges in memory into a 2 x N array: non-root nodes in ascending order, and their component minimums."""
    nodes, node_idx = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = node_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack((nodes, nodes[roots]))[:, nodes != nodes[roots]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            (edge_buffer, [batch["node"].to_numpy(), batch["parent"].to_numpy()])
        )
        if edge_buffer.shape[1] >= _LINKS_AT_ONCE:
            # The last node may have more edges in the next batch, so keep its edge in the buffer.
            contracted_edges, edge_buffer = np.split(
                spanning_edges(*edge_buffer), [-1], axis=1
            )
            yield pa.record_batch(list(contracted_edges), ["node", "parent"])
    yield pa.record_batch(list(spanning_edges(*edge_buffer)), ["node", "parent"])


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees_df.filter("is_child = 1 AND links > 1").isEmpty()
