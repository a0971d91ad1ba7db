import numpy as np
import pytest
from pyspark.sql import functions as F

from rowkeep.llm.embedding_dedup import GraphSettings, find_similar_vectors
from rowkeep.llm.frames import save
from rowkeep.llm.vector_shards import shard_vectors
from tests.llm.support import (
    assert_input_columns_preserved,
    make_docs,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def generate_test_vectors():
    """Generate labeled vectors: random points, near-threshold pairs, loose and dense clusters, and exact duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, 32))

    def add_noise(centers, stddev, count):
        return centers + rng.normal(scale=stddev, size=(count, 32))

    neighbors = [
        add_noise(base_vectors[:300], 0.19, 300),
        add_noise(base_vectors[300], 0.13, 150),
        add_noise(base_vectors[302], 0.01, 500),
    ]
    vectors = np.vstack([base_vectors, *neighbors, base_vectors[:20]]).astype(
        np.float32
    )
    return vectors, (rng.random(len(vectors)) < 0.1).astype(int)


@pytest.mark.parametrize(("shard_size", "least_recall"), [(2048, 1.0), (128, 0.95)])
def test_edges_meet_min_recall_without_false_positives(spark, shard_size, least_recall):
    vectors, labels = generate_test_vectors()
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    true_components = np.array(
        list(
            find_connected_components(
                range(len(normalized)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )

    vectors_df = make_docs(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        SCHEMA,
    )
    result = (
        find_similar_vectors(vectors_df, settings=GraphSettings(shard_size=shard_size))
        .orderBy("vec_id")
        .toPandas()
    )
    true_degrees = adjacency.sum(axis=1)
    assert (result.n_links <= true_degrees).all() and result.n_links.sum() % 2 == 0
    assert result.n_links.sum() >= least_recall * true_degrees.sum()
    assert (true_components[result.component_id] == true_components).all()
    assert (
        np.mean((result.component_id == true_components)[true_degrees > 0])
        >= least_recall
    )
    assert result.audited_recall[0] == pytest.approx(
        np.mean((result.n_links / true_degrees).dropna()), abs=0.02
    )


def test_shard_size_is_bounded_for_parallel_vectors(spark):
    parallel_rows = [(0, [vec_id + 1.0, 0.0], vec_id) for vec_id in range(500)]
    vectors_df = make_docs(
        spark, parallel_rows, "shard long, vector array<double>, vec_id long"
    )
    sharded_df = shard_vectors(vectors_df, 50, 2, save)
    assert sharded_df.groupBy("shard").count().agg(F.max("count")).first()[0] <= 50
    assert_rows(
        sharded_df.where("shard = home"), [(vec_id,) for vec_id in range(500)], "vec_id"
    )


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    isolated_rows = [
        (10 + 2 * index + copy_index, vector, 1)
        for index, vector in enumerate(invalid_vectors)
        for copy_index in (0, 1)
    ]
    base_vector = [1.0, 2.0]
    isolated_rows += [
        (30, base_vector, None),
        (31, base_vector, None),
        (32, base_vector, 2),
        (33, [*base_vector, 0.0], 1),
        (None, base_vector, 1),
    ]
    parallel_rows = [
        (1, base_vector, 1),
        (1, base_vector, 1),
        (2, base_vector, 1),
        (3, [1e30, 2e30], 1),
        (4, [1e-30, 2e-30], 1),
    ]
    result_df = find_similar_vectors(
        with_conflicting_columns(
            make_docs(spark, isolated_rows + parallel_rows, SCHEMA), "kept", "n_links"
        )
    )
    expected = [(row[0], 0, row[0], True) for row in isolated_rows] + [
        (row[0], 3, 1, row[0] == 1) for row in parallel_rows
    ]
    assert_rows(result_df, expected, "vec_id", "n_links", "component_id", "kept")
    assert_input_columns_preserved(result_df.collect())
