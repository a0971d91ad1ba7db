"""Build and search a robust-pruned proximity graph (Subramanya et al., 2019) over one shard of unit vectors."""

from __future__ import annotations

import numpy as np

_NEAR_CANDIDATES = 48
_RANDOM_CANDIDATES = 16
_MAX_BATCH_ELEMENTS = 1 << 20


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Prescaling by a power of two is lossless and prevents overflow."""
    vectors = vectors.astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_graph(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return a symmetric adjacency matrix of each point's pruned neighbors, plus a spanning tree for connectivity."""
    sq_distances = np.maximum(2 - 2 * points @ points.T, 0)
    adjacent = _robust_prune(sq_distances, degree, alpha)
    adjacent[np.arange(len(points)), _minimum_spanning_tree(sq_distances)] = True
    np.fill_diagonal(adjacent, False)
    return adjacent | adjacent.T


def _robust_prune(sq_distances: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Repeatedly select each point's nearest candidate and prune those `alpha` times closer to it than to the point."""
    num_points = len(sq_distances)
    rows = np.arange(len(sq_distances))
    nearest = np.argpartition(
        sq_distances, min(_NEAR_CANDIDATES, num_points - 1), axis=1
    )[:, : _NEAR_CANDIDATES + 1]
    candidates = np.hstack(
        (
            nearest,
            np.random.default_rng(0).integers(
                num_points, size=(num_points, _RANDOM_CANDIDATES)
            ),
        )
    )
    candidate_sq_distances = np.take_along_axis(sq_distances, candidates, axis=1)
    active = candidates != rows[:, None]
    adjacent = np.zeros((num_points, num_points), bool)
    for _ in range(degree):
        selected = candidates[
            rows, np.where(active, candidate_sq_distances, np.inf).argmin(axis=1)
        ]
        adjacent[rows, selected] |= active.any(axis=1)
        active &= (
            alpha**2 * sq_distances[selected[:, None], candidates]
            > candidate_sq_distances
        ) & (candidates != selected[:, None])
    return adjacent


def _minimum_spanning_tree(sq_distances: np.ndarray) -> np.ndarray:
    """Return each point's parent in a minimum spanning tree, using Prim's algorithm."""
    parents = np.zeros(len(sq_distances), np.intp)
    unvisited = np.ones(len(sq_distances), bool)
    min_sq_distances = np.full(len(sq_distances), np.inf)
    current = 0
    for _ in range(len(sq_distances) - 1):
        unvisited[current], min_sq_distances[current] = False, np.inf
        closer = np.flatnonzero(unvisited & (sq_distances[current] < min_sq_distances))
        parents[closer], min_sq_distances[closer] = (
            current,
            sq_distances[current, closer],
        )
        current = min_sq_distances.argmin()
    return parents


def min_two_hop_cosine(threshold: float) -> float:
    """Return a lower bound on the cosine between two points that each have a cosine >= `threshold` with a third."""
    return float(np.cos(min(2 * np.arccos(threshold), np.pi))) - 1e-9


def range_search(
    points: np.ndarray,
    adjacent: np.ndarray,
    queries: np.ndarray,
    entries: np.ndarray,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a (query, point) mask of the points found by graph search with a cosine similarity >= `threshold`.

    A greedy search starts from the medoid and the query's entry point and expands the best unexpanded point `beam`
    times. It then expands every point close enough to lead to another match, until the frontier is empty.
    """
    rows = np.arange(len(queries))
    cosines = np.full((len(queries), len(points)), -np.inf)
    unexpanded_cosines = cosines.copy()

    def visit(reached: np.ndarray) -> None:
        pairs = np.nonzero(reached & (cosines == -np.inf))
        cosines[pairs] = unexpanded_cosines[pairs] = _paired_dot_products(
            queries, points, *pairs
        )

    seeds = np.zeros(cosines.shape, bool)
    seeds[:, (points @ points.mean(axis=0)).argmax()] = seeds[rows, entries] = True
    visit(seeds)
    for _ in range(beam):
        best = unexpanded_cosines.argmax(axis=1)
        unexpanded_cosines[rows, best] = -np.inf
        visit(adjacent[best])
    while (frontier := unexpanded_cosines >= min_two_hop_cosine(threshold)).any():
        unexpanded_cosines[frontier] = -np.inf
        expanded = frontier.any(axis=0)
        visit(
            frontier[:, expanded].astype(np.float32)
            @ adjacent[expanded].astype(np.float32)
            > 0
        )
    return cosines >= threshold


def _paired_dot_products(
    queries: np.ndarray,
    points: np.ndarray,
    query_indices: np.ndarray,
    point_indices: np.ndarray,
) -> np.ndarray:
    products = np.empty(len(query_indices))
    batch_size = max(_MAX_BATCH_ELEMENTS // points.shape[1], 1)
    for start in range(0, len(query_indices), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", queries[query_indices[batch]], points[point_indices[batch]]
        )
    return products
