"""A robust-pruned proximity graph over one shard of vectors (Vamana; Subramanya et al., 2019).

The graph is built on unit-normalized vectors (`points`), so connectivity does not depend on vector
norm. Searches rank nodes by inner product with the unnormalized vectors. Node ids are row indices,
and adjacency lists are padded with -1. Every step is vectorized over a batch of points.
"""

import numpy as np

from skywake.llm.arrays import change_mask

_BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 32
_EXPANDED_PER_STEP = 4
# Number of queries whose candidate vectors fit in the CPU cache.
_CACHED_QUERIES = 8


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Insert vectors in input order, which should be random, and return their adjacency lists.

    The nodes expanded by a greedy search for a new point are its candidate neighbours. Pruning
    keeps up to `degree` of them, and each gets a reverse edge. A node is pruned again once it has
    more than 1.5 * `degree` edges.
    """
    points = _normalize_vectors(vectors)
    edges = np.full((len(points), degree + degree // 2), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(len(points), n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE)),
        )
        entry_points = np.arange(min(n_inserted, _NUM_ENTRY_POINTS))
        _, candidates = _beam_search(
            points, edges, entry_points, points[new_nodes], beam
        )
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        n_inserted += len(new_nodes)
    # Pruning can remove a node's last incoming edge, so add a ring to keep every node reachable.
    return np.column_stack([np.roll(np.arange(len(points), dtype=np.int32), -1), edges])


def search_graph(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return each query's approximate top `beam` nodes by inner product, using beam search."""
    scaled = (vectors / np.abs(vectors).max()).astype(np.float32)
    # Start from the earliest nodes, which have the longest-range edges, and the highest-norm
    # vectors, which tend to have the largest inner products.
    high_norm_nodes = np.argsort(-np.square(scaled).sum(axis=1), kind="stable")[:beam]
    entry_points = np.union1d(
        np.arange(min(len(vectors), _NUM_ENTRY_POINTS)), high_norm_nodes
    )
    batches = np.split(
        _normalize_vectors(queries), range(_BATCH_SIZE, len(queries), _BATCH_SIZE)
    )
    return np.vstack(
        [_beam_search(scaled, edges, entry_points, batch, beam)[0] for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours from each node's distinct candidates, nearest first.

    A candidate is pruned if a nearer selected neighbour is `alpha` times closer to it than the node
    is. Candidates that would also be kept with `alpha` = 1 take priority, so that a dense cluster
    does not displace long-range edges.
    """
    rows = np.arange(len(nodes))
    distances = np.maximum(
        2 - 2 * _inner_products(points, candidates, points[nodes]), 0
    )
    order = np.argsort(distances, axis=1)[
        :, : max(1, (candidates >= 0).sum(axis=1).max())
    ]
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    vectors = points[candidates]
    similarities = np.matmul(vectors, vectors.transpose(0, 2, 1))

    selected = np.full((len(nodes), degree), -1, np.int32)
    dist_to_selected = np.full(distances.shape, np.inf, np.float32)
    for slot in range(degree):
        priority = (dist_to_selected > distances).view(np.int8) + (
            alpha**2 * dist_to_selected > distances
        )
        best = priority.argmax(axis=1)
        has_candidate = priority[rows, best] > 0
        if not has_candidate.any():
            break
        selected[has_candidate, slot] = candidates[rows, best][has_candidate]
        dist_to_best = 2 - 2 * similarities[rows, best]
        is_farther = np.arange(order.shape[1]) > best[:, None]
        dist_to_selected = np.where(
            is_farther, np.minimum(dist_to_selected, dist_to_best), dist_to_selected
        )
        dist_to_selected[rows, best] = 0
    return selected


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Return each query's inner products with its row of `nodes`, with -inf for padding."""
    products = np.empty((*nodes.shape, 1), np.float32)
    for start in range(0, len(nodes), _CACHED_QUERIES):
        batch = slice(start, start + _CACHED_QUERIES)
        np.matmul(
            points.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=products[batch],
        )
    return np.where(nodes < 0, -np.inf, products[:, :, 0])


def _beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's best open nodes until none remain, and return the beams and paths."""
    beam = max(beam, _EXPANDED_PER_STEP)
    beams = np.full((len(queries), beam), -1, np.int32)
    scores = np.full(beams.shape, -np.inf, np.float32)
    is_open = np.zeros(beams.shape, bool)
    # The extra first column marks the -1 padding value as already visited.
    visited = np.zeros((len(queries), len(points) + 1), np.int8)
    visited[:, 0] = 1
    active = np.arange(len(queries))
    frontier = [np.tile(entry_points, (len(queries), 1))]
    paths = []
    while len(active):
        for nodes in frontier:
            flat_indices = (active * (len(points) + 1) + 1)[:, None] + nodes
            nodes |= -visited.take(flat_indices)
            visited.put(flat_indices, 1)
        candidates = np.sort(np.hstack(frontier), axis=1)
        candidates = candidates[:, (candidates < 0).sum(axis=1).min() :]

        merged_scores = np.hstack(
            [scores[active], _inner_products(points, candidates, queries[active])]
        )
        top_indices = (
            np.argsort(-merged_scores, axis=1)[:, :beam]
            + np.arange(0, merged_scores.size, merged_scores.shape[1])[:, None]
        )
        scores[active] = merged_scores.take(top_indices)
        beams[active] = np.hstack([beams[active], candidates]).take(top_indices)
        is_open[active] = np.hstack([is_open[active], candidates >= 0]).take(
            top_indices
        )

        active = active[is_open[active].any(axis=1)]
        first_open = np.argsort(~is_open[active], axis=1, kind="stable")[
            :, :_EXPANDED_PER_STEP
        ]
        slots = active[:, None], first_open
        expanded = np.full((len(queries), _EXPANDED_PER_STEP), -1, np.int32)
        expanded[active] = np.where(is_open[slots], beams[slots], -1)
        is_open[slots] = False
        paths.append(expanded)
        frontier = [
            np.where(nodes[:, None] < 0, -1, edges[nodes])
            for nodes in expanded[active].T
        ]
    return beams, np.hstack(paths)


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for `new_nodes` in place, and prune nodes that exceed their capacity."""
    sources, slots = np.nonzero(edges[new_nodes] >= 0)
    targets = edges[new_nodes[sources], slots]
    order = np.argsort(targets, kind="stable")
    sources = new_nodes[sources[order]]
    targets = targets[order]
    is_first = change_mask(targets)
    unique_targets = targets[is_first]
    rows = np.cumsum(is_first) - 1
    slots = (edges[unique_targets] >= 0).sum(axis=1)[rows] + np.arange(len(rows))
    slots -= np.flatnonzero(is_first)[rows]

    capacity = edges.shape[1]
    merged_edges = np.full(
        (len(unique_targets), max(capacity, slots.max()) + 1), -1, np.int32
    )
    merged_edges[:, :capacity] = edges[unique_targets]
    merged_edges[rows, slots] = sources
    edges[unique_targets] = merged_edges[:, :capacity]
    overflow_rows = np.flatnonzero(merged_edges[:, capacity] >= 0)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        edges[unique_targets[batch], degree:] = -1
        edges[unique_targets[batch], :degree] = robust_prune(
            points, unique_targets[batch], merged_edges[batch], degree, alpha
        )
