"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2016) over one shard of unit vectors.

The vectors must be in random order. Layer ``l`` then simply holds the first ``1 / degree ** l`` of them, and node 0
is the entry point. A layer is a matrix of each node's neighbours, padded with -1. Searches are vectorised across
queries, and nodes are inserted in batches.
"""

import math
from typing import NamedTuple

import numpy as np

_MAX_BATCH_SIZE = 512
# Fraction of the beam expanded per search step, which keeps the number of sorts roughly independent of beam width.
_BEAM_EXPANSION_FRACTION = 1 / 12
# Number of vector elements gathered at once, small enough to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 16


class Graph(NamedTuple):
    """The indexed vectors and their graph layers, starting with the base layer that contains every node."""

    vectors: np.ndarray
    layers: list[np.ndarray]


def build(
    vectors: np.ndarray, degree: int, beam: int, cloud_cosine: float = np.inf
) -> Graph:
    """Build a graph, linking each new node to up to ``degree`` neighbours from a search of width ``beam``.

    Reverse edges can bring a node up to twice that many. A large, dense cluster of near-duplicates would fill the beam
    of every nearby search, so a node that already has ``degree`` others within ``cloud_cosine`` is hidden: it gets no
    incoming edges. A search finds only those others, and the caller must infer the rest.
    """
    layers, layer_size = [], len(vectors)
    while layer_size > 1 or not layers:
        layers.append(np.full((layer_size, 2 * degree), -1, np.int32))
        layer_size //= degree

    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, _MAX_BATCH_SIZE), len(vectors))
        )
        entry_points = np.zeros(len(nodes), np.int32)
        for layer in reversed(layers):
            in_layer = nodes < len(layer)
            entry_points[~in_layer] = _search_layer(
                vectors, layer, vectors[nodes[~in_layer]], entry_points[~in_layer], 1
            )[0][:, 0]
            if in_layer.any():
                candidates, cosines = _search_layer(
                    vectors,
                    layer,
                    vectors[nodes[in_layer]],
                    entry_points[in_layer],
                    max(beam, degree),
                )
                entry_points[in_layer] = candidates[:, 0]
                _insert(
                    vectors,
                    layer,
                    nodes[in_layer],
                    candidates,
                    hidden=cosines[:, degree - 1] >= cloud_cosine,
                )
        n_inserted += len(nodes)
    return Graph(vectors, layers)


def search(
    graph: Graph, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam`` nearest nodes found per query and their cosines, best first, padded with -1 and -inf."""
    entry_points = np.zeros(len(queries), np.int32)
    for layer in graph.layers[:0:-1]:
        entry_points = _search_layer(graph.vectors, layer, queries, entry_points, 1)[0][
            :, 0
        ]
    return _search_layer(graph.vectors, graph.layers[0], queries, entry_points, beam)


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search on one layer, expanding each query's best unexpanded nodes until none remain."""
    shape = (len(queries), beam)
    active = np.arange(len(queries))
    nodes = np.full(shape, -1, np.int32)
    cosines = np.full(shape, -np.inf, np.float32)
    nodes[:, 0], cosines[:, :1] = entry_points, _cosines(
        vectors, entry_points[:, None], queries
    )
    # The last column is a sentinel for the -1 padding. With flat indexing, padding maps to the previous row's sentinel.
    visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
    visited[active, entry_points] = visited[:, -1] = expanded[:, -1] = True
    frontier = entry_points[:, None]
    max_frontier_size = math.ceil(_BEAM_EXPANSION_FRACTION * beam)
    while len(active):
        expanded[active[:, None], frontier] = True
        neighbours = _visit_neighbours(layer, frontier, visited, active)
        candidate_cosines = np.hstack(
            [cosines[active], _cosines(vectors, neighbours, queries[active])]
        )
        nodes[active], cosines[active] = _top_k(
            np.hstack([nodes[active], neighbours]), candidate_cosines, beam
        )
        unexpanded = ~expanded.take(active[:, None] * expanded.shape[1] + nodes[active])
        unfinished = unexpanded.any(axis=1)
        active = active[unfinished]
        unexpanded = unexpanded[unfinished]
        positions = np.argsort(~unexpanded, axis=1, kind="stable")[
            :, : min(max_frontier_size, unexpanded.sum(axis=1).max(initial=0))
        ]
        frontier = nodes[
            active[:, None],
            np.where(
                np.take_along_axis(unexpanded, positions, axis=1),
                positions,
                positions[:, :1],
            ),
        ]
    return nodes, cosines


def _visit_neighbours(
    layer: np.ndarray, frontier: np.ndarray, visited: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Return the distinct unvisited neighbours of each active query's frontier, and mark them as visited."""
    flat_visited = visited.reshape(-1)
    row_offsets = active[:, None] * visited.shape[1]
    unvisited = []
    for neighbours in layer[frontier.T]:
        flat_indices = row_offsets + neighbours
        unvisited.append(neighbours | -flat_visited.take(flat_indices).view(np.int8))
        flat_visited[flat_indices] = True
    unvisited = np.sort(np.hstack(unvisited), axis=1)
    return unvisited[:, np.count_nonzero(unvisited.max(axis=0) < 0) :]


def _insert(
    vectors: np.ndarray,
    layer: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    hidden: np.ndarray,
) -> None:
    """Link new nodes to neighbours from ``candidates`` and their own batch, adding reverse edges unless ``hidden``."""
    batch_cosines = vectors[nodes] @ vectors[nodes].T
    excluded = hidden | np.eye(len(nodes), dtype=bool)
    degree = layer.shape[1] // 2
    batch_candidates, _ = _top_k(
        np.where(excluded, -1, nodes),
        np.where(excluded, -np.inf, batch_cosines),
        degree,
    )
    neighbours = _select_diverse_neighbours(
        vectors, nodes, np.hstack([candidates, batch_candidates]), degree
    )
    layer[nodes, : neighbours.shape[1]] = neighbours

    # Two new nodes may already link to each other, and a duplicate edge would produce duplicate search results.
    needs_reverse = (
        (neighbours >= 0)
        & ~hidden[:, None]
        & (layer[neighbours] != nodes[:, None, None]).all(axis=2)
    )
    sources = np.broadcast_to(nodes[:, None], neighbours.shape)[needs_reverse]
    targets = neighbours[needs_reverse]
    order = np.lexsort(
        (-np.einsum("ij,ij->i", vectors[sources], vectors[targets]), targets)
    )
    targets, group_starts, rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    columns = np.arange(len(order)) - group_starts[rows]
    max_degree = layer.shape[1]
    reverse_edges = np.full((len(targets), degree), -1, np.int32)
    reverse_edges[rows[columns < degree], columns[columns < degree]] = sources[order][
        columns < degree
    ]
    merged = -np.sort(-np.hstack([layer[targets], reverse_edges]), axis=1)
    layer[targets] = merged[:, :max_degree]
    rows_to_prune = np.flatnonzero(merged[:, max_degree] >= 0)
    for start in range(0, len(rows_to_prune), _MAX_BATCH_SIZE):
        batch = rows_to_prune[start : start + _MAX_BATCH_SIZE]
        layer[targets[batch]] = _select_diverse_neighbours(
            vectors, targets[batch], merged[batch], max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` candidates per node, nearest first, skipping any closer to a selected one than to the node."""
    candidates, cosines = _top_k(
        candidates, _cosines(vectors, candidates, vectors[nodes]), candidates.shape[1]
    )
    candidate_vectors = vectors[candidates]
    occludes = (
        candidate_vectors @ candidate_vectors.swapaxes(1, 2) > cosines[:, None, :]
    )
    selected = candidates >= 0
    for i in range(candidates.shape[1]):
        selected[:, i + 1 :] &= ~(selected[:, i, None] & occludes[:, i, i + 1 :])
    return _top_k(
        np.where(selected, candidates, -1), np.where(selected, cosines, -np.inf), k
    )[0]


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    cosines = np.empty((*nodes.shape, 1), vectors.dtype)
    batch_size = _GATHER_BATCH_SIZE // (nodes.shape[1] * vectors.shape[1] + 1) + 1
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            vectors.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=cosines[batch],
        )
    return np.where(nodes >= 0, cosines[:, :, 0], -np.inf)


def _top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = (
        np.argsort(-cosines, axis=1)[:, :k]
        + nodes.shape[1] * np.arange(len(nodes))[:, None]
    )
    return nodes.take(flat_indices), cosines.take(flat_indices)
