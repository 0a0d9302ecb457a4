"""Per-shard proximity graph with robust pruning (Vamana: Subramanya et al., NeurIPS 2019).

Points are inserted in batches of doubling size. Search and pruning are vectorized over each batch, so the inner
loops run in NumPy. Node lists are stored as matrix rows padded with -1.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import ranges, find_runs

# Maximum number of searches per vectorized batch. Each search needs a visited flag per node.
BATCH_SIZE = 256
ENTRY_POINTS = 16

# A beam entry packs a distance, a node ID and an expanded flag into one sortable integer.
_NO_ENTRY = np.iinfo(np.int64).max


def squared_distances(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    diffs = points - queries
    return np.einsum("ij,ij->i", diffs, diffs)


def negated_products(points: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return -np.einsum("ij,ij->i", points, queries)


class Graph(NamedTuple):
    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray
    distances: Callable[[np.ndarray, np.ndarray], np.ndarray] = squared_distances

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search per query. Return the `width` nearest visited nodes, nearest first, and all expanded nodes."""
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = True
        beam = np.full((len(queries), width), _NO_ENTRY)
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        expanded = []
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            query_idx = np.repeat(active, is_new.sum(axis=1))
            node = candidates[is_new]
            visited[query_idx, node] = True
            bits = self.distances(
                self.points.take(node, axis=0), queries.take(query_idx, axis=0)
            ).view(np.int32)
            new_entries = np.full(candidates.shape, _NO_ENTRY)
            # Flip the non-sign bits of negative floats so that integer order matches float order.
            new_entries[is_new] = (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(
                np.int64
            ) << 32 | node << 1
            beam[active] = merged = np.sort(
                np.hstack((beam[active], new_entries)), axis=1
            )[:, :width]

            is_unexpanded = merged & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
            beam[active, nearest] |= 1
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = _decode_node_ids(beam[active, nearest])
            candidates = self.edges[expanded[-1][active]]
        return _decode_node_ids(beam), np.column_stack(expanded)


def build_graph(
    points: np.ndarray, degree: int, width: int, relaxation: float
) -> Graph:
    """Build a graph over distinct float32 points with at most `degree` outgoing edges per node.

    Each point is inserted by searching for it, pruning the expanded nodes to select its neighbors, and adding reverse
    edges. A node may exceed `degree` by 50% before it is pruned again. All nodes are reachable from the entry points.
    """
    order = np.random.default_rng(0).permutation(len(points))
    soft_limit = degree + degree // 2
    edges = np.full((len(points), soft_limit + degree), -1)

    def prune_above(limit: int) -> None:
        over_limit = np.flatnonzero(edges[:, limit] >= 0)
        for nodes in np.array_split(over_limit, len(over_limit) // BATCH_SIZE + 1):
            pruned_edges = robust_prune(points, nodes, edges[nodes], degree, relaxation)
            edges[nodes, :degree], edges[nodes, degree:] = pruned_edges, -1

    inserted = 1
    while inserted < len(points):
        batch = order[
            inserted : inserted + min(inserted, BATCH_SIZE, len(points) // 50 + 1)
        ]
        _, expanded = Graph(
            points, edges[:, :soft_limit], order[: min(inserted, ENTRY_POINTS)]
        ).search(points[batch], width)
        edges[batch, :degree] = neighbors = robust_prune(
            points, batch, expanded, degree, relaxation
        )

        src = np.repeat(batch, (neighbors >= 0).sum(axis=1))
        dst = neighbors[neighbors >= 0]
        dst_order = np.argsort(dst, kind="stable")
        src, dst = src[dst_order], dst[dst_order]
        slot = (edges[dst] >= 0).sum(axis=1) + ranges(0, find_runs(dst)[1])
        in_bounds = slot < edges.shape[1]
        edges[dst[in_bounds], slot[in_bounds]] = src[in_bounds]
        prune_above(soft_limit)
        inserted += len(batch)

    prune_above(degree)
    return Graph(
        points,
        edges[:, :degree],
        _ensure_reachability(edges[:, :degree], order[:ENTRY_POINTS]),
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` neighbors in diverse directions from each node's candidates.

    Candidates are considered nearest first and skipped if they are closer to a selected neighbor than to the node.
    A second pass fills the remaining slots, skipping only those `relaxation` times closer to a selected neighbor.
    """
    candidates = candidates[:, : (candidates >= 0).sum(axis=1).max(initial=1)]
    offsets = points[candidates] - points[nodes, None]
    dot_products = offsets @ offsets.transpose(0, 2, 1)
    sq_dist = np.einsum("ijj->ij", dot_products)
    pending_sq_dist = np.where(candidates >= 0, sq_dist, np.inf)
    sq_dist_to_selected = np.full(candidates.shape, np.inf, np.float32)

    selected = np.full((len(nodes), degree), -1)
    counts = np.zeros(len(nodes), int)
    for factor in (1, relaxation**2):
        rows = np.flatnonzero(counts < degree)
        while len(rows):
            eligible = np.where(
                factor * sq_dist_to_selected[rows] > sq_dist[rows],
                pending_sq_dist[rows],
                np.inf,
            )
            has_eligible = np.isfinite(eligible.min(axis=1))
            rows = rows[has_eligible]
            nearest = eligible.argmin(axis=1)[has_eligible]
            selected[rows, counts[rows]] = candidates[rows, nearest]
            counts[rows] += 1
            pending_sq_dist[rows, nearest] = np.inf
            sq_dist_to_nearest = (
                sq_dist[rows]
                + sq_dist[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            sq_dist_to_selected[rows] = np.minimum(
                sq_dist_to_selected[rows], sq_dist_to_nearest
            )
            rows = rows[counts[rows] < degree]
    return selected


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return np.where(beam_entries == _NO_ENTRY, -1, (beam_entries & 0xFFFFFFFF) >> 1)


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Return `entry_points`, extended to cover any nodes that pruning left unreachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    while not visited.all():
        if not len(frontier):
            frontier = np.array([visited.argmin()])
            entry_points = np.append(entry_points, frontier)
        visited[frontier] = True
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
    return entry_points
