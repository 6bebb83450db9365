"""A robust-pruned directed graph over one shard of vectors (Subramanya et al., 2019).

Search and pruning are vectorized over batches of points. Arrays of node ids use -1 as padding for
empty slots.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starsift.llm.words import enumerate_groups

_BATCH_SIZE = 256
_PRUNE_BATCH_SIZE = 64
_NUM_ENTRY_POINTS = 16
_EXPANSIONS_PER_STEP = 4
# Gather vectors in chunks of this many elements so that they stay in the CPU cache.
_GATHER_CHUNK_SIZE = 1 << 17

# A beam is a sorted row of integers. From high to low bits, each packs a score (encoded to sort
# best first), a node id, and a one-bit flag that is set until the node is expanded.
_NO_NODE = np.iinfo(np.int64).max - 1


@dataclass(frozen=True)
class NeighbourGraph:
    """``edges[node]`` lists a node's out-neighbours. Every search starts from all ``entries``."""

    edges: np.ndarray
    entries: np.ndarray


class SearchResult(NamedTuple):
    """Each query's ``nodes``, best first, and the number of vectors scored across all queries."""

    nodes: np.ndarray
    n_scored: int


def build_graph(
    points: np.ndarray, degree: int, beam: int, alpha: float
) -> NeighbourGraph:
    """Build a Euclidean neighbour graph in which every point is reachable from the entry points.

    Points are inserted in batches of doubling size. A greedy search of the current graph finds each
    point's candidate neighbours, pruning keeps a diverse subset, and reverse edges are added.
    """
    n_points = len(points)
    order = np.random.default_rng(0).permutation(n_points)
    norm_bias = -0.5 * (points * points).sum(axis=1)
    edges = np.full((n_points, 2 * degree), -1, np.int32)

    def prune_edges(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = -1
        for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
            batch = slice(start, start + _PRUNE_BATCH_SIZE)
            neighbours = robust_prune(
                points, nodes[batch], candidates[batch], degree, alpha
            )
            edges[nodes[batch], : neighbours.shape[1]] = neighbours

    n_inserted = 1
    while n_inserted < n_points:
        nodes, entries = (
            order[n_inserted : n_inserted + min(n_inserted, _BATCH_SIZE)],
            order[: min(n_inserted, _NUM_ENTRY_POINTS)],
        )
        result = beam_search(
            NeighbourGraph(edges, entries), points, points[nodes], beam, norm_bias
        )
        prune_edges(nodes, np.hstack([result.nodes, np.tile(entries, (len(nodes), 1))]))
        row, col = np.nonzero(edges[nodes] >= 0)
        reverse_edges = np.stack([edges[nodes[row], col], nodes[row]])
        while (reverse_edges := _append_edges(edges, reverse_edges)).size:
            full_nodes = np.unique(reverse_edges[0])
            prune_edges(full_nodes, edges[full_nodes])
        n_inserted += len(nodes)

    overfull_nodes = np.flatnonzero(edges[:, degree] >= 0)
    prune_edges(overfull_nodes, edges[overfull_nodes])
    min_norm_nodes = np.argsort(-norm_bias, kind="stable")[:_NUM_ENTRY_POINTS]
    return _ensure_reachability(
        edges[:, :degree], np.union1d(order[:_NUM_ENTRY_POINTS], min_norm_nodes)
    )


def beam_search(
    graph: NeighbourGraph,
    points: np.ndarray,
    queries: np.ndarray,
    beam: int,
    bias: np.ndarray | None = None,
) -> SearchResult:
    """Return the ``beam`` nodes found with the highest ``query . point + bias`` for each query.

    Time and memory depend on the beam width and graph degree, not on the number of points.
    """
    visited = _VisitedCache(len(queries), beam * graph.edges.shape[1], len(points))
    beams = np.full((len(queries), beam), _NO_NODE)
    n_scored = 0
    active = np.arange(len(queries))
    frontier = np.tile(graph.entries, (len(queries), 1))
    while len(active):
        unvisited = visited.add(active, frontier)
        scores = _inner_products(points, unvisited, queries[active]) + (
            0 if bias is None else bias[unvisited]
        )
        merged = _merge_into_beams(beams[active], unvisited, scores)
        n_scored += np.count_nonzero(unvisited >= 0)

        expansion_rank = np.cumsum(merged & 1, axis=1) * (merged & 1)
        row, col = np.nonzero(
            (expansion_rank > 0)
            & (expansion_rank <= max(_EXPANSIONS_PER_STEP, beam // 32))
        )
        merged[row, col] -= 1
        beams[active] = merged
        expansion_rank = expansion_rank[row, col]
        still_active = np.unique(row)
        frontier = np.full(
            (len(active), expansion_rank.max(initial=0), graph.edges.shape[1]),
            -1,
            np.int32,
        )
        frontier[row, expansion_rank - 1] = graph.edges[
            _unpack_node_ids(merged[row, col])
        ]
        active, frontier = (
            active[still_active],
            frontier.reshape(len(active), -1)[still_active],
        )
    return SearchResult(_unpack_node_ids(beams), n_scored)


class _VisitedCache:
    """A small direct-mapped cache of the nodes scored by each query.

    The low bits of a node id select its slot, which stores the high bits as a tag. A collision
    evicts the previous node, which at worst is scored again. There are no false positives.
    """

    def __init__(self, n_queries: int, expected: int, n_nodes: int):
        self._bits = min(expected, n_nodes).bit_length()
        tag_dtype = np.min_scalar_type((n_nodes >> self._bits) + 1)
        self._slots = np.zeros(n_queries << self._bits, tag_dtype)

    def add(self, query_indices: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark each query's nodes as visited and return those not already cached, deduplicated."""
        slots = (query_indices << self._bits)[:, None] + (nodes & (1 << self._bits) - 1)
        tags = ((nodes >> self._bits) + 1).astype(self._slots.dtype)
        unvisited = _compact_rows(
            nodes | -(self._slots.take(slots) == tags).view(np.int8)
        )
        self._slots[slots] = tags
        unvisited[:, 1:][unvisited[:, 1:] == unvisited[:, :-1]] = -1
        return unvisited.astype(np.intp)


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    products = np.empty((*nodes.shape, 1), points.dtype)
    chunk_rows = max(_GATHER_CHUNK_SIZE // max(nodes.shape[1] * points.shape[1], 1), 1)
    for chunk in (
        slice(start, start + chunk_rows) for start in range(0, len(nodes), chunk_rows)
    ):
        np.matmul(
            points.take(nodes[chunk], axis=0),
            queries[chunk, :, None],
            out=products[chunk],
        )
    return products[..., 0]


def _merge_into_beams(
    beams: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Merge scored nodes into the beams, skipping nodes that are already present."""
    score_bits = (-scores).astype(np.float32).view(np.int32)
    sort_keys = (score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)).astype(np.int64)
    packed = np.where(nodes >= 0, sort_keys << 32 | nodes << 1 | 1, _NO_NODE)
    merged = np.sort(np.hstack([beams, packed]), axis=1)[:, : 2 * beams.shape[1]]
    is_duplicate = merged[:, 1:] ^ merged[:, :-1] | 1 == 1
    merged[:, 1:][is_duplicate] = _NO_NODE
    return np.sort(merged, axis=1)[:, : beams.shape[1]]


def _unpack_node_ids(beams: np.ndarray) -> np.ndarray:
    return beams.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours from each node's candidates, nearest first.

    A candidate is skipped if a selected neighbour is ``alpha`` times closer to it than the node is.
    A first pass with ``alpha`` set to 1 selects the most diverse edges, and a second, relaxed pass
    fills the remaining slots.
    """
    candidates = _compact_rows(candidates)
    offsets = points[candidates]
    offsets -= points[nodes, None]
    sq_dist = np.where(
        candidates >= 0, np.einsum("ncd,ncd->nc", offsets, offsets), np.inf
    )
    rows = np.arange(len(nodes))[:, None]
    order = np.argsort(sq_dist, axis=1)
    candidates, offsets, sq_dist = (
        arr[rows, order] for arr in (candidates, offsets, sq_dist)
    )
    pairwise_sq_dist = offsets @ np.multiply(offsets.transpose(0, 2, 1), -2, order="C")
    pairwise_sq_dist += sq_dist[:, :, None]
    pairwise_sq_dist += sq_dist[:, None]

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    sq_dist_to_selected = np.full_like(sq_dist, np.inf)
    for relaxation in (1, alpha**2):
        for col in range(candidates.shape[1]):
            is_diverse = relaxation * sq_dist_to_selected[:, col] > sq_dist[:, col]
            (update_rows,) = (
                is_diverse & ~selected[:, col] & (free_slots > 0)
            ).nonzero()
            if len(update_rows):
                selected[update_rows, col] = True
                free_slots[update_rows] -= 1
                sq_dist_to_selected[update_rows] = np.minimum(
                    sq_dist_to_selected[update_rows], pairwise_sq_dist[update_rows, col]
                )
    return _compact_rows(np.where(selected, candidates, -1))


def _compact_rows(nodes: np.ndarray) -> np.ndarray:
    """Sort each row descending so that padding comes last, and drop all-padding columns."""
    return np.sort(nodes, axis=1)[:, ::-1][:, : (nodes >= 0).sum(axis=1).max(initial=0)]


def _append_edges(edges: np.ndarray, new_edges: np.ndarray) -> np.ndarray:
    """Add ``new_edges[0] -> new_edges[1]`` to free slots and return the edges that did not fit."""
    new_edges = new_edges[:, np.argsort(new_edges[0], kind="stable")]
    sources, counts = np.unique(new_edges[0], return_counts=True)
    source_idx, offset = enumerate_groups(counts)
    slots = (edges[sources] >= 0).sum(axis=1)[source_idx] + offset
    fits = slots < edges.shape[1]
    edges[new_edges[0, fits], slots[fits]] = new_edges[1, fits]
    return new_edges[:, ~fits]


def _ensure_reachability(edges: np.ndarray, entries: np.ndarray) -> NeighbourGraph:
    """Return the graph with extra entry points wherever pruning has left nodes unreachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entries
    while True:
        visited[frontier] = True
        if visited.all():
            return NeighbourGraph(edges, entries)
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = visited.argmin(keepdims=True)
            entries = np.append(entries, frontier)
