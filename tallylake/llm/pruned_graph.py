"""A nearest-neighbour graph with robust pruning, built over the vectors of one shard.

See Subramanya et al., "DiskANN", NeurIPS 2019, and for insertion in growing batches Manohar et al.,
"ParlayANN", PPoPP 2024. Searches are vectorized across a batch, so each step is one numpy call.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
BATCH_SIZE = 256

_NUM_ENTRY_POINTS = 16
# A beam entry is 64 bits that sort by distance: a float32 distance, a node id, an "expanded" flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class PrunedGraph:
    """Float32 ``points``, their outgoing ``edges`` padded with ``NO_NODE``, and entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> PrunedGraph:
        """Build a graph by inserting distinct ``points`` in a seeded random order.

        A node is pruned back to ``degree`` edges when it would exceed 1.5 times that number. Every
        node is reachable from an entry point.
        """
        order = np.random.default_rng(0).permutation(len(points))
        edges = np.full((len(points), degree + (degree + 1) // 2), NO_NODE, np.int32)
        graph = cls(points, edges, order[:1])
        num_inserted = 1
        while num_inserted < len(order):
            nodes = order[
                num_inserted : num_inserted + min(BATCH_SIZE, num_inserted // 4 + 1)
            ]
            candidates = graph._walk(points[nodes], beam)[1]
            graph._prune(nodes, candidates, degree, alpha)
            graph._link_back(nodes, degree, alpha)
            num_inserted += len(nodes)
            graph.entries = order[: min(num_inserted, _NUM_ENTRY_POINTS)]
        graph._enter_unreached()
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` neighbours per query, nearest first and padded with ``NO_NODE``."""
        beams = self._walk(queries, beam)[0]
        return np.where(beams == _EMPTY_SLOT, NO_NODE, _unpack_node_ids(beams))

    def _walk(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a greedy beam search per query and return the final beams and the expanded nodes."""
        query_ids = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, NO_NODE] = True
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        active = query_ids
        candidates = np.tile(self.entries, (len(queries), 1))
        paths = []
        while len(active):
            row, column = np.nonzero(~seen[active[:, None], candidates])
            query, node = active[row], candidates[row, column]
            seen[query, node] = True
            distance = _squared_norms(self.points[node] - queries[query])
            new_entries = np.full(candidates.shape, _EMPTY_SLOT)
            new_entries[row, column] = (
                distance.view(np.int32).astype(np.int64) << 32 | node << 1
            )
            beams[active] = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :width
            ]

            nearest = (beams & 1).argmin(axis=1)
            active = np.flatnonzero(beams[query_ids, nearest] & 1 == 0)
            beams[active, nearest[active]] |= 1
            expanded = np.full(len(queries), NO_NODE)
            expanded[active] = _unpack_node_ids(beams[active, nearest[active]])
            paths.append(expanded)
            candidates = self.edges[expanded[active]]
        return beams, np.stack(paths, axis=1)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Select up to ``degree`` diverse neighbours from each node's candidates, nearest first.

        A candidate that is closer to a selected neighbour than to the node is deferred until the
        others have been considered. One that is ``alpha`` times closer is dropped.
        """
        eligible, deferred, dropped = 0, 1, 2
        rows = np.arange(len(nodes))
        offsets = self.points[candidates] - self.points[nodes, None]
        node_dist = _squared_norms(offsets)
        order = (rows[:, None], node_dist.argsort(axis=1, kind="stable"))
        candidates = candidates[order]
        offsets = offsets[order]
        node_dist = node_dist[order]
        dot_products = offsets @ offsets.transpose(0, 2, 1)
        ranks = np.arange(candidates.shape[1])

        status = np.where(candidates == NO_NODE, dropped, eligible).astype(np.int8)
        self.edges[nodes] = NO_NODE
        for slot in range(degree):
            best = status.argmin(axis=1)
            has_candidate = status[rows, best] <= deferred
            if not has_candidate.any():
                break
            self.edges[nodes[has_candidate], slot] = candidates[rows, best][
                has_candidate
            ]
            best_dist = (
                node_dist + node_dist[rows, best, None] - 2 * dot_products[rows, best]
            )
            occlusion = (best_dist <= node_dist).astype(np.int8) + (
                alpha**2 * best_dist <= node_dist
            )
            np.maximum(status, occlusion * (ranks > best[:, None]), out=status)
            status[rows, best] = dropped

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        """Add reverse edges to ``nodes``, pruning any neighbour whose adjacency list overflows."""
        row, column = np.nonzero(self.edges[nodes] != NO_NODE)
        sources = nodes[row]
        targets = self.edges[sources, column]
        order = targets.argsort(kind="stable")
        sources, targets = sources[order], targets[order]
        while len(targets):
            slot_offsets = np.arange(len(targets)) - np.searchsorted(targets, targets)
            slots = (self.edges[targets] != NO_NODE).sum(axis=1) + slot_offsets
            fits = slots < self.edges.shape[1]
            self.edges[targets[fits], slots[fits]] = sources[fits]
            sources, targets = sources[~fits], targets[~fits]
            full_nodes = np.unique(targets)
            for start in range(0, len(full_nodes), BATCH_SIZE):
                batch = full_nodes[start : start + BATCH_SIZE]
                self._prune(batch, self.edges[batch], degree, alpha)

    def _enter_unreached(self) -> None:
        """Add entry points for the nodes that pruning left unreachable."""
        reached = np.zeros(len(self.points) + 1, bool)
        reached[NO_NODE] = True
        frontier = self.entries
        while not reached.all():
            if not len(frontier):
                frontier = np.array([reached.argmin()])
                self.entries = np.append(self.entries, frontier)
            reached[frontier] = True
            neighbours = np.unique(self.edges[frontier])
            frontier = neighbours[~reached[neighbours]]


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
