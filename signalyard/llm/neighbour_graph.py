"""A robust-pruned neighbour graph over vectors, built and searched in batches.

Every vector points to a few near ones in different directions. A greedy search
walks the graph toward a query and keeps a beam of the best vectors met.
Building uses the same search to propose neighbours, then drops each one that
an already chosen neighbour is closer to than the vector itself, by a factor.
"""

from __future__ import annotations

import numpy as np

PRUNED_AT_ONCE = 64  # distances between the candidates of so many nodes stay in a core's cache


def for_largest_product(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component, so that the nearest have the largest inner product.

    All get the same length; a query has 0 in the added place. They are scaled
    together first, so that single precision serves vectors of any size.
    """
    vectors = vectors / np.abs(vectors).max(initial=1e-300)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


class NeighbourGraph:
    """Directed graph on the rows of ``vectors``; ``edges`` holds ``degree`` rows each, -1 where none."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, start: int):
        self.vectors, self.edges, self.start = vectors, edges, start
        self.squares = _squares(vectors)

    def _gaps(self, points: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Squared distances of each point to its own rows ``near``, infinite where that is -1."""
        gaps = np.full(near.shape, np.inf, np.float32)
        row, place = np.nonzero(near >= 0)
        other = near[row, place]
        products = np.einsum("ij,ij->i", self.vectors[other], points[row])
        gaps[row, place] = self.squares[other] - 2 * products + _squares(points)[row]
        return gaps

    def search(self, queries: np.ndarray, beam: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows found for each query, nearest first, and squared distances; -1 where fewer."""
        n, rows = len(self.vectors), np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int64)
        far = np.full((len(queries), beam), np.inf, np.float32)
        ids[:, 0] = self.start
        far[:, 0] = self._gaps(queries, ids[:, :1])[:, 0]
        seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for no row
        seen[:, [self.start, n]] = True
        done = np.zeros((len(queries), beam), bool)
        while True:
            open_far = np.where(done | (ids < 0), np.inf, far)
            picks = np.argsort(open_far, axis=1, kind="stable")[:, :at_once]
            live = np.isfinite(np.take_along_axis(open_far, picks, 1))
            if not live.any():
                return ids, far
            np.put_along_axis(done, picks, True, 1)
            found = self.edges[np.take_along_axis(ids, picks, 1)]
            found[~live] = -1
            found = np.sort(found.reshape(len(queries), -1), axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            found[seen[rows, found]] = -1
            seen[rows, found] = True
            ids, far = np.concatenate([ids, found], 1), np.concatenate([far, self._gaps(queries, found)], 1)
            done = np.concatenate([done, np.zeros_like(found, bool)], 1)
            best = np.argsort(far, axis=1, kind="stable")[:, :beam]
            ids, far, done = (np.take_along_axis(x, best, 1) for x in (ids, far, done))

    def _prune(self, nodes: np.ndarray, near: np.ndarray, slack: float) -> None:
        """Choose the edges of ``nodes`` among the rows ``near`` (-1 where none)."""
        degree = self.edges.shape[1]
        if len(nodes) > PRUNED_AT_ONCE:
            for at in range(0, len(nodes), PRUNED_AT_ONCE):
                self._prune(nodes[at : at + PRUNED_AT_ONCE], near[at : at + PRUNED_AT_ONCE], slack)
            return
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[near == nodes[:, None]] = -1
        points, squares = self.vectors[near], self.squares[near]
        gaps = self._gaps(self.vectors[nodes], near)
        between = np.matmul(points, points.transpose(0, 2, 1))
        between *= -2
        between += squares[:, :, None]
        between += squares[:, None, :]
        chosen = np.full((len(nodes), degree), -1, np.int64)
        every = np.arange(len(nodes))
        for k in range(degree):
            pick = gaps.argmin(axis=1)
            live = np.isfinite(gaps[every, pick])
            if not live.any():
                break
            chosen[live, k] = near[every, pick][live]
            gaps[slack * between[every, pick] <= gaps] = np.inf
            gaps[every, pick] = np.inf
        self.edges[nodes] = chosen

    def _point_back(self, nodes: np.ndarray, slack: float) -> None:
        """Let every new neighbour point back, and prune those that then have too many edges."""
        degree = self.edges.shape[1]
        source, target = np.repeat(nodes, degree), self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        hubs, firsts, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(firsts, counts)
        for low in range(0, int(counts.max(initial=0)), degree):  # as many new edges at a time as a row has
            some = (place >= low) & (place < low + degree)
            more = np.full((len(hubs), degree), -1, np.int64)
            more[np.repeat(np.arange(len(hubs)), counts)[some], place[some] - low] = source[some]
            mine = (more >= 0).any(axis=1)
            near = np.sort(np.concatenate([self.edges[hubs[mine]], more[mine]], 1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            full = (near >= 0).sum(axis=1) > degree
            self.edges[hubs[mine][~full]] = np.sort(near[~full], axis=1)[:, -degree:]
            self._prune(hubs[mine][full], near[full], slack)


def build_graph(
    vectors: np.ndarray, degree: int = 32, beam: int = 64, slack: float = 1.2, batch: int = 512, seed: int = 1
) -> NeighbourGraph:
    """Graph over different vectors: one pass with strict pruning, then one that keeps longer edges."""
    n, random = len(vectors), np.random.default_rng(seed)
    edges = np.where(np.arange(degree) < min(degree // 2, n - 1), random.integers(0, n, (n, degree)), -1)
    middle = vectors.mean(axis=0, keepdims=True)
    graph = NeighbourGraph(vectors, edges, int(_squares(vectors - middle).argmin()))
    for factor in (1.0, slack):
        order = random.permutation(n)
        for at in range(0, n, batch):
            nodes = order[at : at + batch]
            near, _ = graph.search(vectors[nodes], beam)
            graph._prune(nodes, np.concatenate([near, graph.edges[nodes]], 1), factor**2)
            graph._point_back(nodes, factor**2)
    return graph
