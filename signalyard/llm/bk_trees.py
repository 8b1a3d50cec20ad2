"""BK-trees over 64-bit fingerprints, many trees at once in flat arrays.

A child hangs on its parent under their Hamming distance. By the triangle
inequality a search within a radius only follows the edges whose distance
differs from the query's own by at most that radius.
"""

from __future__ import annotations

import numpy as np

from signalyard.llm.components import local_components

EDGES = 65  # a Hamming distance of 64-bit numbers is below this
FRONT = 1 << 21  # pairs of query and node looked at together


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and the range each belongs to."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[of], of


def link_within(shards: np.ndarray, values: np.ndarray, members: np.ndarray, radius: int) -> np.ndarray:
    """Components of rows of the same shard that lie within ``radius`` of each other.

    ``shards`` is sorted. Rows marked in ``members`` form their shard's tree,
    and every row searches it. Returns the first row of each row's component.
    """
    n = len(values)
    nodes = np.flatnonzero(members)
    opens = np.ones(len(nodes), bool)
    opens[1:] = shards[nodes][1:] != shards[nodes][:-1]
    roots = nodes[opens]
    at = np.searchsorted(shards[roots], shards)
    at_root = np.minimum(at, max(len(roots) - 1, 0))
    rooted = (shards[roots[at_root]] == shards) if len(roots) else np.zeros(n, bool)
    root_of = roots[at_root] if len(roots) else np.zeros(n, np.int64)

    # Build: rows move down from the root together; the first to reach a free edge stays there.
    parent_edge, depth = np.full(n, -1, np.int64), np.zeros(n, np.int64)
    moving = nodes[~opens]
    place, level = root_of[moving], 0
    links_a, links_b = [], []
    while len(moving):
        level += 1
        away = _distance(values[moving], values[place])
        near = away <= radius
        links_a.append(moving[near])
        links_b.append(place[near])
        edge = place * EDGES + away
        order = np.argsort(edge, kind="stable")
        moving, edge = moving[order], edge[order]
        first = np.ones(len(edge), bool)
        first[1:] = edge[1:] != edge[:-1]
        settled = moving[first]
        parent_edge[settled], depth[settled] = edge[first], level
        place = settled[np.cumsum(first) - 1][~first]
        moving = moving[~first]

    # What the build has linked needs no search: skip subtrees that lie in the query's own component.
    label = local_components(n, np.concatenate([[], *links_a]).astype(np.int64), np.concatenate([[], *links_b]).astype(np.int64))
    below = label.copy()
    for d in range(level, 0, -1):
        here = np.flatnonzero(depth == d)
        parents = parent_edge[here] // EDGES
        below[parents[below[here] != label[parents]]] = -1

    children = np.flatnonzero(parent_edge >= 0)
    children = children[np.argsort(parent_edge[children], kind="stable")]
    edges = parent_edge[children]
    start = np.flatnonzero(rooted & (below[root_of] != label))
    waiting = [(start, root_of[start])]
    found_a, found_b = [np.arange(n)], [label]
    while waiting:
        query, node = waiting.pop()
        if len(query) > FRONT:
            half = len(query) // 2
            waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        away = _distance(values[query], values[node])
        near = away <= radius
        found_a.append(query[near])
        found_b.append(node[near])
        low = np.searchsorted(edges, node * EDGES + np.maximum(away - radius, 0))
        high = np.searchsorted(edges, node * EDGES + np.minimum(away + radius, EDGES - 1), side="right")
        child, of = _spread(low, high)
        query, node = query[of], children[child]
        other = below[node] != label[query]
        if other.any():
            waiting.append((query[other], node[other]))
    return local_components(n, np.concatenate(found_a), np.concatenate(found_b))
