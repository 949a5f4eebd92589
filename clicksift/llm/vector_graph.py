"""A robust-pruned directed graph over the vectors of one shard, searched by beam search.

Points are joined to the graph in growing batches. A greedy search from the
entry point proposes each point's neighbours. Pruning then goes through them
from near to far and drops those that are much closer to a kept neighbour
than to the point itself, so that the kept edges lead in different directions.
All searches of a batch advance together in numpy arrays.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
BEAM = 64
#: How much closer to a kept neighbour a candidate must be to be dropped, in squared distances.
RELAXED = 1.44
BATCH = 512


def _distances(vectors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances from each point to its row of ``ids``; -1 is infinitely far."""
    gap = vectors[ids] - points[:, None, :]
    return np.where(ids >= 0, np.einsum("qrd,qrd->qr", gap, gap), np.inf)


def search(vectors: np.ndarray, graph: np.ndarray, entry: int, points: np.ndarray, beam: int = BEAM) -> np.ndarray:
    """The ``beam`` nearest vectors found for each point, nearest first; -1 fills the rest."""
    count = len(points)
    rows = np.arange(count)
    ids = np.full((count, beam), -1)
    ids[:, 0] = entry
    near = _distances(vectors, ids, points)
    seen = np.zeros((count, len(vectors) + 1), bool)
    seen[:, [entry, -1]] = True
    open_ = ids >= 0
    while True:
        active = np.flatnonzero(open_.any(axis=1))
        if not len(active):
            return ids
        place = np.where(open_[active], near[active], np.inf).argmin(axis=1)
        open_[active, place] = False
        following = graph[ids[active, place]]
        following = np.where(seen[active[:, None], following], -1, following)
        seen[active[:, None], following] = True
        merged = np.concatenate([ids[active], following], axis=1)
        gaps = np.concatenate([near[active], _distances(vectors, following, points[active])], axis=1)
        order = np.argpartition(gaps, beam - 1, axis=1)[:, :beam]
        at = rows[:len(active), None]
        fresh = np.concatenate([open_[active], following >= 0], axis=1)
        ids[active], near[active], open_[active] = merged[at, order], gaps[at, order], fresh[at, order]


def _prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each point from its row of ``candidates`` (-1: none)."""
    near = _distances(vectors, candidates, vectors[points])
    near[candidates == points[:, None]] = np.inf
    among = vectors[candidates]
    squares = np.einsum("pcd,pcd->pc", among, among)
    between = squares[:, :, None] + squares[:, None, :] - 2 * among @ among.transpose(0, 2, 1)
    kept = np.full((len(points), degree), -1)
    rows, left = np.arange(len(points)), near.copy()
    for slot in range(degree):
        best = left.argmin(axis=1)
        found = np.isfinite(left[rows, best])
        if not found.any():
            break
        kept[found, slot] = candidates[rows, best][found]
        left[RELAXED * between[rows, best] <= near] = np.inf
        left[rows, best] = np.inf
    return kept


def build(vectors: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, int]:
    """The graph, one row of neighbours per vector (-1: none), and its entry point.

    ``vectors`` should be distinct and in random order."""
    graph = np.full((len(vectors), degree), -1)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    todo = np.delete(np.arange(len(vectors)), entry)
    done = 1
    while len(todo):
        points, todo = todo[:min(done, BATCH)], todo[min(done, BATCH):]
        done += len(points)
        found = search(vectors, graph, entry, vectors[points], beam)
        # Points of the same batch cannot find each other in the graph yet.
        peers = np.broadcast_to(points[:degree], (len(points), min(degree, len(points))))
        graph[points] = _prune(vectors, points, np.concatenate([found, peers], axis=1), degree)
        source, target = np.repeat(points, degree), graph[points].ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order][target[order] >= 0], np.sort(target[target >= 0])
        heads, first, incoming = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, incoming)
        for start in range(0, int(incoming.max(initial=0)), degree):
            now = (rank >= start) & (rank < start + degree)
            offered = np.full((len(heads), degree), -1)
            offered[np.repeat(np.arange(len(heads)), incoming)[now], rank[now] - start] = source[now]
            some = (offered >= 0).any(axis=1)
            for at in range(0, int(some.sum()), BATCH):
                part = heads[some][at:at + BATCH]
                both = np.concatenate([graph[part], offered[some][at:at + BATCH]], axis=1)
                graph[part] = _prune(vectors, part, _without_repeats(both), degree)
    return graph, entry


def _without_repeats(ids: np.ndarray) -> np.ndarray:
    ordered = np.sort(ids, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    return ordered
