"""A robust-pruned directed graph over the vectors of one shard, built and searched many points at a time.

Points lie on a sphere, so a larger inner product means a smaller distance.  Greedy
searches propose neighbours for each point; pruning goes through them from near to far and drops
whatever lies much closer to a neighbour already chosen than to the point, which
keeps edges in all directions.  Edges are also entered backwards, and full lists are pruned again.
"""

from __future__ import annotations

import numpy as np

#: Edges of a point, width of the searches that build the graph, and how much closer to a neighbour a point has to lie to be dropped.
DEGREE, BUILD_BEAM, RELAXED = 32, 64, 1.2
_BATCH = 512


def on_sphere(vectors: np.ndarray) -> np.ndarray:
    """One more component for each vector that makes all lengths equal; products with (query, 0) stay as they are."""
    squares = (vectors * vectors).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The points that greedy searches hold at the end and their products, best first; -1 where there are fewer."""
    rows, n = np.arange(len(queries))[:, None], len(points)
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, [start, -1]] = True
    held = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf, np.float32)
    held[:, 0], score[:, 0] = start, queries @ points[start]
    done = held < 0
    while (live := np.flatnonzero(~done.all(1))).size:
        at = (~done[live]).argmax(1)  # held is in order, so this is the best one not yet looked at
        done[live, at] = True
        near = edges[held[live, at]]
        fresh = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        product = np.where(fresh, np.einsum("qd,qed->qe", queries[live], points[near]), -np.inf)
        ids, scores, gone = np.hstack([held[live], near]), np.hstack([score[live], product]), np.hstack([done[live], ~fresh])
        best = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
        held[live], score[live], done[live] = (np.take_along_axis(x, best, 1) for x in (ids, scores, gone))
    return np.where(np.isfinite(score), held, -1), score


def _prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The edges that each owner keeps of its candidates; -1 stands for none."""
    squared = float(points[0] @ points[0])
    others = points[candidates]
    away = np.where((candidates < 0) | (candidates == owners[:, None]), np.inf, squared - np.einsum("od,ocd->oc", points[owners], others))
    order = np.argsort(away, axis=1)
    candidates, away = np.take_along_axis(candidates, order, 1), np.take_along_axis(away, order, 1)
    others = np.take_along_axis(others, order[:, :, None], 1)
    apart = squared - others @ others.transpose(0, 2, 1)
    rows, left, kept = np.arange(len(owners)), np.isfinite(away), np.full((len(owners), DEGREE), -1)
    left[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    for i in range(DEGREE):
        pick = left.argmax(1)
        some = left[rows, pick]
        if not some.any():
            break
        kept[:, i] = np.where(some, candidates[rows, pick], -1)
        left &= (RELAXED ** 2 * apart[rows, pick] > away) | ~some[:, None]
        left[rows, pick] = False
    return kept


def build(points: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of each point (-1 stands for none), and the point where searches start."""
    rng, n = np.random.default_rng(seed), len(points)
    edges = rng.integers(0, n, (n, DEGREE))
    edges[:, DEGREE // 2:] = -1
    start = int((points @ points.mean(0)).argmax())
    order = rng.permutation(n)
    for i in range(0, n, _BATCH):
        some = order[i:i + _BATCH]
        found, _ = beam_search(points, edges, start, points[some], BUILD_BEAM)
        edges[some] = _prune(points, some, np.hstack([found, edges[some]]))
        # backwards: each target with its new sources, nearest first, no more than it could keep
        source, target = np.repeat(some, DEGREE), edges[some].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.lexsort((-np.einsum("ed,ed->e", points[source], points[target]), target))
        source, target = source[by], target[by]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        new = np.full((len(owners), DEGREE), -1)
        new[np.repeat(np.arange(len(owners)), count)[place < DEGREE], place[place < DEGREE]] = source[place < DEGREE]
        for j in range(0, len(owners), _BATCH):
            edges[owners[j:j + _BATCH]] = _prune(points, owners[j:j + _BATCH], np.hstack([edges[owners[j:j + _BATCH]], new[j:j + _BATCH]]))
    return edges, start
