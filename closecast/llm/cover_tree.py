"""A cover tree for maximum inner product search within score ranges.

An extra dimension maps all vectors onto a sphere, where an inner product is the cosine of an angle. A node's centre
and covering radius therefore give lower and upper bounds on the scores of its rows.
"""

from __future__ import annotations

import math

import numpy as np

from closecast.llm.batches import lengths_to_offsets, spread

# The radius shrinks by this factor per level. In high dimensions, halving it would produce single-row nodes.
BASE = 1.3
LEAF_SIZE = 64

MAX_SCORE = np.iinfo(np.int64).max

# Well above the floating-point error of an angle, so that rounding never causes a row to be pruned.
_TOLERANCE = 1e-6

_INITIAL_BATCH_SIZE = 8


def _angular_distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ point, -1, 1))


def _build_epsilon_net(
    points: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select centres more than ``radius`` apart that cover all points, starting from the first point.

    Returns a permutation that groups the points by nearest centre, with each centre first, and the cluster sizes.
    """
    max_similarity = points @ points[0]
    labels = np.zeros(len(points), np.int64)
    n_centres = 1
    while max_similarity[farthest := max_similarity.argmin()] < math.cos(radius):
        similarity = points @ points[farthest]
        labels[similarity > max_similarity] = n_centres
        max_similarity = np.maximum(max_similarity, similarity)
        n_centres = n_centres + 1
    return np.lexsort((-max_similarity, labels)), np.bincount(labels)


class CoverTree:
    """A cover tree over one or more integer vectors. ``n_verified`` counts the rows scored exactly.

    Each node covers a contiguous slice of ``rows``, starting with its centre. Its children form an epsilon-net of
    those rows at the next level down and have consecutive node ids.
    """

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_SIZE):
        float_vectors = vectors.astype(np.float64)
        norms = np.linalg.norm(float_vectors, axis=1)
        self.vectors = vectors
        self.longest = norms.max() or 1.0
        self.n_verified = 0
        points = np.column_stack(
            [float_vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )

        self.rows = np.arange(len(vectors))
        node_spans = [(0, len(vectors))]
        radii = []
        n_children = []
        for start, size in node_spans:
            node_rows = self.rows[start : start + size]
            radius = (
                _angular_distances(points[node_rows], points[node_rows[0]]).max()
                if size > 1
                else 0.0
            )
            sizes = []
            if size > leaf_rows and radius > _TOLERANCE:
                level = math.ceil(math.log(radius, BASE))
                order, sizes = _build_epsilon_net(
                    points[node_rows], min(BASE ** (level - 1), 0.99 * radius)
                )
                node_rows[:] = node_rows[order]
                node_spans += zip(
                    (start + lengths_to_offsets(sizes)).tolist(), sizes.tolist()
                )
            radii.append(radius + _TOLERANCE)
            n_children.append(len(sizes))
        (self.starts, self.sizes), self.radii = np.array(node_spans).T, np.array(radii)
        self.first_children = 1 + lengths_to_offsets(n_children)
        self.n_children = np.array(n_children)
        self.centres = points[self.rows[self.starts], :-1]

    def highest(
        self,
        query: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        is_eligible: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` eligible rows in each score range from ``lows`` to ``highs``, inclusive.

        Returns the range index, row and exact score of each result; ties go to the earlier row. Nodes are expanded
        best-first by upper bound, in batches that double in size. Once a range has ``k`` results, its lower limit
        rises to the lowest of their scores. A node is pruned when its bounds overlap no range.
        """
        query_norm = np.linalg.norm(query.astype(np.float64))
        frontier = np.zeros(0, np.int64)
        bounds = np.zeros((0, 2))
        new_nodes = np.zeros(1, np.int64)
        batch_size = _INITIAL_BATCH_SIZE
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        in_top_k = np.zeros((0, len(lows)), bool)
        while len(frontier) or len(new_nodes):
            frontier = np.append(frontier, new_nodes)
            bounds = np.vstack([bounds, self._bounds(new_nodes, query, query_norm)])
            priority = np.minimum(bounds[:, 1:], highs)
            priority = np.where(
                np.maximum(bounds[:, :1], lows) <= priority, priority, -np.inf
            ).max(axis=1)
            order = np.lexsort((-bounds[:, 1], -priority))[
                : np.isfinite(priority).sum()
            ]
            expanded = frontier[order[:batch_size]]
            frontier = frontier[order[batch_size:]]
            bounds = bounds[order[batch_size:]]
            new_nodes = spread(self.first_children[expanded], self.n_children[expanded])
            batch_size = 2 * batch_size

            leaves = expanded[self.n_children[expanded] == 0]
            candidates = self.rows[spread(self.starts[leaves], self.sizes[leaves])]
            candidates = candidates[is_eligible[candidates]]
            rows = np.append(rows, candidates)
            scores = np.append(scores, self._verify(candidates, query, query_norm))
            in_range = np.flatnonzero((lows.min() <= scores) & (scores <= highs.max()))
            in_range = in_range[np.lexsort((rows[in_range], -scores[in_range]))]
            range_mask = (lows <= scores[in_range, None]) & (
                scores[in_range, None] <= highs
            )
            range_mask &= range_mask.cumsum(axis=0) <= k
            is_selected = range_mask.any(axis=1)
            rows = rows[in_range[is_selected]]
            scores = scores[in_range[is_selected]]
            in_top_k = range_mask[is_selected]
            min_scores = np.where(in_top_k, scores[:, None], MAX_SCORE).min(
                axis=0, initial=MAX_SCORE
            )
            lows = np.where(in_top_k.sum(axis=0) == k, min_scores, lows)
        result_indices, range_indices = np.nonzero(in_top_k)
        return range_indices, rows[result_indices], scores[result_indices]

    def _bounds(
        self, nodes: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Return the lower and upper score bounds for the rows of each node."""
        angles = _angular_distances(self.centres[nodes], query / (query_norm or 1))
        radii = self.radii[nodes]
        angle_bounds = np.clip(
            np.column_stack([angles + radii, angles - radii]), 0, np.pi
        )
        return (
            (np.cos(angle_bounds) + (-_TOLERANCE, _TOLERANCE))
            * query_norm
            * self.longest
        )

    def _verify(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Compute exact scores in int64, or in Python integers clipped to int64 when a sum could overflow."""
        self.n_verified += len(rows)
        if query_norm * self.longest < 2.0**62:
            return self.vectors[rows] @ query
        return np.clip(
            self.vectors[rows].astype(object) @ query.astype(object),
            -MAX_SCORE,
            MAX_SCORE,
        ).astype(np.int64)
