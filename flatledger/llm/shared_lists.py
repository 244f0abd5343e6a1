"""Exact inner-product search with per-cluster candidate lists (Abuzaid et al., ICDE 2019).

Anchors are clustered by angle. By the triangle inequality, the angle between an anchor and a
candidate is at least the centroid's angle to that candidate minus the cluster's angular radius,
which gives an upper bound on their score. Candidates are sorted by this bound once per cluster.
Each anchor scans the list and terminates early once no remaining candidate can enter its top k.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flatledger.llm.arrays import run_offsets

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_CLUSTERING_ROUNDS = 4
# The scan stride doubles from its initial value until a batch computes about this many scores.
_FIRST_STRIDE, _SCORES_AT_A_TIME = 64, 2**19
# Safety margin that exceeds the floating-point rounding error of a cosine.
_TOLERANCE = 1e-6
# Below this norm, scores stay under 2 ** 53, so the faster floating-point product is exact.
_LARGE_NORM = 2**26


class Points(NamedTuple):
    """Integer-valued vectors with their ids, label indices and L2 norms."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, labels: pa.Array, dim: int) -> Self:
        """Build points from an Arrow table, truncating or zero-padding vectors to ``dim``.

        Each label is encoded as its index in ``labels``, or -1 if it is not found.
        """
        truncated = pc.list_slice(table["vector"], 0, dim)
        vectors = np.zeros((len(table), dim))
        has_value = np.arange(dim) < pc.list_value_length(truncated).to_numpy()[:, None]
        vectors[has_value] = pc.list_flatten(truncated).to_numpy()
        label_ids = pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        return cls(
            table["vec_id"].to_numpy(),
            label_ids,
            vectors,
            np.linalg.norm(vectors, axis=1),
        )

    def take(self, rows: np.ndarray) -> Self:
        """Select points by index array or boolean mask."""
        return type(self)(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        """Return unit vectors, leaving zero vectors unchanged."""
        return self.vectors / np.maximum(self.lengths, 1)[:, None]

    def angles(self, direction: np.ndarray) -> np.ndarray:
        """Return each point's angle to a unit vector, or pi / 2 if either vector is zero."""
        return np.arccos(
            np.clip(self.vectors @ direction / np.maximum(self.lengths, 1), -1, 1)
        )

    def scores(self, others: Self) -> np.ndarray:
        """Compute exact inner products with ``others``, clipped to ``[-HIGHEST, HIGHEST]``."""
        products = self.vectors @ others.vectors.T
        large_rows = self.lengths >= _LARGE_NORM
        large_cols = others.lengths >= _LARGE_NORM
        products[large_rows] = products[:, large_cols] = 0
        scores = products.astype(np.int64)
        if large_rows.any():
            scores[large_rows] = _integer_scores(self.take(large_rows), others)
        if large_cols.any():
            scores[:, large_cols] = _integer_scores(self, others.take(large_cols))
        return scores


def cluster_by_angle(points: Points, size: int) -> np.ndarray:
    """Assign cluster ids using spherical k-means, with about ``size`` points per cluster."""
    if len(points.ids) <= size:
        return np.zeros(len(points.ids), np.int64)
    directions = points.directions().astype(np.float32)
    centroids = directions[::size]
    batches = np.array_split(
        directions, -(-len(directions) * len(centroids) // _SCORES_AT_A_TIME)
    )
    for _ in range(_CLUSTERING_ROUNDS):
        clusters = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        centroids = np.zeros_like(centroids)
        np.add.at(centroids, clusters, directions)
        centroids = _l2_normalise(centroids)
    return clusters


class BandSearch:
    """Incremental search for the top ``count`` candidates per anchor and score band.

    ``lows`` and ``highs`` are inclusive bounds with one row per anchor and one column per band.
    If ``alike`` is true, candidates must have the anchor's label and a different id. Otherwise
    they must have a different label.
    """

    def __init__(
        self,
        anchors: Points,
        clusters: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        count: int,
        alike: bool,
    ):
        self._anchors, self._alike = anchors, alike
        self._lows = np.where(lows <= highs, lows, HIGHEST)
        self._highs = highs
        order = np.argsort(clusters, kind="stable")
        self._clusters = np.split(order, run_offsets(clusters[order])[1:-1])
        # Sorted by descending score. Empty slots hold the LOWEST sentinel.
        self.scores = np.full((*lows.shape, count), LOWEST)
        self.ids = np.zeros_like(self.scores)
        self.pairs_scored = 0

    def visit(self, candidates: Points) -> None:
        """Update the top-k results with a block of candidates."""
        for members in self._clusters:
            cluster = self._anchors.take(members)
            centroid = _l2_normalise(cluster.directions().sum(axis=0))
            min_angles = np.maximum(
                candidates.angles(centroid) - cluster.angles(centroid).max(), 0
            )
            bounds = candidates.lengths * (np.cos(min_angles) + _TOLERANCE)
            self._walk(members, candidates, np.argsort(-bounds), bounds)

    def _walk(
        self,
        members: np.ndarray,
        candidates: Points,
        order: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        offset = 0
        while offset < len(order):
            thresholds = np.maximum(
                self._lows[members], self.scores[members, :, -1]
            ).min(axis=1)
            is_active = (
                self._anchors.lengths[members] * bounds[order[offset]] >= thresholds
            )
            if not len(members := members[is_active]):
                return
            stride = max(min(offset, _SCORES_AT_A_TIME // len(members)), _FIRST_STRIDE)
            batch = candidates.take(order[offset : offset + stride])
            scores = self._anchors.take(members).scores(batch)
            row, column = np.nonzero(scores >= thresholds[is_active, None])
            self._admit(
                members[row],
                batch.ids[column],
                batch.labels[column],
                scores[row, column],
            )
            self.pairs_scored += scores.size
            offset += stride

    def _admit(
        self,
        anchors: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Merge scored pairs into each matching band where they outrank the current k-th result."""
        same_label = labels == self._anchors.labels[anchors]
        eligible = (
            same_label & (ids != self._anchors.ids[anchors])
            if self._alike
            else ~same_label
        )
        score = scores[:, None]
        cutoff = self.scores[anchors, :, -1]
        outranks = (score > cutoff) | (score == cutoff) & (
            ids[:, None] < self.ids[anchors, :, -1]
        )
        in_band = (self._lows[anchors] <= score) & (score <= self._highs[anchors])
        pair, band = np.nonzero(eligible[:, None] & outranks & in_band)

        _, band_count, count = self.scores.shape
        best_scores = self.scores.reshape(-1, count)
        best_ids = self.ids.reshape(-1, count)
        target_lists = anchors[pair] * band_count + band
        changed = np.unique(target_lists)
        list_ids = np.concatenate([target_lists, np.repeat(changed, count)])
        scores = np.concatenate([scores[pair], best_scores[changed].ravel()])
        ids = np.concatenate([ids[pair], best_ids[changed].ravel()])
        order = np.lexsort((ids, ~scores, list_ids))
        top_k = order[
            np.searchsorted(list_ids[order], changed)[:, None] + np.arange(count)
        ]
        best_scores[changed], best_ids[changed] = scores[top_k], ids[top_k]


def _integer_scores(left: Points, right: Points) -> np.ndarray:
    """Compute inner products in int64, using arbitrary precision if they could overflow."""
    if left.lengths.max(initial=1) * right.lengths.max(initial=1) < 2**62:
        return left.vectors.astype(np.int64) @ right.vectors.astype(np.int64).T
    to_python_int = np.frompyfunc(int, 1, 1)
    return (to_python_int(left.vectors) @ to_python_int(right.vectors).T).clip(
        -HIGHEST, HIGHEST
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 0)
