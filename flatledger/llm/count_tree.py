"""An R-tree over count vectors, used to cluster similar sets within a task.

A set's tokens are hashed into groups, and the per-group counts form the coordinates of its point
(Zhang et al., TKDE 2020). The sum of element-wise minima is an upper bound on the intersection
size of two sets. Computed against the upper corner of a node's bounding box, the same sum bounds
a set's overlap with every set in that subtree.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from flatledger.llm.arrays import concat_ranges, run_offsets

GROUPS = 256

_FANOUT = 16
_PROBES_PER_BATCH = 64


class BoundingBoxes(NamedTuple):
    """Boxes for one tree level. Tile and set size are extra axes; points are zero-extent boxes."""

    low_tile: np.ndarray
    high_tile: np.ndarray
    low_size: np.ndarray
    high_size: np.ndarray
    high_counts: np.ndarray


def count_vector(tokens: np.ndarray) -> bytes:
    """Count 64-bit token hashes per group and serialise the counts in the smallest dtype."""
    counts = np.bincount((tokens % GROUPS).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


class CountTree:
    """A packed R-tree built from points already sorted by tile and size."""

    def __init__(self, tiles: np.ndarray, sizes: np.ndarray, vectors: list[bytes]):
        counts = np.stack(
            [np.frombuffer(vector, f"u{len(vector) // GROUPS}") for vector in vectors]
        )
        self.points = BoundingBoxes(tiles, tiles, sizes, sizes, counts)
        self._levels = [self.points]
        reducers = np.minimum, np.maximum, np.minimum, np.maximum, np.maximum
        while len(self._levels[-1].low_tile) > 1:
            self._levels.append(
                BoundingBoxes(*map(_reduce_children, reducers, self._levels[-1]))
            )

    def candidates(
        self, probes: np.ndarray, threshold: Fraction, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return same-tile (probe, point) pairs whose Jaccard upper bound meets the threshold.

        Points and entire subtrees that share the probe's label are pruned. Pairs are sorted by
        probe, then by descending margin over the threshold.
        """
        label_ranges = [(labels, labels)]
        for _ in self._levels[1:]:
            label_ranges.append(
                tuple(map(_reduce_children, (np.minimum, np.maximum), label_ranges[-1]))
            )

        probe, node = probes, np.zeros(len(probes), np.int64)
        for boxes, (low_label, high_label) in zip(
            self._levels[::-1], label_ranges[::-1]
        ):
            child_counts = np.minimum(len(boxes.low_tile) - node * _FANOUT, _FANOUT)
            probe, node = np.repeat(probe, child_counts), concat_ranges(
                node * _FANOUT, child_counts
            )

            tile = self.points.low_tile[probe]
            label = labels[probe]
            is_candidate = (boxes.low_tile[node] <= tile) & (
                tile <= boxes.high_tile[node]
            )
            is_candidate &= (low_label[node] != label) | (high_label[node] != label)
            probe, node = probe[is_candidate], node[is_candidate]

            minima = np.minimum(self.points.high_counts[probe], boxes.high_counts[node])
            overlap = np.minimum(
                minima.sum(axis=1, dtype=np.int64), boxes.high_size[node]
            )
            union = self.points.low_size[probe] + np.maximum(
                boxes.low_size[node] - overlap, 0
            )
            margin = overlap * threshold.denominator - union * threshold.numerator
            probe, node, margin = (
                column[margin >= 0] for column in (probe, node, margin)
            )
        order = np.lexsort((-margin, probe))
        return probe[order], node[order]

    def linked_labels(
        self,
        probes: np.ndarray,
        threshold: Fraction,
        labels: np.ndarray,
        is_linked: Callable[[int, int], bool],
    ) -> np.ndarray:
        """Return component labels after merging every candidate pair that passes ``is_linked``.

        Each merge keeps the smaller label. Points already in the same component are not compared,
        so a tile of near-duplicates costs about one comparison per point.
        """
        labels = labels.copy()
        for start in range(0, len(probes), _PROBES_PER_BATCH):
            probe_batch = probes[start : start + _PROBES_PER_BATCH]
            probe, candidates = self.candidates(probe_batch, threshold, labels)
            offsets = run_offsets(probe)
            for point, neighbours in zip(
                probe[offsets[:-1]], np.split(candidates, offsets[1:-1])
            ):
                for neighbour in neighbours[
                    labels[neighbours] != labels[point]
                ].tolist():
                    label_pair = labels[point], labels[neighbour]
                    if label_pair[0] != label_pair[1] and is_linked(point, neighbour):
                        labels[labels == max(label_pair)] = min(label_pair)
        return labels


def _reduce_children(bound: np.ufunc, below: np.ndarray) -> np.ndarray:
    return bound.reduceat(below, np.arange(0, len(below), _FANOUT))
