"""A packed R-tree over count vectors, built by each task for the sets in its partition.

A set's tokens are hashed into groups, and the per-group token counts are its coordinates. The overlap of two sets is
at most the sum of their element-wise minima, and the same sum against a bounding box's upper corner bounds all the
points inside it (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
COORDINATES_PER_STEP = 1 << 22


class Points(NamedTuple):
    """Token sets represented as points, with one row per set in each array.

    Attributes:
        cell: the blocking key. Only points in the same cell are paired.
        label: points with the same label are already in the same cluster and are not paired.
        size: the number of tokens.
        reach: the maximum overlap with another set in the same cell.
        counts: the token count per group. Clipping counts to fit their dtype only loosens the bound.
    """

    cell: np.ndarray
    label: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> Points:
        return Points(*(values[rows] for values in self))


class CountTree:
    """A packed R-tree over sorted points. Each level stores the lower and upper corners of its bounding boxes."""

    def __init__(self, points: Points):
        self._order = np.lexsort((points.size, points.label, points.cell))
        lower = upper = points.take(self._order)
        self._levels = [(lower, upper)]
        while len(lower.size) > 1:
            starts = np.arange(0, len(lower.size), FANOUT)
            lower = Points(*(np.minimum.reduceat(values, starts) for values in lower))
            upper = Points(*(np.maximum.reduceat(values, starts) for values in upper))
            self._levels.append((lower, upper))

    def search(
        self, probes: Points, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (probe, point) row indexes whose Jaccard similarity may meet the threshold."""
        numerator, denominator = threshold.as_integer_ratio()
        n_clipped_tokens = probes.size - probes.counts.sum(axis=1, dtype=np.int64)
        batch_size = max(1, COORDINATES_PER_STEP // max(64, probes.counts.shape[1]))

        def search_level(
            level: int, all_rows: np.ndarray, all_boxes: np.ndarray
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            lower, upper = self._levels[level]
            in_bounds = all_boxes < len(lower.size)
            all_rows = all_rows[in_bounds]
            all_boxes = all_boxes[in_bounds]
            for start in range(0, len(all_rows), batch_size):
                rows = all_rows[start : start + batch_size]
                boxes = all_boxes[start : start + batch_size]
                cell = probes.cell[rows]
                label = probes.label[rows]
                size = probes.size[rows]
                min_match_size = np.maximum(
                    lower.size[boxes], -(-numerator * size // denominator)
                )
                min_overlap = -(
                    -numerator * (size + min_match_size) // (numerator + denominator)
                )
                in_cell_range = (lower.cell[boxes] <= cell) & (
                    cell <= upper.cell[boxes]
                )
                has_other_label = (lower.label[boxes] != label) | (
                    upper.label[boxes] != label
                )
                is_candidate = (
                    in_cell_range
                    & has_other_label
                    & (
                        np.minimum(probes.reach[rows], upper.reach[boxes])
                        >= min_overlap
                    )
                )
                rows = rows[is_candidate]
                boxes = boxes[is_candidate]
                min_overlap = min_overlap[is_candidate]
                minima = np.minimum(probes.counts[rows], upper.counts[boxes])
                is_candidate = (
                    minima.sum(axis=1, dtype=np.uint32) + n_clipped_tokens[rows]
                    >= min_overlap
                )
                rows = rows[is_candidate]
                boxes = boxes[is_candidate]
                if level:
                    children = boxes[:, None] * FANOUT + np.arange(FANOUT)
                    yield from search_level(
                        level - 1, np.repeat(rows, FANOUT), children.ravel()
                    )
                elif len(rows):
                    yield rows, self._order[boxes]

        rows = np.arange(len(probes.size))
        return search_level(len(self._levels) - 1, rows, np.zeros_like(rows))
