"""An R-tree over count vectors, based on Zhang et al., "An Efficient Framework for Exact Set
Similarity Search using Tree Structure Indexes" (ICDE 2017).

Each set is a point whose coordinates are its token counts per hash bucket. The overlap of two sets
is at most the sum of their coordinate-wise minima, and a bounding box's upper corner bounds that
sum for every set inside it. Boxes also store size, cell and label ranges, so one tree can serve
many small searches at once and skip sets already known to be in the probe's cluster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from offerscore.llm.kernels.arrays import changes, concat_ranges

FAN_OUT = 8
VISITS_PER_BATCH = 2**11


class Points(NamedTuple):
    """Sets as count vectors. Only points with the same cell and different labels are paired."""

    cell: np.ndarray
    label: np.ndarray
    size: np.ndarray
    counts: np.ndarray

    def take(self, rows: np.ndarray) -> "Points":
        return Points(*(column[rows] for column in self))


class CountTree:
    """A packed R-tree where node ``i`` has up to ``FAN_OUT`` children starting at ``i * FAN_OUT``."""

    def __init__(self, points: Points):
        self.order = _packing_order(points)
        lower = upper = points.take(self.order)
        self.levels = [(lower, upper)]
        while len(lower.cell) > 1 or len(self.levels) == 1:
            child_starts = np.arange(0, len(lower.cell), FAN_OUT)
            lower = Points(
                *(np.minimum.reduceat(column, child_starts) for column in lower)
            )
            upper = Points(
                *(np.maximum.reduceat(column, child_starts) for column in upper)
            )
            self.levels.append((lower, upper))

    def search(
        self, probes: Points, percent: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, point) indices whose Jaccard similarity may reach ``percent``."""
        all_probe_ids = np.arange(len(probes.cell))
        stack = [(len(self.levels) - 1, all_probe_ids, np.zeros_like(all_probe_ids))]
        while stack:
            level, probe_ids, node_ids = stack.pop()
            if len(probe_ids) > VISITS_PER_BATCH:
                stack.append(
                    (level, probe_ids[VISITS_PER_BATCH:], node_ids[VISITS_PER_BATCH:])
                )
                probe_ids = probe_ids[:VISITS_PER_BATCH]
                node_ids = node_ids[:VISITS_PER_BATCH]
            probe_ids, node_ids = self._descend(
                level - 1, probes, probe_ids, node_ids, percent
            )
            if level == 1:
                yield probe_ids, self.order[node_ids]
            elif len(probe_ids):
                stack.append((level - 1, probe_ids, node_ids))

    def _descend(
        self,
        level: int,
        probes: Points,
        probe_ids: np.ndarray,
        parent_ids: np.ndarray,
        percent: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        lower, upper = self.levels[level]
        child_counts = np.minimum(FAN_OUT, len(lower.cell) - parent_ids * FAN_OUT)
        probe_ids = np.repeat(probe_ids, child_counts)
        node_ids = concat_ranges(parent_ids * FAN_OUT, child_counts)
        cell = probes.cell[probe_ids]
        label = probes.label[probe_ids]
        is_eligible = (lower.cell[node_ids] <= cell) & (cell <= upper.cell[node_ids])
        is_eligible &= (lower.label[node_ids] != label) | (
            upper.label[node_ids] != label
        )
        probe_ids = probe_ids[is_eligible]
        node_ids = node_ids[is_eligible]
        max_overlap = np.minimum(probes.counts[probe_ids], upper.counts[node_ids]).sum(
            axis=1
        )
        min_union = (
            probes.size[probe_ids]
            + np.maximum(lower.size[node_ids], max_overlap)
            - max_overlap
        )
        is_candidate = 100 * max_overlap >= percent * min_union
        return probe_ids[is_candidate], node_ids[is_candidate]


def _packing_order(points: Points) -> np.ndarray:
    """Return the sort-tile-recursive (STR) order: sort each slab by the next axis and split again.

    Points in the same cell stay contiguous, as do those of a label large enough to fill a node.
    """
    _, label_ids, label_counts = np.unique(
        points.label, return_inverse=True, return_counts=True
    )
    label_groups = np.where(label_counts[label_ids] >= FAN_OUT, label_ids, -1)
    order = np.lexsort((points.size, label_groups, points.cell))
    segment_ids = np.cumsum(changes(points.cell[order], label_groups[order]))
    for axis, slab_size in enumerate((FAN_OUT**3, FAN_OUT**2)):
        slab_ids = np.arange(len(order)) // slab_size
        order = order[np.lexsort((points.counts[order, axis], slab_ids, segment_ids))]
    return order
