"""An R-tree over count vectors that generates candidate pairs for set similarity search.

Each set's tokens are hashed into groups, and the per-group counts form a point. The overlap of two
sets is at most the sum of their element-wise minima. The same sum against the upper corner of a
bounding box bounds the overlap with every set inside it, so a search can prune whole subtrees
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 16


class Boxes(NamedTuple):
    """The bounding boxes of one tree level. At the leaf level, each box is a single set."""

    counts: (
        np.ndarray
    )  # upper corner: maximum token count per group over the sets in the box
    reach: np.ndarray  # additional upper bound on the overlap with any set in the box
    size: np.ndarray  # size of the smallest set in the box
    component: (
        np.ndarray
    )  # component shared by all sets in the box, or -1 if they differ

    def parents(self) -> "Boxes":
        starts = np.arange(0, len(self.size), _FAN_OUT)
        min_component = np.minimum.reduceat(self.component, starts)
        return Boxes(
            np.maximum.reduceat(self.counts, starts),
            np.maximum.reduceat(self.reach, starts),
            np.minimum.reduceat(self.size, starts),
            np.where(
                min_component == np.maximum.reduceat(self.component, starts),
                min_component,
                -1,
            ),
        )


class CountTree:
    """A packed R-tree over ``points`` in input order. Searches return only ``indexed`` points.

    Sets are similar if their intersection is at least ``percent`` of their union.
    """

    def __init__(self, points: Boxes, indexed: np.ndarray, percent: int):
        self._points, self._percent = points, percent
        self._levels = [points._replace(reach=points.reach * indexed)]
        while len(self._levels[-1].size) > _FAN_OUT:
            self._levels.append(self._levels[-1].parents())

    def partners(
        self, queries: np.ndarray, starts: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of a query point and a possibly similar point in another component.

        Query q scans the points from ``starts[q]`` up to but excluding itself, in order. Each pair
        decrements ``remaining[q]`` in place, and the search for q stops at 0.
        """

        def search_subtree(
            level: int, first_box: int, active_queries: np.ndarray
        ) -> Iterator[tuple]:
            box_indices = np.arange(
                first_box, min(first_box + _FAN_OUT, len(self._levels[level].size))
            )
            query, box = self._admitted(level, box_indices, active_queries, starts)
            if level == 0:
                within_limit = (
                    np.arange(len(query)) - np.searchsorted(query, query)
                    < remaining[query]
                )
                np.subtract.at(remaining, query[within_limit], 1)
                yield query[within_limit], box[within_limit]
                return
            for child in np.unique(box):
                child_queries = query[(box == child) & (remaining[query] > 0)]
                if len(child_queries):
                    yield from search_subtree(
                        level - 1, child * _FAN_OUT, child_queries
                    )

        return search_subtree(len(self._levels) - 1, 0, queries)

    def _admitted(
        self,
        level: int,
        box_indices: np.ndarray,
        queries: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, box) pairs that pass every pruning bound, sorted by query."""
        points = self._points
        boxes = self._levels[level]
        points_per_box = _FAN_OUT**level
        query = queries[:, None]
        box = box_indices[None, :]
        size_sums = points.size[query] + boxes.size[box]
        required_overlap = -(-self._percent * size_sums // (100 + self._percent))
        rows, columns = np.nonzero(
            (box * points_per_box < query)
            & ((box + 1) * points_per_box > starts[query])
            & (boxes.component[box] != points.component[query])
            & (np.minimum(points.reach[query], boxes.reach[box]) >= required_overlap)
        )
        query, box = queries[rows], box_indices[columns]
        max_overlap = np.minimum(points.counts[query], boxes.counts[box]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = max_overlap >= required_overlap[rows, columns]
        return query[is_candidate], box[is_candidate]
