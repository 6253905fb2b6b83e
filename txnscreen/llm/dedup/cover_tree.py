"""Cover trees over a bounded number of unit vectors, with dual-tree traversal (Curtin et al., 2013).

For unit vectors, a cosine similarity of at least t means a distance of at most sqrt(2 - 2t). For two nodes
with centre distance d and covering radii r and s, every pairwise point distance lies between d - r - s and
d + r + s. So either all pairs match, none match, or the traversal must descend into the children.
"""

import math
from collections.abc import Iterator

import numpy as np

from txnscreen.llm.text.words import expand_ranges

# Distances derived from cosines are accurate to about 1e-8. Nodes are not split by distance below RESOLUTION,
# and covering radii are padded by BOUND_TOLERANCE so that rounding errors cannot invalidate a bound.
RESOLUTION = 1e-6
BOUND_TOLERANCE = 4 * RESOLUTION
_NODES_PER_STEP = 256


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def assign_cover_centres(cosines: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre one level below a node with the given covering radius.

    Level radii are powers of two. Centres are separated by more than the level radius, and each point lies
    within that radius of its centre. The first point is always a centre, which preserves the nesting invariant.
    """
    level_radius = 2.0 ** (math.ceil(math.log2(radius * (1 - 1e-3))) - 1)
    within_radius = cosines >= 1 - level_radius**2 / 2
    centres = np.arange(len(within_radius))
    uncovered = within_radius.sum(axis=1) > 1
    for point in np.flatnonzero(uncovered):
        if uncovered[point]:
            covered = within_radius[point] & uncovered
            centres[covered], uncovered[covered] = point, False
    return centres


class CoverTree:
    """A cover tree rooted at node 0. Each node's points are a slice of `order` that starts with its centre.

    Attributes:
        order: Indices of the input points in tree order.
        starts, sizes: The start and length of each node's slice.
        radii: The covering radius of each node; 0 for a single point.
    """

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        children = []
        for node, (start, size) in enumerate(spans):
            if size == 1:
                radii.append(0.0)
                children.append((node, 1))
                continue
            members = self.order[start : start + size]
            cosines = points[members] @ points[members].T
            radius = float(cosine_to_distance(cosines[0].min()))
            centres = (
                assign_cover_centres(cosines, radius)
                if radius > RESOLUTION
                else np.arange(size)
            )
            members[:] = members[np.argsort(centres, kind="stable")]
            sizes = np.unique(centres, return_counts=True)[1]
            radii.append(radius + BOUND_TOLERANCE)
            children.append((len(spans), len(sizes)))
            spans.extend(
                zip((start + np.cumsum(sizes) - sizes).tolist(), sizes.tolist())
            )
        (self.starts, self.sizes), self.radii = np.array(spans).T, np.array(radii)
        self._points = points
        self._children = np.array(children)

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the index of each node's centre in the input points."""
        return self.order[self.starts[nodes]]

    def points_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return self.order[expand_ranges(self.starts[nodes], self.sizes[nodes])]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes. A single-point node is its own child."""
        return expand_ranges(*self._children[nodes].T)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the points of each node."""
        prefix_sums = np.concatenate([[0], np.cumsum(values[self.order])])
        return prefix_sums[self.starts + self.sizes] - prefix_sums[self.starts]

    def linked_nodes(
        self, other: "CoverTree", threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (`self`, `other`) node pairs whose points all match, covering each match exactly once."""
        # Each stack entry holds nodes of this tree, nodes of `other` and a mask of their unresolved pairs.
        stack = [(np.zeros(1, int), np.zeros(1, int), np.ones((1, 1), bool))]
        while stack:
            left_nodes, right_nodes, unresolved = stack.pop()
            cosines = (
                self._points[self.centres(left_nodes)]
                @ other._points[other.centres(right_nodes)].T
            )
            left_radii = self.radii[left_nodes]
            right_radii = other.radii[right_nodes]
            # The sum of two radii is at most twice the larger, so a cheap comparison prunes most pairs.
            within_left_bound = (
                cosines >= _min_centre_cosine(left_radii, threshold)[:, None]
            )
            unresolved &= within_left_bound | (
                cosines >= _min_centre_cosine(right_radii, threshold)
            )
            rows, columns = np.nonzero(unresolved)

            cosines = cosines[rows, columns]
            radius_sum = left_radii[rows] + right_radii[columns]
            margin = cosine_to_distance(threshold) - cosine_to_distance(cosines)
            all_match = np.where(
                radius_sum == 0, cosines >= threshold, margin >= radius_sum
            )
            yield left_nodes[rows[all_match]], right_nodes[columns[all_match]]

            unresolved[rows, columns] = (
                (radius_sum > 0) & ~all_match & (margin >= -radius_sum)
            )
            rows = np.flatnonzero(unresolved.any(axis=1))
            children = self.children_of(left_nodes[rows])
            rows = np.repeat(rows, self._children[left_nodes[rows], 1])
            for start in range(0, len(rows), _NODES_PER_STEP):
                batch = slice(start, start + _NODES_PER_STEP)
                columns = np.flatnonzero(unresolved[rows[batch]].any(axis=0))
                parents = np.repeat(columns, other._children[right_nodes[columns], 1])
                child_mask = unresolved[rows[batch]].take(parents, axis=1)
                stack.append(
                    (
                        children[batch],
                        other.children_of(right_nodes[columns]),
                        child_mask,
                    )
                )


def _min_centre_cosine(radii: np.ndarray, threshold: float) -> np.ndarray:
    """Return the cosine between centres below which two nodes with at most these radii cannot match."""
    return 1 - (cosine_to_distance(threshold) + 2 * radii + BOUND_TOLERANCE) ** 2 / 2
