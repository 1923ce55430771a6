"""Vectorised intersection tests for the polygon edges in one Arrow batch.

Ring intersection is the only geometric test that would need an all-pairs comparison of a shape's
edges in SQL. Here edges are compared only if their bounding boxes overlap. Coordinates are
complex numbers (longitude + latitude * j), and all orientation tests are exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIR_BATCH_SIZE = 1 << 15
_GRID_BITS = 16


class Edges(NamedTuple):
    """Edges stored as parallel arrays, sorted by ``shape`` (the row index in the batch) and ``ring``."""

    shape: np.ndarray
    ring: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray) -> "Edges":
        """Select edges by index array or boolean mask."""
        return Edges(*(column[indexer] for column in self))


class EdgeIntersections(NamedTuple):
    """Pairs of intersecting edges. ``tips`` holds the endpoints of ``second``, then those of ``first``."""

    first: np.ndarray
    second: np.ndarray
    crossing: np.ndarray
    tips: np.ndarray
    tip_touches: np.ndarray

    def conflicts(self) -> np.ndarray:
        """Return a mask of the pairs that cross or overlap, rather than touch at a single point."""
        touch_point = self.tips[
            np.arange(len(self.tips)), self.tip_touches.argmax(axis=1)
        ]
        return self.crossing | (
            self.tip_touches & (self.tips != touch_point[:, None])
        ).any(axis=1)


def find_run_bounds(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index with the same label for each entry of a sorted array."""
    return np.searchsorted(labels, labels), np.searchsorted(labels, labels, "right") - 1


def _to_scaled_integers(*points: complex) -> tuple[list[int], int]:
    """Return the point coordinates scaled to integers, and the power-of-two scale factor."""
    ratios = [
        float(coord).as_integer_ratio()
        for point in points
        for coord in (point.real, point.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    return [
        numerator * (scale // denominator) for numerator, denominator in ratios
    ], scale


def _cross_product(ax: int, ay: int, bx: int, by: int, px: int, py: int) -> int:
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def crossing_point(a: complex, b: complex, c: complex, d: complex) -> complex:
    """Return the intersection of two edges, rounded only once so all edges through it yield the same point."""
    (ax, ay, bx, by, *cd_coords), scale = _to_scaled_integers(a, b, c, d)
    cross_a = _cross_product(*cd_coords, ax, ay)
    cross_b = _cross_product(*cd_coords, bx, by)
    divisor = (cross_a - cross_b) * scale
    return complex(
        (bx * cross_a - ax * cross_b) / divisor + 0.0,
        (by * cross_a - ay * cross_b) / divisor + 0.0,
    )


def _orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return 1 where ``p`` is left of the line from ``a`` to ``b``, -1 where right, and 0 where collinear."""
    with np.errstate(all="ignore"):
        ab, ap = b - a, p - a
        det_left = ab.real * ap.imag
        det_right = ab.imag * ap.real
        is_reliable = abs(det_left - det_right) >= 4e-16 * (
            abs(det_left) + abs(det_right)
        )
        orientation = np.where(is_reliable, np.sign(det_left - det_right), 0)
    for i in np.flatnonzero(~is_reliable & (p != b)):
        exact_det = _cross_product(*_to_scaled_integers(a[i], b[i], p[i])[0])
        orientation[i] = (exact_det > 0) - (exact_det < 0)
    return orientation


def _bounding_boxes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return bounding boxes as (xmin, ymin, -xmax, -ymax) rows, so an element-wise minimum merges them."""
    corners = (np.column_stack([p.real, p.imag, -p.real, -p.imag]) for p in (a, b))
    return np.minimum(*corners)


def _argsort_by_z_order(edges: Edges) -> np.ndarray:
    """Return indices that sort edges by shape, then by the Z-order of their midpoints' x and y ranks."""
    first, last = find_run_bounds(edges.shape)
    midpoint = edges.start / 2 + edges.end / 2
    key = edges.shape << 2 * _GRID_BITS
    excess_bits = np.maximum(np.frexp(last - first)[1] - _GRID_BITS, 0)
    for shift, coords in enumerate((midpoint.real, midpoint.imag)):
        cell = np.empty_like(first)
        cell[np.lexsort((coords, edges.shape))] = (
            np.arange(len(first)) - first
        ) >> excess_bits
        for bit in range(int(cell.max(initial=0)).bit_length()):
            key |= (cell & 1 << bit) << bit + shift
    return np.argsort(key, kind="stable")


def _find_box_overlaps(
    boxes: np.ndarray, queries: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query, box) index pairs for the overlapping boxes in each query's range ``first..last``.

    Boxes must be spatially sorted so that merging neighbours gives an efficient search tree. Pairs are
    yielded in chunks. Oversized chunks are split by query, so all pairs for a query stay in one chunk.
    """
    height = np.frexp(np.maximum(last - first, 0))[1]
    tree = [boxes]
    for _ in range(height.max(initial=0)):
        tree.append(np.minimum.reduceat(tree[-1], np.arange(0, len(tree[-1]), 2)))
    query_bounds = -np.roll(queries, 2, axis=1)
    queries_by_level = (np.flatnonzero(height == level) for level in range(len(tree)))
    stack = [
        (level, query, first[query] >> level)
        for level, query in enumerate(queries_by_level)
    ]
    while stack:
        level, query, node = stack.pop()
        if len(query) > _PAIR_BATCH_SIZE and query[0] < query[-1]:
            split = np.searchsorted(query, (query[0] + query[-1]) // 2, "right")
            stack += [
                (level, query[split:], node[split:]),
                (level, query[:split], node[:split]),
            ]
            continue
        query, node = query.repeat(2), (node[:, None] + (0, 1)).ravel()
        mask = (node >= first[query] >> level) & (node <= last[query] >> level)
        query, node = query[mask], node[mask]
        mask = (tree[level].take(node, axis=0) <= query_bounds.take(query, axis=0)).all(
            axis=1
        )
        if level:
            stack.append((level - 1, query[mask], 2 * node[mask]))
        else:
            yield query[mask], node[mask]


def find_intersections(edges: Edges) -> Iterator[EdgeIntersections]:
    """Yield all pairs of edges in the same shape that share a point, in one or more chunks."""
    order = _argsort_by_z_order(edges)
    boxes = _bounding_boxes(edges.start[order], edges.end[order])
    for pair in _find_box_overlaps(
        boxes, boxes, np.arange(len(boxes)) + 1, find_run_bounds(edges.shape)[1]
    ):
        query_edge, candidate_edge = (order[indices] for indices in pair)
        i, j = np.minimum(query_edge, candidate_edge), np.maximum(
            query_edge, candidate_edge
        )
        endpoints = np.stack(
            [edges.start[j], edges.end[j], edges.start[i], edges.end[i]], axis=1
        )
        other_edge = np.stack([i, i, j, j], axis=1)
        a = edges.start[other_edge]
        b = edges.end[other_edge]
        orientations = _orientation(a.ravel(), b.ravel(), endpoints.ravel()).reshape(
            -1, 4
        )
        crosses = (orientations[:, 0] * orientations[:, 1] < 0) & (
            orientations[:, 2] * orientations[:, 3] < 0
        )
        touches = (
            (orientations == 0)
            & (np.minimum(a, b) <= endpoints)
            & (endpoints <= np.maximum(a, b))
        )
        intersects = crosses | touches.any(axis=1)
        yield EdgeIntersections(
            *(column[intersects] for column in (i, j, crosses, endpoints, touches))
        )


def cast_rays_east(
    edges: Edges, probes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cast a ray east from each probe edge and yield (index into ``probes``, edge) hits in the same shape.

    Each ray starts on its probe, just above the lower endpoint, and all its hits are in one chunk.
    Probes must not be horizontal, and edges may touch but not cross.
    """
    is_upward = edges.end.imag > edges.start.imag
    low = np.where(is_upward, edges.start, edges.end)
    high = np.where(is_upward, edges.end, edges.start)
    rays = _bounding_boxes(low[probes], low[probes])
    rays[:, 2] = -np.inf
    order, (first, last) = _argsort_by_z_order(edges), find_run_bounds(edges.shape)
    for ray, box_index in _find_box_overlaps(
        _bounding_boxes(low[order], high[order]), rays, first[probes], last[probes]
    ):
        spans_ray = high[order[box_index]].imag > low[probes[ray]].imag
        ray = ray[spans_ray]
        edge = order[box_index[spans_ray]]
        orientation = _orientation(low[edge], high[edge], low[probes[ray]])
        collinear = orientation == 0
        orientation[collinear] = _orientation(
            low[edge[collinear]], high[edge[collinear]], high[probes[ray[collinear]]]
        )
        yield ray[orientation > 0], edge[orientation > 0]


def sloped_edge_per_ring(edges: Edges) -> np.ndarray:
    """Return the index of one non-horizontal edge per ring."""
    non_horizontal = np.flatnonzero(edges.start.imag != edges.end.imag)
    return non_horizontal[np.unique(edges.ring[non_horizontal], return_index=True)[1]]


def compute_ring_nesting(edges: Edges, n_rings: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ring's nesting depth and parent (the innermost enclosing ring, or -1 if none)."""
    probes = sloped_edge_per_ring(edges)
    enclosing_pairs = []
    for ray, edge in cast_rays_east(edges, probes):
        pairs, n_crossings = np.unique(
            edges.ring[probes[ray]] * n_rings + edges.ring[edge], return_counts=True
        )
        enclosing_pairs.append(pairs[n_crossings % 2 == 1])
    inner, outer = np.divmod(np.concatenate(enclosing_pairs), n_rings)
    inner, outer = inner[inner != outer], outer[inner != outer]
    depth = np.bincount(inner, minlength=n_rings)
    parent = np.full(n_rings, -1)
    is_parent = depth[outer] == depth[inner] - 1
    parent[inner[is_parent]] = outer[is_parent]
    return depth, parent
