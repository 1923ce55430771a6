"""Arrow UDFs for polygon topology: validation, even-odd repair and ring assembly.

Each call is vectorised over a batch of shapes. A shape is stored in a single value, so the work
per call is bounded by the size of the batch's rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from placewright import schemas
from placewright.functions.edges import (
    Edges,
    find_intersections,
    crossing_point,
    cast_rays_east,
    compute_ring_nesting,
    find_run_bounds,
    sloped_edge_per_ring,
)

# Rounding an intersection point to doubles can create new crossings, so edges are split iteratively.
# Two or three passes are typical. Reaching this limit means that splitting is not converging.
_HOPELESS_PASSES = 1000

# WKB header prefixes (byte order and type code) for a polygon and a multipolygon.
_WKB_POLYGON, _WKB_PARTS = (b"\1" + code.to_bytes(4, "little") for code in (3, 6))


def _unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array and return its elements with their parent list indices."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), sizes)


def _to_complex_points(positions: pa.Array) -> np.ndarray:
    """Convert the x and y of each position to a complex number."""
    offsets = positions.offsets.to_numpy()[:-1] if len(positions) else np.zeros(0, int)
    values = positions.values.to_numpy(zero_copy_only=False).astype(float, copy=False)
    return values[(offsets[:, None] + (0, 1)).ravel()].view(complex)


def _ring_edges(shapes: pa.Array) -> tuple[Edges, np.ndarray]:
    """Return the edges of all rings, closing any open rings, and each ring's polygon index."""
    parts, shape_of_part = _unnest(shapes)
    rings, part_of_ring = _unnest(parts)
    positions, ring_ids = _unnest(rings)
    start = _to_complex_points(positions) + 0.0
    first, last = find_run_bounds(ring_ids)
    index = np.arange(len(ring_ids))
    end = start[np.where(index == last, first, index + 1)]
    edges = Edges(shape_of_part[part_of_ring[ring_ids]], ring_ids, start, end)
    return edges.take(start != end), part_of_ring


def _split_at_intersections(edges: Edges) -> Edges:
    """Split each edge wherever another edge crosses or touches it."""
    all_edge_ids = np.arange(len(edges.shape))
    splits = [(all_edge_ids, edges.start), (all_edge_ids, edges.end)]
    for pairs in find_intersections(edges):
        crossings = np.array(
            [crossing_point(*ends) for ends in pairs.tips[pairs.crossing].tolist()],
            complex,
        )
        touched_ids = np.stack(
            [pairs.first, pairs.first, pairs.second, pairs.second], axis=1
        )
        is_interior = (
            pairs.tip_touches
            & (pairs.tips != edges.start[touched_ids])
            & (pairs.tips != edges.end[touched_ids])
        )
        splits.append((touched_ids[is_interior], pairs.tips[is_interior]))
        splits += [
            (side[pairs.crossing], crossings) for side in (pairs.first, pairs.second)
        ]
    edge_ids, points = map(np.concatenate, zip(*splits))
    order = np.lexsort(
        (points.imag, points.real, abs(points - edges.start[edge_ids]), edge_ids)
    )
    edge_ids, points = edge_ids[order], points[order]
    start_idx = np.flatnonzero(
        (edge_ids[:-1] == edge_ids[1:]) & (points[:-1] != points[1:])
    )
    return edges.take(edge_ids[start_idx])._replace(
        start=points[start_idx], end=points[start_idx + 1]
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def _cancel_duplicate_edges(edges: Edges) -> Edges:
    """Keep one copy of each edge that occurs an odd number of times in a shape, and drop the rest."""
    low = np.minimum(edges.start, edges.end)
    high = np.maximum(edges.start, edges.end)
    order = np.lexsort((high, low, edges.shape))
    starts = np.flatnonzero(_run_starts(edges.shape[order], low[order], high[order]))
    has_odd_count = np.diff(starts, append=len(order)) % 2 == 1
    return edges.take(np.sort(order[starts[has_odd_count]]))


def _simple_loops(
    next_edge: list[int], start_vertex: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Find simple loops by following each edge's successor and closing a loop at each repeated vertex."""
    loop_edges = []
    loop_sizes = []
    visited = [False] * len(next_edge)
    for edge in range(len(next_edge)):
        path, index_by_vertex = [], {}
        while not visited[edge]:
            visited[edge] = True
            index_by_vertex[start_vertex[edge]] = len(path)
            path.append(edge)
            edge = next_edge[edge]
            if (loop_start := index_by_vertex.get(start_vertex[edge])) is not None:
                loop_edges += path[loop_start:]
                loop_sizes.append(len(path) - loop_start)
                while len(path) > loop_start:
                    del index_by_vertex[start_vertex[path.pop()]]
    return np.array(loop_edges, int), np.repeat(np.arange(len(loop_sizes)), loop_sizes)


def _trace_rings(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Trace the simple rings that bound the even-odd interior. Edges must meet only at endpoints.

    Returns the ring edges and the index of each one in the input.
    """
    n_edges = len(edges.shape)
    half_edges = Edges(
        np.tile(edges.shape, 2),
        np.tile(edges.ring, 2),
        np.r_[edges.start, edges.end],
        np.r_[edges.end, edges.start],
    )
    order = np.lexsort(
        (
            np.angle(half_edges.end - half_edges.start),
            half_edges.start,
            half_edges.shape,
        )
    )
    half_edges = half_edges.take(order)
    reverse_idx = np.roll(np.argsort(order), n_edges)[order]
    start_vertex = np.cumsum(_run_starts(half_edges.shape, half_edges.start))
    first, last = find_run_bounds(start_vertex)
    sharpest_left_turn = np.where(
        reverse_idx == first[reverse_idx], last[reverse_idx], reverse_idx - 1
    )
    loop_edges, loop_ids = _simple_loops(
        sharpest_left_turn.tolist(), start_vertex.tolist()
    )
    loops = half_edges.take(loop_edges)._replace(ring=loop_ids)
    source_idx = order[loop_edges] % max(n_edges, 1)
    probes = sloped_edge_per_ring(loops)
    n_crossings = sum(
        np.bincount(ray, minlength=len(probes))
        for ray, _ in cast_rays_east(edges, source_idx[probes])
    )
    inside_on_left = (n_crossings % 2 == 1) == (
        loops.end[probes].imag < loops.start[probes].imag
    )
    keep_mask = np.isin(loop_ids, loop_ids[probes[inside_on_left]])
    return loops.take(keep_mask), source_idx[keep_mask]


def _build_polygons(edges: Edges, n_shapes: int) -> pa.Array:
    """Build nested coordinates for each shape's even-odd interior, or an empty list if it has none."""
    rings, _ = _trace_rings(edges)
    depth, parent = compute_ring_nesting(rings, rings.ring.max(initial=0) + 1)
    shell_ids = np.where(depth % 2 == 1, parent, np.arange(len(depth)))[rings.ring]
    order = np.lexsort((shell_ids != rings.ring, shell_ids, rings.shape))
    rings = rings.take(order)
    shell_ids = shell_ids[order]
    ring_starts = np.flatnonzero(_run_starts(rings.ring))
    ring_offsets = np.r_[ring_starts, len(order)]
    closed_points = np.insert(rings.start, ring_offsets[1:], rings.start[ring_starts])
    polygon_starts = np.flatnonzero(_run_starts(shell_ids[ring_starts]))
    coordinates = pa.array(closed_points.view(np.float64))
    for offsets in (
        np.arange(len(closed_points) + 1) * 2,
        ring_offsets + np.arange(len(ring_offsets)),
        np.r_[polygon_starts, len(ring_starts)],
        np.searchsorted(
            rings.shape[ring_starts[polygon_starts]], np.arange(n_shapes + 1)
        ),
    ):
        coordinates = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), coordinates
        )
    return coordinates


def _find_shapes_with_invalid_touches(edges: Edges) -> np.ndarray:
    """Return the indices of shapes whose touching rings differ from the rings bounding their interior.

    This happens when rings cross at a shared vertex or disconnect the interior.
    """
    split_edges = _split_at_intersections(edges)
    traced_rings, source_idx = _trace_rings(split_edges)
    return traced_rings.shape[
        _run_starts(split_edges.ring[source_idx]) & ~_run_starts(traced_rings.ring)
    ]


def check_batch(shapes: pa.Array) -> pa.Array:
    """Check whether each well-formed polygon or multipolygon is topologically valid."""
    edges, part_of_ring = _ring_edges(shapes)
    is_valid = np.ones(len(shapes), bool)
    rings_touch = np.zeros(len(shapes), bool)
    first, last = find_run_bounds(edges.ring)
    for pairs in find_intersections(edges):
        shape_ids = edges.shape[pairs.first]
        same_ring = edges.ring[pairs.first] == edges.ring[pairs.second]
        index_gap = pairs.second - pairs.first
        is_adjacent = (index_gap == 1) | (
            index_gap == last[pairs.first] - first[pairs.first]
        )
        is_valid[shape_ids[pairs.conflicts() | (same_ring & ~is_adjacent)]] = False
        rings_touch[shape_ids[~same_ring]] = True

    needs_touch_check = (rings_touch & is_valid)[edges.shape]
    is_valid[_find_shapes_with_invalid_touches(edges.take(needs_touch_check))] = False

    first, last = find_run_bounds(edges.shape)
    edges = edges.take(is_valid[edges.shape] & (edges.ring[first] != edges.ring[last]))
    depth, parent = compute_ring_nesting(edges, len(part_of_ring))
    expected_shell = find_run_bounds(part_of_ring)[0]
    is_shell = expected_shell == np.arange(len(expected_shell))
    has_invalid_nesting = np.where(is_shell, depth % 2 == 1, parent != expected_shell)
    is_valid[edges.shape[has_invalid_nesting[edges.ring]]] = False
    return pa.array(is_valid)


def repair_batch(shapes: pa.Array) -> pa.Array:
    """Rebuild each shape as valid polygons covering the area enclosed by an odd number of its rings."""
    edges = _cancel_duplicate_edges(_ring_edges(shapes)[0])
    for _ in range(_HOPELESS_PASSES):
        split_edges = _split_at_intersections(edges)
        if len(split_edges.shape) == len(edges.shape):
            return _build_polygons(edges, len(shapes))
        edges = _cancel_duplicate_edges(split_edges)
    raise ArithmeticError(
        "the edges of a shape still cross after every attempt to split them"
    )


def chain_batch(outlines: pa.Array) -> pa.Array:
    """Assemble polygons from vertices (``way_id``, ``node_id``, ``lon``, ``lat``) grouped by way.

    An outline produces no polygon if its segments intersect anywhere other than a shared end node.
    """
    vertices, shape_ids = _unnest(outlines)
    way_ids, node_ids, lon, lat = (
        vertices.field(name).to_numpy() for name in ("way_id", "node_id", "lon", "lat")
    )
    points = lon + 1j * lat
    end_idx = np.flatnonzero(~_run_starts(shape_ids, way_ids) & _run_starts(node_ids))
    edges = Edges(
        shape_ids[end_idx], shape_ids[end_idx], points[end_idx - 1], points[end_idx]
    )
    is_valid = np.ones(len(outlines), bool)

    vertex_idx = np.r_[end_idx - 1, end_idx]
    vertex_idx = vertex_idx[np.lexsort((points[vertex_idx], shape_ids[vertex_idx]))]
    is_coincident = _run_starts(node_ids[vertex_idx]) & ~_run_starts(
        shape_ids[vertex_idx], points[vertex_idx]
    )
    is_valid[shape_ids[vertex_idx[is_coincident]]] = False

    for pairs in find_intersections(edges):
        shares_endpoint = pairs.tip_touches.sum(axis=1) == 2
        is_valid[edges.shape[pairs.first[pairs.conflicts() | ~shares_endpoint]]] = False
    return _build_polygons(edges.take(is_valid[edges.shape]), len(outlines))


def wkb_batch(shapes: pa.Array) -> pa.Array:
    """Encode each shape as a two-dimensional, little-endian WKB multipolygon."""
    parts, shape_of_part = _unnest(shapes)
    rings, part_of_ring = _unnest(parts)
    positions, ring_ids = _unnest(rings)
    part_offsets = np.searchsorted(shape_of_part, np.arange(len(shapes) + 1))
    ring_offsets = np.searchsorted(part_of_ring, np.arange(len(parts) + 1))
    position_offsets = np.searchsorted(ring_ids, np.arange(len(rings) + 1))
    has_parts = np.diff(part_offsets) > 0

    # Insert each nesting level's headers before the bytes of its elements, innermost level first.
    data = _to_complex_points(positions).astype("<c16").view(np.uint8)
    byte_offsets = 16 * np.arange(len(positions) + 1)
    for offsets, prefix in (
        (position_offsets, b""),
        (ring_offsets, _WKB_POLYGON),
        (part_offsets, _WKB_PARTS),
    ):
        counts = np.diff(offsets).astype("<u4").view(np.uint8).reshape(-1, 4)
        headers = np.hstack(
            [np.tile(np.frombuffer(prefix, np.uint8), (len(counts), 1)), counts]
        )
        data = np.insert(
            data, byte_offsets[offsets[:-1]].repeat(headers.shape[1]), headers.ravel()
        )
        byte_offsets = byte_offsets[offsets] + headers.shape[1] * np.arange(
            len(offsets)
        )
    buffers = np.packbits(has_parts, bitorder="little"), byte_offsets, data
    return pa.Array.from_buffers(
        pa.large_binary(), len(shapes), list(map(pa.py_buffer, buffers))
    ).cast(pa.binary())


def is_valid(coordinates: str) -> Column:
    """Apply ``check_batch`` to a SQL expression. A null input counts as valid."""
    return arrow_udf(check_batch, "boolean")(expr(coordinates))


def repaired(coordinates: str) -> Column:
    """Apply ``repair_batch`` to a SQL expression. The result is empty if no area remains."""
    return arrow_udf(repair_batch, schemas.COORDINATES)(expr(coordinates))


def polygonise(vertices: str) -> Column:
    """Apply ``chain_batch`` to a SQL expression. The result is empty if no polygon can be built."""
    return arrow_udf(chain_batch, schemas.COORDINATES)(expr(vertices))


def multipolygon_wkb(coordinates: str) -> Column:
    """Apply ``wkb_batch`` to a SQL expression. The result is null for a null or empty input."""
    return arrow_udf(wkb_batch, "binary")(expr(coordinates))
