"""Brute-force planar geometry in exact rational arithmetic, independent of the library's algorithms."""

import math
import struct
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise

COORDINATE_DEPTHS = {
    "Point": 1,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}


def exact(position):
    return Fraction(position[0]), Fraction(position[1])


def ring_vertices(ring):
    return [position for position, _ in groupby(map(exact, ring))]


def extract_rings(polygons):
    return [ring_vertices(ring) for polygon in polygons for ring in polygon]


def closed_segments(rings):
    return [(a, b) for ring in rings for a, b in pairwise(ring + ring[:1]) if a != b]


def orientation(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def on_segment(p, a, b):
    return min(a, b) <= p <= max(a, b) and orientation(a, b, p) == 0


def intersect_segments(first, second):
    """Return the endpoints of two segments' intersection, and whether the segments properly cross."""
    (a, b), (c, d) = first, second
    if (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    ):
        t = orientation(c, d, a) / (orientation(c, d, a) - orientation(c, d, b))
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}, True
    return {p for p in first if on_segment(p, c, d)} | {
        p for p in second if on_segment(p, a, b)
    }, False


def find_intersections(segments):
    """Yield (index, index, points, crossing) for every pair of intersecting segments."""
    boxes = [
        [float(f(a[k], b[k])) for k in (0, 1) for f in (min, max)] for a, b in segments
    ]
    order = sorted(range(len(segments)), key=boxes.__getitem__)
    for n, i in enumerate(order):
        for j in (order[m] for m in range(n + 1, len(order))):
            if boxes[j][0] > boxes[i][1]:
                break
            if boxes[j][2] <= boxes[i][3] and boxes[i][2] <= boxes[j][3]:
                points, crossing = intersect_segments(segments[i], segments[j])
                if points:
                    yield min(i, j), max(i, j), points, crossing


def locate_in_rings(point, rings):
    """Classify a point as 'inside', 'outside' or 'ring' (on the boundary) using the even-odd rule."""
    inside = False
    for ring in rings:
        for a, b in pairwise([*ring, *ring[:1]]):
            if min(a[1], b[1]) <= point[1] <= max(a[1], b[1]):
                a, b, p = exact(a), exact(b), exact(point)
                if on_segment(p, a, b):
                    return "ring"
                if (a[1] > p[1]) != (b[1] > p[1]):
                    inside ^= p[0] < a[0] + (p[1] - a[1]) / (b[1] - a[1]) * (
                        b[0] - a[0]
                    )
    return "inside" if inside else "outside"


def locate_in_polygons(point, polygons):
    return locate_in_rings(point, [ring for polygon in polygons for ring in polygon])


def _has_cycle(edges):
    components = {}
    for a, b in edges:
        first = components.setdefault(a, {a})
        second = components.setdefault(b, {b})
        if first is second:
            return True
        first |= second
        components.update(dict.fromkeys(second, first))
    return False


def is_valid(polygons):
    rings = extract_rings(polygons)
    ring_ids = [
        (p, n) for p, polygon in enumerate(polygons) for n in range(len(polygon))
    ]
    ring_by_segment = [r for r, ring in enumerate(rings) for _ in ring[1:]]
    segments = [segment for ring in rings for segment in pairwise(ring)]
    split_points = [set(segment) for segment in segments]
    touch_edges = set()
    for i, j, points, crossing in find_intersections(segments):
        r, s = ring_by_segment[i], ring_by_segment[j]
        if (
            crossing
            or len(points) > 1
            or (r == s and j - i not in (1, len(rings[r]) - 2))
        ):
            return False
        split_points[i] |= points
        split_points[j] |= points
        if r != s and ring_ids[r][0] == ring_ids[s][0]:
            touch_edges |= {(ring, (ring_ids[r][0], *points)) for ring in (r, s)}
    if len(rings) == 1:
        return True

    nested_pairs = set()
    for r, s in (
        (r, s) for r in range(len(rings)) for s in range(len(rings)) if r != s
    ):
        subsegments = (
            pair
            for i, ring_index in enumerate(ring_by_segment)
            if ring_index == r
            for pair in pairwise(sorted(split_points[i]))
        )
        locations = {
            locate_in_rings(((a[0] + b[0]) / 2, (a[1] + b[1]) / 2), [rings[s]])
            for a, b in subsegments
        }
        if len(locations) > 1:
            return False
        if locations == {"inside"}:
            nested_pairs.add((ring_ids[r], ring_ids[s]))
    for p, n in ring_ids:
        enclosing_rings = [outer for inner, outer in nested_pairs if inner == (p, n)]
        if n > 0 and [m for q, m in enclosing_rings if q == p] != [0]:
            return False
        if n == 0 and 1 in Counter(q for q, _ in enclosing_rings).values():
            return False
    return not _has_cycle(touch_edges)


def _is_nested(value, depth):
    if not isinstance(value, list):
        return False
    if depth == 1:
        return len(value) >= 2 and all(
            type(v) in (int, float) and math.isfinite(v) for v in value
        )
    return bool(value) and all(_is_nested(item, depth - 1) for item in value)


def normalise_coordinates(geometry):
    """Return a geometry's coordinates nested to MultiPolygon depth, or None if they are malformed."""
    depth = (
        COORDINATE_DEPTHS.get(str(geometry.get("type")))
        if isinstance(geometry, dict)
        else None
    )
    if depth is None or not _is_nested(geometry.get("coordinates"), depth):
        return None
    coordinates = geometry["coordinates"]
    for _ in range(4 - depth):
        coordinates = [coordinates]
    return coordinates


def validity_status(geometry):
    if geometry is None:
        return "missing"
    parts = normalise_coordinates(geometry)
    if parts is None:
        return "malformed"
    if "Polygon" in geometry["type"]:
        if any(len(ring) < 4 or ring[0] != ring[-1] for ring in extract_rings(parts)):
            return "malformed"
        return "valid" if is_valid(parts) else "invalid"
    has_degenerate_line = "Line" in geometry["type"] and any(
        len(line) < 2 for line in extract_rings(parts)
    )
    return "malformed" if has_degenerate_line else "valid"


def even_odd_area(segments):
    """Return the planar area of closed chains under the even-odd rule, summed over horizontal slabs."""
    y_coords = {p[1] for segment in segments for p in segment}
    y_coords |= {
        p[1] for _, _, points, _ in find_intersections(segments) for p in points
    }
    total = 0
    for low, high in pairwise(sorted(y_coords)):
        y = (low + high) / 2
        xs = sorted(
            a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
            for a, b in segments
            if (a[1] > y) != (b[1] > y)
        )
        total += (high - low) * (sum(xs[1::2]) - sum(xs[0::2]))
    return total


def _equal_area_xy(lon, lat):
    a = 6378137
    e2 = (2 - 1 / 298.257223563) / 298.257223563
    e = math.sqrt(e2)
    sin_lat = math.sin(math.radians(lat))
    standard_parallel = math.radians(30)
    k = math.cos(standard_parallel) / math.sqrt(
        1 - e2 * math.sin(standard_parallel) ** 2
    )
    q = (1 - e2) * (
        sin_lat / (1 - e2 * sin_lat**2)
        - math.log((1 - e * sin_lat) / (1 + e * sin_lat)) / (2 * e)
    )
    return exact((a * k * math.radians(lon), a * q / (2 * k)))


def area_m2(polygons):
    total = 0
    for polygon in polygons:
        for n, ring in enumerate(polygon):
            projected = [_equal_area_xy(*position[:2]) for position in ring]
            total += (
                (-1 if n else 1)
                * abs(sum(orientation((0, 0), a, b) for a, b in pairwise(projected)))
                / 2
            )
    return float(total)


def distance_to_segment(p, a, b):
    p = complex(*p[:2])
    a = complex(*a[:2])
    b = complex(*b[:2])
    t = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
    return abs(p - a - t * (b - a))


def is_representative_point(point, geometry_type, parts):
    """Return whether a point is inside a polygon, on a line, or equal to a point geometry."""
    if "Polygon" in geometry_type:
        return locate_in_polygons(point, parts) == "inside"
    if "Line" in geometry_type:
        return any(
            distance_to_segment(point, a, b) < 1e-9
            for line in parts[0]
            for a, b in pairwise(line)
        )
    return list(point) == list(parts[0][0][0][:2])


def read_wkb(data):
    """Parse a WKB point into a position, or a WKB multipolygon into nested coordinates."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        offset += struct.calcsize(fmt)
        return struct.unpack_from(fmt, data, offset - struct.calcsize(fmt))

    def read_geometry():
        byte_order, geometry_type = unpack("<BI")
        assert byte_order == 1
        if geometry_type == 1:
            return unpack("<2d")
        if geometry_type == 3:
            return [
                [unpack("<2d") for _ in range(*unpack("<I"))]
                for _ in range(*unpack("<I"))
            ]
        return [read_geometry() for _ in range(*unpack("<I"))]

    result = read_geometry()
    assert offset == len(data)
    return result


def hilbert_key(x, y, side=65536):
    """Compute the Hilbert index with the standard recursion: select a quadrant, then reorient the grid."""
    if side == 1:
        return 0
    half = side // 2
    if x < half:
        quadrant, cell = (0, (y, x)) if y < half else (1, (x, y - half))
    else:
        quadrant, cell = (
            (2, (x - half, y - half))
            if y >= half
            else (3, (half - 1 - y, side - 1 - x))
        )
    return quadrant * half * half + hilbert_key(*cell, half)


def hilbert_keys(points):
    """Return each point's Hilbert key on a grid scaled to the bounding box of all the points."""
    cells = []
    for values in zip(*points):
        min_value, extent = min(values), max(values) - min(values)
        cells.append(
            [
                math.floor((v - min_value) / extent * 65535) if extent else 0
                for v in values
            ]
        )
    return [hilbert_key(x, y) for x, y in zip(*cells)]


def distance_m(a, b, reference_lat=None):
    scale = math.cos(math.radians(a[1] if reference_lat is None else reference_lat))
    dx = math.radians(b[0] - a[0]) * scale
    dy = math.radians(b[1] - a[1])
    return 6371000 * math.sqrt(dx * dx + dy * dy)


def pairs_within_radius(points, radius_m):
    """Return id pairs of (id, lon, lat) points within the radius, measured at each pair's mean latitude."""
    return [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if distance_m(a[1:], b[1:], (a[2] + b[2]) / 2) <= radius_m
    ]
