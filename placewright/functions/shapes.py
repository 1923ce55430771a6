"""SQL geometry expressions over ``coordinates``, nested as parts, rings, positions and ordinates.

Longitude and latitude are treated as planar coordinates, except in ``area_m2``.
"""

import math

from placewright.functions.text import all_of, any_of, bind, case_when, named_struct

AREA_TYPES = ("Polygon", "MultiPolygon")
LINE_TYPES = ("LineString", "MultiLineString")

# The WGS84 ellipsoid: equatorial radius in metres, and flattening.
_EQUATORIAL_RADIUS_M = 6378137.0
_FLATTENING = 1 / 298.257223563

_POSITIONS = "flatten(flatten(coordinates))"

IS_LINE = f"coalesce(geometry_type IN {LINE_TYPES}, false)"
N_POLYGONS = "size(coordinates)"
N_HOLES = "(size(flatten(coordinates)) - size(coordinates))"

# True if the coordinates are properly nested and every position has at least two finite numbers.
# array_contains returns null rather than false when there is no match and the array contains a null.
HAS_FINITE_POSITIONS = bind(
    "coalesce(NOT array_contains(numbers, double('-inf')) AND array_max(numbers) < double('inf')"
    " AND forall(positions, p -> size(p) >= 2), false)",
    positions=_POSITIONS,
    numbers="flatten(positions)",
)


def _positions_equal(first: str, second: str) -> str:
    return f"({first}[0] = {second}[0] AND {first}[1] = {second}[1])"


_IS_CLOSED = _positions_equal("ring[0]", "ring[size(ring) - 1]")


def _has_min_ring_vertices(positions: str) -> str:
    return f"size(filter({positions}, (p, i) -> i = 0 OR NOT {_positions_equal('p', 'ring[i - 1]')})) >= 4"


_IS_RING = all_of(
    _IS_CLOSED,
    any_of(_has_min_ring_vertices("slice(ring, 1, 4)"), _has_min_ring_vertices("ring")),
)


def _every_ring(condition: str) -> str:
    part_condition = (
        f"size(part) > 0 AND forall(part, ring -> size(ring) > 0 AND {condition})"
    )
    return all_of(
        "size(coordinates) > 0", f"forall(coordinates, part -> {part_condition})"
    )


# True if a geometry is structurally valid for its type. Consecutive duplicate positions count once.
IS_WELL_FORMED = case_when(
    (f"NOT {HAS_FINITE_POSITIONS}", "false"),
    ("is_area", _every_ring(_IS_RING)),
    (
        IS_LINE,
        _every_ring(f"exists(ring, p -> NOT {_positions_equal('p', 'ring[0]')})"),
    ),
    otherwise="true",
)

# Exports emit each closed way as both a polygon and a line; this identifies the duplicate lines.
IS_CLOSED_LINE = (
    f"IF({IS_LINE} AND {HAS_FINITE_POSITIONS}, {_every_ring(_IS_CLOSED)}, false)"
)

BOUNDS = {
    "xmin": f"array_min(transform({_POSITIONS}, p -> p[0]))",
    "xmax": f"array_max(transform({_POSITIONS}, p -> p[0]))",
    "ymin": f"array_min(transform({_POSITIONS}, p -> p[1]))",
    "ymax": f"array_max(transform({_POSITIONS}, p -> p[1]))",
}

# A 128-bit hash of an area's rings, used as the grouping key for duplicate geometries.
_RINGS = "transform(flatten(coordinates), ring -> size(ring)), coordinates"
GEOMETRY_HASH = f"struct(xxhash64(1, {_RINGS}), xxhash64(2, {_RINGS}))"


def edges(rings: str = "flatten(coordinates)") -> str:
    """Extract the edges of rings or lines as structs of ``x1``, ``y1``, ``x2`` and ``y2``."""
    edge = named_struct(
        x1="ring[i - 1][0]", y1="ring[i - 1][1]", x2="ring[i][0]", y2="ring[i][1]"
    )
    ring_edges = f"transform(sequence(1, size(ring) - 1), i -> {edge})"
    return f"flatten(transform({rings}, ring -> {ring_edges}))"


def area_m2() -> str:
    """Compute the unrounded area in square metres in the cylindrical equal-area projection EPSG:6933.

    The projection's scale factor cancels out of the area, leaving x = a * lon and y = a * q / 2
    with the authalic function q (Snyder, Map Projections: A Working Manual, equation 3-12).
    Differences are taken before multiplying to preserve precision for small footprints.
    """
    e2 = _FLATTENING * (2 - _FLATTENING)
    e = math.sqrt(e2)
    sin_lats = "transform(ring, p -> sin(radians(p[1])))"
    authalic_q = (
        f"transform({sin_lats}, s -> s / (1 - {e2}D * s * s) + atanh({e}D * s) / {e}D)"
    )
    shoelace_sum = (
        "aggregate(sequence(1, size(ring) - 2), 0D,"
        " (total, i) -> total + (q[i] - q[0]) * (ring[i + 1][0] - ring[i - 1][0]))"
    )
    signed_area = f"IF(n = 0, 1, -1) * abs({bind(shoelace_sum, q=authalic_q)})"
    ring_areas = f"flatten(transform(coordinates, part -> transform(part, (ring, n) -> {signed_area})))"
    scale = math.radians(_EQUATORIAL_RADIUS_M**2 * (1 - e2) / 4)
    return f"({scale}D * aggregate({ring_areas}, 0D, (total, one) -> total + one))"


ROUNDED_AREA_M2 = f"try_cast(round({area_m2()}) AS bigint)"


def _interior_point() -> str:
    """Find the midpoint of the widest interior scanline interval across all polygons.

    The horizontal scanline lies halfway between the vertex latitudes on either side of the
    polygon's centre, so it avoids all vertices and its crossings pair up into interior intervals.
    """
    latitudes = "transform(flatten(part), p -> p[1])"
    mid_latitude = "(array_max(filter(ys, v -> v <= mid)) + array_min(filter(ys, v -> v > mid))) / 2"
    scanline_y = bind(
        mid_latitude, ys=latitudes, mid="(array_min(ys) + array_max(ys)) / 2"
    )
    start, end = "ring[i - 1]", "ring[i]"
    crossed_edges = (
        f"filter(sequence(1, size(ring) - 1), i -> ({start}[1] > y) != ({end}[1] > y))"
    )
    fraction = f"(y - {start}[1]) / ({end}[1] - {start}[1])"
    crossing_x = f"{start}[0] + {fraction} * ({end}[0] - {start}[0])"
    crossings = f"sort_array(flatten(transform(part, ring -> transform({crossed_edges}, i -> {crossing_x}))))"
    interval = named_struct(
        width="x - xs[i - 1]", at=named_struct(lon="(x + xs[i - 1]) / 2", lat="y")
    )
    widest_interval = (
        f"array_max(transform(xs, (x, i) -> IF(i % 2 = 1, {interval}, NULL)))"
    )
    part_interval = bind(widest_interval, y=scanline_y, xs=crossings)
    return f"array_max(transform(coordinates, part -> {part_interval})).at"


def _central_vertex() -> str:
    """Find the interior vertex nearest the lines' centroid, falling back to the nearest endpoint."""
    length = "hypot(e.x2 - e.x1, e.y2 - e.y1)"
    merge_expr = named_struct(
        x=f"m.x + {length} * (e.x1 + e.x2) / 2",
        y=f"m.y + {length} * (e.y1 + e.y2) / 2",
        length=f"m.length + {length}",
    )
    weighted_sums = f"aggregate({edges()}, {named_struct(x='0D', y='0D', length='0D')}, (m, e) -> {merge_expr})"
    vertex = named_struct(
        is_end="i = 0 OR i = size(ring) - 1",
        away="hypot(p[0] - mass.x / mass.length, p[1] - mass.y / mass.length)",
        at=named_struct(lon="p[0]", lat="p[1]"),
    )
    vertices = f"flatten(transform(coordinates[0], ring -> transform(ring, (p, i) -> {vertex})))"
    return bind(f"array_min({vertices}).at", mass=weighted_sums)


# A struct of ``lon`` and ``lat`` that, unlike a centroid, is guaranteed to lie on a valid geometry.
REPRESENTATIVE_POINT = case_when(
    ("is_area", _interior_point()),
    (IS_LINE, _central_vertex()),
    otherwise=named_struct(
        lon="coordinates[0][0][0][0]", lat="coordinates[0][0][0][1]"
    ),
)

OUTSIDE, INSIDE, ON_RING = 0, 1, 2


def locate_point_in_ring(ring_edges: str, lon: str = "lon", lat: str = "lat") -> str:
    """Classify a point as ``OUTSIDE``, ``INSIDE`` or ``ON_RING`` by eastward ray casting.

    Only the edges that span the point's latitude need to be passed.
    """
    cross_product = f"((e.x2 - e.x1) * ({lat} - e.y1) - (e.y2 - e.y1) * ({lon} - e.x1))"
    outside_lat_range = f"{lat} < least(e.y1, e.y2) OR {lat} > greatest(e.y1, e.y2)"
    on_edge = f"{cross_product} = 0 AND {lon} >= least(e.x1, e.x2) AND {lon} <= greatest(e.x1, e.x2)"
    crosses_ray = (
        f"(e.y1 > {lat}) != (e.y2 > {lat}) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    )
    next_state = case_when(
        (f"state = {ON_RING} OR {outside_lat_range}", "state"),
        (on_edge, ON_RING),
        (crosses_ray, f"{INSIDE} - state"),
        otherwise="state",
    )
    return f"aggregate({ring_edges}, {OUTSIDE}, (state, e) -> {next_state})"


def distance_to_edges(ring_edges: str, lon: str = "lon", lat: str = "lat") -> str:
    """Compute the distance in degrees from a point to the nearest edge, or null if there are none."""
    dx = "(e.x2 - e.x1)"
    dy = "(e.y2 - e.y1)"
    px = f"({lon} - e.x1)"
    py = f"({lat} - e.y1)"
    projection = f"try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})"
    distance = bind(
        f"hypot({px} - t * {dx}, {py} - t * {dy})",
        t=f"least(1D, greatest(0D, {projection}))",
    )
    return f"array_min(transform({ring_edges}, e -> {distance}))"


def _little_endian_hex(value: str) -> str:
    """Encode a finite double as little-endian IEEE 754 hex, since Spark has no built-in for this."""
    magnitude = f"abs({value})"
    approx_exponent = f"greatest(rint(log2({magnitude})), -1022D)"
    exponent = f"greatest({approx_exponent} - IF({magnitude} < power(2D, {approx_exponent}), 1, 0), -1022D)"
    significand = f"bigint({magnitude} / power(2D, {exponent}) * {2**52}D)"
    bits = f"shiftleft(bigint({exponent}) + 1022, 52) + {significand}"
    signed_bits = f"({bits}) | IF({value} < 0, shiftleft(1L, 63), 0L)"
    return f"regexp_replace(lpad(hex({signed_bits}), 16, '0'), '{'(..)' * 8}', '$8$7$6$5$4$3$2$1')"


def point_wkb(lon: str = "lon", lat: str = "lat") -> str:
    """Encode a finite point as little-endian well-known binary (WKB) without leaving the JVM."""
    return f"unhex(concat('0101000000', {_little_endian_hex(lon)}, {_little_endian_hex(lat)}))"
