"""Point-in-box and point-in-polygon joins, implemented as equi-joins on grid cells.

Bounding boxes range from a kiosk to a continent, so no single cell size works well. Each box is
assigned the grid pyramid level at which it overlaps at most 3x3 cells, and each point probes one
cell on every level in use. Only nearby pairs are therefore compared, and each at most once.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    add_optimiser_barrier,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions import shapes
from placewright.functions.grid import clamp
from placewright.functions.text import array_of, bind
from placewright.operators.cells import CELL_CAPACITY
from placewright.operators.descent import descend
from placewright.storage import materialise

_FINEST_CELL_DEGREES = 2.0**-11
_LEVEL_FACTOR = 4

# Polygons with at most this many edges are not worth splitting into strips.
_MAX_SMALL_POLYGON_EDGES = 16

_BBOX_COLUMNS = ("xmin", "xmax", "ymin", "ymax")
_CELL_COLUMNS = ("cell_size", "cell_x", "cell_y")


def _clamp_coordinate(coordinate: str) -> str:
    return clamp(coordinate, "-360D", "360D")


def _cell(coordinate: str) -> str:
    return f"floor({_clamp_coordinate(coordinate)} / cell_size)"


def with_cell_size(boxes: DataFrame) -> DataFrame:
    """Drop boxes with inverted or null bounds and add the ``cell_size`` of each box's grid level."""
    west, east, south, north = map(_clamp_coordinate, _BBOX_COLUMNS)
    half_span = f"greatest(({east} - {west}) / 2, ({north} - {south}) / 2)"
    level = f"ceil(log({_LEVEL_FACTOR}, greatest({half_span} / {_FINEST_CELL_DEGREES}D, 1D)))"
    return with_sql_columns(
        boxes.filter("xmin <= xmax AND ymin <= ymax"),
        cell_size=f"{_FINEST_CELL_DEGREES}D * power({_LEVEL_FACTOR}, {level})",
    )


def _explode_to_grid_cells(
    points: DataFrame, boxes: DataFrame, cell_sizes: Iterable[float] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Explode points and boxes to one row per grid cell they overlap."""
    sized_boxes = with_cell_size(boxes)
    if cell_sizes is None:
        # The pyramid has eleven levels, so this collects at most eleven values.
        cell_sizes = [
            size for (size,) in sized_boxes.select("cell_size").distinct().collect()
        ]
    levels = array_of(f"{size}D" for size in sorted(cell_sizes))
    tiles = with_sql_columns(
        sized_boxes, cell_x=f"explode(sequence({_cell('xmin')}, {_cell('xmax')}))"
    )
    tiles = with_sql_columns(
        tiles, cell_y=f"explode(sequence({_cell('ymin')}, {_cell('ymax')}))"
    )
    probes = with_sql_columns(
        points, cell_size=f"explode(CAST({levels} AS array<double>))"
    )
    return with_sql_columns(probes, cell_x=_cell("lon"), cell_y=_cell("lat")), tiles


def _join_on_bbox(
    probes: DataFrame, tiles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    pairs = probes.join(tiles, [*keys, *_CELL_COLUMNS])
    return pairs.filter("lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax").drop(
        *_CELL_COLUMNS
    )


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    cell_sizes: Iterable[float] | None = None,
) -> DataFrame:
    """Join each point (``lon``, ``lat``) to the boxes that contain it and match on ``keys``.

    Boxes have inclusive bounds ``xmin``, ``xmax``, ``ymin`` and ``ymax``. They are scanned twice
    unless ``cell_sizes`` is provided.
    """
    return _join_on_bbox(*_explode_to_grid_cells(points, boxes, cell_sizes), keys)


def _strip_index(lat: str, count: str) -> str:
    return f"least({count} - 1, floor(try_divide({lat} - ymin, ymax - ymin) * {count}))"


# Deduplicate edges by taking each from the lowest strip that contains it.
_EDGES_OF_STRIPS = (
    "flatten(transform(strips, (strip, s) ->"
    f" filter(strip, e -> s = 0 OR s = {_strip_index('least(e.y1, e.y2)', 'size(strips)')})))"
)


def _with_strips(areas: DataFrame) -> DataFrame:
    """Replace coordinates with a bounding box and edges bucketed into horizontal strips.

    A point is tested only against its own strip: O(sqrt(n)) of a large polygon's n edges.
    """
    strip_count = f"int(ceil(sqrt(size(outline) / {_MAX_SMALL_POLYGON_EDGES})))"
    min_strip, max_strip = (
        _strip_index(f"{func}(e.y1, e.y2)", "n") for func in ("least", "greatest")
    )
    edge_ranges = f"transform(outline, e -> named_struct('edge', e, 'low', {min_strip}, 'high', {max_strip}))"
    bucketed_edges = "transform(sequence(0, n - 1), s -> filter(ranged, r -> r.low <= s AND s <= r.high).edge)"
    strips = f"IF(n = 1, array(outline), {bind(bucketed_edges, ranged=edge_ranges)})"
    return project(
        with_sql_columns(areas, **shapes.BOUNDS),
        "* EXCEPT (coordinates)",
        strips=bind(strips, outline=shapes.edges(), n=strip_count),
    )


def _contains_point(edges: str, rings_count: bool) -> str:
    return f"{shapes.locate_point_in_ring(edges)} {f'!= {shapes.OUTSIDE}' if rings_count else f'= {shapes.INSIDE}'}"


def _filter_contained_pairs(pairs: DataFrame, rings_count: bool) -> DataFrame:
    strip = f"get(strips, int(greatest(0, {_strip_index('lat', 'size(strips)')})))"
    return pairs.filter(_contains_point(strip, rings_count)).drop(
        "strips", *_BBOX_COLUMNS
    )


def points_in_areas(
    points: DataFrame, areas: DataFrame, keys: Sequence[str], rings_count: bool = True
) -> DataFrame:
    """Join each point to the valid areas (``coordinates``) that contain it and match on ``keys``.

    Points in holes are outside. Points on the boundary match only if ``rings_count`` is true.
    """
    return _filter_contained_pairs(
        points_in_boxes(points, materialise(_with_strips(areas)), keys), rings_count
    )


def _prune_subcells(candidates: DataFrame) -> DataFrame:
    """Keep the subcells that a polygon boundary crosses or encloses, and drop irrelevant edges."""
    cross_products = ", ".join(
        f"(e.x2 - e.x1) * ({y} - e.y1) - (e.y2 - e.y1) * ({x} - e.x1)"
        for x in ("west", "east")
        for y in ("south", "north")
    )
    is_relevant = "greatest(e.x1, e.x2) >= west AND greatest(e.y1, e.y2) >= south AND least(e.y1, e.y2) <= north"
    intersects = f"least(e.x1, e.x2) <= east AND least({cross_products}) <= 0 AND greatest({cross_products}) >= 0"
    pruned = with_sql_columns(candidates, edges=f"filter(edges, e -> {is_relevant})")
    flagged = add_optimiser_barrier(
        with_sql_columns(pruned, undecided=f"exists(edges, e -> {intersects})"),
        "edges",
        "undecided",
    )
    return flagged.filter(
        f"undecided OR {shapes.locate_point_in_ring('edges', 'west', 'south')} = {shapes.INSIDE}"
    )


def aggregate_points_in_areas(
    points: DataFrame,
    areas: DataFrame,
    keys: Sequence[str],
    aggregate_side: Literal["points", "areas"],
    aggregates: Mapping[str, str],
    apart: Sequence[str] = (),
    rings_count: bool = True,
) -> DataFrame:
    """Join like ``points_in_areas``, for callers that then aggregate ``aggregate_side``.

    Cells with many polygons would cause a join explosion, so their points are split into subcells.
    Fully enclosed subcells skip the per-point test: rows of ``aggregate_side`` are pre-aggregated,
    grouped by the ``apart`` columns, and retain only their ``aggregates``.
    """
    cell_keys = [*keys, *_CELL_COLUMNS]
    subcell_keys = [*keys, *_CELL_COLUMNS, "part"]
    probes, tiles = _explode_to_grid_cells(points, materialise(_with_strips(areas)))
    dense_cells = materialise(
        aggregate_by(tiles, cell_keys, n="count(*)").filter(f"n > {CELL_CAPACITY}")
    )
    matches = [
        _filter_contained_pairs(
            _join_on_bbox(probes, tiles.join(dense_cells, cell_keys, "anti"), keys),
            rings_count,
        )
    ]

    polygons = with_sql_columns(
        tiles.join(dense_cells, cell_keys, "semi"), edges=_EDGES_OF_STRIPS
    ).drop("strips", *_BBOX_COLUMNS)
    for level in descend(
        probes.join(dense_cells, cell_keys, "semi"),
        polygons,
        cell_keys,
        _prune_subcells,
    ):
        sides = {"points": level.points, "areas": level.reached.filter("NOT undecided")}
        pre_aggregated = aggregate_by(
            sides.pop(aggregate_side), [*subcell_keys, *apart], **aggregates
        )
        matches += [
            level.pairs.filter(_contains_point("edges", rings_count)),
            pre_aggregated.join(*sides.values(), subcell_keys),
        ]
    return union_by_name(matches).select(*matches[0].columns)


def with_best_containing_area(
    points: DataFrame,
    areas: DataFrame,
    keys: Sequence[str],
    rank: str,
    rings_count: bool = True,
) -> DataFrame:
    """Add ``holder``: the minimum of the SQL expression ``rank`` over the areas containing each point.

    Positions and polygons are deduplicated first, so duplicates add no cost to the spatial join.
    """
    position_keys = [*keys, "lon", "lat"]
    polygons = aggregate_by(
        with_sql_columns(areas, outline=shapes.GEOMETRY_HASH),
        [*keys, "outline"],
        holder=f"min({rank})",
        coordinates="first(coordinates)",
    )
    positions = points.select(*position_keys).distinct()
    aggregates = {"holder": "min(holder)"}
    matches = aggregate_points_in_areas(
        positions, polygons, keys, "areas", aggregates, rings_count=rings_count
    )
    return join_aggregate(
        points,
        aggregate_by(matches, position_keys, **aggregates),
        position_keys,
        "left",
    )
