"""Country lookup for points, using border polygons with a coastal buffer.

Borders are split into grid tiles once. Inland tiles need no geometry test, and border tiles store
only the edges relevant to them, so the lookup is a single equi-join regardless of how detailed
the coastline is.
"""

from pyspark.sql import DataFrame

from placewright import schemas
from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    add_optimiser_barrier,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions import shapes
from placewright.functions.text import bind, case_when, non_blank, named_struct
from placewright.storage import materialise

# About five kilometres, which keeps piers and airports on reclaimed land in their country.
COASTAL_BUFFER_DEGREES = 0.05

_TILE_DEGREES = 0.5
_TIE_TOLERANCE_DEGREES = 1e-12
_SENTINEL_COORDINATE = "1e6D"
_TILE_COLUMNS = ["tile_x", "tile_y"]


def _tile_index(coordinate: str) -> str:
    return f"floor(({coordinate}) / {_TILE_DEGREES}D)"


def _build_parity_edges(edges: DataFrame, band_keys: list[str]) -> DataFrame:
    """Build vertical sentinel edges with the same ray-crossing parity as the edges east of each tile.

    An eastward ray crosses an edge if it passes between the latitudes of its endpoints. A shared
    endpoint cancels out west of both edges, so a chain of edges reduces to its two endpoints.
    """
    endpoints = with_sql_columns(edges, y="explode(array(edge.y1, edge.y2))")
    unpaired = aggregate_by(endpoints, [*band_keys, "y", "west"], n="count(*)").filter(
        "n % 2 = 1"
    )
    westward_window = (
        f"OVER (PARTITION BY {', '.join(band_keys)}, y ORDER BY west DESC)"
    )
    tile_ranges = with_sql_columns(
        join_aggregate(
            unpaired, aggregate_by(edges, band_keys, westmost="min(west)"), band_keys
        ),
        odd=f"row_number() {westward_window} % 2 = 1",
        cancelled=f"coalesce(lead(west) {westward_window}, westmost)",
    )
    return project(
        tile_ranges.filter("odd AND cancelled < west"),
        *band_keys,
        tile_x="explode(sequence(cancelled, west - 1))",
        stand_in=named_struct(
            x1=_SENTINEL_COORDINATE,
            y1="y",
            x2=_SENTINEL_COORDINATE,
            y2=_SENTINEL_COORDINATE,
        ),
    )


def _border_coordinates() -> str:
    return case_when(
        (
            _is_geometry_type("MultiPolygon"),
            f"from_json(border, 'coordinates {schemas.COORDINATES}').coordinates",
        ),
        (
            _is_geometry_type("Polygon"),
            "array(from_json(border, 'coordinates array<array<array<double>>>').coordinates)",
        ),
        otherwise="raise_error(concat('the border of ', region, ' is no GeoJSON Polygon or MultiPolygon'))",
    )


def _is_geometry_type(geometry_type: str) -> str:
    return f"get_json_object(border, '$.type') = '{geometry_type}'"


def _build_border_tiles(regions: DataFrame, buffer: float) -> DataFrame:
    """Collect the ``borders`` that overlap each tile, including their buffer.

    Each entry has the edges ``near`` the tile (empty if the tile is fully inland) and sentinel
    edges replacing those ``beyond`` it, which an eastward ray also crosses.
    """
    margin = f"{buffer + 1e-9}D"
    country_columns = ["region", "country_code", "continent"]
    borders = project(
        regions.filter(f"border IS NOT NULL AND {non_blank('country_code')}"),
        "region",
        "continent",
        country_code="substring_index(country_code, '-', 1)",
        coordinates=_border_coordinates(),
    )
    edges = project(borders, *country_columns, edge=f"explode({shapes.edges()})")
    west, south = (
        _tile_index(f"least(edge.{axis}1, edge.{axis}2) - {margin}") for axis in "xy"
    )
    east, north = (
        _tile_index(f"greatest(edge.{axis}1, edge.{axis}2) + {margin}") for axis in "xy"
    )
    band_edges = with_sql_columns(
        with_sql_columns(edges, west=west, east=east),
        tile_y=f"explode(sequence({south}, {north}))",
    )
    edge_dfs = [
        with_sql_columns(band_edges, tile_x="explode(sequence(west, east))"),
        _build_parity_edges(band_edges, [*country_columns, "tile_y"]),
    ]
    tiles = aggregate_by(
        union_by_name(edge_dfs),
        [*country_columns, *_TILE_COLUMNS],
        near="collect_list(edge)",
        beyond="collect_list(stand_in)",
    )
    tile_centre = (f"(({name} + 0.5D) * {_TILE_DEGREES}D)" for name in _TILE_COLUMNS)
    is_inland = (
        f"{shapes.locate_point_in_ring('beyond', *tile_centre)} = {shapes.INSIDE}"
    )
    overlapping_tiles = add_optimiser_barrier(tiles, "near", "beyond").filter(
        f"size(near) > 0 OR {is_inland}"
    )
    return aggregate_by(
        overlapping_tiles,
        _TILE_COLUMNS,
        borders=f"collect_list(struct({', '.join(country_columns)}, near, beyond))",
    )


def with_country(
    points: DataFrame, regions: DataFrame, buffer: float = COASTAL_BUFFER_DEGREES
) -> DataFrame:
    """Add ``country_code``, ``continent`` and ``placement`` (inside, coastal or none) to points.

    Each point is assigned the nearest border polygon within the buffer, with ties broken by the
    lowest ``region`` value.
    """
    distance = case_when(
        (
            f"size(b.near) = 0 OR {shapes.locate_point_in_ring('concat(b.near, b.beyond)')} != {shapes.OUTSIDE}",
            "0D",
        ),
        otherwise=shapes.distance_to_edges("b.near"),
    )
    candidate = named_struct(
        region="b.region",
        country_code="b.country_code",
        continent="b.continent",
        distance=distance,
    )
    candidates = (
        f"filter(transform(borders, b -> {candidate}), o -> o.distance <= {buffer}D)"
    )
    nearest_candidates = f"filter(offers, o -> o.distance <= array_min(offers.distance) + {_TIE_TOLERANCE_DEGREES}D)"
    tiled_points = with_sql_columns(
        points, tile_x=_tile_index("lon"), tile_y=_tile_index("lat")
    )
    assigned = project(
        tiled_points.join(
            materialise(_build_border_tiles(regions, buffer)), _TILE_COLUMNS, "left"
        ),
        "* EXCEPT (tile_x, tile_y, borders)",
        nearest=bind(f"array_min({nearest_candidates})", offers=candidates),
    )
    return project(
        add_optimiser_barrier(assigned, "nearest"),
        "* EXCEPT (nearest)",
        country_code="nearest.country_code",
        continent="nearest.continent",
        placement=case_when(
            ("nearest IS NULL", "'none'"),
            ("nearest.distance = 0", "'inside'"),
            otherwise="'coastal'",
        ),
    )
