"""Containment queries for buildings and facilities. Features need a ``line_id`` and a ``region``.

Exports contain duplicate lines, so both sides of every spatial join are first deduplicated to
distinct positions and polygons. The results are then joined back to the input lines.
"""

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    flag_duplicates,
    add_optimiser_barrier,
    project,
    aggregate_by,
)
from placewright.functions import admission, shapes
from placewright.functions.tags import is_set
from placewright.operators.containment import aggregate_points_in_areas
from placewright.operators.evidence import with_facts
from placewright.operators.geometry import with_geometry_status
from placewright.operators.relations import link_to_sites
from placewright.operators.selection import select_places
from placewright.storage import materialise

# Represent a point by its position, and an area by its coordinates and their hash.
_POINT_OR_OUTLINE = {
    "lon": "IF(is_area, NULL, coordinates[0][0][0][0])",
    "lat": "IF(is_area, NULL, coordinates[0][0][0][1])",
    "outline": f"IF(is_area, {shapes.GEOMETRY_HASH}, NULL)",
    "coordinates": "IF(is_area, coordinates, NULL)",
}
_POSITION_KEYS = ["region", "lon", "lat"]
_OUTLINE_KEYS = ["region", "outline"]


def _with_multi_location_id(df: DataFrame) -> DataFrame:
    """Set ``roaming_id`` for elements with multiple locations. The rest can be summed per location."""
    return with_sql_columns(
        flag_duplicates(df, ["region", "id"]), roaming_id="IF(repeated, id, NULL)"
    )


def find_containing_buildings(features: DataFrame) -> DataFrame:
    """Return the number of buildings containing each point place, and the id of the smallest one."""
    is_building = f"is_area AND id IS NOT NULL AND {is_set('building')}"
    is_point_place = f"geometry_type = 'Point' AND {admission.is_candidate('false')}"
    candidates = with_facts(features).filter(f"({is_building}) OR ({is_point_place})")
    validated = with_geometry_status(add_optimiser_barrier(candidates, "facts"))
    valid_features = validated.filter("geometry_status = 'valid'")
    geometries = materialise(
        project(
            valid_features, "line_id", "region", "id", "is_area", **_POINT_OR_OUTLINE
        )
    )

    buildings = aggregate_by(
        geometries.filter("is_area"),
        [*_OUTLINE_KEYS, "id"],
        coordinates="first(coordinates)",
    )
    polygons = aggregate_by(
        _with_multi_location_id(buildings),
        [*_OUTLINE_KEYS, "roaming_id"],
        id="min(id)",
        n_settled="count_if(NOT repeated)",
        coordinates="first(coordinates)",
    )
    points = geometries.filter("NOT is_area").select("line_id", *_POSITION_KEYS)
    positions = points.select(*_POSITION_KEYS).distinct()
    polygons = with_sql_columns(
        polygons, smallest=f"struct({shapes.ROUNDED_AREA_M2} AS area_m2, id)"
    )
    aggregates = {"n_settled": "sum(n_settled)", "smallest": "min(smallest)"}
    buildings_by_position = aggregate_by(
        aggregate_points_in_areas(
            positions, polygons, ["region"], "areas", aggregates, apart=["roaming_id"]
        ),
        _POSITION_KEYS,
        n_buildings="int(sum(n_settled) + count(DISTINCT roaming_id))",
        building_id="min(smallest).id",
    )
    points_with_buildings = join_aggregate(
        points, buildings_by_position, _POSITION_KEYS, "left"
    )
    return points_with_buildings.selectExpr(
        "line_id", "coalesce(n_buildings, 0) AS n_buildings", "building_id"
    )


def count_contained_places(features: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the distinct point places and access points inside each area place."""
    places = link_to_sites(
        select_places(features.filter(f"NOT {shapes.IS_LINE}")), memberships
    )
    geometries = materialise(
        project(
            places,
            "line_id",
            "region",
            "id",
            "is_area",
            "access_type",
            **_POINT_OR_OUTLINE,
        )
    )
    points = geometries.filter("NOT is_area AND id IS NOT NULL")
    points = aggregate_by(
        points, [*_POSITION_KEYS, "id"], gives_access="count(access_type) > 0"
    )
    positions = aggregate_by(
        _with_multi_location_id(points),
        [*_POSITION_KEYS, "roaming_id"],
        n_places="count(*)",
        n_access_points="count_if(gives_access)",
    )
    areas = geometries.filter("is_area")
    count_columns = ("n_places", "n_access_points")
    polygons = aggregate_by(areas, _OUTLINE_KEYS, coordinates="first(coordinates)")
    sums = {name: f"sum({name})" for name in count_columns}
    matches = aggregate_points_in_areas(
        positions, polygons, ["region"], "points", sums, apart=["roaming_id"]
    )
    counts_by_polygon = aggregate_by(
        aggregate_by(matches, [*_OUTLINE_KEYS, "roaming_id"], **sums),
        _OUTLINE_KEYS,
        **{
            name: f"sum(IF(roaming_id IS NULL, {name}, least({name}, 1)))"
            for name in count_columns
        },
    )
    areas_with_counts = join_aggregate(areas, counts_by_polygon, _OUTLINE_KEYS, "left")
    return project(
        areas_with_counts,
        "line_id",
        "id",
        **{name: f"coalesce({name}, 0)" for name in count_columns},
    )
