"""Tests for spatial joins of points to boxes, areas and countries, checked against brute force."""

import json
import math
import random

import pytest

from placewright.operators import containment, descent
from placewright.operators.containment import points_in_areas, points_in_boxes
from placewright.operators.countries import with_country
from placewright.schemas import COORDINATES
from tests.support import geometry
from tests.support.rows import (
    features,
    frame,
    collect_in_line_order,
    point,
    polygon,
    random_shapes,
    square,
    make_table,
)

POINTS_SCHEMA = "point int, key int, lon double, lat double"


def test_points_in_boxes_handles_all_box_sizes(spark):
    rng = random.Random(1)

    def sample_coord():
        return rng.choice([-1, 1]) * 10 ** rng.uniform(-5, 2.8)

    points = [
        dict(point=n, key=n % 2, lon=sample_coord(), lat=sample_coord())
        for n in range(500)
    ]
    extents = [
        (
            sorted([sample_coord(), sample_coord()]),
            sorted([sample_coord(), sample_coord()]),
        )
        for _ in range(150)
    ]
    extents += [([p["lon"]] * 2, [p["lat"]] * 2) for p in points[:4]]
    extents += [([-1e300, 1e300], [-1e300, 1e300]), ([1, -1], [-1, 1])]
    boxes = [
        dict(box=n, key=n % 2, xmin=x[0], xmax=x[1], ymin=y[0], ymax=y[1])
        for n, (x, y) in enumerate(extents)
    ]
    schema = "box int, key int, xmin double, xmax double, ymin double, ymax double"
    result_df = points_in_boxes(
        frame(spark, POINTS_SCHEMA, points), frame(spark, schema, boxes), ["key"]
    )
    assert sorted(map(tuple, result_df.select("point", "box").collect())) == [
        (p["point"], b["box"])
        for p in points
        for b in boxes
        if p["key"] == b["key"]
        and b["xmin"] <= p["lon"] <= b["xmax"]
        and b["ymin"] <= p["lat"] <= b["ymax"]
    ]
    assert points_in_boxes(
        frame(spark, POINTS_SCHEMA, points), frame(spark, schema, []), ["key"]
    ).isEmpty()


@pytest.mark.parametrize("rings_count", [True, False])
def test_points_in_areas_handles_holes_and_long_rings(spark, rings_count):
    rng = random.Random(2)
    star = [(rng.uniform(1, 3), n * math.tau / 700) for n in range(700)]
    star = [
        [3 + radius * math.cos(angle), 3 + radius * math.sin(angle)]
        for radius, angle in star
    ]
    staircase = [
        [0, 0],
        *([(n + 1) // 2 / 8, n // 2 / 8] for n in range(1, 97)),
        [0, 6],
        [0, 0],
    ]
    shapes = [
        [[star + star[:1]]],
        [[staircase]],
        *filter(geometry.is_valid, random_shapes(seed=6, count=150)),
    ]
    points = [dict(point=n, key=0, lon=n % 15 / 2, lat=n // 15 / 2) for n in range(225)]
    areas = [dict(area=n, key=0, coordinates=shape) for n, shape in enumerate(shapes)]
    input_dfs = frame(spark, POINTS_SCHEMA, points), frame(
        spark, f"area int, key int, coordinates {COORDINATES}", areas
    )
    actual = (
        points_in_areas(*input_dfs, ["key"], rings_count)
        .select("point", "area")
        .collect()
    )
    matching_locations = ("inside", "ring") if rings_count else ("inside",)
    assert sorted(map(tuple, actual)) == [
        (p["point"], n)
        for p in points
        for n, shape in enumerate(shapes)
        if geometry.locate_in_polygons((p["lon"], p["lat"]), shape)
        in matching_locations
    ]


def test_assigns_country_code_and_placement(spark):
    def make_region(name, country_code, *polygons):
        border = (
            json.dumps({"type": "MultiPolygon", "coordinates": polygons})
            if polygons
            else None
        )
        return dict(
            region=name, country_code=country_code, continent="mu", border=border
        )

    regions = [
        make_region(
            "main",
            "XA",
            [square(0, 0, 10), square(4, 4, 2)],
            [square(-3.3, -3.3, 0.01)],
        ),
        make_region("east", "XB-IS", [square(10, 0, 10)]),
        make_region("enclave", "XC", [square(4, 4, 1)]),
        make_region("uncoded", " ", [square(30, 0, 1)]),
        make_region("borderless", "XD"),
        make_region("plain", "XE") | {"border": json.dumps(polygon(square(40, 0, 3)))},
    ]
    cases = {
        (2.25, 2.25): ["XA", "inside"],
        (0.0, 5.0): ["XA", "inside"],
        (-3.295, -3.295): ["XA", "inside"],
        (10.0, 5.0): ["XB", "inside"],
        (9.99, 5.0): ["XA", "inside"],
        (4.5, 4.5): ["XC", "inside"],
        (5.5, 5.5): [None, "none"],
        (5.5, 5.97): ["XA", "coastal"],
        (-0.05, 5.0): ["XA", "coastal"],
        (10.0, -0.01): ["XB", "coastal"],
        (-0.04, -0.04): [None, "none"],
        (41.5, 1.5): ["XE", "inside"],
        (30.5, 0.5): [None, "none"],
    }
    points_df = frame(
        spark,
        "line_id int, lon double, lat double",
        [dict(line_id=n, lon=x, lat=y) for n, (x, y) in enumerate(cases)],
    )
    result_df = with_country(points_df, make_table(spark, "map_regions", regions))
    assert (
        dict(
            zip(
                cases,
                collect_in_line_order(result_df, "array(country_code, placement)"),
            )
        )
        == cases
    )


def test_rejects_non_polygon_border(spark):
    regions_df = make_table(
        spark,
        "map_regions",
        [dict(region="odd", country_code="XA", border=json.dumps(point()))],
    )
    with pytest.raises(Exception, match="the border of odd is no GeoJSON Polygon"):
        with_country(frame(spark, POINTS_SCHEMA, []), regions_df)


def test_aggregation_limits_comparisons_for_many_overlapping_areas(spark, monkeypatch):
    def descend_spy(*args):
        for level in descent.descend(*args):
            comparison_counts.append(level.reached.count() + level.pairs.count())
            yield level

    comparison_counts = []
    monkeypatch.setattr(containment, "descend", descend_spy)
    points = spark.range(40_000).selectExpr(
        "0 AS key", "id % 200 / 256 AS lon", "id div 200 / 256 AS lat", "1L AS n"
    )
    areas = [
        dict(area=n, key=0, coordinates=[[square(0, 0, (n + 1) / 2048)]])
        for n in range(2000)
    ]
    areas = frame(spark, f"area int, key int, coordinates {COORDINATES}", areas)
    aggregated_df = containment.aggregate_points_in_areas(
        points, areas, ["key"], "points", {"n": "sum(n)"}
    )
    assert dict(aggregated_df.groupBy("area").sum("n").collect()) == {
        n: min(200, (n + 1) // 8 + 1) ** 2 for n in range(2000)
    }
    assert sum(comparison_counts) / 2000 < 12 * math.sqrt(40_000)
