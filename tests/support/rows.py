"""Helpers for building small test inputs and comparing results as multisets of rows."""

import json
import random
from collections import Counter

from pyspark.sql import DataFrame

from placewright import schemas
from placewright.operators.evidence import with_facts
from placewright.sources.geojson import parse_features
from placewright.sources.tables import TABLE_SCHEMAS


def collect_records(rows):
    """Collect a DataFrame as a list of dicts. A list of dicts is returned unchanged."""
    return (
        rows.toArrow().to_pylist(maps_as_pydicts="strict")
        if isinstance(rows, DataFrame)
        else rows
    )


def _normalise_value(value):
    if isinstance(value, float):
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        return frozenset((key, _normalise_value(item)) for key, item in value.items())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_same_rows(actual, expected, ignoring=()):
    """Assert rows match in any order on the columns of ``actual``, rounding doubles to 11 significant digits."""
    actual, expected = collect_records(actual), list(collect_records(expected))
    assert len(actual) == len(expected)
    columns = [name for row in actual[:1] for name in row if name not in ignoring]
    actual_counts, expected_counts = (
        Counter(tuple(_normalise_value(row[name]) for name in columns) for row in rows)
        for rows in (actual, expected)
    )
    assert (
        sorted(actual_counts - expected_counts, key=str)[:3]
        == sorted(expected_counts - actual_counts, key=str)[:3]
        == []
    ), columns


def frame(spark, schema, rows):
    """Build a DataFrame from dicts within the JVM. Missing fields become null."""
    rows_json = json.dumps(list(rows))
    return spark.sql(
        f"SELECT inline(from_json(:texts, 'array<struct<{schema}>>'))",
        {"texts": rows_json},
    )


def make_table(spark, name, rows, **defaults):
    return frame(spark, TABLE_SCHEMAS[name], [defaults | row for row in rows])


def square(x=0.0, y=0.0, side=1.0):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def _random_ring(rng):
    if rng.random() < 0.25:
        return square(rng.randrange(3), rng.randrange(3), rng.randrange(1, 7))
    x = rng.randrange(5)
    y = rng.randrange(5)
    extent = rng.choice([2, 3, 7])
    grid_points = [[x + dx, y + dy] for dx in range(extent) for dy in range(extent)]
    ring = rng.sample(grid_points, 3) + rng.choices(
        grid_points, k=rng.choice([0, 0, 0, 1, 3])
    )
    return ring + ring[:1]


def random_shapes(seed, count):
    """Generate possibly invalid multipolygons on a coarse grid, so that their rings often touch."""
    rng = random.Random(seed)

    def make_polygon():
        shell = square(0, 0, 6) if rng.random() < 0.4 else _random_ring(rng)
        return [shell] + [
            _random_ring(rng) for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))
        ]

    return [
        [make_polygon() for _ in range(rng.choice([1, 1, 2]))] for _ in range(count)
    ]


def point(lon=0.5, lat=0.5):
    return {"type": "Point", "coordinates": [lon, lat]}


def polygon(*rings):
    return {"type": "Polygon", "coordinates": list(rings) or [square()]}


def line_string(*positions):
    return {"type": "LineString", "coordinates": list(positions) or [[0, 0], [1, 1]]}


def export_line(tags, shape=None, element="node/1", version=1, edited=1_780_000_000):
    """Build one line of a GeoJSON feature export."""
    element_type, element_id = element.split("/")
    metadata = {
        "@type": element_type,
        "@id": int(element_id),
        "@version": version,
        "@timestamp": edited,
    }
    return json.dumps(
        {"type": "Feature", "geometry": shape or point(), "properties": metadata | tags}
    )


def make_lines_df(spark, lines, region="north", first_id=0):
    """Build a DataFrame of lines with sequential ids. Each line is a string or a (region, text) pair."""
    pairs = (text if isinstance(text, tuple) else (region, text) for text in lines)
    rows = [
        dict(line_id=n, region=r, line=text)
        for n, (r, text) in enumerate(pairs, first_id)
    ]
    return frame(spark, schemas.TEXT_LINES, rows)


def features(spark, lines):
    return with_facts(parse_features(make_lines_df(spark, lines)))


def collect_in_line_order(df, expression):
    """Collect the values of a SQL expression, ordered by ``line_id``."""
    records = collect_records(df.selectExpr("line_id", f"{expression} AS value"))
    return [row["value"] for row in sorted(records, key=lambda row: row["line_id"])]


def node(node_id, lon=0.0, lat=0.0, **tags):
    return dict(node_id=node_id, lon=lon, lat=lat, tags=tags)


def way(way_id, refs, **tags):
    return dict(way_id=way_id, refs=refs, tags=tags)


def relation(relation_id, members="", **tags):
    """Build a relation from a member string such as ``w20@outer n5``."""
    element_types = {"n": "node", "w": "way", "r": "relation"}
    parts = (member.partition("@") for member in members.split())
    parsed_members = [
        dict(type=element_types[ref[0]], ref=int(ref[1:]), role=role)
        for ref, _, role in parts
    ]
    return dict(relation_id=relation_id, members=parsed_members, tags=tags)


def place(id, lon=None, lat=None, name=None, category=None, **columns):
    """Build a row in the place schema."""
    bbox = dict(xmin=lon, xmax=lon, ymin=lat, ymax=lat)
    return (
        dict(
            id=id, bbox=bbox, names={"primary": name}, categories={"primary": category}
        )
        | columns
    )


def make_places_df(spark, rows):
    return make_table(spark, "published_places", rows, build_no=2, region="north")


def parse_tags(text):
    """Tags written like ``amenity=cafe|name=Corner``."""
    return dict(pair.split("=", 1) for pair in text.split("|") if pair)


def make_tagged_features(spark, cases):
    """Build one feature per tag string: a node, unless the string starts with ``area|`` or ``line|``."""
    shapes = {"area": polygon(), "line": line_string()}
    lines = []
    for text in cases:
        prefix, _, rest = text.partition("|")
        lines.append(
            export_line(parse_tags(rest), shapes[prefix], "way/1")
            if prefix in shapes
            else export_line(parse_tags(text))
        )
    return features(spark, lines)


def assert_per_feature(spark, expression, cases, transform=lambda df: df):
    """Assert that a SQL expression has the expected value for each tag string in ``cases``."""
    assert (
        dict(
            zip(
                cases,
                collect_in_line_order(
                    transform(make_tagged_features(spark, cases)), expression
                ),
            )
        )
        == cases
    )
