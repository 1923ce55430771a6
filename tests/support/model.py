"""Reference implementations of the geometry queries, computed row by row in plain Python.

Tag-only rules come from the DuckDB statements in ``placewright.queries.sql``.
"""

import json
import re
from collections import Counter, defaultdict
from itertools import pairwise

import duckdb
import pyarrow as pa

from placewright.functions.text import SPACES
from placewright.queries import sql
from tests.support import geometry


def index_by(rows, *keys):
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def shortest_path_lengths(edges, sources):
    """Return the shortest path length to each vertex reachable from the sources in one or more hops."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances, frontier, depth = {}, set(sources), 0
    while (
        frontier := {target for source in frontier for target in adjacency[source]}
        - distances.keys()
    ):
        depth += 1
        distances |= dict.fromkeys(frontier, depth)
    return distances


def feature_line(geometry_type, coordinates, properties):
    shape = {"type": geometry_type, "coordinates": coordinates}
    return json.dumps({"type": "Feature", "geometry": shape, "properties": properties})


def _lines_table(regions_and_lines):
    rows = [
        dict(line_id=n, region=region, line=line)
        for n, (region, line) in enumerate(regions_and_lines)
    ]
    return pa.Table.from_pylist(
        rows, pa.schema(dict(line_id=pa.int64(), region=pa.utf8(), line=pa.utf8()))
    )


def _get_latest_feature(features):
    return max(
        features,
        key=lambda f: (f["version"] is not None, f["version"] or 0, f["line_id"]),
    )


def _access_type(place):
    access_by_entrance = dict(
        service="delivery", delivery="delivery", emergency="emergency", exit="emergency"
    )
    if place["amenity"] == "parking_entrance":
        return "parking"
    if place["railway"] == "subway_entrance":
        return "transit"
    if "entrance" in place["t"]:
        return access_by_entrance.get(place["t"]["entrance"], "pedestrian")
    if place["member_role"] in ("entrance", "exit", "entry", "access"):
        return "parking" if place["parent_feature_kind"] == "parking" else "access"
    return None


def locate_in_area(point, area):
    """Classify a Point feature as 'inside', 'outside' or 'ring' relative to an area feature."""
    position = point["parts"][0][0][0]
    if all(low <= value <= high for value, (low, high) in zip(position, area["box"])):
        return geometry.locate_in_polygons(position, area["parts"])
    return "outside"


def has_usable_shape(feature):
    if feature["geometry_status"] == "valid":
        return True
    if not (feature["is_area"] and feature["parts"]):
        return False
    return (
        geometry.even_odd_area(
            geometry.closed_segments(geometry.extract_rings(feature["parts"]))
        )
        > 0
    )


def _find_host_areas(point, areas):
    def get_name_key(feature):
        return (
            feature["feature_class"],
            feature["t"].get("name", "").strip(SPACES).lower(),
        )

    wikidata_id = point["t"].get("wikidata", "")
    wikidata_matches = [
        a
        for a in areas
        if wikidata_id.strip(SPACES) and a["t"].get("wikidata") == wikidata_id
    ]
    name_matches = [
        a
        for a in areas
        if get_name_key(point)[1] and get_name_key(a) == get_name_key(point)
    ]
    return wikidata_matches + [
        a for a in name_matches if locate_in_area(point, a) == "inside"
    ]


def assemble_outline(paths):
    """Return the assembly status and segments of an area whose ways are lists of (node id, lon, lat)."""
    edges = [(a, b) for path in paths for a, b in pairwise(path) if a[0] != b[0]]
    segments = [(geometry.exact(a[1:]), geometry.exact(b[1:])) for a, b in edges]
    if not paths:
        return "incomplete", segments
    if any(
        degree % 2
        for degree in Counter(node for edge in edges for node in edge).values()
    ):
        return "open", segments
    for i, j, points, _ in geometry.find_intersections(segments):
        if len(points) > 1 or len(set(edges[i]) & set(edges[j])) != 1:
            return "invalid", segments
    return "ok" if segments else "invalid", segments
