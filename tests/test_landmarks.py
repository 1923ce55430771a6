"""Tests for landmark consolidation, main facility selection and landmark output files."""

import json

import pyarrow.parquet as pq
import pytest
from placewright.operators.campuses import group_facility_parts
from placewright.operators.landmarks import consolidate
from placewright.plans.landmarks import publish_landmarks, stage_landmarks
from placewright.schemas import LANDMARK_TYPES
from placewright.sources.opl import parse_members
from tests.support import geometry
from tests.support.rows import (
    features,
    export_line,
    line_string,
    point,
    polygon,
    square,
    make_table,
    make_lines_df,
)

ZOO = {"tourism": "zoo", "name": "Zoo"}
BOW_TIE = polygon([[10, 0], [12, 2], [12, 0], [10, 2], [10, 0]])


def test_consolidate_merges_points_into_matching_areas(spark):
    lines = [
        export_line(ZOO | {"ref": "area"}, polygon(square(0, 0, 4)), "way/1"),
        export_line(ZOO, line_string(*square(0, 0, 4)), "way/1"),
        export_line(ZOO | {"wikidata": "Q1"}, BOW_TIE, "way/2"),
        export_line(
            ZOO | {"name": " ZOO", "ref": "node", "phone": "1"}, point(1, 1), "node/10"
        ),
        export_line(ZOO | {"phone": "2"}, point(2, 2), "node/9"),
        export_line(ZOO, point(0, 2), "node/3"),
        export_line(ZOO | {"wikidata": "Q1"}, point(3, 3), "node/4"),
        export_line({"tourism": "museum", "name": "Zoo"}, point(1, 1), "node/5"),
        export_line({"amenity": "cafe"}, point(8, 8), "node/6", version=2),
        export_line(ZOO, point(8, 8), "node/6", version=1),
    ]
    rows_by_id = {
        row.id[4:]: row for row in consolidate(features(spark, lines)).collect()
    }
    assert {id: (row.merged_ids, row.anchor_id) for id, row in rows_by_id.items()} == {
        "way/1": (["osm:node/10", "osm:node/9"], "osm:node/10"),
        "way/2": (["osm:node/4"], None),
        "node/3": ([], None),
        "node/5": ([], None),
    }
    assert rows_by_id["way/1"].tags == ZOO | {"ref": "area", "phone": "1"}
    assert (rows_by_id["way/1"].lon, rows_by_id["way/1"].lat) == (1, 1)


def test_campus_has_one_main_facility(spark):
    hospital = {"amenity": "hospital", "name": "General"}
    lines = [
        export_line(hospital, polygon(square(0, 0, 4)), "way/1"),
        export_line({"building": "hospital"}, polygon(square(1, 1, 1)), "way/2"),
        export_line(hospital | {"hospital:unit": "x-ray"}, point(3, 3), "node/3"),
        export_line(hospital | {"wikidata": "Q1"}, point(9, 9), "node/4"),
        export_line(hospital | {"wikidata": "Q1"}, point(8, 8), "node/5"),
        export_line(
            {"amenity": "university", "name": "Medical School"}, point(2, 2), "node/6"
        ),
        export_line(hospital, point(20, 20), "node/7"),
        export_line(
            hospital | {"disused": "yes"}, polygon(square(-5, -5, 50)), "way/8"
        ),
        export_line(
            {"building": "hospital", "name": "GENERAL"},
            polygon(square(20.002, 20, 0.001)),
            "way/9",
        ),
        export_line({"building": "hospital"}, polygon(square(60, 60, 1)), "way/10"),
    ]
    members_df = parse_members(
        make_lines_df(spark, ["r1 Ttype=site Mw1@,n4@", "r2 Ttype=route Mw1@,n7@"])
    )
    parts = group_facility_parts(features(spark, lines), members_df).collect()
    assert {
        row.id[4:]: (row.facility_id and row.facility_id[4:], row.n_parts)
        for row in parts
    } == {
        "way/10": (None, 1),
        **dict.fromkeys(["way/1", "way/2", "node/3", "node/4", "node/5"], ("way/1", 5)),
        "node/6": ("node/6", 1),
        **dict.fromkeys(["node/7", "way/9"], ("node/7", 2)),
    }


@pytest.fixture(scope="module")
def staged(spark):
    border = json.dumps({"type": "MultiPolygon", "coordinates": [[square(0, 0, 20)]]})
    regions_df = make_table(
        spark,
        "map_regions",
        [dict(region="north", country_code="XA", continent="mu", border=border)],
    )
    lines = [
        export_line(ZOO | {"fee": "yes"}, BOW_TIE, "relation/1", version=2),
        (
            "south",
            export_line(ZOO | {"name": "Older"}, BOW_TIE, "relation/1", version=1),
        ),
        export_line(ZOO, point(-0.01, 5), "node/2"),
        export_line(ZOO, point(50, 50), "node/3"),
    ]
    return stage_landmarks(features(spark, lines), regions_df)


def test_landmark_files_declare_both_geometry_columns(staged, tmp_path):
    assert staged.count() == 3
    assert publish_landmarks(staged, str(tmp_path / "out")).rows == 2
    (path,) = (tmp_path / "out" / "country=XA").iterdir()
    parquet_file = pq.ParquetFile(path)
    rows_by_type = {row["osm_type"]: row for row in parquet_file.read().to_pylist()}
    assert list(rows_by_type["R"]) == list(LANDMARK_TYPES)
    assert json.loads(rows_by_type["R"]["tags"]) == ZOO
    assert (
        geometry.locate_in_polygons(
            *(
                geometry.read_wkb(rows_by_type["R"][name])
                for name in ("geom", "footprint")
            )
        )
        == "inside"
    )
    assert rows_by_type["N"]["footprint"] is None
    geo_metadata = json.loads(parquet_file.metadata.metadata[b"geo"])
    assert geo_metadata["primary_column"] == "geom"
    assert geo_metadata["columns"]["footprint"]["bbox"] == [10, 0, 12, 2]
