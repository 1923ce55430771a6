"""Tests for reports on hand-written tables, with explicit expected rows for nulls, ties and boundaries."""

import pytest

from placewright.queries import landmarks, providers, releases
from tests.support.rows import export_line, node, place, make_table, parse_tags, way


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns its rows as a set of tuples."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            make_table(spark, name, rows, build_no=2, region="north").write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        result_rows = [
            tuple(tuple(value) if isinstance(value, list) else value for value in row)
            for row in query(spark, str(tmp_path)).collect()
        ]
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_query


def make_place(id, *countries, datasets=None, lon=8, lat=50, category=None):
    sources = datasets and [{"dataset": name} for name in datasets]
    return place(
        id,
        lon,
        lat,
        None,
        category,
        addresses=[{"country": code} for code in countries],
        sources=sources,
    )


def test_column_coverage_counts_empty_strings_but_not_empty_arrays(report):
    rows = [
        place(
            "a",
            name="",
            phones=[],
            websites=["w"],
            addresses=[{}, {"freeform": ""}],
            wheelchair="",
        ),
        *[dict(id="a", names={"common": {"de": "x"}}, addresses=[{"locality": "Port"}])]
        * 2,
        dict(id="b", names={"common": {}}, brand={"wikidata": "Q1"}),
    ]
    actual = report(releases.column_coverage, published_places=rows)
    populated_once = (
        "names.primary",
        "websites",
        "addresses.freeform",
        "wheelchair",
        "brand.wikidata",
    )
    assert len(actual) == 16
    assert {row[2:] for row in actual if row[4]} == {
        ("id", 4, 4, 100),
        ("names.common", 4, 2, 50),
        *((name, 4, 1, 25) for name in populated_once),
    }


def test_top_categories_does_not_exceed_limit_on_ties(report):
    rows = [
        place("a", category=name)
        for name in [None] * 3 + ["z", "z", "", "Z", *(f"c{n:02}" for n in range(60))]
    ]
    actual = report(
        releases.top_categories,
        published_places=[*rows, place("a", category="c59", region="south")],
    )
    assert {row[1:] for row in actual if row[2] in (1, 2, 3, 50, 51)} == {
        ("north", 1, "z", 2),
        ("north", 2, "", 1),
        ("north", 3, "Z", 1),
        ("north", 50, "c46", 1),
        (None, 1, "c59", 2),
        (None, 2, "z", 2),
        (None, 3, "", 1),
        (None, 50, "c45", 1),
        ("south", 1, "c59", 1),
    }


def test_every_place_is_in_exactly_one_group(report):
    paths = [
        ("cafe", "[retail,cafe]"),
        ("cafe", "[food,cafe]"),
        (" bar", "[food,bar]"),
        ("spa", "[Health,spa]"),
    ]
    rows = [
        place("a", category=name)
        for name in ("cafe", "cafe", "bar", "spa", None, "retail")
    ]
    taxonomy = [dict(category=category, path=path) for category, path in paths]
    actual = report(
        releases.category_groups, published_places=rows, category_paths=taxonomy
    )
    assert {row[2:] for row in actual} == {
        ("food", 3, 2),
        ("other", 2, 1),
        ("retail", 1, 1),
    }


def test_audit_counts_each_violation_type_separately(report):
    source = dict(dataset="OpenStreetMap", license="ODbL-1.0", update_time="2026")
    valid_row = place(
        "osm:way/1",
        0,
        0,
        None,
        "cafe",
        version=1,
        sources=[source],
        confidence=0.1,
        operating_status="active",
    )
    violations = [
        [dict(categories=None), dict(categories={})],
        [dict(bbox=None), dict(bbox=dict(xmin=0, ymin="NaN"))],
        [dict(version=None), dict(version=0)],
        [dict(sources=[]), dict(sources=[source | {"license": "odbl-1.0"}, source])],
        [dict(confidence=None), dict(confidence=0.991)],
        [
            dict(categories={"primary": "bench"}),
            dict(categories={"primary": "guidepost"}),
        ],
        [dict(operating_status=None), dict(operating_status="Active")],
        [dict(area_m2=0), dict(area_m2=5, id="osm:node/1")],
        [dict(parent_osm_id="p"), dict(id="p", parent_osm_id="p", relation_id="r")],
    ]
    rows = [
        valid_row | dict(id=f"osm:way/{n}", region=str(check_no)) | violation
        for check_no, cases in enumerate(violations, 1)
        for n, violation in enumerate(cases)
    ]
    rows += [valid_row | {"region": "0"}] * 3 + [
        valid_row,
        valid_row | dict(id="osm:way/2", confidence=0.99, area_m2=1),
    ]
    assert {
        row[1:] for row in report(releases.audit_release, published_places=rows)
    } == {
        ("north", 2, *[0] * 10, True),
        *(
            (
                str(check_no),
                2 if check_no else 3,
                *(2 * (n == check_no) for n in range(10)),
                False,
            )
            for check_no in range(10)
        ),
    }


def test_category_counts_use_inclusive_bbox_and_first_address(report):
    rows = [
        make_place("a", "DE", lon=5.86, lat=55.06, category="cafe"),
        make_place("b", "DE", "FR", lon=15.04, lat=47.27),
        *(
            make_place(str(n), *codes)
            for n, codes in enumerate([["de"], ["FR", "DE"], [], [None]])
        ),
        *(make_place(f"out {lon}", "DE", lon=lon) for lon in (5.859, "NaN", None)),
    ]
    assert report(providers.category_counts_in_box, provider_places=rows) == {
        ("cafe", 1),
        (None, 1),
    }


def test_source_breakdown_groups_null_countries_and_sources_separately(report):
    rows = [
        *(make_place(str(n), "DE", "FR", datasets=["feed", "other"]) for n in range(3)),
        make_place("a", "DE", datasets=[]),
        make_place("b", datasets=["Feed"]),
        make_place("c", None, "DE", datasets=[None, "feed"]),
    ]
    assert report(providers.source_breakdown, provider_places=rows) == {
        ("DE", "feed", 3, 75),
        ("DE", None, 1, 25),
        (None, "Feed", 1, 50),
        (None, None, 1, 50),
    }


def test_gap_cells_floor_coordinates_and_count_distinct_published_ids(report):
    published_rows = [
        place("a", 0, 0),
        place("a", 0.005, 0, region="south"),
        place("b", 1, 1),
        place("c", -0.001, 0, build_no=1),
    ]
    points = [(0, 0), (0.009, 0.009), (1, 1), (-0.001, 0), (None, None)]
    provider_rows = [place(str(n), *point) for n, point in enumerate(points)]
    actual = report(
        providers.coverage_gap_cells,
        published_places=published_rows,
        provider_places=provider_rows,
    )
    assert actual == {(0, 0, 1, 2, 1), (-1, 0, 0, 1, 1)}


def test_crosswalk_breaks_ties_by_code_point_and_ignores_nulls(report):
    published_rows = [
        place("a", 0, 0, "Inn", "pub"),
        place("a", 5, 5, "x", "hotel"),
        place("b", 1, 1, "Bar", "bar"),
    ]
    provider_rows = [
        place(str(n), 0, 0, " INN", category)
        for n, category in enumerate(["motel", "Motel", None])
    ]
    provider_rows += [
        place("b", 1, 1, "bar", "bar"),
        place("far", 1, 1.001, "bar", "club"),
        place("c", 2, 2, "Spa", "spa"),
    ]
    actual = report(
        providers.category_crosswalk,
        published_places=[*published_rows, place("c", 2, 2, "Spa")],
        provider_places=provider_rows,
    )
    assert actual == {("hotel", "Motel", 2, 1, True), ("bar", "bar", 1, 1, False)}


def landmark_lines(cases):
    return [
        dict(line_id=n, line=export_line(parse_tags(text)))
        for n, text in enumerate(cases)
    ]


def test_excluded_landmark_falls_through_to_next_matching_class(report):
    cases = {
        "aeroway=aerodrome|iata=": "airport",
        "aeroway=aerodrome": None,
        "aeroway=aerodrome|icao=X|aerodrome:type=glider|tourism=museum": "museum",
        "railway=station|shop=mall": "station",
        "railway=station|station=subway|shop=mall": "mall",
        "amenity=hospital|hospital:unit=": None,
        "amenity=university|building=dormitory|historic=castle": "castle",
        "disused:tourism=zoo|leisure=Stadium": None,
    }
    actual = report(landmarks.classify_landmarks, feature_lines=landmark_lines(cases))
    assert actual == {
        (n, "osm:node/1", landmark_class)
        for n, landmark_class in enumerate(cases.values())
        if landmark_class
    }


def test_landmark_filter_flags(report):
    cases = {
        "tourism=zoo|name= |construction=yes": (False, False, False, True),
        "tourism=zoo|name:xx=Z|disused=no": (True, False, False, False),
        "tourism=zoo|brand=Z|planned:building=": (True, False, False, False),
        "tourism=zoo|name=|alt_name=Z|operational_status=Closed": (
            False,
            True,
            False,
            False,
        ),
        "tourism=zoo|int_name=Z|amenity=cafe": (False, False, True, False),
    }
    actual = report(landmarks.gate_landmarks, feature_lines=landmark_lines(cases))
    assert actual == {(n, *flags) for n, flags in enumerate(cases.values())}


def test_recategorize_reports_most_significant_change(report):
    path = ["food", "coffee_shop"]
    tags = {"amenity": "cafe", "shop": None}
    rows = [
        place(
            "a",
            category="old",
            tags={"amenity": None},
            taxonomy=dict(hierarchy=["kept"]),
        ),
        place("b", tags=tags),
        place(
            "c", category="coffee_shop", tags=tags, taxonomy=dict(hierarchy=path[::-1])
        ),
        place("d", category="coffee_shop", tags=tags, taxonomy=dict(hierarchy=path)),
        place(
            "e",
            category="coffee_shop",
            tags=tags,
            taxonomy=dict(hierarchy=path, alternates=["cafe"]),
        ),
    ]
    actual = report(
        releases.recategorize_release,
        published_places=rows,
        category_rules=[dict(category="coffee_shop", tag_expr="amenity=cafe")],
        category_paths=[dict(category="coffee_shop", path="[food,coffee_shop]")],
        map_regions=[],
    )
    new_classification = ("coffee_shop", ("cafe",), tuple(path))
    assert {row[2:] for row in actual} == {
        ("a", "old", "old", None, ("kept",), "untagged"),
        ("b", None, *new_classification, "category"),
        ("c", "coffee_shop", *new_classification, "hierarchy"),
        ("d", "coffee_shop", *new_classification, "alternates"),
        ("e", "coffee_shop", *new_classification, "none"),
    }
