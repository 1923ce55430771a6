"""Tests for the rules that select features as places."""

from placewright.functions import admission
from placewright.operators.evidence import with_facts
from placewright.operators.selection import select_places, with_verdict
from placewright.queries.features import load_exported_features
from tests.support.rows import (
    assert_per_feature,
    features,
    collect_in_line_order,
    export_line,
    line_string,
    polygon,
)

SELECTED_CASES = [
    "amenity=cafe|name=Corner",
    "shop=bakery|brand=Crust",
    "amenity=bank|operator=Union",
    "amenity=|name=",
    "amenity=post_box",
    "leisure=playground",
    "emergency=defibrillator",
    "highway=services",
    "area|amenity=parking",
    "amenity=vending_machine|shop=kiosk|name=Snacks",
    "amenity=shelter|tourism=wilderness_hut|name=Refuge",
    "tourism=information|information=office|name=Visitors",
    "tourism=information|information=board|historic=memorial|name=Plaque",
    "information=map|amenity=library|name=Town Library",
    "man_made=lighthouse|name=North Light",
    "natural=peak|name=Horn",
    "line|natural=gorge|name=Narrows",
    "company=logistics|name=Haul",
    "name=Acme|contact:email=hello@acme.example",
    "area|building=warehouse|name=Depot",
    "area|landuse=cemetery|name=West Cemetery",
    "area|leisure=park|man_made=planter|name=Green",
    "area|disused:amenity=theatre|name=Opera|operator=City",
    "building=yes|construction:railway=station|name=Central|addr:city=Town",
]
NOT_CANDIDATES = [
    "",
    "amenity=cafe",
    "amenity=bench|name=In Memory",
    "amenity=shelter|tourism=information|name=Hut",
    "tourism=information|information=guidepost|name=Crossing",
    "information=board|railway=halt|name=Halt",
    "information=board|amenity=bench|tourism=information|leisure=picnic_table|name=Rest",
    "man_made=surveillance|shop=kiosk|name=Camera",
    "man_made=tower|amenity=clock|operator=Grid",
    "natural=wetland|name=Marsh",
    "historic=ruins|operator=Trust",
    "name=Acme",
    "name=\N{IDEOGRAPHIC SPACE}|website=https://acme.example",
    "name=Main Street|highway=residential|wikidata=Q1",
    "building=warehouse|name=Depot",
    "area|building=residential|name=Tower",
    "area|building=office|name=",
    "area|landuse=farmland|name=Field",
    "disused:amenity=theatre|name=Opera|operator=City",
    "area|disused:amenity=theatre|name=Opera",
    "area|disused:amenity=theatre|name=Opera|operator=City|razed:building=yes",
    "area|disused:tourism=museum|name=Gallery|operator=City",
]


def test_verdicts_by_tags(spark):
    cases = {
        **dict.fromkeys(SELECTED_CASES, "kept"),
        **dict.fromkeys(NOT_CANDIDATES, "not_candidate"),
        "area|building=yes|name=Acme|website=https://acme.example": "early_reject",
        "line|amenity=parking": "unnamed_line",
    }
    assert_per_feature(spark, "verdict", cases, with_verdict)


def test_prefilter_has_no_false_negatives(spark, data_dir):
    assert_per_feature(
        spark, admission.MAY_BE_CANDIDATE, dict.fromkeys(SELECTED_CASES, True)
    )
    is_false_negative = (
        f"{admission.is_candidate('true')} AND NOT {admission.MAY_BE_CANDIDATE}"
    )
    assert (
        with_facts(load_exported_features(spark, data_dir))
        .filter(is_false_negative)
        .isEmpty()
    )


def test_verdicts_by_geometry(spark):
    ring = [[0, 0], [1, 0], [1, 1], [0, 0]]
    cases = [
        (polygon(ring), "kept"),
        (polygon(ring[:-1]), "bad_geometry"),
        (polygon([[0, 0], [1, 1], [1, 0], [0, 1], [0, 0]]), "bad_geometry"),
        (line_string(*ring), "closed_line"),
        ({"type": "MultiLineString", "coordinates": [ring, ring]}, "closed_line"),
        ({"type": "MultiLineString", "coordinates": [ring, ring[1:]]}, "kept"),
        ({"type": "MultiLineString", "coordinates": [[]]}, "bad_geometry"),
    ]
    parks_df = features(
        spark,
        [
            export_line({"leisure": "park", "name": "Green"}, shape)
            for shape, _ in cases
        ],
    )
    assert collect_in_line_order(with_verdict(parks_df), "verdict") == [
        verdict for _, verdict in cases
    ]
    assert collect_in_line_order(select_places(parks_df), "line_id") == [0, 5]
