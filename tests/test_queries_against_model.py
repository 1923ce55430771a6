"""Check queries that cannot be expressed in SQL against brute-force results on the test tables."""

import json
import re
from collections import Counter

import pyarrow as pa
import pytest

from placewright import vocabulary
from placewright.queries import (
    features,
    sites,
    views,
)
from tests.support import geometry
from tests.support.model import group_by, index_by, locate_in_area


def assert_covers(wkb, segments):
    """Assert that the WKB is valid and matches the segments' even-odd interior. Return its polygons."""
    polygons = geometry.read_wkb(wkb)
    assert geometry.is_valid(polygons)
    wkb_segments = geometry.closed_segments(geometry.extract_rings(polygons))
    segment_counts = Counter(
        tuple(sorted(segment)) for segment in wkb_segments + segments
    )
    assert (
        geometry.even_odd_area(
            [segment for segment, n in segment_counts.items() if n % 2]
        )
        < 1e-14
    )
    return polygons


def test_every_facility_part_has_one_main_facility(run):
    main_facilities = index_by(run(sites.elect_main_facilities), "region", "id")
    parts = group_by(
        [p for p in run(sites.facility_parts) if not p["orphan"]],
        "region",
        "facility_id",
    )
    assert all(row["name"] for row in main_facilities.values())
    assert {key: row["n_parts"] for key, row in main_facilities.items()} == {
        key: len(p) for key, p in parts.items()
    }
    assert all(
        p["feature_class"] == main_facilities[key]["feature_class"]
        for key in parts
        for p in parts[key]
    )
    assert max(map(len, parts.values())) > 1


def geocoder_tags(tags):
    return {
        k: v
        for k, v in tags.items()
        if k in vocabulary.GEOCODER_KEYS or k.startswith("name:")
    }
