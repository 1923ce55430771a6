"""Tests for raw extracts: reference resolution, geometry assembly and partitioning into zones."""

import re
from dataclasses import replace

import pytest
from placewright.operators.zones import Zones
from tests.support.rows import node, way

CORNERS = [(0, 0), (1, 0), (1, 1), (0, 1)]


def square_nodes(first_node_id, x, y, side):
    return [
        node(first_node_id + n, x + dx * side, y + dy * side)
        for n, (dx, dy) in enumerate(CORNERS)
    ]


def ring(way_id, first_node_id, **tags):
    return way(
        way_id,
        [
            first_node_id,
            first_node_id + 1,
            first_node_id + 2,
            first_node_id + 3,
            first_node_id,
        ],
        **tags
    )


def collect_sorted_rows(extract, *columns):
    rows = (
        extract.elements()
        .selectExpr("concat(left(element_type, 1), element_id)", *columns)
        .collect()
    )
    return sorted(map(tuple, rows))


def test_zones_require_ascending_cuts():
    with pytest.raises(ValueError):
        Zones(cuts=(10, -10))
