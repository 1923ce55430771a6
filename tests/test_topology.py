"""Tests for the Arrow ring functions against brute force, on a coarse grid where shapes often touch."""

import math
import random
import tracemalloc

import pyarrow as pa
import pytest

from placewright.functions import topology
from tests.support import geometry
from tests.support.model import assemble_outline
from tests.support.rows import random_shapes, square

SHAPES_TYPE = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
OUTLINES_TYPE = pa.list_(
    pa.struct(
        dict(way_id=pa.int64(), node_id=pa.int64(), lon=pa.float64(), lat=pa.float64())
    )
)


def planar_area(polygons):
    return geometry.even_odd_area(
        geometry.closed_segments(geometry.extract_rings(polygons))
    )


def test_validity_matches_brute_force():
    shapes = random_shapes(seed=1, count=4000)
    expected = [geometry.is_valid(shape) for shape in shapes]
    assert 500 < sum(expected) < 3500
    assert topology.check_batch(pa.array(shapes, SHAPES_TYPE)).to_pylist() == expected


@pytest.mark.parametrize(
    "shape, valid",
    [
        ([[square(0, 0, 4), [[0, 2], [2, 1], [2, 3], [0, 2]]]], True),
        ([[square(0, 0, 4), [[0, 2], [2, 1], [4, 2], [2, 3], [0, 2]]]], False),
        ([[square(0, 0, 6), square(1, 1, 4)], [square(2, 2, 2)]], True),
        ([[square(0, 0, 6), square(1, 1, 4), square(2, 2, 2)]], False),
        ([[square(0, 0, 2)], [[[2, 0], [4, 1], [2, 2], [3, 1], [2, 0]]]], True),
        ([[square(0, 0, 2)], [[[2, 0], [4, 1], [2, 2], [1, 1], [2, 0]]]], False),
        ([[[[0, 0], [4, 0], [4, 4], [2, 0], [0, 4], [0, 0]]]], False),
        ([[[[0, 0], [1e300, 0], [1e300, 1e300], [0, 1e300], [0, 0]]]], True),
    ],
    ids=[
        "hole touches shell once",
        "hole cuts the interior in two",
        "island in a hole",
        "hole in a hole",
        "parts touch twice",
        "parts cross at vertices",
        "ring touches itself",
        "products overflow",
    ],
)
def test_validity_edge_cases(shape, valid):
    assert geometry.is_valid(shape) == valid
    assert topology.check_batch(pa.array([shape], SHAPES_TYPE)).to_pylist() == [valid]


def test_detects_single_self_intersection_in_long_ring():
    n_vertices = 50_000
    ring = [
        [math.cos(n * math.tau / n_vertices), math.sin(n * math.tau / n_vertices)]
        for n in range(n_vertices)
    ]
    self_intersecting = ring[:30_000] + [ring[30_001], ring[30_000]] + ring[30_002:]
    shapes = pa.array(
        [[[ring + ring[:1]]], None, [[self_intersecting + ring[:1]]]], SHAPES_TYPE
    )
    assert topology.check_batch(shapes).to_pylist() == [True, True, False]
    assert topology.check_batch(shapes[1:]).to_pylist() == [True, False]


def test_repaired_shape_is_valid_and_preserves_even_odd_interior():
    shapes = random_shapes(seed=2, count=400)
    for shape, repaired in zip(
        shapes, topology.repair_batch(pa.array(shapes, SHAPES_TYPE)).to_pylist()
    ):
        assert not repaired or geometry.is_valid(repaired), shape
        assert planar_area(shape + repaired) < 1e-12, shape


def test_repair_closes_rings_and_drops_spikes():
    unclosed = square()[:-1]
    spiked = [[0, 0], [1, 0], [3, 0], [1, 0], [1, 1], [0, 1], [0, 0]]
    shapes = [[[unclosed]], [[spiked]], [[[[0, 0], [1, 1], [0, 0]]]], [[[]]], [], None]
    repaired = topology.repair_batch(pa.array(shapes, SHAPES_TYPE)).to_pylist()
    assert [planar_area(polygons) for polygons in repaired] == [1, 1, 0, 0, 0, 0]
    assert repaired[2:] == [[]] * 4


def test_ring_assembly_matches_brute_force():
    rng, outlines, expected = random.Random(3), [], []
    for shape in random_shapes(seed=3, count=2500):
        paths = []
        for ring in (ring for part in shape for ring in part):
            node_id_offset = 1000 * (rng.random() < 0.1)
            nodes = [(node_id_offset + 20 * x + y, x, y) for x, y in ring]
            split_index = rng.randrange(len(nodes))
            paths += [nodes[: split_index + 1], nodes[split_index:][::-1]]
        rng.shuffle(paths)
        outlines.append(
            [(way_id, *vertex) for way_id, path in enumerate(paths) for vertex in path]
        )
        expected.append(assemble_outline(paths))
    assert sum(status == "ok" for status, _ in expected) > 500
    for polygons, (status, segments) in zip(
        topology.chain_batch(pa.array(outlines, OUTLINES_TYPE)).to_pylist(), expected
    ):
        assert bool(polygons) == (status == "ok")
        if polygons:
            assert geometry.is_valid(polygons)
            assert planar_area(polygons) == geometry.even_odd_area(segments)


def test_repair_is_independent_of_batching():
    shapes = pa.array(random_shapes(seed=4, count=60), SHAPES_TYPE)
    repaired_individually = [
        topology.repair_batch(shapes[n : n + 1])[0].as_py() for n in range(len(shapes))
    ]
    assert topology.repair_batch(shapes).to_pylist() == repaired_individually


@pytest.mark.parametrize("rows", [[], [None, None]])
def test_handles_empty_and_all_null_batches(rows):
    assert len(topology.check_batch(pa.array(rows, SHAPES_TYPE))) == len(rows)
    assert topology.repair_batch(pa.array(rows, SHAPES_TYPE)).to_pylist() == [
        [] for _ in rows
    ]
    assert topology.chain_batch(pa.array(rows, OUTLINES_TYPE)).to_pylist() == [
        [] for _ in rows
    ]
    assert topology.wkb_batch(pa.array(rows, SHAPES_TYPE)).to_pylist() == rows


def test_wkb_round_trip_drops_altitudes():
    ring = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (0.0, 0.0)]
    encoded = topology.wkb_batch(
        pa.array([[[[[*position, 9.0] for position in ring]]]], SHAPES_TYPE)
    )
    assert geometry.read_wkb(encoded[0].as_py()) == [[ring]]


def test_wkb_encodes_sliced_batch_with_null_and_empty_shapes():
    shapes = [[], *random_shapes(seed=5, count=30), None, [[square()]]]
    encoded = topology.wkb_batch(
        pa.array([[[square()]], *shapes], SHAPES_TYPE)[1:]
    ).to_pylist()
    as_tuples = [
        shape and [[list(map(tuple, ring)) for ring in part] for part in shape]
        for shape in shapes
    ]
    assert [wkb and geometry.read_wkb(wkb) for wkb in encoded] == [
        shape or None for shape in as_tuples
    ]


def test_repairs_heavily_self_intersecting_ring_in_bounded_memory():
    rng = random.Random(6)
    ring = [[rng.random(), rng.random()] for _ in range(400)]
    tracemalloc.start()
    try:
        repaired = topology.repair_batch(pa.array([[[ring]]], SHAPES_TYPE))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(repaired[0]) > 5000 and peak_bytes < 100 << 20
    assert topology.check_batch(repaired).to_pylist() == [True]


def test_repair_raises_if_not_converged_within_max_passes(monkeypatch):
    monkeypatch.setattr(topology, "_HOPELESS_PASSES", 1)
    with pytest.raises(ArithmeticError):
        topology.repair_batch(
            pa.array([[[[[0, 0], [2, 2], [2, 0], [0, 2]]]]], SHAPES_TYPE)
        )
