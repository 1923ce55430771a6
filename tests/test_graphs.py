"""Tests comparing iterative graph joins with breadth-first search on chains, cycles, hubs and random graphs."""

import random
from itertools import pairwise

import pytest

from placewright.operators import graphs
from placewright.session import settings
from tests.support.model import shortest_path_lengths
from tests.support.rows import frame


def sample_graphs(chain_length):
    rng = random.Random(chain_length)
    return {
        "chain": list(
            pairwise([0, *rng.sample(range(1, chain_length), chain_length - 1)])
        ),
        "cycles": [
            (0, 0),
            (0, 1),
            (1, 2),
            (2, 1),
            (2, 0),
            (5, 6),
            (6, 7),
            (7, 5),
            (7, 2),
            (8, 8),
        ],
        "hub": [(n, 50) for n in range(20)] + [(50, n) for n in range(60, 80)] * 2,
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(170)]
        + [(0, 1), (0, 2)],
    }


def make_edges_df(spark, edges_by_graph):
    rows = [
        dict(graph=name, source=a, target=b)
        for name, edges in edges_by_graph.items()
        for a, b in edges
    ]
    return frame(spark, "graph string, source bigint, target bigint", rows)


@pytest.fixture
def passes(monkeypatch):
    """Record the DataFrames that an algorithm materialises, one per iteration."""
    materialised_dfs = []
    materialise = graphs.materialise
    monkeypatch.setattr(
        graphs, "materialise", lambda df: materialised_dfs.append(df) or materialise(df)
    )
    return materialised_dfs


def test_find_reachable_vertices(spark, passes):
    edges_by_graph = sample_graphs(chain_length=200)
    seeds_df = frame(
        spark,
        "graph string, vertex bigint",
        [dict(graph=name, vertex=0) for name in edges_by_graph],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = graphs.find_reachable_vertices(
            seeds_df, make_edges_df(spark, edges_by_graph), ["graph"]
        ).collect()
    expected = [
        (name, vertex)
        for name, edges in edges_by_graph.items()
        for vertex in {0, *shortest_path_lengths(edges, [0])}
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert len(passes) <= 12


def test_shortest_paths(spark, passes):
    edges_by_graph = sample_graphs(chain_length=40)
    expected = [
        (name, source, target, distance)
        for name, edges in edges_by_graph.items()
        for source in {source for source, _ in edges}
        for target, distance in shortest_path_lengths(edges, [source]).items()
    ]
    actual = graphs.shortest_paths(
        make_edges_df(spark, edges_by_graph), ["graph"]
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert len(passes) <= 7


@pytest.mark.parametrize(
    "batch_rows", [2, 10_000], ids=["across batches", "within a batch"]
)
def test_connected_components(spark, passes, batch_rows):
    edges_by_graph = sample_graphs(chain_length=200)
    expected = []
    for name, edges in edges_by_graph.items():
        undirected_edges = edges + [edge[::-1] for edge in edges]
        component_ids = {
            vertex: min(shortest_path_lengths(undirected_edges, [vertex]))
            for vertex, _ in undirected_edges
        }
        expected += [
            (name, vertex, component)
            for vertex, component in component_ids.items()
            if component != vertex
        ]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = graphs.connected_components(
            make_edges_df(spark, edges_by_graph), ["graph"]
        ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert len(passes) <= 10


def test_graphs_without_edges(spark):
    empty_edges_df = make_edges_df(spark, {})
    seeds_df = frame(
        spark, "graph string, vertex bigint", [dict(graph="lonely", vertex=1)]
    )
    assert graphs.find_reachable_vertices(
        seeds_df, empty_edges_df, ["graph"]
    ).collect() == [("lonely", 1)]
    assert graphs.shortest_paths(empty_edges_df, ["graph"]).isEmpty()
    assert graphs.connected_components(empty_edges_df, ["graph"]).isEmpty()
