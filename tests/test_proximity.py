"""Tests for distance joins against brute force, with dense clusters, duplicates and polar points."""

import math
import random

import pytest

from placewright.operators import descent
from placewright.operators.duplicates import cluster_duplicates, deduplicate
from placewright.operators.linking import RadiusLinker
from placewright.operators.nearest import NearestJoin
from tests.support import geometry
from tests.support.model import shortest_path_lengths
from tests.support.rows import assert_same_rows, frame, place, make_places_df

POINTS_SCHEMA = "id string, key string, lon double, lat double"
DEGREES_PER_METRE = 1 / math.radians(6_371_000)


def random_points(rng, count, lon, lat, metres, key="a"):
    def random_offset():
        return rng.uniform(-metres, metres) * DEGREES_PER_METRE

    lon_scale = 1 / max(math.cos(math.radians(lat)), metres * DEGREES_PER_METRE / 180)
    return [
        dict(
            key=key,
            lon=lon + random_offset() * lon_scale,
            lat=max(-90.0, min(90.0, lat + random_offset())),
        )
        for _ in range(count)
    ]


def assign_ids(rows, prefix):
    return [row | {"id": f"{prefix}{n}"} for n, row in enumerate(rows)]


def make_edge_case_points(rng):
    return [
        *random_points(rng, 150, 8, 50, 150),
        *random_points(rng, 60, 8, 50, 0.5),
        *random_points(rng, 30, 8.001, 50, 0),
        *random_points(rng, 40, 8, 50, 300, key="b"),
        *random_points(rng, 40, 0, 0, 200),
        *random_points(rng, 40, 100, 89.9, 200),
        *random_points(rng, 40, 0, -89.9995, 200),
        dict(key="a", lon=179.9999, lat=10.0),
        dict(key="a", lon=-179.9999, lat=10.0),
    ]


@pytest.mark.parametrize("counting, capacity", [(True, 1000), (True, 8), (False, 8)])
def test_nearest_join_matches_brute_force(spark, counting, capacity):
    rng = random.Random(1)
    invalid_rows = [
        dict(key=None, lon=8.0, lat=50.0),
        dict(key="a", lon=None, lat=None),
    ]
    origins, targets = assign_ids(
        make_edge_case_points(rng) + invalid_rows, "o"
    ), assign_ids(make_edge_case_points(rng), "t")
    targets += targets[:20] + [
        row | {"lat": row["lat"] + 30 * DEGREES_PER_METRE}
        for row in targets[:10] + targets[10::3]
    ]
    expected = []
    for origin in origins:
        same_key_targets = [
            t
            for t in targets
            if origin["lon"] is not None and t["key"] == origin["key"]
        ]
        candidates = [
            (
                geometry.distance_m(
                    (origin["lon"], origin["lat"]), (t["lon"], t["lat"])
                ),
                t["id"],
            )
            for t in same_key_targets
        ]
        candidates = [candidate for candidate in candidates if candidate[0] <= 100]
        distance, nearest_id = min(candidates, default=(None, None))
        n_targets = len({id for _, id in candidates})
        expected.append(
            origin
            | dict(target_id=nearest_id, distance_m=distance, n_targets=n_targets)
        )
    input_dfs = frame(spark, POINTS_SCHEMA, origins), frame(
        spark, POINTS_SCHEMA, targets + assign_ids(invalid_rows, "u")
    )
    assert_same_rows(
        NearestJoin(("key",), 100, counting, capacity).run(*input_dfs), expected
    )


def connected_components(pairs):
    edges = [edge for a, b in pairs if a != b for edge in ((a, b), (b, a))]
    components = set()
    unvisited = {a for a, _ in edges}
    while unvisited:
        component = frozenset(shortest_path_lengths(edges, [unvisited.pop()]))
        components.add(component)
        unvisited -= component
    return components


@pytest.mark.parametrize("capacity", [1000, 4])
def test_radius_linker_components_match_brute_force(spark, capacity):
    rng = random.Random(2)
    rows = [
        row for row in make_edge_case_points(rng) if row["key"] == "a"
    ] + random_points(rng, 400, 20, 70, 900)
    for n in range(12):
        rows += random_points(rng, 25, 30, n, 15) + random_points(
            rng,
            25,
            30 + 60 * DEGREES_PER_METRE,
            n + (100 + 2 * n) * DEGREES_PER_METRE,
            15,
        )
    rows = assign_ids(rows, "p")
    links = (
        RadiusLinker(("key",), 100, capacity)
        .run(frame(spark, POINTS_SCHEMA, rows))
        .distinct()
        .collect()
    )
    pairs = geometry.pairs_within_radius(
        [(row["id"], row["lon"], row["lat"]) for row in rows], 100
    )
    assert connected_components(
        (link.source, link.target) for link in links
    ) == connected_components(pairs)
    assert len(links) < 3 * len(rows) < len(pairs)


def test_dense_cluster_avoids_quadratic_join(spark):
    dense_df = spark.range(60_000).selectExpr(
        "string(id) AS id",
        "'a' AS key",
        "8 + id % 250 * 1e-6 AS lon",
        "50 + id div 250 * 1e-6 AS lat",
    )
    nearest_df = NearestJoin(("key",), 100, counting=True).run(dense_df, dense_df)
    assert (
        nearest_df.filter(
            "id = target_id AND distance_m = 0 AND n_targets = 60000"
        ).count()
        == 60_000
    )
    assert RadiusLinker(("key",), 100).run(dense_df).count() < 60_010


def test_targets_with_two_positions_are_not_compared_with_every_origin(
    spark, monkeypatch
):
    def descend_spy(*args):
        for level in original_descend(*args):
            comparison_counts.append(level.reached.count() + level.pairs.count())
            yield level

    def compare_spy(*args):
        comparison_counts.append((pairs_df := original_compare(*args)).count())
        return pairs_df

    rng = random.Random(4)
    comparison_counts = []
    original_descend = descent.descend
    original_compare = NearestJoin._compare
    monkeypatch.setattr(descent, "descend", descend_spy)
    monkeypatch.setattr(NearestJoin, "_compare", compare_spy)
    origins, first_targets, second_targets = (
        assign_ids(random_points(rng, 2000, 8, 50, 20), "p") for _ in range(3)
    )
    join = NearestJoin(("key",), 100, counting=True)
    result_df = join.run(
        frame(spark, POINTS_SCHEMA, origins),
        frame(spark, POINTS_SCHEMA, first_targets + second_targets),
    )
    assert result_df.filter("n_targets = 2000").count() == 2000
    assert sum(comparison_counts) < 300 * len(first_targets + second_targets)


def test_clustering_is_transitive_across_regions_and_names(spark):
    step = 90 * DEGREES_PER_METRE
    rows = [
        *(
            place(f"chain{n}", 8, 50 + n * step, " KIOSK", "shop", region=f"r{n % 2}")
            for n in range(9)
        ),
        place("chain8", 9, 50, "Other", "bar"),
        place("chain9", 9, 50, "other\N{NO-BREAK SPACE}", "bar"),
        place("apart", 8, 50 - 101 * DEGREES_PER_METRE, "Kiosk", "shop"),
        place("cafe", 8, 50, "Kiosk", "cafe"),
        place("older", 8, 50, "Kiosk", "shop", build_no=1),
        *(place(f"blank{n}", 8, 50, " ", "shop") for n in range(2)),
        place("nowhere", None, None, "Kiosk", "shop"),
    ]
    actual = cluster_duplicates(make_places_df(spark, rows), ["build_no"]).collect()
    assert sorted(tuple(row[1:]) for row in actual) == sorted(
        (id, "chain0", 10) if id.startswith("chain") else (id, id, 1)
        for id in {row["id"] for row in rows}
    )


def test_deduplication_keeps_top_ranked_row_intact(spark):
    rows = [
        place("osm:node/1", 8.0001, 50, "Inn", "hotel", confidence=0.99),
        place("osm:way/2", 8.0004, 50, " INN ", "hotel", confidence=0.5, version=9),
        place(
            "osm:way/3", 7.9996, 50, "inn", "hotel", confidence=0.6, tags={"stars": "3"}
        ),
        place("osm:way/4", 8.0, 50, "Inn", "hotel"),
        place("osm:node/5", 8.0006, 50, "Inn", "hotel"),
        *(place(f"osm:node/{n}", 8, 50, "", "hotel") for n in (6, 6, 7)),
    ]
    deduplicated = (
        deduplicate(make_places_df(spark, rows), ["region"])
        .select("id", "group_size", "tags")
        .collect()
    )
    assert sorted(map(tuple, deduplicated)) == [
        ("osm:node/5", 1, None),
        ("osm:node/6", 2, None),
        ("osm:node/7", 1, None),
        ("osm:way/3", 4, {"stars": "3"}),
    ]
