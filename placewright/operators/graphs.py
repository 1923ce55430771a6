"""Graph algorithms as iterative joins over edge tables with scope columns, ``source`` and ``target``.

Each iteration is materialised to shared storage, and only the final result is retained. All the
algorithms shortcut paths as they run, so a chain of length n takes about log n iterations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.storage import materialise, temporary_tables


def find_reachable_vertices(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the distinct ``vertex`` rows in ``seeds`` and all vertices reachable from them."""
    with temporary_tables(edges.sparkSession) as retain:
        return retain(_expand_frontier(seeds, edges, scope))


def _expand_frontier(
    seeds: DataFrame, edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    source_keys = [*scope, "source"]
    target_keys = [*scope, "target"]
    frontiers = [seeds]
    while True:
        remaining_edges = edges.select(*source_keys, "target").where("source != target")
        remaining_edges = remaining_edges.join(
            project(frontiers[-1], *scope, target="vertex"), target_keys, "anti"
        )
        frontier_flags = project(frontiers[-1], *scope, source="vertex", taken="true")
        remaining_edges = remaining_edges.join(frontier_flags, source_keys, "left")

        # A vertex with in-degree 1 is reachable iff its predecessor is, so edges can bypass it.
        # An unvisited vertex with in-degree 0 is unreachable, so its edges are dropped.
        predecessors = aggregate_by(
            remaining_edges,
            target_keys,
            reached="count(taken) > 0",
            sole="IF(count(*) = 1, min(source), NULL)",
        ).withColumnRenamed("target", "source")
        active_edges = join_aggregate(
            remaining_edges, predecessors, source_keys, "left"
        ).where("taken OR reached IS NOT NULL")
        compressed_edges = with_sql_columns(
            active_edges, source="coalesce(sole, source)"
        )
        edges = materialise(
            aggregate_by(
                compressed_edges,
                [*source_keys, "target"],
                taken="max(taken OR reached)",
            )
        )

        frontiers.append(
            project(edges.where("taken"), *scope, vertex="target").distinct()
        )
        if edges.where("taken IS NOT TRUE").isEmpty() or edges.where("taken").isEmpty():
            return union_by_name(frontiers)


def shortest_paths(
    edges: DataFrame, scope: Sequence[str], length: str = "1"
) -> DataFrame:
    """Return the shortest path length (``steps``) for every connected ``source`` and ``target``.

    ``length`` is a SQL expression for the edge weight.
    """
    pair_keys = [*scope, "source", "target"]
    shortest = "min(struct(steps, hops))"
    with temporary_tables(edges.sparkSession) as retain:
        paths = materialise(
            aggregate_by(edges, pair_keys, steps=f"min({length})", hops="min(1)")
        )
        max_hops = 1
        while not (frontier := paths.where(f"hops = {max_hops}")).isEmpty():
            prefixes = project(frontier, *scope, "source", via="target", before="steps")
            suffixes = project(
                paths,
                *scope,
                "target",
                "steps",
                via="source",
                hops=f"hops + {max_hops}",
            )
            extended_paths = with_sql_columns(
                prefixes.join(suffixes, [*scope, "via"]), steps="before + steps"
            )
            paths = materialise(
                aggregate_by(
                    union_by_name([paths, extended_paths]),
                    pair_keys,
                    steps=f"{shortest}.steps",
                    hops=f"{shortest}.hops",
                )
            )
            max_hops *= 2
        return retain(paths.drop("hops"))


def _contract_batches_to_stars(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Contract each component within an Arrow batch to a star rooted at its minimum vertex."""

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoints = pd.concat(
                [batch.assign(source=batch[column]) for column in ("source", "target")]
            )
            vertex_indices = (
                endpoints.groupby([*scope, "source"], sort=True).ngroup().to_numpy()
            )
            vertices = endpoints.iloc[np.unique(vertex_indices, return_index=True)[1]]
            pairs = vertex_indices.reshape(2, -1)
            root = np.arange(len(vertices))
            while (root[pairs[0]] != root[pairs[1]]).any():
                np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            stars = vertices.assign(target=vertices["source"].to_numpy()[root])
            yield stars[stars["source"] != stars["target"]]

    return edges.mapInPandas(contract_batches, edges.schema)


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    endpoints = edges.selectExpr(
        *scope, "posexplode(array(source, target)) AS (side, vertex)"
    )
    vertex_flags = aggregate_by(
        endpoints, [*scope, "vertex"], tangled="count(*) > 1 AND min(side) = 0"
    )
    return vertex_flags.where("tangled").isEmpty()


def _with_least_neighbour(
    edges: DataFrame, neighbour_edges: DataFrame, scope: Sequence[str]
) -> DataFrame:
    min_neighbours = aggregate_by(
        neighbour_edges, [*scope, "source"], least="min(target)"
    )
    return join_aggregate(edges, min_neighbours, [*scope, "source"], "left")


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each non-root ``vertex`` with its ``component``, identified by the minimum vertex.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), after contracting each batch of edges locally.
    """
    with temporary_tables(edges.sparkSession) as retain:
        return retain(_contract_components(edges, scope))


def _contract_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    stars = _contract_batches_to_stars(edges.select(*scope, "source", "target"), scope)
    edges = materialise(stars.distinct())
    while not _is_star_forest(edges, scope):
        reversed_edges = edges.withColumnsRenamed(
            {"source": "larger"}
        ).withColumnRenamed("target", "source")
        large_star_edges = project(
            _with_least_neighbour(reversed_edges, edges, scope),
            *scope,
            source="larger",
            target="coalesce(least, source)",
        )
        small_star_edges = project(
            _with_least_neighbour(large_star_edges, large_star_edges, scope),
            *scope,
            source="IF(target = least, source, target)",
            target="least",
        )
        edges = materialise(small_star_edges.distinct())
    return project(edges, *scope, vertex="source", component="target")
