"""Summarise nested relation membership without materialising the full transitive closure.

Elements with a single parent form trees. Elements with multiple parents are *junctions*, as is one
relation in each cycle that would otherwise have none. Counts are aggregated within the trees by
pointer doubling, and only junctions are traversed individually. A chain or cycle of n relations
therefore takes about log n passes over n rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    flag_duplicates,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.operators.graphs import shortest_paths
from placewright.storage import materialise, temporary_tables

_COUNT_ID_PREFIXES = {"n_nodes": "n", "n_ways": "w", "n_relations": "r"}
_COUNT_AGGREGATES = {name: f"sum({name})" for name in _COUNT_ID_PREFIXES}


def _element_count_exprs(vertex: str) -> dict[str, str]:
    return {
        name: f"bigint(startswith({vertex}, '{prefix}'))"
        for name, prefix in _COUNT_ID_PREFIXES.items()
    }


def _join_ancestor(
    df: DataFrame, scope: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Self-join each ``vertex`` to its ancestor (``above``), adding that row as the ``upper`` struct."""
    return df.join(
        project(df, *scope, above="vertex", upper="struct(*)"), [*scope, "above"], how
    )


def _find_cycle_representatives(parents: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the minimum vertex of each single-parent cycle. An ancestor can repeat only in a cycle."""
    ancestors = with_sql_columns(parents, least="above")
    representatives = [project(parents.limit(0), *scope, target="vertex")]
    while not ancestors.isEmpty():
        next_ancestors = project(
            _join_ancestor(ancestors, scope),
            *scope,
            "vertex",
            above="upper.above",
            least="least(least, upper.least)",
            circled="least = upper.least",
        )
        next_ancestors = materialise(next_ancestors)
        representatives.append(
            project(next_ancestors.filter("circled"), *scope, target="least")
        )
        ancestors = next_ancestors.filter("NOT circled")
    return union_by_name(representatives).distinct()


def _aggregate_subtrees(
    df: DataFrame, parents: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Aggregate each vertex's rows with those of all its descendants.

    A row holds the minimum ``steps`` to an ``exit`` junction or, if that is null, the counts and ``height``.
    """
    aggregates = {**_COUNT_AGGREGATES, "steps": "min(steps)", "height": "max(height)"}
    stride = 1
    df = aggregate_by(df, [*scope, "vertex", "exit"], **aggregates)
    while not parents.isEmpty():
        propagated = df.join(parents, [*scope, "vertex"])
        propagated = with_sql_columns(
            propagated,
            vertex="above",
            steps=f"steps + {stride}",
            height=f"height + {stride}",
        )
        df = materialise(
            aggregate_by(
                union_by_name([df, propagated]),
                [*scope, "vertex", "exit"],
                **aggregates,
            )
        )
        parents = materialise(
            project(
                _join_ancestor(parents, scope), *scope, "vertex", above="upper.above"
            )
        )
        stride *= 2
    return df


def _resolve_roots(
    parents: DataFrame, subtrees: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return each non-root vertex's ``root`` and ``height_without``, the tree height if it were a leaf."""
    branches = with_sql_columns(
        parents.join(subtrees, [*scope, "vertex"], "left"), height="coalesce(height, 0)"
    )
    parent_keys = [*scope, "above"]
    with_tallest = join_aggregate(
        branches,
        aggregate_by(branches, parent_keys, tallest="max(struct(height, vertex))"),
        parent_keys,
    )
    second_tallest = aggregate_by(
        with_tallest, parent_keys, second="max(IF(vertex = tallest.vertex, 0, height))"
    )
    ancestors = project(
        join_aggregate(with_tallest, second_tallest, parent_keys),
        *parent_keys,
        "vertex",
        level="1",
        height_without="1 + IF(vertex = tallest.vertex, second, tallest.height)",
        moved="true",
    )
    ancestors = materialise(ancestors)
    while not ancestors.filter("moved").isEmpty():
        next_ancestors = with_sql_columns(
            _join_ancestor(ancestors, scope, "left"),
            above="coalesce(upper.above, above)",
            level="level + coalesce(upper.level, 0)",
            height_without="greatest(upper.height_without, height_without + coalesce(upper.level, 0))",
            moved="upper IS NOT NULL",
        )
        ancestors = materialise(next_ancestors.drop("upper"))
    return project(ancestors, *scope, "vertex", "height_without", root="above")


def _get_tree_parents(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return project(
        edges.filter("NOT junction AND startswith(target, 'r')"),
        *scope,
        vertex="target",
        above="source",
    )


def _build_membership_edges(relations: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return distinct relation-to-member edges, flagging those whose ``target`` is a ``junction``."""
    members = relations.selectExpr(*scope, "relation_id", "inline(members)")
    edges = project(
        members,
        *scope,
        source="concat('r', relation_id)",
        target="concat(left(type, 1), ref)",
    )
    edges = materialise(
        flag_duplicates(edges.distinct(), [*scope, "target"]).withColumnRenamed(
            "repeated", "junction"
        )
    )
    cycle_breaks = with_sql_columns(
        _find_cycle_representatives(_get_tree_parents(edges, scope), scope), cut="true"
    )
    return with_sql_columns(
        edges.join(materialise(cycle_breaks), [*scope, "target"], "left"),
        junction="junction OR cut IS NOT NULL",
    )


def _find_reachable_junctions(
    exits: DataFrame, parents: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the minimum ``steps`` from each ``vertex`` to every reachable junction (``exit``)."""
    junction_edges = project(
        exits.join(parents, [*scope, "vertex"], "anti"),
        *scope,
        "steps",
        source="vertex",
        target="exit",
    )
    paths = project(
        shortest_paths(junction_edges, scope, "steps"),
        *scope,
        "target",
        exit="source",
        further="steps",
    )
    transitive_exits = with_sql_columns(
        exits.join(paths, [*scope, "exit"]), exit="target", steps="steps + further"
    )
    return aggregate_by(
        union_by_name([exits, transitive_exits]),
        [*scope, "vertex", "exit"],
        steps="min(steps)",
    )


def flatten_relations(
    relations: DataFrame, scope: tuple[str, ...] = ("region",)
) -> DataFrame:
    """Return each relation's counts of distinct reachable elements, nesting ``depth`` and ``in_cycle`` flag.

    A relation reaches its own subtree and the full tree of every reachable junction. If its own root
    is one of those junctions, it is in a cycle, and its subtree is counted only as part of that tree.
    """
    vertex_keys = [*scope, "vertex"]
    with temporary_tables(relations.sparkSession) as persist_result:
        edges = _build_membership_edges(relations, scope)
        parents = materialise(_get_tree_parents(edges, scope))
        direct_members = with_sql_columns(
            edges,
            vertex="source",
            exit="IF(junction, target, NULL)",
            steps="1",
            height="1",
        )
        aggregated = _aggregate_subtrees(
            with_sql_columns(direct_members, **_element_count_exprs("target")),
            parents,
            scope,
        )
        subtrees = aggregated.filter("exit IS NULL").select(
            *vertex_keys, "height", *_COUNT_ID_PREFIXES
        )
        exits = aggregated.filter("exit IS NOT NULL").select(
            *vertex_keys, "exit", "steps"
        )

        junction_trees = (
            _find_reachable_junctions(exits, parents, scope)
            .join(
                subtrees.withColumnRenamed("vertex", "exit"), [*scope, "exit"], "left"
            )
            .join(_resolve_roots(parents, subtrees, scope), vertex_keys, "left")
        )
        in_cycle = "exit = coalesce(root, vertex)"
        junction_stats = project(
            junction_trees,
            *vertex_keys,
            in_cycle=in_cycle,
            height=f"steps + coalesce(IF({in_cycle}, height_without, height), 0)",
            **{
                name: f"coalesce({name}, 0) + {root_count}"
                for name, root_count in _element_count_exprs("exit").items()
            },
        )
        base_rows = project(
            relations,
            *scope,
            "relation_id",
            vertex="concat('r', relation_id)",
            height="0",
        )
        overlap_template = "IF(any(in_cycle), sum(IF(in_cycle IS NULL, {}, 0)), 0)"
        totals = aggregate_by(
            union_by_name([base_rows, subtrees, junction_stats]),
            vertex_keys,
            relation_id="max(relation_id)",
            **{
                name: f"coalesce(sum({name}) - {overlap_template.format(name)}, 0)"
                for name in _COUNT_ID_PREFIXES
            },
            depth="max(height)",
            in_cycle="coalesce(any(in_cycle), false)",
        )
        return persist_result(totals.filter("relation_id IS NOT NULL").drop("vertex"))
