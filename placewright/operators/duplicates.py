"""Deduplication and clustering of venues that are mapped more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright.frames import join_aggregate, project, aggregate_by
from placewright.functions.places import CATEGORY, HAS_POINT, NAME, POINT
from placewright.functions.text import (
    case_when,
    normalise_name,
    non_blank,
    named_struct,
)
from placewright.operators.graphs import connected_components
from placewright.operators.linking import RadiusLinker


def deduplicate(
    places: DataFrame, keys: Sequence[str], cells_per_degree: int = 1000
) -> DataFrame:
    """Keep one row per ``keys``, name, category and grid cell, and add its ``group_size``.

    Relations rank above ways and ways above nodes, followed by higher confidence and version.
    Places without a name, category or point are deduplicated by id instead. The top-ranked row is
    selected by aggregation, so large duplicate groups are reduced before the shuffle. All columns
    of ``places`` are preserved.
    """
    is_comparable = f"{NAME} != '' AND {CATEGORY} IS NOT NULL AND {HAS_POINT}"
    dedup_key = named_struct(
        name=normalise_name(NAME),
        category=CATEGORY,
        x=f"round(bbox.xmin * {cells_per_degree})",
        y=f"round(bbox.ymin * {cells_per_degree})",
    )
    type_priorities = ("startswith(id, 'osm:relation/')", 0), (
        "startswith(id, 'osm:way/')",
        1,
    )
    candidates = project(
        places,
        *keys,
        venue=f"IF({is_comparable}, {dedup_key}, NULL)",
        lone_id=f"IF({is_comparable}, NULL, id)",
        place=f"struct({', '.join(places.columns)})",
        rank=named_struct(
            kind=case_when(*type_priorities, otherwise=2),
            unscored="confidence IS NULL",
            confidence="-confidence",
            version="-bigint(coalesce(version, 1))",
            id="id",
        ),
    )
    groups = aggregate_by(
        candidates,
        [*keys, "venue", "lone_id"],
        winner="min_by(place, rank)",
        group_size="count(*)",
    )
    return groups.selectExpr("winner.*", "group_size")


def cluster_duplicates(
    places: DataFrame, keys: Sequence[str], radius_m: float = 100
) -> DataFrame:
    """Return each distinct id with its ``cluster_id`` (the minimum member id) and ``cluster_size``.

    Ids are linked if they have the same name and category within the radius, and clusters are the
    connected components. Unlike grid bucketing, this never splits duplicates at a cell boundary.
    """
    comparable_places = places.filter(
        f"{non_blank(NAME)} AND {CATEGORY} IS NOT NULL AND {HAS_POINT}"
    )
    points = project(
        comparable_places,
        *keys,
        "id",
        name=normalise_name(NAME),
        category=CATEGORY,
        **POINT,
    )
    blocking_keys = (*keys, "name", "category")
    links = RadiusLinker(blocking_keys, radius_m).run(points)
    # Co-locate links by blocking key so that most clusters are resolved in the first pass.
    partitioned_links = links.hint("rebalance", *blocking_keys).sortWithinPartitions(
        *blocking_keys
    )
    members = project(
        connected_components(partitioned_links, keys),
        *keys,
        id="vertex",
        cluster_id="component",
    )

    ids = places.select(*keys, "id").distinct().join(members, [*keys, "id"], "left")
    clustered = project(ids, *keys, "id", cluster_id="coalesce(cluster_id, id)")
    member_counts = aggregate_by(members, [*keys, "cluster_id"], others="count(*)")
    with_counts = join_aggregate(
        clustered, member_counts, [*keys, "cluster_id"], "left"
    )
    return project(
        with_counts, *keys, "id", "cluster_id", cluster_size="coalesce(others, 0) + 1"
    )
