"""Identify the main facility of a campus that is mapped as multiple buildings and units."""

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions import landmarks
from placewright.functions.tags import has_text, tag, tag_is
from placewright.functions.text import (
    case_when,
    normalise_name,
    is_in,
    quote,
    named_struct,
)
from placewright.operators.containment import with_best_containing_area
from placewright.operators.geometry import with_point_and_area
from placewright.operators.graphs import connected_components
from placewright.operators.landmarks import get_latest_features
from placewright.operators.linking import RadiusLinker
from placewright.storage import materialise

CAMPUS_CLASSES = ("hospital", "university", "zoo", "theme_park")
SAME_NAME_RADIUS_M = 500

_CAMPUS_CLASS = case_when(
    *((tag_is(*landmarks.CLASS_TAGS[name]), quote(name)) for name in CAMPUS_CLASSES),
    (tag_is("building", "hospital", "university"), tag("building")),
)
_GROUP_KEYS = ("region", "feature_class")


def _select_facility_parts(features: DataFrame) -> DataFrame:
    is_part = f"{_CAMPUS_CLASS} IS NOT NULL AND NOT {landmarks.IS_INACTIVE}"
    return project(
        with_point_and_area(get_latest_features(features, is_part)),
        "region",
        "id",
        "lon",
        "lat",
        "area_m2",
        "is_area",
        "coordinates",
        feature_class=_CAMPUS_CLASS,
        name=landmarks.ANY_NAME,
        entity=f"IF({has_text('wikidata')}, {tag('wikidata')}, NULL)",
        is_landmark=landmarks.IS_LANDMARK,
    )


def _links(parts: DataFrame, members: DataFrame) -> DataFrame:
    """Build edges from each part to its largest containing area, its site relations, its Wikidata
    entity and nearby parts with the same name.

    Sites and entities are vertices themselves, so n parts that share one need only n edges.
    """
    with_container = with_best_containing_area(
        parts, parts.filter("is_area"), _GROUP_KEYS, rank="struct(-area_m2, id)"
    )
    sites = members.filter(is_in("relation_type", ("site", "building", "cluster")))
    sites = sites.filter(f"site_type IS NULL OR {is_in('site_type', CAMPUS_CLASSES)}")
    site_parts = parts.join(
        project(sites, "region", "relation_id", id="member_id").distinct(),
        ["region", "id"],
    )
    named_parts = with_sql_columns(parts, name=normalise_name("name")).filter(
        "name != ''"
    )
    edges = [
        project(with_container, *_GROUP_KEYS, source="id", target="holder.id"),
        project(
            site_parts, *_GROUP_KEYS, source="id", target="concat('site ', relation_id)"
        ),
        project(parts, *_GROUP_KEYS, source="id", target="concat('entity ', entity)"),
        RadiusLinker((*_GROUP_KEYS, "name"), SAME_NAME_RADIUS_M).run(named_parts),
    ]
    return (
        union_by_name(edges).filter("source != target").hint("rebalance", *_GROUP_KEYS)
    )


def group_facility_parts(features: DataFrame, members: DataFrame) -> DataFrame:
    """Return each active part of a hospital, university, zoo or theme park with its ``facility_id``.

    Parts of the same class are grouped if one contains the other, if they share a site relation or a
    Wikidata id, or if they are nearby and have the same name. The main facility is chosen from the
    parts that qualify as landmarks: by largest area, then presence of a Wikidata id, then lowest id.
    If no part in a group qualifies, its ``facility_id`` is null.
    """
    parts = materialise(_select_facility_parts(features))
    components = connected_components(
        _links(parts, members), _GROUP_KEYS
    ).withColumnRenamed("vertex", "id")
    grouped = with_sql_columns(
        parts.drop("is_area", "coordinates").join(
            components, [*_GROUP_KEYS, "id"], "left"
        ),
        component="coalesce(component, id)",
    )
    campus_keys = [*_GROUP_KEYS, "component"]
    sort_key = named_struct(
        size="-coalesce(area_m2, 0)", unknown="entity IS NULL", id="id"
    )
    facilities = aggregate_by(
        grouped,
        campus_keys,
        facility_id=f"min(IF(is_landmark, {sort_key}, NULL)).id",
        n_parts="count(*)",
    )
    return join_aggregate(grouped, facilities, campus_keys).drop("component", "entity")
