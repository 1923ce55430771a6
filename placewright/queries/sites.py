"""Queries for relationships between places: sites, entrances, buildings and campuses."""

from pyspark.sql import DataFrame, SparkSession

from placewright.operators import campuses, facilities, relations
from placewright.operators.selection import select_places
from placewright.queries.features import load_exported_features
from placewright.sources.opl import parse_members
from placewright.sources.tables import read_table


def read_relation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member of each relation line, with fully qualified IDs and its role."""
    return parse_members(read_table(spark, data_dir, "relation_lines")).select(
        "line_id",
        "position",
        "region",
        "relation_id",
        "relation_type",
        "site_type",
        "member_id",
        "member_role",
    )


def relation_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation's parent member, such as the car park that its entrances serve."""
    return relations.elect_parents(read_relation_members(spark, data_dir))


def membership_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's top-ranked relation, with its role and parent."""
    return relations.index_memberships(read_relation_members(spark, data_dir))


def access_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's site and parent, plus its access type if it is an entrance."""
    places = select_places(load_exported_features(spark, data_dir))
    return relations.link_to_sites(places, membership_index(spark, data_dir)).select(
        "line_id",
        "id",
        "relation_id",
        "member_role",
        "parent_osm_id",
        "parent_feature_kind",
        "access_type",
    )


def building_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building that contains each point place."""
    return facilities.find_containing_buildings(load_exported_features(spark, data_dir))


def facility_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the places and entrances inside each area place to identify empty facilities."""
    features = load_exported_features(spark, data_dir)
    return facilities.count_contained_places(
        features, membership_index(spark, data_dir)
    )


def _load_facility_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    features = load_exported_features(spark, data_dir)
    return campuses.group_facility_parts(
        features, read_relation_members(spark, data_dir)
    )


def elect_main_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital, university, zoo and theme park, even if mapped in multiple parts."""
    main_facilities = _load_facility_parts(spark, data_dir).filter("id = facility_id")
    return main_facilities.select(
        "region", "id", "feature_class", "name", "lon", "lat", "area_m2", "n_parts"
    )


def facility_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each building or unit to its main facility, for redirecting searches.

    A part with no main facility is flagged as an ``orphan`` and has a null ``facility_id``.
    """
    parts = _load_facility_parts(spark, data_dir)
    return parts.selectExpr(
        "region",
        "id",
        "feature_class",
        "name",
        "facility_id",
        "facility_id IS NULL AS orphan",
    )
