"""Queries for the landmark dataset and its intermediate pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.frames import with_sql_columns, add_optimiser_barrier, project
from placewright.functions import landmarks as rules
from placewright.functions.places import HAS_POINT, POINT
from placewright.functions.text import format_map_entries
from placewright.operators.countries import with_country
from placewright.operators.landmarks import audit_extraction, consolidate
from placewright.plans.landmarks import publish_landmarks, stage_landmarks
from placewright.queries.features import load_exported_features
from placewright.queries.releases import published_places
from placewright.sources.geojson import parse_lines
from placewright.sources.tables import read_export, read_table


def _load_classified_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = with_sql_columns(
        load_exported_features(spark, data_dir), feature_class=rules.FEATURE_CLASS
    )
    return add_optimiser_barrier(features, "feature_class").filter(
        "feature_class IS NOT NULL"
    )


def classify_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that match one of the thirteen landmark classes."""
    return _load_classified_features(spark, data_dir).select(
        "line_id", "id", "feature_class"
    )


def gate_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each classified feature is filtered out as inactive, unnamed or a sub-unit."""
    return project(
        _load_classified_features(spark, data_dir),
        "line_id",
        inactive=rules.IS_INACTIVE,
        nameless=rules.IS_NAMELESS,
        subunit=rules.IS_SUBUNIT,
        passed=rules.PASSES_FILTERS,
    )


def project_landmark_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags needed to geocode each landmark, as strings and as JSON."""
    landmarks = _load_classified_features(spark, data_dir).filter(rules.PASSES_FILTERS)
    projected = with_sql_columns(landmarks, tags=rules.GEOCODER_TAGS)
    return project(
        projected, "line_id", tags=format_map_entries("tags"), tags_json="to_json(tags)"
    )


def consolidate_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each region's landmarks by merging points into the areas that they duplicate."""
    return project(
        consolidate(load_exported_features(spark, data_dir)),
        "region",
        "id",
        "line_id",
        "feature_class",
        "merged_ids",
        "anchor_id",
        tags=format_map_entries("tags"),
    )


def assign_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a country to each published point, using country boundaries with a coastal buffer."""
    points = project(published_places(spark, data_dir).filter(HAS_POINT), "id", **POINT)
    return with_country(points.distinct(), read_table(spark, data_dir, "map_regions"))


def audit_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality gate violations per region for an uncleaned landmark extraction."""
    return audit_extraction(parse_lines(read_export(spark, data_dir)))


def build_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landmarks by country and return all of them, including unpublished ones with no country."""
    regions = read_table(spark, data_dir, "map_regions")
    staged = stage_landmarks(load_exported_features(spark, data_dir), regions)
    publish_landmarks(staged, storage.new_shared_path(spark, "landmarks"))
    return with_sql_columns(staged, tags=format_map_entries("tags")).select(
        "osm_type",
        "osm_id",
        "feature_class",
        "tags",
        "has_footprint",
        "continent",
        "country_code",
        "lon",
        "lat",
    )
