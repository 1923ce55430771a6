"""Queries that serve the map viewer requests in ``map_views``."""

from pyspark.sql import DataFrame, SparkSession

from placewright.operators import search
from placewright.plans.serving import serve_views
from placewright.queries.releases import (
    DATASET_KEYS,
    DATASET_KEY_TYPES,
    published_places,
    write_release,
)
from placewright.sources.tables import read_table


def _load_views_and_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "map_views"), published_places(spark, data_dir)


def viewport_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places inside each view's bounding box."""
    return search.places_in_views(
        *_load_views_and_places(spark, data_dir), DATASET_KEYS
    )


def sample_for_zoom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, unbiased sample of each view's places, sized for its zoom level."""
    return search.sample_views(*_load_views_and_places(spark, data_dir), DATASET_KEYS)


def search_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places inside each view's bounding box that match its filters."""
    return search.search_views(*_load_views_and_places(spark, data_dir), DATASET_KEYS)


def nearest_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten matching places nearest to each view's centre, ignoring its bounding box."""
    return search.nearest_to_views(
        *_load_views_and_places(spark, data_dir), DATASET_KEYS
    )


def serve_release_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the release, serve each view from its files, and report how much data each view scans."""
    return serve_views(
        read_table(spark, data_dir, "map_views"),
        write_release(spark, data_dir),
        DATASET_KEY_TYPES,
    )
