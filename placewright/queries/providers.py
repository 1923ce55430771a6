"""Compare the latest build with a provider's listings in ``provider_places``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.functions.grid import BoundingBox
from placewright.operators import coverage, prediction
from placewright.queries.releases import NEW_BUILD, published_places
from placewright.sources.tables import read_table

log = logging.getLogger(__name__)

GERMANY_BBOX = BoundingBox(west=5.86, south=47.27, east=15.04, north=55.06)


def _read_provider_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "provider_places")


def _load_own_and_provider_places(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return published_places(spark, data_dir).filter(
        f"build_no = {NEW_BUILD}"
    ), _read_provider_places(spark, data_dir)


def category_counts_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the provider's places in Germany by category."""
    return coverage.count_categories(
        _read_provider_places(spark, data_dir), GERMANY_BBOX, "DE"
    )


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the provider's places by country and upstream dataset."""
    return coverage.source_breakdown(_read_provider_places(spark, data_dir))


def compare_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and provider place counts by country and category."""
    regions = read_table(spark, data_dir, "map_regions")
    return coverage.compare_coverage(
        *_load_own_and_provider_places(spark, data_dir), regions
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise totals, shared categories and uncategorised places for both sources, per country and overall."""
    return coverage.summarise_coverage(compare_coverage(spark, data_dir))


def coverage_gap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 0.01-degree grid cells where the provider has more places than the latest build."""
    return coverage.find_coverage_gaps(*_load_own_and_provider_places(spark, data_dir))


def match_provider_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing to a published place with the same name within 100 metres, if any."""
    return coverage.match_by_name(*_load_own_and_provider_places(spark, data_dir))


def nearest_same_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's nearest published place of the same category within five kilometres."""
    return coverage.nearest_of_category(*_load_own_and_provider_places(spark, data_dir))


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each published category to a provider category, based on matched places."""
    return coverage.category_crosswalk(*_load_own_and_provider_places(spark, data_dir))


def predict_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised and held-out listings, and log the accuracy."""
    predictions = storage.materialise(
        prediction.predict_categories(_read_provider_places(spark, data_dir))
    )
    log.info(
        "category model: %s", prediction.held_out_accuracy(predictions).first().asDict()
    )
    return predictions.drop("baseline")


def category_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category model's held-out accuracy with the majority-class baseline."""
    return prediction.held_out_accuracy(
        prediction.predict_categories(_read_provider_places(spark, data_dir))
    )
