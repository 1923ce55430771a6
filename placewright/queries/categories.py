"""Reports on the category mappings and on how they categorise the export."""

from pyspark.sql import DataFrame, SparkSession

from placewright.frames import with_sql_columns, project, aggregate_by
from placewright.functions import admission, confidence
from placewright.functions.tags import LIFECYCLE_KEYS
from placewright.operators import taxonomy
from placewright.operators.categories import (
    EFFECTIVE_TAGS,
    RuleBook,
    categorise,
    find_unmapped_values,
)
from placewright.operators.evidence import with_facts
from placewright.operators.selection import select_places
from placewright.queries.features import load_exported_features
from placewright.sources.tables import read_table


def _apply_category_rules(
    spark: SparkSession, data_dir: str, features: DataFrame
) -> DataFrame:
    return categorise(
        features, RuleBook.from_rules(read_table(spark, data_dir, "category_rules"))
    )


def _load_categorised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply_category_rules(
        spark, data_dir, load_exported_features(spark, data_dir)
    )


def _load_categorised_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply_category_rules(
        spark, data_dir, select_places(load_exported_features(spark, data_dir))
    )


def lint_category_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan categories, blank rows and duplicates in the rules and the taxonomy."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("category_rules", "category_paths")
    )
    return taxonomy.lint_mappings(*tables)


def category_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile the rules into nine lookups with one category per key."""
    return taxonomy.build_category_lookups(
        read_table(spark, data_dir, "category_rules")
    )


def effective_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's effective values for the tags that are normalised before categorisation."""
    tag_exprs = {key: EFFECTIVE_TAGS[key] for key in (*LIFECYCLE_KEYS, "office")}
    return project(
        with_facts(load_exported_features(spark, data_dir)), "line_id", **tag_exprs
    )


def subtag_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category derived from each feature's cuisine, sport, religion, station or information type."""
    features = _load_categorised_features(spark, data_dir)
    return features.select("line_id", "subtag_category", "information_category")


def primary_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's primary category and the step of the rule cascade that assigned it."""
    return _load_categorised_features(spark, data_dir).select(
        "line_id", "category", "step"
    )


def alternate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's alternate categories, such as cafe for a bakery."""
    return _load_categorised_features(spark, data_dir).select("line_id", "alternates")


def category_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assigned category with its hierarchy, place count and whether it is in the taxonomy."""
    category_counts = aggregate_by(
        _load_categorised_places(spark, data_dir), ["category"], n_places="count(*)"
    )
    hierarchies = taxonomy.with_hierarchy(
        category_counts, read_table(spark, data_dir, "category_paths")
    )
    return hierarchies.select("category", "hierarchy", "in_taxonomy", "n_places")


def unmapped_tag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report place tags that match no rule, to help curators decide which rules to add."""
    return find_unmapped_values(_load_categorised_places(spark, data_dir))


def category_confidence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean confidence and counts of places, closed landmarks and areas per region and category."""
    scored = with_sql_columns(
        _load_categorised_places(spark, data_dir),
        points=confidence.points(),
        is_closed=admission.is_closed_landmark(),
    )
    return aggregate_by(
        scored,
        ["region", "category"],
        n_places="count(*)",
        n_closed="count_if(is_closed)",
        n_areas="count_if(is_area)",
        mean_confidence="avg(points) / 100",
    )
