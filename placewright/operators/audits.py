"""Data quality checks and profiling for published places. The ``by`` columns identify a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from placewright import schemas, vocabulary
from placewright.errors import QualityGateError
from placewright.frames import (
    with_sql_columns,
    project,
    aggregate_by,
    top_n_per_group,
    union_by_name,
)
from placewright.functions import places as place
from placewright.functions.confidence import MAX_POINTS, MIN_POINTS
from placewright.functions.text import (
    all_of,
    array_of,
    is_in,
    quote,
    named_struct,
    trimmed,
)
from placewright.operators.taxonomy import with_hierarchy

_HAS_ATTRIBUTION = all_of(
    f"{place.first_source_field('dataset')} = 'OpenStreetMap'",
    f"{place.first_source_field('license')} = 'ODbL-1.0'",
    f"{place.first_source_field('update_time')} IS NOT NULL",
)
_VIOLATION_CONDITIONS = {
    "no_category": f"{place.CATEGORY} IS NULL",
    "no_point": f"{place.HAS_POINT} IS NOT TRUE",
    "bad_version": "(version >= 1) IS NOT TRUE",
    "bad_source": f"{_HAS_ATTRIBUTION} IS NOT TRUE",
    "bad_confidence": f"(confidence BETWEEN {MIN_POINTS / 100}D AND {MAX_POINTS / 100}D) IS NOT TRUE",
    "furniture": is_in(place.CATEGORY, vocabulary.FURNITURE_CATEGORIES),
    "bad_status": f"NOT {is_in('operating_status', ('active', 'temporarily_unavailable'))}",
    "bad_area": "area_m2 < 1 OR (area_m2 IS NOT NULL AND startswith(id, 'osm:node/'))",
    "bad_link": "(parent_osm_id IS NOT NULL AND relation_id IS NULL) OR parent_osm_id = id",
}

_SCALAR_ATTRIBUTES = (
    "id",
    "geometry",
    "names.primary",
    "categories.primary",
    "brand.wikidata",
    "brand.names.primary",
    "opening_hours",
    "wheelchair",
)
_COLLECTION_ATTRIBUTES = (
    "names.common",
    "names.rules",
    "categories.alternate",
    "websites",
    "phones",
    "emails",
    "socials",
)
_IS_POPULATED = {
    **{name: f"{name} IS NOT NULL" for name in _SCALAR_ATTRIBUTES},
    **{name: place.has_entries(name) for name in _COLLECTION_ATTRIBUTES},
    "addresses.freeform": "array_max(addresses.freeform) IS NOT NULL",
}

# Confidence bands, each with its minimum and maximum percentage of a well-calibrated dataset.
_CONFIDENCE_BANDS = {
    "top": ("score >= 0.90D", 15, 25),
    "good": ("score >= 0.80D AND score < 0.90D", 35, 45),
    "basic": ("score >= 0.60D AND score < 0.80D", 25, 35),
    "low": ("score < 0.60D", 5, 10),
}


def count_where(conditions: dict[str, str]) -> dict[str, str]:
    """Build a ``count_if`` aggregate expression for each named condition."""
    return {name: f"count_if({condition})" for name, condition in conditions.items()}


def check_place_schema(places: DataFrame) -> None:
    """Raise ``QualityGateError`` unless all 39 place columns are present with the expected types."""
    actual_types = dict(places.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}"
        for name, expected_type in schemas.PLACE_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise QualityGateError(f"not the place schema: {'; '.join(mismatches)}")


def audit_places(places: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count violations of each release invariant per dataset, and flag whether it ``passed``."""
    check_place_schema(places)
    violations = {
        "repeated_ids": "count(*) - count(DISTINCT id)",
        **count_where(_VIOLATION_CONDITIONS),
    }
    counts = aggregate_by(places, by, n_places="count(*)", **violations)
    return with_sql_columns(counts, passed=f"{' + '.join(violations)} = 0")


def reconcile_counts(
    staged: DataFrame, written: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the staged and written ``n_rows`` totals, file count and size in bytes per dataset."""
    inputs = project(staged, *by, staged="n_rows"), project(
        written, *by, "n_bytes", written="n_rows"
    )
    return aggregate_by(
        union_by_name(inputs),
        by,
        n_staged="coalesce(sum(staged), 0)",
        n_written="coalesce(sum(written), 0)",
        n_files="count(written)",
        n_bytes="sum(n_bytes)",
    )


def column_coverage(places: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number and percentage of places with each ``attribute`` populated, per dataset."""
    counts = array_of(
        named_struct(attribute=quote(name), n_filled=f"count_if({is_populated})")
        for name, is_populated in _IS_POPULATED.items()
    )
    wide = aggregate_by(places, by, n_places="count(*)", counts=counts)
    unpivoted = wide.selectExpr(*by, "n_places", "inline(counts)")
    return project(
        unpivoted,
        *by,
        "attribute",
        "n_places",
        "n_filled",
        percent="100D * n_filled / n_places",
    )


def confidence_distribution(places: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the share of scored places per dataset and confidence ``band``, and whether it is on target."""
    counts = array_of(
        named_struct(
            band=quote(band),
            n_places=f"count_if({condition})",
            least=min_percent,
            most=max_percent,
        )
        for band, (condition, min_percent, max_percent) in _CONFIDENCE_BANDS.items()
    )
    scores = project(places, *by, score=place.CONFIDENCE)
    wide = aggregate_by(scores, by, n_scored="count(score)", counts=counts)
    return project(
        wide.selectExpr(*by, "n_scored", "inline(counts)"),
        *by,
        "band",
        "n_places",
        percent="try_divide(100D * n_places, n_scored)",
        on_target="n_scored > 0 AND 100 * n_places BETWEEN least * n_scored AND most * n_scored",
    )


def quality_profile(places: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the places with each quality signal, per dataset and confidence ``tier``."""
    signals = {
        "with_hours": place.DETAIL_CONDITIONS["hours"],
        "with_contact": place.DETAIL_CONDITIONS["contact"],
        "with_address": place.has_entries("addresses"),
        "with_wheelchair": place.DETAIL_CONDITIONS["wheelchair"],
        "with_brand": place.DETAIL_CONDITIONS["brand"],
        "mature": "version >= 3",
        "always_open": f"{trimmed('opening_hours')} = '24/7'",
    }
    tiered = with_sql_columns(places, tier=place.TIER)
    return aggregate_by(
        tiered, [*by, "tier"], n_places="count(*)", **count_where(signals)
    )


def top_categories(places: DataFrame, by: Sequence[str], limit: int = 50) -> DataFrame:
    """Return the most frequent categories per dataset, plus a rollup with the last ``by`` column null."""
    *parent_keys, rollup_key = by
    categories = project(places, *by, category=place.CATEGORY).filter(
        "category IS NOT NULL"
    )
    grouping_sets = [[*parent_keys, rollup_key, "category"], [*parent_keys, "category"]]
    counts = (
        categories.groupingSets(grouping_sets, *grouping_sets[0])
        .count()
        .withColumnRenamed("count", "n_places")
    )
    ranked = top_n_per_group(counts, by, "n_places DESC, category", limit)
    return ranked.select(*by, "rank", "category", "n_places")


def category_groups(
    places: DataFrame, taxonomy: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count the places and categories in each of the seven map groups and in 'other', per dataset."""
    categories = project(places, *by, category=place.CATEGORY)
    counts = with_hierarchy(
        aggregate_by(categories, [*by, "category"], n="count(*)"), taxonomy
    )
    group_expr = (
        f"IF({is_in('hierarchy[0]', vocabulary.MAP_GROUPS)}, hierarchy[0], 'other')"
    )
    return aggregate_by(
        with_sql_columns(counts, category_group=group_expr),
        [*by, "category_group"],
        n_places="sum(n)",
        n_categories="count(category)",
    )
