"""Coverage comparison of a release and a commercial provider's listings, both in the place schema."""

from pyspark.sql import DataFrame

from placewright.frames import (
    with_sql_columns,
    join_aggregate,
    project,
    aggregate_by,
    union_by_name,
)
from placewright.functions import places as place
from placewright.functions.grid import BoundingBox
from placewright.functions.text import normalise_name, quote
from placewright.operators.nearest import NearestJoin

MATCH_RADIUS_M = 100
NEIGHBOUR_RADIUS_M = 5_000

_NAME_KEY = f"nullif({normalise_name(place.NAME)}, '')"


def count_categories(places: DataFrame, bbox: BoundingBox, country: str) -> DataFrame:
    """Count places per category in a bounding box and country. The box filter prunes Parquet row groups."""
    in_bbox = (
        f"bbox.xmin >= {bbox.west}D AND bbox.xmax <= {bbox.east}D"
        f" AND bbox.ymin >= {bbox.south}D AND bbox.ymax <= {bbox.north}D"
        " AND NOT isnan(bbox.xmin) AND NOT isnan(bbox.ymin)"
    )
    filtered = places.filter(f"{in_bbox} AND {place.COUNTRY} = {quote(country)}")
    return aggregate_by(
        project(filtered, category=place.CATEGORY), ["category"], n_places="count(*)"
    )


def source_breakdown(places: DataFrame) -> DataFrame:
    """Return the count and percentage of places from each upstream ``dataset``, per country."""
    sources = project(
        places, country=place.COUNTRY, dataset=place.first_source_field("dataset")
    )
    counts = aggregate_by(sources, ["country", "dataset"], n_places="count(*)")
    return with_sql_columns(
        counts, percent="100D * n_places / sum(n_places) OVER (PARTITION BY country)"
    )


def compare_coverage(
    own: DataFrame, provider: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return both sides' place counts and their ``delta`` per country and category. Keys are null-safe."""
    countries = project(
        regions, "region", country="nullif(substring_index(country_code, '-', 1), '')"
    )
    own_places = project(own, "region", category=place.CATEGORY, is_own="true")
    provider_places = project(
        provider, country=place.COUNTRY, category=place.CATEGORY, is_own="false"
    )
    return aggregate_by(
        union_by_name([own_places.join(countries, "region", "left"), provider_places]),
        ["country", "category"],
        own_places="count_if(is_own)",
        provider_places="count_if(NOT is_own)",
        delta="count_if(is_own) - count_if(NOT is_own)",
    )


def summarise_coverage(comparison: DataFrame) -> DataFrame:
    """Roll up ``compare_coverage`` output into totals and category overlap, per country and globally."""
    sides = ("own", "provider")

    def sum_places(side: str, condition: str = "true") -> str:
        return f"coalesce(sum(IF({condition}, {side}_places, 0)), 0)"

    def count_categories_in(*required_sides: str) -> str:
        has_places = " AND ".join(f"{side}_places > 0" for side in required_sides)
        return f"count_if(category IS NOT NULL AND {has_places})"

    place_totals = {f"{side}_places": sum_places(side) for side in sides}
    metrics = {
        **place_totals,
        **{f"{side}_categories": count_categories_in(side) for side in sides},
        "shared_categories": count_categories_in(*sides),
        **{
            f"{side}_uncategorised": sum_places(side, "category IS NULL")
            for side in sides
        },
        "ratio": f"try_divide({sum_places('provider')}, {sum_places('own')})",
    }
    country_summary = with_sql_columns(
        aggregate_by(comparison, ["country"], **metrics), scope="'country'"
    )
    world_summary = aggregate_by(
        aggregate_by(comparison, ["category"], **place_totals), [], **metrics
    )
    return union_by_name(
        [country_summary, with_sql_columns(world_summary, scope="'world'")]
    ).select("scope", "country", *metrics)


def find_coverage_gaps(
    own: DataFrame, provider: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Return the grid cells where the provider lists more places than the release has distinct ids."""
    cell_columns = {
        f"cell_{axis}": f"floor(bbox.{axis}min * {cells_per_degree})" for axis in "xy"
    }
    own_cells = project(own.filter(place.HAS_POINT), own_id="id", **cell_columns)
    provider_cells = project(provider.filter(place.HAS_POINT), **cell_columns)
    counts = aggregate_by(
        union_by_name([own_cells, provider_cells]),
        list(cell_columns),
        own_places="count(DISTINCT own_id)",
        provider_places="count_if(own_id IS NULL)",
    )
    return with_sql_columns(counts, gap="provider_places - own_places").filter(
        "gap > 0"
    )


def _with_nearest(
    own: DataFrame, provider: DataFrame, join_key: str, nearest_join: NearestJoin
) -> DataFrame:
    targets = project(own, "id", key=join_key, **place.POINT)
    origins = project(
        provider,
        provider_id="id",
        provider_category=place.CATEGORY,
        key=join_key,
        **place.POINT,
    )
    return nearest_join.run(origins, targets).withColumnRenamed("target_id", "place_id")


def match_by_name(
    own: DataFrame, provider: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Match each listing to the nearest released place with the same name, and count the candidates."""
    matches = _with_nearest(
        own, provider, _NAME_KEY, NearestJoin(("key",), radius_m, counting=True)
    )
    return project(
        matches, "provider_id", "place_id", "distance_m", n_candidates="n_targets"
    )


def nearest_of_category(
    own: DataFrame, provider: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Match each listing to the nearest released place in the same category."""
    matches = _with_nearest(
        own, provider, place.CATEGORY, NearestJoin(("key",), radius_m)
    )
    return matches.select("provider_id", "place_id", "distance_m")


def category_crosswalk(
    own: DataFrame, provider: DataFrame, radius_m: float = MATCH_RADIUS_M
) -> DataFrame:
    """Map each release category to the most frequent provider category among its matched venues."""
    has_category = f"{place.CATEGORY} IS NOT NULL"
    matches = _with_nearest(
        own, provider.filter(has_category), _NAME_KEY, NearestJoin(("key",), radius_m)
    )
    own_categories = project(
        own.filter(has_category), place_id="id", category=place.CATEGORY
    )
    pairs = join_aggregate(
        matches.filter("place_id IS NOT NULL"),
        aggregate_by(own_categories, ["place_id"], own_category="min(category)"),
        ["place_id"],
    )
    crosswalk = aggregate_by(
        aggregate_by(pairs, ["own_category", "provider_category"], n="count(*)"),
        ["own_category"],
        provider_category="min(struct(-n, provider_category)).provider_category",
        n_pairs="sum(n)",
        n_agreeing="max(n)",
    )
    return with_sql_columns(crosswalk, renamed="provider_category != own_category")
