"""The landmark dataset: one clean record per airport, station, hospital or other major site."""

from pyspark.sql import DataFrame

from placewright.frames import (
    first_row_per_group,
    with_sql_columns,
    join_aggregate,
    add_optimiser_barrier,
    project,
    aggregate_by,
)
from placewright.functions import landmarks, shapes
from placewright.functions.tags import has_text, tag
from placewright.functions.text import normalise_name
from placewright.operators.audits import count_where
from placewright.operators.containment import with_best_containing_area
from placewright.operators.geometry import (
    with_geometry_status,
    with_repaired_footprints,
)
from placewright.storage import materialise

NEWEST_FIRST = "version DESC NULLS LAST, line_id DESC"

# These predicates require ``lon``, ``lat``, ``tags`` and, where ``has_footprint``, ``coordinates``.
QUALITY_GATE_VIOLATIONS = {
    "bad_coordinates": "(abs(lon) <= 180 AND abs(lat) <= 90) IS NOT TRUE",
    "outside_footprint": f"has_footprint AND {shapes.locate_point_in_ring(shapes.edges())} = {shapes.OUTSIDE}",
    "nameless": landmarks.IS_NAMELESS,
    "inactive": landmarks.IS_INACTIVE,
}


def get_latest_features(features: DataFrame, predicate: str) -> DataFrame:
    """Return the latest feature with a usable geometry per region and id, if it matches ``predicate``.

    Invalid footprints are repaired. Non-matching versions can supersede matching ones, so they are
    still shuffled, but without their tags and coordinates.
    """
    repaired = with_repaired_footprints(
        with_geometry_status(features.filter("id IS NOT NULL"))
    )
    versions = project(
        repaired.filter(
            f"(geometry_status = 'valid' OR repaired) AND NOT {shapes.IS_CLOSED_LINE}"
        ),
        "region",
        "id",
        "version",
        "line_id",
        content=f"IF({predicate}, struct(edited, tags, geometry_type, is_area, coordinates), NULL)",
    )
    latest = first_row_per_group(versions, ["region", "id"], NEWEST_FIRST).filter(
        "content IS NOT NULL"
    )
    return latest.selectExpr("* EXCEPT (content)", "content.*")


def _match_points_to_areas(features: DataFrame) -> DataFrame:
    """Match duplicate Points to an ``area_id`` and flag whether they lie strictly ``inside`` it."""
    wikidata_id = f"IF({has_text('wikidata')}, {tag('wikidata')}, NULL)"
    class_name_key = (
        f"concat(feature_class, ' ', nullif({normalise_name(tag('name'))}, ''))"
    )
    keyed_features = with_sql_columns(
        features, entity=wikidata_id, namesake=class_name_key
    )
    areas = keyed_features.filter("is_area")
    points = keyed_features.filter("geometry_type = 'Point'")

    # Test each point against the area with its Wikidata id, falling back to a class and name match.
    wikidata_areas = aggregate_by(
        areas.filter("entity IS NOT NULL"), ["region", "entity"], owner="min(id)"
    )
    points = join_aggregate(points, wikidata_areas, ["region", "entity"], "left")
    points = with_sql_columns(points, key="coalesce(owner, namesake)")
    candidate_areas = with_sql_columns(
        areas, key="explode(array(id, namesake))"
    ).filter("key IS NOT NULL")
    return project(
        with_best_containing_area(
            points, candidate_areas, ["region", "key"], rank="id", rings_count=False
        ),
        "region",
        "id",
        "lon",
        "lat",
        "tags",
        area_id="coalesce(owner, holder)",
        inside="holder IS NOT NULL",
    ).filter("area_id IS NOT NULL")


def consolidate(features: DataFrame) -> DataFrame:
    """Return one row per region and landmark, merging Points into the area they duplicate.

    A Point duplicates an area with the same Wikidata id, or a containing area with the same class
    and name. The area's tags take precedence. ``merged_ids`` lists the merged Points, and
    ``anchor_id`` is the lowest id among those inside the area. That Point often marks the
    entrance, so it provides ``lon`` and ``lat``.
    """
    latest = with_sql_columns(
        get_latest_features(features, landmarks.IS_LANDMARK),
        feature_class=landmarks.FEATURE_CLASS,
        point=shapes.REPRESENTATIVE_POINT,
    )
    latest = materialise(latest).selectExpr("* EXCEPT (point)", "point.*")
    matched_points = materialise(_match_points_to_areas(latest))

    area_keys = ["region", "area_id"]
    points_by_area = aggregate_by(
        matched_points,
        area_keys,
        merged_ids="sort_array(collect_list(id))",
        anchor="min(IF(inside, struct(id, lon, lat), NULL))",
    )
    point_tags = matched_points.selectExpr(*area_keys, "id", "explode(tags)")
    deduplicated_tags = aggregate_by(
        point_tags, [*area_keys, "key"], value="min_by(value, id)"
    )
    inherited_tags = aggregate_by(
        deduplicated_tags,
        area_keys,
        inherited="map_from_entries(collect_list(struct(key, value)))",
    )
    area_updates = points_by_area.join(inherited_tags, area_keys).withColumnRenamed(
        "area_id", "id"
    )

    remaining = latest.join(matched_points, ["region", "id"], "anti")
    return project(
        remaining.join(area_updates, ["region", "id"], "left"),
        "region",
        "id",
        "version",
        "edited",
        "line_id",
        "feature_class",
        "is_area",
        "coordinates",
        merged_ids="coalesce(merged_ids, array())",
        anchor_id="anchor.id",
        tags="coalesce(map_zip_with(tags, inherited, (k, own, other) -> coalesce(own, other)), tags)",
        lon="coalesce(anchor.lon, lon)",
        lat="coalesce(anchor.lat, lat)",
    )


def deduplicate_across_regions(consolidated: DataFrame) -> DataFrame:
    """Return each element's latest record across all regions, with only the fields a geocoder needs."""
    osm_id_pattern = r"r'\Aosm:(node|way|relation)/(-?[0-9]+)\z'"
    records = project(
        consolidated,
        "version",
        "edited",
        "line_id",
        "feature_class",
        "lon",
        "lat",
        osm_type=f"upper(left(regexp_extract(id, {osm_id_pattern}, 1), 1))",
        osm_id=f"try_cast(regexp_extract(id, {osm_id_pattern}, 2) AS bigint)",
        tags=landmarks.GEOCODER_TAGS,
        has_footprint="is_area",
        coordinates="IF(is_area, coordinates, NULL)",
    )
    latest = first_row_per_group(
        records.filter("osm_id IS NOT NULL"), ["osm_type", "osm_id"], NEWEST_FIRST
    )
    return latest.drop("version", "line_id")


def audit_extraction(lines: DataFrame) -> DataFrame:
    """Count quality gate violations per region for classified features before any cleaning.

    Expects parsed lines with a ``status`` column. Each landmark's point is approximated by the
    centre of its bounding box.
    """
    classified = add_optimiser_barrier(
        with_sql_columns(lines, is_landmark=f"{landmarks.FEATURE_CLASS} IS NOT NULL"),
        "is_landmark",
    )
    validated = with_geometry_status(
        with_sql_columns(classified, coordinates="IF(is_landmark, coordinates, NULL)")
    )
    is_well_formed = "geometry_status IN ('valid', 'invalid')"
    bounds = shapes.BOUNDS
    with_centres = with_sql_columns(
        validated,
        lon=f"IF({is_well_formed}, ({bounds['xmin']} + {bounds['xmax']}) / 2, NULL)",
        lat=f"IF({is_well_formed}, ({bounds['ymin']} + {bounds['ymax']}) / 2, NULL)",
        has_footprint="is_area AND geometry_status = 'valid'",
    )
    violations = {
        "bad_coordinates": QUALITY_GATE_VIOLATIONS["bad_coordinates"],
        "invalid_footprint": "geometry_status = 'invalid'",
        **QUALITY_GATE_VIOLATIONS,
    }
    violations = {
        name: f"is_landmark AND {predicate}" for name, predicate in violations.items()
    }
    violations["bad_json"] = "status = 'malformed'"
    counts = aggregate_by(
        with_centres,
        ["region"],
        **count_where({"n_landmarks": "is_landmark", **violations}),
    )
    return with_sql_columns(counts, passed=f"{' + '.join(violations)} = 0")
