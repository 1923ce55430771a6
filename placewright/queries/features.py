"""Feature-level reports on the export: parsing, admission, geometry and attributes."""

from pyspark.sql import DataFrame, SparkSession

from placewright import vocabulary
from placewright.frames import with_sql_columns, project
from placewright.functions import admission, attributes, confidence, shapes, topology
from placewright.functions.tags import tag
from placewright.functions.text import format_map_entries
from placewright.functions.times import iso_time
from placewright.operators.compiler import with_country_code
from placewright.operators.evidence import with_facts
from placewright.operators.geometry import (
    with_geometry_status,
    with_point_and_area,
    with_repaired_footprints,
)
from placewright.operators.selection import with_verdict
from placewright.sources.geojson import parse_features, parse_lines
from placewright.sources.tables import read_export, read_table


def load_exported_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export into features, each with its ``line_id`` and ``region``."""
    return parse_features(read_export(spark, data_dir))


def _select_feature_columns(
    spark: SparkSession, data_dir: str, **columns: str
) -> DataFrame:
    return project(load_exported_features(spark, data_dir), "line_id", **columns)


def _select_with_facts(spark: SparkSession, data_dir: str, **columns: str) -> DataFrame:
    return project(
        with_facts(load_exported_features(spark, data_dir)), "line_id", **columns
    )


def read_feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's parse status and, for features, the id, version, geometry type and tags."""
    return project(
        parse_lines(read_export(spark, data_dir)),
        "line_id",
        "status",
        "id",
        "version",
        update_time=iso_time("edited"),
        geometry_type="geometry_type",
        is_area="IF(status = 'feature', is_area, NULL)",
        tags=f"IF(size(tags) > 0, {format_map_entries('tags')}, NULL)",
    )


def flag_minor_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag street furniture, signs, technical objects and public utilities."""
    return _select_with_facts(
        spark,
        data_dir,
        is_furniture=admission.IS_STREET_FURNITURE,
        is_sign=admission.IS_SIGN,
        is_technical=admission.IS_TECHNICAL,
        is_utility=admission.IS_UTILITY,
    )


def flag_closed_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag major facilities that are temporarily closed."""
    return _select_with_facts(
        spark, data_dir, is_closed_landmark=admission.is_closed_landmark()
    )


def flag_search_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag named areas that users are likely to search for."""
    return _select_with_facts(
        spark, data_dir, is_search_area=admission.is_search_area()
    )


def flag_named_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features whose name is corroborated by a building type, natural feature type or contact details."""
    return _select_with_facts(
        spark,
        data_dir,
        is_functional_building=admission.is_functional_building(),
        is_named_natural=admission.IS_NAMED_NATURAL,
        is_corroborated=admission.IS_CORROBORATED,
    )


def flag_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that qualify as points of interest under the admission rule."""
    return _select_with_facts(spark, data_dir, is_candidate=admission.is_candidate())


def select_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each feature is selected as a place, with the rejection reason if not."""
    return with_verdict(load_exported_features(spark, data_dir)).select(
        "line_id", "region", "id", "verdict"
    )


def validate_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature's geometry as valid, invalid, malformed or missing."""
    validated = with_geometry_status(load_exported_features(spark, data_dir))
    return project(validated, "line_id", status="geometry_status")


def footprint_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon count, hole count and area in square metres of each valid footprint."""
    areas = with_geometry_status(
        load_exported_features(spark, data_dir).filter("is_area")
    )
    return project(
        areas.filter("geometry_status = 'valid'"),
        "line_id",
        n_polygons=shapes.N_POLYGONS,
        n_holes=shapes.N_HOLES,
        area_m2=shapes.ROUNDED_AREA_M2,
    )


def representative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a representative point on each valid geometry."""
    valid = with_geometry_status(load_exported_features(spark, data_dir)).filter(
        "geometry_status = 'valid'"
    )
    return with_point_and_area(valid).select("line_id", "geometry_type", "lon", "lat")


def repair_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid footprints and return their WKB geometry and area, or nulls if the repair fails."""
    areas = with_geometry_status(
        load_exported_features(spark, data_dir).filter("is_area")
    )
    repaired = with_repaired_footprints(areas.filter("geometry_status != 'valid'"))
    with_area = with_sql_columns(
        repaired, area_m2=f"IF(repaired, {shapes.area_m2()}, NULL)"
    )
    geometry = topology.multipolygon_wkb("IF(repaired, coordinates, NULL)")
    return with_area.select(
        "line_id", "repaired", "area_m2", geometry.alias("geometry")
    )


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's primary name, with its translations and variants as sorted strings."""
    rule_expr = "concat(r.variant, ':', coalesce(r.language, ''), '=', r.value)"
    return _select_feature_columns(
        spark,
        data_dir,
        name=attributes.NAME,
        common=format_map_entries(attributes.COMMON_NAMES),
        rules=f"sort_array(transform({attributes.NAME_RULES}, r -> {rule_expr}))",
    )


def place_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's brand, with the brand's Wikidata id and localised names."""
    return _select_feature_columns(
        spark,
        data_dir,
        brand=tag("brand"),
        wikidata=tag("brand:wikidata"),
        common=format_map_entries(attributes.BRAND_NAMES),
    )


def addresses_and_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's postal address, website, phone and email. The country comes from its region."""
    regions = read_table(spark, data_dir, "map_regions")
    features = with_country_code(load_exported_features(spark, data_dir), regions)
    return project(
        with_sql_columns(
            features, address=f"get({attributes.addresses('country_code')}, 0)"
        ),
        "line_id",
        has_address="address IS NOT NULL",
        **{
            field: f"address.{field}"
            for field in ("freeform", "locality", "postcode", "country")
        },
        **{
            contact_type: attributes.contact(contact_type)
            for contact_type in vocabulary.CONTACTS
        },
    )


def social_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each feature's social media handles and partial links to full URLs."""
    return _select_feature_columns(spark, data_dir, socials=attributes.SOCIALS)


def operational_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's payment methods, floor level, opening hours and similar attributes."""
    return _select_feature_columns(
        spark,
        data_dir,
        payment_methods=attributes.PAYMENT_METHODS,
        level=attributes.LEVEL,
        **{key: tag(key) for key in attributes.COPIED_TAGS},
    )


def lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's lifecycle state, operating status and navigation relevance."""
    return _select_with_facts(
        spark,
        data_dir,
        lifecycle_state=attributes.LIFECYCLE_STATE,
        operating_status=attributes.OPERATING_STATUS,
        navigation_relevant=attributes.NAVIGATION_RELEVANT,
    )


def confidence_bonuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's confidence bonus points, by evidence type and in total."""
    return _select_with_facts(
        spark, data_dir, **confidence.bonuses(), bonus=confidence.bonus()
    )


def confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's penalty, points and confidence score."""
    scored = _select_with_facts(
        spark, data_dir, penalty=confidence.penalty(), points=confidence.points()
    )
    return with_sql_columns(scored, confidence="points / 100D")
