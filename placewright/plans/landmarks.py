"""Per-country landmark datasets, published only if they pass the quality gates."""

from pyspark.sql import DataFrame

from placewright import __version__, schemas, storage
from placewright.errors import QualityGateError
from placewright.frames import with_sql_columns, aggregate_by
from placewright.functions import shapes, topology
from placewright.functions.text import quote, named_struct
from placewright.functions.times import iso_time
from placewright.operators.audits import count_where
from placewright.operators.countries import with_country
from placewright.operators.landmarks import (
    QUALITY_GATE_VIOLATIONS,
    consolidate,
    deduplicate_across_regions,
)
from placewright.plans.publish import DATA_CREDITS, Published, publish
from placewright.sources.geoparquet import FileFormat, GeometryColumn

LANDMARK_FILES = FileFormat(
    schemas.LANDMARK_TYPES,
    (
        GeometryColumn("geom"),
        GeometryColumn(
            "footprint",
            ("MultiPolygon",),
            ("box.xmin", "box.ymin", "box.xmax", "box.ymax"),
        ),
    ),
)

_BAD_JSON = f"size(from_json(tags_json, '{schemas.TAGS}')) IS DISTINCT FROM size(tags)"


def stage_landmarks(features: DataFrame, regions: DataFrame) -> DataFrame:
    """Materialise deduplicated landmarks with their country, which is null if far outside every country."""
    landmarks = with_country(deduplicate_across_regions(consolidate(features)), regions)
    encoded = landmarks.withColumn(
        "footprint", topology.multipolygon_wkb("coordinates")
    )
    return storage.materialise(
        with_sql_columns(
            encoded, tags_json="to_json(tags)", box=named_struct(**shapes.BOUNDS)
        )
    )


def publish_landmarks(
    staged: DataFrame, output: str, build_version: str = __version__
) -> Published:
    """Write one dataset per country. Raise ``QualityGateError`` before writing if any quality gate fails."""
    landmarks = staged.filter("country_code IS NOT NULL")
    violations = aggregate_by(
        landmarks, [], **count_where({**QUALITY_GATE_VIOLATIONS, "bad_json": _BAD_JSON})
    ).first()
    if any(violations):
        raise QualityGateError(f"landmarks failed their gates: {violations.asDict()}")
    return publish(
        with_sql_columns(landmarks, country="country_code"),
        output,
        ["country"],
        ties=["osm_type", "osm_id"],
        kind=LANDMARK_FILES,
        credits={
            **DATA_CREDITS,
            "dataset": "Major landmarks compiled from OpenStreetMap",
        },
        values={"geom": shapes.point_wkb(), "tags": "tags_json"},
        footer={
            "compiler_version": quote(build_version),
            "country_code": "country",
            "osm_data_timestamp": iso_time("max(edited)"),
        },
    )
