"""Compile raw extracts by longitude zone and merge the outputs."""

from pyspark.sql import SparkSession

from placewright import storage
from placewright.extract import Extract
from placewright.functions.text import quote
from placewright.operators.compiler import resolve_extract
from placewright.operators.zones import Zones, split_into_zones
from placewright.plans.compile import Build
from placewright.plans.publish import (
    DATED_BY_ORIGIN,
    Published,
    data_timestamps,
    publish_places,
    publish_resolved,
)
from placewright.sources.geoparquet import read_places

_ZONE_KEYS = {"region": "string", "zone": "string"}


def compile_zones(
    extract: Extract, output: str, build: Build, zones: Zones = Zones()
) -> Published:
    """Write one dataset per region and zone. Zone inputs overlap, but each place is written to only one zone."""
    with storage.temporary_tables(extract.nodes.sparkSession):
        resolved = resolve_extract(
            split_into_zones(extract, zones).stored(), build.mappings
        )
        places_in_zone = build.localise(resolved.filter(f"zone = {zones.owner()}"))
        staged = storage.materialise(extract.dated(places_in_zone))
        return publish_resolved(
            staged,
            output,
            list(_ZONE_KEYS),
            build.version,
            data_timestamp=DATED_BY_ORIGIN,
        )


def merge_zones(
    spark: SparkSession, zones_path: str, output: str, build: Build
) -> Published:
    """Merge each region's zones into one dataset, spatially sorted over their combined extent."""
    with storage.temporary_tables(spark):
        timestamps = storage.materialise(
            data_timestamps(spark, zones_path, {"region": "string"})
        )
        return publish_places(
            build.with_country_code(read_places(spark, zones_path, _ZONE_KEYS)).join(
                timestamps, "region"
            ),
            output,
            ["region"],
            compiler_version=quote(build.version),
            country_code="max(country_code)",
            osm_data_timestamp="max(data_timestamp)",
        )
