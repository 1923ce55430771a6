"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas, storage
from placewright.extract import Extract
from placewright.sources.geojson import repartition_lines
from placewright.sources.pbf import PbfFiles

_ELEMENT = f"region string, version int, edited_at timestamp_ntz, tags {schemas.TAGS}"

TABLE_SCHEMAS = {
    "feature_lines": schemas.TEXT_LINES,
    "campus_lines": schemas.TEXT_LINES,
    "relation_lines": schemas.TEXT_LINES,
    "map_nodes": f"node_id bigint, {_ELEMENT}, lon double, lat double",
    "map_ways": f"way_id bigint, {_ELEMENT}, refs array<bigint>",
    "map_relations": f"relation_id bigint, {_ELEMENT}, members {schemas.MEMBERS}",
    "pbf_files": "file_name string, region string, modified_at timestamp_ntz, content binary",
    "published_places": f"{schemas.to_ddl(schemas.PLACE_TYPES)}, build_no int, region string",
    "provider_places": schemas.to_ddl(schemas.CORE_PLACE_TYPES),
    "map_views": (
        "view_id bigint, build_no int, region string, zoom int, lon double, lat double,"
        " xmin double, xmax double, ymin double, ymax double, sample_limit int,"
        " name_text string, category string, quality string, needs string"
    ),
    "map_regions": schemas.REGIONS,
    "category_rules": schemas.CATEGORY_RULES,
    "category_paths": schemas.CATEGORY_PATHS,
}

# Spark config key for the number of partitions that queries use to parse an export.
PARSE_TASKS_CONF = "spark.placewright.parseTasks"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feature_lines``, repartitioned according to ``PARSE_TASKS_CONF`` if it is set."""
    return repartition_lines(
        read_table(spark, data_dir, "feature_lines"),
        int(spark.conf.get(PARSE_TASKS_CONF, "0")),
    )


def read_pbf_files(spark: SparkSession, data_dir: str) -> PbfFiles:
    """Read the binary extracts stored in ``pbf_files``."""
    size_bytes = storage.size_in_bytes(spark, table_path(data_dir, "pbf_files"))
    return PbfFiles.embedded(read_table(spark, data_dir, "pbf_files"), size_bytes)


def read_map(spark: SparkSession, data_dir: str) -> Extract:
    """Read the raw nodes, ways and relations for all regions."""
    table_names = ("map_nodes", "map_ways", "map_relations")
    return Extract(*(read_table(spark, data_dir, name) for name in table_names))
