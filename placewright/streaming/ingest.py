"""Stream raw GeoJSON text files into the places staging table and quarantine invalid lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas, storage
from placewright.frames import with_sql_columns, project
from placewright.operators.compiler import to_place_schema
from placewright.operators.selection import with_outcome
from placewright.plans.compile import Build
from placewright.sources.geojson import parse_lines
from placewright.streaming.chunks import process_available_chunks, write_once
from placewright.streaming.compile import resolve_chunk, get_or_build_membership_index

log = logging.getLogger(__name__)

CHUNK_BYTES = 100 << 20


def read_text_stream(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Stream text files from ``region=<name>`` partitions as ``region`` and ``line`` columns.

    Each chunk (micro-batch) contains whole files totalling at most ``chunk_bytes``. A larger file
    gets its own chunk, which Spark splits across tasks at line boundaries.
    """
    reader = spark.readStream.schema("value string, region string").option(
        "maxBytesPerTrigger", chunk_bytes
    )
    return project(reader.text(input_dir), region="coalesce(region, '')", line="value")


def ingest_exports(
    input_dir: str,
    relation_lines: DataFrame,
    work_dir: str,
    build: Build,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Ingest new files exactly once into the staging and quarantine tables in ``work_dir``.

    Places are appended to staging and invalid lines to quarantine. Each chunk is parsed once.
    Subsequent calls resume from the checkpoint and pick up newly arrived files.
    """
    spark = relation_lines.sparkSession
    memberships = get_or_build_membership_index(relation_lines, work_dir)

    def ingest_chunk(lines: DataFrame, chunk_id: int) -> None:
        classified_df = with_outcome(
            parse_lines(with_sql_columns(lines, written="line"))
        )
        selected_df = classified_df.filter(
            "outcome IN ('kept', 'malformed', 'bad_geometry')"
        )
        with storage.temporary_tables(spark):
            selected_df = storage.materialise(
                with_sql_columns(
                    selected_df, written="IF(outcome = 'kept', NULL, written)"
                )
            )
            places_df = resolve_chunk(
                selected_df.filter("outcome = 'kept'"), memberships, build
            )
            invalid_df = project(
                selected_df.filter("outcome != 'kept'"),
                "region",
                reason="outcome",
                line="written",
            )
            for table, df in {
                "staging": to_place_schema(places_df, "region"),
                "quarantine": invalid_df,
            }.items():
                output_path = f"{work_dir}/{table}/chunk={chunk_id}"
                if write_once(df, output_path):
                    log.info(
                        "chunk %d: %d rows into %s",
                        chunk_id,
                        spark.read.parquet(output_path).count(),
                        table,
                    )

    for table in ("staging", "quarantine"):
        storage.make_folder(spark, f"{work_dir}/{table}")
    if storage.list_children(spark, input_dir, "region="):
        process_available_chunks(
            read_text_stream(spark, input_dir, chunk_bytes),
            f"{work_dir}/checkpoint",
            ingest_chunk,
        )
    else:
        log.warning("%s has no region=<name> folder yet", input_dir)


def read_staged(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the staged places, including their ``region`` and ``chunk`` columns."""
    column_types = {"region": "string", **schemas.PLACE_TYPES, "chunk": "bigint"}
    return spark.read.schema(schemas.to_ddl(column_types)).parquet(
        f"{work_dir}/staging"
    )


def read_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the quarantined raw lines with their rejection ``reason``: malformed or bad_geometry."""
    return spark.read.schema(
        "region string, reason string, line string, chunk bigint"
    ).parquet(f"{work_dir}/quarantine")
