"""Compile an export in micro-batches, producing the same result as the batch job."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.errors import EmptyInputError
from placewright.frames import with_sql_columns, project, aggregate_by
from placewright.operators.compiler import describe_places
from placewright.operators.relations import index_memberships
from placewright.operators.selection import select_places
from placewright.plans.compile import Build, publish_export
from placewright.plans.publish import Published
from placewright.sources.geojson import parse_features
from placewright.sources.opl import parse_members
from placewright.streaming.chunks import Landing, process_available_chunks, write_once

log = logging.getLogger(__name__)


def get_or_build_membership_index(
    relation_lines: DataFrame, work_dir: str
) -> DataFrame:
    """Return the membership index, which is built on the first run and reused for all micro-batches."""
    index = index_memberships(parse_members(relation_lines))
    write_once(index, f"{work_dir}/memberships")
    return index.sparkSession.read.schema(index.schema).parquet(
        f"{work_dir}/memberships"
    )


def _filter_memberships(places: DataFrame, memberships: DataFrame) -> DataFrame:
    """Materialise the subset of the membership index that could match ``places``.

    Joining to the full index would broadcast or shuffle all of it for every micro-batch, so it is
    prefiltered with a semi-join on compact hashes of the join keys. A hash collision only adds a
    false positive, which the later join on the actual keys discards.
    """
    key_hashes = storage.materialise(
        project(places, key_hash="hash(region, id)").distinct()
    )
    hashed_memberships = with_sql_columns(
        memberships, key_hash="hash(region, member_id)"
    )
    return storage.materialise(
        hashed_memberships.join(key_hashes, "key_hash", "semi").drop("key_hash")
    )


def resolve_chunk(
    selected_places: DataFrame,
    memberships: DataFrame,
    build: Build,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Resolve and localise the places selected from a micro-batch.

    Materialise ``selected_places`` first, as it is read twice, and call this within ``storage.temporary_tables``.
    """
    candidate_memberships = _filter_memberships(selected_places, memberships)
    return build.localise(
        describe_places(
            selected_places, candidate_memberships, build.mappings, carried=carried
        )
    )


def stage_chunks(
    landing: Landing, relation_lines: DataFrame, work_dir: str, build: Build
) -> None:
    """Append each pending micro-batch's places to the staging table in ``work_dir``, exactly once."""
    spark = landing.spark
    memberships = get_or_build_membership_index(relation_lines, work_dir)

    def stage_batch(lines: DataFrame, batch_id: int) -> None:
        target = f"{work_dir}/staging/chunk={batch_id}"
        if storage.exists(spark, target):
            return
        with storage.temporary_tables(spark):
            selected_places = storage.materialise(select_places(parse_features(lines)))
            write_once(
                resolve_chunk(selected_places, memberships, build, carried=["line_id"]),
                target,
            )
        log.info(
            "chunk %d: staged %d places", batch_id, spark.read.parquet(target).count()
        )

    process_available_chunks(landing.stream(), f"{work_dir}/checkpoint", stage_batch)


def count_staged_places(spark: SparkSession, work_dir: str) -> DataFrame:
    """Count the staged places per ``chunk``."""
    return aggregate_by(
        spark.read.parquet(f"{work_dir}/staging"), ["chunk"], n_places="count(*)"
    )


def compile_stream(
    landing: Landing,
    relation_lines: DataFrame,
    work_dir: str,
    output_path: str,
    build: Build,
) -> Published | None:
    """Stage all available input, then publish it. Return None if the output already exists.

    Sorting requires every region's extent, so it cannot run in the streaming query.
    """
    spark = landing.spark
    if storage.exists(spark, output_path):
        return None
    stage_chunks(landing, relation_lines, work_dir, build)
    if not storage.exists(spark, f"{work_dir}/staging"):
        raise EmptyInputError("no line has arrived")
    staged_places = spark.read.parquet(f"{work_dir}/staging")
    log.info("staged %d places in all", place_count := staged_places.count())
    return publish_export(
        staged_places, place_count, landing.arrived(), output_path, build
    )
