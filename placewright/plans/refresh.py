"""Incrementally refresh a long-lived release by merging in new builds, region by region.

The table is partitioned as ``build_no=<n>/region=<name>``. A region's current data comes from the
highest build number containing it, so a single rename replaces a whole region without affecting
the others. Older builds are retained for rollback.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas, storage
from placewright.plans.publish import publish_places
from placewright.sources.folders import list_files, read_partitioned

_PARTITION_KEYS = {"build_no": "int", "region": "string"}


def merge_build(
    places: DataFrame,
    table_path: str,
    build_no: int,
    *,
    ties: Sequence[str] = (),
    **footer: str,
) -> int:
    """Merge a build's materialised places into the table and return the number of regions added.

    Regions already written for this build are skipped, so the merge is idempotent: rerunning after
    an interruption or partial failure adds only the missing regions.
    """
    spark = places.sparkSession
    build_path = f"{table_path}/build_no={build_no}"
    storage.make_folder(spark, build_path)
    missing_places = places.join(
        list_files(spark, build_path, {"region": "string"}), "region", "anti"
    )
    with storage.scratch_folder(spark, parent=table_path) as staging_dir:
        publish_places(
            missing_places,
            f"{staging_dir}/new",
            ["region"],
            ties=ties,
            compiler_version=str(build_no),
            **footer,
        )
        regions = storage.list_children(spark, f"{staging_dir}/new")
        for region in regions:
            storage.move(spark, f"{staging_dir}/new/{region}", f"{build_path}/{region}")
    return len(regions)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Read each region's latest places with ``build_no`` and ``region``, skipping superseded partitions."""
    builds = storage.list_children(spark, table_path, "build_no=")
    latest_paths = {
        region: f"{build}/{region}"
        for build in sorted(builds, key=lambda name: int(name.partition("=")[2]))
        for region in storage.list_children(spark, f"{table_path}/{build}", "region=")
    }
    return read_partitioned(
        spark,
        table_path,
        {**schemas.PLACE_TYPES, **_PARTITION_KEYS},
        _PARTITION_KEYS,
        latest_paths.values(),
    )
