"""Upsert overlapping and late-arriving exports into one worldwide table of current places.

Rewriting the table for every chunk would take quadratic time, so the table is merge-on-read. Each
chunk's inserts, updates and deletes are stored in a ``delta=<chunk>`` folder, which readers merge
with the latest ``base=<chunk>``. Once the deltas reach the size of the base, they are compacted
into a new base. A deleted place is retained as a versioned tombstone, so that a late-arriving
older version cannot restore it.
"""

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.frames import first_row_per_group, project, union_by_name
from placewright.functions import attributes, confidence, shapes
from placewright.functions.text import named_struct
from placewright.operators.categories import RuleBook, categorise
from placewright.operators.selection import with_verdict
from placewright.sources.geojson import parse_features
from placewright.streaming.chunks import Landing, process_available_chunks, write_once

_CHANGES_SCHEMA = (
    "id string, line_id bigint, region string, version int,"
    " place struct<name:string,category:string,confidence:double>"
)


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return first_row_per_group(changes, ["id"], "version DESC, line_id DESC")


def extract_changes(lines: DataFrame, rule_book: RuleBook, year: int) -> DataFrame:
    """Convert features with an id to change records, with a null ``place`` for non-place features."""
    features_df = parse_features(lines).filter("id IS NOT NULL")
    flagged_df = project(features_df, "*", is_twin=shapes.IS_CLOSED_LINE)
    place_struct = named_struct(
        name=attributes.NAME, category="category", confidence=confidence.score(year)
    )
    return project(
        categorise(with_verdict(flagged_df.filter("NOT is_twin")), rule_book),
        "id",
        "line_id",
        "region",
        version="coalesce(version, 1)",
        place=f"IF(verdict = 'kept', {place_struct}, NULL)",
    )


def _list_active_folders(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Return the paths of the latest base followed by its deltas, keyed by chunk id."""
    base_ids = storage.list_partition_numbers(spark, table_path, "base")[-1:]
    delta_ids = [
        n
        for n in storage.list_partition_numbers(spark, table_path, "delta")
        if n > base_ids[0]
    ]
    return {n: f"{table_path}/base={n}" for n in base_ids} | {
        n: f"{table_path}/delta={n}" for n in delta_ids
    }


def _read_changes(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    return spark.read.schema(_CHANGES_SCHEMA).parquet(*folders.values())


def apply_changes(changes: DataFrame, table_path: str, chunk_id: int) -> None:
    """Apply one chunk's changes to the table atomically and idempotently."""
    spark = changes.sparkSession
    active_folders = _list_active_folders(spark, table_path)
    if chunk_id <= max(active_folders, default=-1):
        return
    sizes = [storage.size_in_bytes(spark, folder) for folder in active_folders.values()]
    if sum(sizes[1:]) < sum(sizes[:1]):
        write_once(_get_latest_changes(changes), f"{table_path}/delta={chunk_id}")
    else:
        write_once(
            _get_latest_changes(
                union_by_name([changes, _read_changes(spark, active_folders)])
            ),
            f"{table_path}/base={chunk_id}",
        )


def upsert_places(
    landing: Landing,
    rule_book: RuleBook,
    work_dir: str,
    year: int = confidence.DEFAULT_YEAR,
) -> None:
    """Upsert all pending chunks into the places table in ``work_dir``.

    A folder written by this run is deleted after two compactions, which gives in-flight readers
    one compaction interval to finish. Folders from earlier runs are never deleted.
    """
    spark = landing.spark
    table_path = f"{work_dir}/places"
    created_folders = set()

    def upsert_chunk(lines: DataFrame, chunk_id: int) -> None:
        active_before = set(_list_active_folders(spark, table_path).values())
        apply_changes(extract_changes(lines, rule_book, year), table_path, chunk_id)
        active_after = set(_list_active_folders(spark, table_path).values())
        if active_before - active_after:
            for folder in created_folders - active_before:
                storage.remove_created_folder(spark, folder)
            created_folders.intersection_update(active_before)
        created_folders.update(active_after - active_before)

    process_available_chunks(landing.stream(), f"{work_dir}/checkpoint", upsert_chunk)


def read_current_places(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return the latest record for each id, omitting ids whose latest record is a tombstone."""
    latest_df = _get_latest_changes(
        _read_changes(spark, _list_active_folders(spark, f"{work_dir}/places"))
    )
    return latest_df.filter("place IS NOT NULL").selectExpr(
        "* EXCEPT (place)", "place.*"
    )
