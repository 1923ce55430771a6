"""Serve map viewport queries from published files, pruning row groups by bounding box."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from placewright import storage
from placewright.frames import project, aggregate_by
from placewright.operators.search import SEARCH_COLUMN_TYPES, count_in_views
from placewright.sources.folders import list_files
from placewright.sources.row_groups import list_row_groups, read_row_groups

_INTERSECTS_VIEW = "xmin <= east AND west <= xmax AND ymin <= north AND south <= ymax"
_COUNT_COLUMNS = (
    "n_rows",
    "n_in_view",
    "n_matching",
    "n_groups",
    "n_groups_hit",
    "n_rows_hit",
)


def serve_views(
    views: DataFrame, release_path: str, partition_types: Mapping[str, str]
) -> DataFrame:
    """Return each viewport's in-view and matching counts, scan statistics and whether its dataset was ``found``.

    ``partition_types`` maps the release's partition columns to their types. The queried datasets' Parquet
    footers provide ``n_rows``, ``n_groups`` and the row group and row counts after bounding box pruning.
    """
    spark = views.sparkSession
    partition_keys = list(partition_types)
    with storage.temporary_tables(spark) as persist_result:
        row_groups = storage.materialise(
            list_row_groups(
                list_files(spark, release_path, partition_types).join(
                    views, partition_keys, "semi"
                )
            )
        )
        view_row_groups = views.join(row_groups, partition_keys, "left")
        groups_to_read = (
            view_row_groups.filter(_INTERSECTS_VIEW)
            .select(*partition_keys, "file", "row_group")
            .distinct()
        )
        view_counts = count_in_views(
            views, read_row_groups(groups_to_read, SEARCH_COLUMN_TYPES), partition_keys
        )
        scan_stats = aggregate_by(
            view_row_groups,
            ["view_id"],
            found="count(file) > 0",
            n_rows="sum(n_rows)",
            n_groups="count(row_group)",
            n_groups_hit=f"count_if({_INTERSECTS_VIEW})",
            n_rows_hit=f"sum(IF({_INTERSECTS_VIEW}, n_rows, 0))",
        )
        count_exprs = {name: f"coalesce({name}, 0)" for name in _COUNT_COLUMNS}
        return persist_result(
            project(
                scan_stats.join(view_counts, "view_id", "left"),
                "view_id",
                "found",
                **count_exprs,
            )
        )
