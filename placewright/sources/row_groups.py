"""Expose the Parquet row groups of place files as a table, so that a join can prune them."""

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline_outer
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from placewright import schemas
from placewright.sources.folders import resolve_arrow_path

_ROW_GROUPS_SCHEMA = "array<struct<row_group int, n_rows bigint, west double, east double, south double, north double>>"


def _open_parquet_file(path: str) -> pq.ParquetFile:
    fs, arrow_path = resolve_arrow_path(path)
    return pq.ParquetFile(arrow_path, filesystem=fs)


def _get_min_max(
    column_chunk: pq.ColumnChunkMetaData,
) -> tuple[float | None, float | None]:
    """Return the min and max: None for an all-null column, or unbounded if statistics are missing."""
    stats = column_chunk.statistics
    if stats is not None and stats.has_min_max:
        return stats.min, stats.max
    return (
        (None, None)
        if stats is not None and stats.null_count == column_chunk.num_values
        else (-math.inf, math.inf)
    )


def _read_row_group_stats(path: str) -> list[tuple]:
    with _open_parquet_file(path) as file:
        columns = [column.path for column in file.schema]
        lon_idx = columns.index("bbox.xmin")
        lat_idx = columns.index("bbox.ymin")
        row_groups = enumerate(map(file.metadata.row_group, range(file.num_row_groups)))
        return [
            (
                i,
                group.num_rows,
                *_get_min_max(group.column(lon_idx)),
                *_get_min_max(group.column(lat_idx)),
            )
            for i, group in row_groups
        ]


def list_row_groups(files: DataFrame) -> DataFrame:
    """List every ``row_group`` of each ``file``, with its ``n_rows`` and the bounding box of its points.

    Tasks read only the footers. A file with no row groups yields one row with nulls in these columns.
    """
    return_type = to_arrow_type(DataType.fromDDL(_ROW_GROUPS_SCHEMA))

    @arrow_udf(_ROW_GROUPS_SCHEMA)
    def read_footer_stats(paths: pa.Array) -> pa.Array:
        return pa.array(map(_read_row_group_stats, paths.to_pylist()), return_type)

    return files.select("*", inline_outer(read_footer_stats("file")))


def _get_leaf_columns(field: pa.Field) -> list[str]:
    is_struct = pa.types.is_struct(field.type)
    return (
        [leaf for child in field.flatten() for leaf in _get_leaf_columns(child)]
        if is_struct
        else [field.name]
    )


def read_row_groups(
    row_groups: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Read each ``file`` and ``row_group`` pair, passing through the other columns of ``row_groups``.

    Only the columns and struct fields in ``column_types`` are read.
    """
    passthrough_schema = row_groups.drop("file", "row_group").schema
    read_schema = StructType.fromDDL(schemas.to_ddl(column_types))
    output_schema = StructType([*passthrough_schema, *read_schema])
    arrow_schema = to_arrow_schema(output_schema)
    leaf_columns = [
        leaf
        for field in to_arrow_schema(read_schema)
        for leaf in _get_leaf_columns(field)
    ]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (group for batch in batches for group in batch.to_pylist()):
            with _open_parquet_file(group.pop("file")) as file:
                table = file.read_row_group(
                    group.pop("row_group"), leaf_columns, use_threads=False
                )
            for name, value in group.items():
                table = table.append_column(name, pa.repeat(value, len(table)))
            yield from table.select(arrow_schema.names).cast(arrow_schema).to_batches()

    # Input rows are tiny but each reads a whole row group, so Spark must not coalesce these partitions.
    num_partitions = int(
        row_groups.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return row_groups.repartition(num_partitions, "file", "row_group").mapInArrow(
        read_partition, output_schema
    )
