"""Utilities for the cluster's shared file system: scratch space and atomic publishing."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, with the scheme of the file system that Spark would use."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree, excluding Hadoop checksum files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_children(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``directory`` that start with ``prefix``, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def list_partition_numbers(spark: SparkSession, table_path: str, key: str) -> list[int]:
    """Return the values of a table's ``<key>=<number>`` partitions in ascending order."""
    return sorted(
        int(name.partition("=")[2])
        for name in list_children(spark, table_path, f"{key}=")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist. Atomic on HDFS and POSIX systems."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_created_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.delete(hadoop_path, True)


def new_shared_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which all executors can reach.

    A session without that setting lends its warehouse, unless executors could not share that.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        root = qualify_path(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
        if root.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a temporary directory path in ``parent`` or shared scratch space, and delete it on exit."""
    scratch_dir = (
        f"{parent}/_draft-{uuid.uuid4().hex}"
        if parent
        else new_shared_path(spark, "scratch")
    )
    try:
        yield scratch_dir
    finally:
        remove_created_folder(spark, scratch_dir)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``target`` on success and deleted on failure.

    An existing target is never overwritten.
    """
    target = qualify_path(spark, target)
    if exists(spark, target):
        raise FileExistsError(target)
    with scratch_folder(spark, parent=target.rpartition("/")[0]) as scratch_dir:
        staging_path = f"{scratch_dir}/draft"
        yield staging_path
        make_folder(spark, staging_path)
        move(spark, staging_path, target)


def _write_table(rows: DataFrame, directory: str | None) -> DataFrame:
    spark = rows.sparkSession
    path = (
        f"{directory}/table-{uuid.uuid4().hex}"
        if directory
        else new_shared_path(spark, "table")
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope the tables written by ``materialise`` to this context, deleting them on exit.

    Yields a function that materialises a DataFrame in the enclosing scope, so it outlives the context.
    """
    outer_dir = _table_folder.get()
    with scratch_folder(spark) as scratch_dir:
        token = _table_folder.set(scratch_dir)
        try:
            yield lambda df: _write_table(df, outer_dir)
        finally:
            _table_folder.reset(token)


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared scratch space and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table
    supports column pruning, and Spark uses its actual size to decide whether to broadcast it.
    """
    return _write_table(rows, _table_folder.get())


def materialise_with_aggregates(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialise a DataFrame and collect global SQL aggregates without running an extra job."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation,
            *(expr(f"{sql} AS total_{i}") for i, sql in enumerate(aggregates)),
        )
    )
    return materialised_df, [
        observation.get[f"total_{i}"] for i in range(len(aggregates))
    ]
