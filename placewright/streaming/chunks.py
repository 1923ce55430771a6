"""Ingest an export from a landing directory in micro-batches (chunks) with a bounded file count."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placewright import schemas, storage
from placewright.frames import with_sql_columns, aggregate_by

MAX_LINES_PER_FILE = 250_000

# Minimum micro-batches per replay, even for a small table, and minimum lines per task.
_MIN_CHUNKS = 3
_MIN_LINES_PER_TASK = 3_000


@dataclass(frozen=True)
class Landing:
    """A landing directory for Parquet files with ``line_id``, ``region`` and ``line`` columns."""

    spark: SparkSession
    folder: str
    files_per_chunk: int

    @classmethod
    def replay(
        cls, lines: DataFrame, landing_dir: str, min_chunks: int = _MIN_CHUNKS
    ) -> "Landing":
        """Write an existing export as backfill files, sized for at least ``min_chunks`` micro-batches.

        ``line_id`` represents arrival order, so IDs are offset to follow those already landed.
        """
        spark = lines.sparkSession
        line_count, min_new_id = aggregate_by(
            lines, [], n="count(*)", first="min(line_id)"
        ).first()
        if line_count and storage.exists(spark, landing_dir):
            (max_existing_id,) = (
                cls(spark, landing_dir, 1).arrived().selectExpr("max(line_id)").first()
            )
            if max_existing_id is not None and max_existing_id >= min_new_id:
                lines = with_sql_columns(
                    lines, line_id=f"line_id + {max_existing_id + 1 - min_new_id}L"
                )
        lines_per_chunk = math.ceil(max(line_count, 1) / min_chunks)
        parallelism = spark.sparkContext.defaultParallelism
        files_per_chunk = max(
            1, min(parallelism, lines_per_chunk // _MIN_LINES_PER_TASK)
        )
        lines_per_file = min(
            MAX_LINES_PER_FILE, math.ceil(lines_per_chunk / files_per_chunk)
        )
        lines.write.option("maxRecordsPerFile", lines_per_file).parquet(
            landing_dir, mode="append"
        )
        return cls(spark, landing_dir, files_per_chunk)

    def stream(self) -> DataFrame:
        """Read the lines as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schemas.TEXT_LINES)
        return reader.option("maxFilesPerTrigger", self.files_per_chunk).parquet(
            self.folder
        )

    def arrived(self) -> DataFrame:
        """Read all lines landed so far as a batch DataFrame."""
        return self.spark.read.schema(schemas.TEXT_LINES).parquet(self.folder)


def process_available_chunks(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available, uncommitted micro-batch, then stop.

    On restart, Spark replays an interrupted micro-batch with the same batch ID and rows.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def write_once(df: DataFrame, target: str) -> bool:
    """Write a DataFrame to ``target`` atomically. Return False without writing if it already exists."""
    spark = df.sparkSession
    if storage.exists(spark, target):
        return False
    with storage.publishing(spark, target) as staging_path:
        df.write.parquet(staging_path)
    return True
