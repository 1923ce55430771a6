"""Running counts of export lines by outcome, for monitoring a long-running import."""

from pyspark.sql import DataFrame, SparkSession

from placewright.frames import with_sql_columns, aggregate_by
from placewright.operators.selection import with_outcome
from placewright.session import settings
from placewright.sources.geojson import parse_lines
from placewright.storage import list_partition_numbers
from placewright.streaming.chunks import Landing, process_available_chunks, write_once

_COUNTS_SCHEMA = (
    "region string, outcome string, n_lines bigint, n_bytes bigint, last_line_id bigint"
)

# Lines are aggregated map-side, so the state is a few rows per region regardless of input volume.
_STATE_PARTITIONS = 2


def count_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines and bytes per region and ``outcome``: blank, malformed, or the selection result."""
    return aggregate_by(
        with_outcome(
            parse_lines(with_sql_columns(lines, n_bytes="octet_length(line)"))
        ),
        ["region", "outcome"],
        n_lines="count(*)",
        n_bytes="sum(n_bytes)",
        last_line_id="max(line_id)",
    )


def update_funnel(landing: Landing, work: str) -> None:
    """Aggregate pending micro-batches into Spark's state store and publish the totals after each."""

    def publish_counts(counts: DataFrame, batch_id: int) -> None:
        if not write_once(counts, f"{work}/counts/chunk={batch_id}"):
            # Force evaluation: the state store commits a micro-batch only after its rows are consumed.
            counts.write.format("noop").mode("append").save()

    with settings(
        landing.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        process_available_chunks(
            count_outcomes(landing.stream()),
            f"{work}/checkpoint",
            publish_counts,
            "complete",
        )


def read_funnel(spark: SparkSession, work: str) -> DataFrame:
    """Read the most recently published totals."""
    latest_batch_ids = list_partition_numbers(spark, f"{work}/counts", "chunk")[-1:]
    return spark.read.schema(_COUNTS_SCHEMA).parquet(
        *(f"{work}/counts/chunk={batch_id}" for batch_id in latest_batch_ids)
    )
