"""Queries that run the streaming jobs as a backfill of the stored feature export."""

from pyspark.sql import DataFrame, SparkSession

from placewright import storage
from placewright.operators.categories import RuleBook
from placewright.queries.builds import default_build, overview
from placewright.sources.tables import read_table
from placewright.streaming import funnel, upsert
from placewright.streaming.chunks import Landing
from placewright.streaming.compile import compile_stream


def _prepare_backfill(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[Landing, str]:
    work_dir = storage.new_shared_path(spark, label)
    return (
        Landing.replay(
            read_table(spark, data_dir, "feature_lines"), f"{work_dir}/landing"
        ),
        work_dir,
    )


def compile_places_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile the export in micro-batches and publish the same places as ``compile_places``."""
    landing, work_dir = _prepare_backfill(spark, data_dir, "streamed")
    relation_lines = read_table(spark, data_dir, "relation_lines")
    compile_stream(
        landing,
        relation_lines,
        work_dir,
        f"{work_dir}/places",
        default_build(spark, data_dir),
    )
    return overview(spark, f"{work_dir}/places")


def stream_admission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final per-region counts of accepted lines and of rejected lines by reason."""
    landing, work_dir = _prepare_backfill(spark, data_dir, "funnel")
    funnel.update_funnel(landing, work_dir)
    return funnel.read_funnel(spark, work_dir)


def stream_upsert_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all micro-batches and return the global table of current places."""
    landing, work_dir = _prepare_backfill(spark, data_dir, "current")
    rule_book = RuleBook.from_rules(read_table(spark, data_dir, "category_rules"))
    upsert.upsert_places(landing, rule_book, work_dir)
    return upsert.read_current_places(spark, work_dir)
