"""Helpers for computing document attributes on narrow tables and joining them back to the input rows."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, row_number

from placewright.frames import project
from placewright.session import settings
from placewright.storage import temporary_tables

# Ids may be null or duplicated, so the key includes the text hash. Including the id avoids skew by
# spreading a large group of duplicate texts across all partitions.
KEY = ("doc_id", "text_hash")
TEXT = "coalesce(text, '')"
TEXT_HASH = f"xxhash64({TEXT})"
_KEY_STRUCT = f"struct(doc_id, {TEXT_HASH} AS text_hash)"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``KEY`` columns and ``text``, replacing null text with an empty string."""
    return project(docs, "doc_id", text_hash=TEXT_HASH, text=TEXT)


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, build_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from an expensive ``struct``, evaluating it once per row.

    The struct is wrapped in ``explode`` because Catalyst does not inline expressions across a generator.
    """
    struct_col = temp_column_name()
    with_struct = df.select("*", explode(array(struct)).alias(struct_col))
    return with_struct.withColumns(build_columns(col(struct_col))).drop(struct_col)


def join_document_attributes(
    docs: DataFrame,
    attributes: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``attributes`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives a struct of the document's attributes, which is null for unmatched
    documents. ``attributes`` must have at most one row per ``KEY``. Texts are shuffled only if the
    caller reads them.
    """
    key_col = temp_column_name()
    attrs_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, expr(_KEY_STRUCT))
    keyed_attrs = attributes.select(
        F.struct(*KEY).alias(key_col),
        F.struct(*attributes.drop(*KEY).columns).alias(attrs_col),
    )
    return (
        keyed_docs.join(keyed_attrs, key_col, "left")
        .withColumns(build_columns(col(attrs_col)))
        .drop(key_col, attrs_col)
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``KEY`` in ``keys``, breaking ties on the remaining columns."""
    key_col = temp_column_name()
    rank_col = temp_column_name()
    join_keys = keys.select(F.struct(*KEY).alias(key_col))
    # Match the key types exactly so that the join reuses the window's shuffle of the texts.
    keyed_docs = docs.withColumn(
        key_col, expr(_KEY_STRUCT).cast(join_keys.schema[key_col].dataType)
    )
    window_spec = Window.partitionBy(key_col).orderBy(
        F.struct("*").dropFields("text").cast("string")
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, row_number().over(window_spec)
    ).filter(f"{rank_col} = 1")
    return deduplicated.join(join_keys, key_col, "semi").drop(key_col, rank_col)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a temporary table scope that cleans up each table's shuffle files as soon as it is written."""
    eager_cleanup = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with settings(spark, eager_cleanup), temporary_tables(spark) as persist:
        yield persist
