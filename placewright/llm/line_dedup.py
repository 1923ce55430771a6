"""Line-level deduplication to remove boilerplate shared by many documents."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from placewright.frames import join_aggregate, aggregate_by
from placewright.llm.documents import (
    KEY,
    TEXT,
    select_keyed_texts,
    staging,
    join_document_attributes,
)
from placewright.storage import materialise


def _split_lines() -> Column:
    return split(expr(TEXT), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        *KEY, posexplode(_split_lines()).alias("position", "line")
    )
    stripped = btrim("line", lit(whitespace))
    digest = unhex(md5(translate(stripped, ascii_uppercase, ascii_lowercase)))
    return lines.filter(length(stripped) >= min_length).select(
        *KEY, "position", digest.alias("line_hash")
    )


def _deduplicated_text_columns(dropped: Column) -> dict[str, Column]:
    def remove_dropped_lines(lines: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(lines) - 1), dropped.positions
        )
        return array_join(
            transform(retained_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once, rather than once per retained line.
    deduplicated_text = transform(array(_split_lines()), remove_dropped_lines)[0]
    return {
        "text": when(dropped.isNull(), col("text")).otherwise(deduplicated_text),
        "n_lines": size(_split_lines()).cast("long"),
        "n_dropped": coalesce(array_size(dropped.positions), lit(0)).cast("long"),
    }


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines of ``text`` across documents, and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming ASCII whitespace and
    lower-casing A-Z. A line of at least ``min_length`` code points that occurs under at least
    ``min_documents`` distinct ids is kept only in the document with the largest id, which retains
    every occurrence. The remaining lines keep their order and original text. Only 128-bit line hashes
    are shuffled.

    A null or empty text counts as one empty line and is returned unchanged. Texts are never truncated.
    Rows with the same id count as one document, and all of them are returned. Rows with a null id do
    not count towards ``min_documents`` and never retain a shared line. Empty input produces empty
    output. The added columns overwrite input columns with the same names.
    """
    with staging(docs.sparkSession) as persist:
        lines = materialise(_hash_lines(docs, min_length))
        line_stats = aggregate_by(
            lines,
            ["line_hash"],
            n_documents="count(DISTINCT doc_id)",
            keeper="max(doc_id)",
        )
        shared_lines = line_stats.filter(f"n_documents >= {min_documents}").drop(
            "n_documents"
        )
        dropped_lines = join_aggregate(lines, shared_lines, ["line_hash"]).filter(
            "doc_id IS DISTINCT FROM keeper"
        )
        dropped_positions = persist(
            aggregate_by(dropped_lines, KEY, positions="collect_set(position)")
        )
    return join_document_attributes(docs, dropped_positions, _deduplicated_text_columns)
