from placewright.llm import queries
from placewright.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    collect_sorted_rows,
    column,
    make_documents,
    sort_rows,
    run_duckdb_query,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, collect_records

BANNER = "Subscribe to our newsletter"


def test_query_matches_reference_sql(run, data_dir):
    assert_same_rows(
        run(queries.deduplicated_lines),
        run_duckdb_query(data_dir, queries.DEDUPLICATED_LINES_SQL),
    )


def test_keeps_duplicate_line_only_in_last_document(spark):
    texts = [
        f"one\n{BANNER}\n\ntwo\n",
        f" \t{BANNER.upper()}\r\n{BANNER}",
        f"{BANNER}\nthree\n{BANNER}",
    ]
    actual = collect_sorted_rows(
        drop_repeated_lines(make_documents(spark, texts)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )
    assert actual == [(0, "one\n\ntwo\n", 5, 1), (1, "", 2, 2), (2, texts[2], 3, 0)]


def test_dedup_keys_count_code_points_and_normalise_only_ascii(spark):
    short_line = "😀" * 19
    long_line = "😀" * 20
    accented_line = "é" * 20
    texts = (
        [short_line] * 3
        + [long_line] * 3
        + [accented_line, accented_line.upper(), f"\xa0{accented_line}", accented_line]
    )
    dropped_counts = column(
        drop_repeated_lines(make_documents(spark, texts)), "n_dropped"
    )
    assert sorted(doc_id for doc_id in dropped_counts if dropped_counts[doc_id]) == [
        3,
        4,
    ]


def test_document_frequency_counts_only_distinct_non_null_ids(spark):
    rows = [
        (1, f"{BANNER}\n{BANNER}"),
        (1, BANNER),
        (2, BANNER),
        (2, BANNER),
        (None, BANNER),
    ]
    assert collect_sorted_rows(
        drop_repeated_lines(make_documents(spark, rows)), "doc_id", "text"
    ) == sort_rows(rows)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_lines = [f"line {n}" for n in range(30_000)]
    long_text = "\n".join(f"{line}\n{BANNER}" for line in unique_lines)
    rows = [
        (1, long_text),
        (2, BANNER),
        (2, BANNER),
        (2, "other"),
        (3, BANNER),
        (None, BANNER),
        (4, None),
        (5, ""),
    ]
    actual = collect_records(
        drop_repeated_lines(
            with_conflicting_columns(
                make_documents(spark, rows), "line text_hash n_lines"
            )
        )
    )
    expected = [
        (1, "\n".join(unique_lines), 60_000),
        (2, "", 1),
        (2, "", 1),
        (2, "other", 1),
        (3, BANNER, 1),
    ]
    assert collect_sorted_rows(actual, "doc_id", "text", "n_lines") == sort_rows(
        [*expected, (None, "", 1), (4, None, 1), (5, "", 1)]
    )
    assert set(collect_sorted_rows(actual, "line", "text_hash")) == {("mine", "mine")}


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_documents(spark, [])).count() == 0
