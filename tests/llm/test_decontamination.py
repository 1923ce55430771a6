import pytest

from placewright.llm import queries
from placewright.llm.decontamination import flag_contamination
from tests.llm.support import (
    collect_sorted_rows,
    column,
    make_documents,
    random_text,
    make_df,
    sort_rows,
    stored,
    with_conflicting_columns,
)

# The benchmark questions are synthetic.
TEMPLATE = (
    "{0} buys {2} {4} of flour and gives {3} {5} to {1}, who bakes bread for the market."
    " How much of the {6} {4} does {7} have left after that?"
)
QUESTION = TEMPLATE.format("Alice", "Bob", 12, 5, "kg", "kg", 12, "Alice")


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def test_query_flags_exactly_the_documents_containing_benchmark_items(run, data_dir):
    benchmark = column(stored(data_dir, "benchmark"), "text", "item_id")
    expected = {
        row["doc_id"]: [
            item_id
            for item_id, text in sorted(benchmark.items())
            if text in row["text"]
        ]
        for row in stored(data_dir, "documents")
    }
    assert (
        any(expected.values())
        and column(run(queries.benchmark_leaks), "item_ids") == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_reparameterised_matches_require_consistent_substitutions(
    spark, broadcast_bytes
):
    cases = {
        QUESTION: (True, False),
        QUESTION.lower(): (True, False),
        QUESTION.upper().replace(" ", " \n"): (True, False),
        QUESTION.replace("bakes", "really makes"): (True, False),
        QUESTION.replace("does Alice", "does Bob"): (True, False),
        TEMPLATE.format(
            "Zoë", "Imran", "3.5", "two", "pounds", "pounds", "3.5", "Zoë"
        ): (True, True),
        TEMPLATE.format("Bob", "Alice", "1,200", 7, "g", "g", "1,200", "Bob"): (
            True,
            True,
        ),
        TEMPLATE.format("Zoë", "Imran", 8, 2, "kg", "kg", 8, "Imran"): (False, False),
        TEMPLATE.format("Zoë", "Zoë", 8, 2, "kg", "kg", 8, "Zoë"): (False, False),
        TEMPLATE.format("Zoë", "Imran", 8, 2, "kg", "kg", 9, "Zoë"): (False, False),
        TEMPLATE.format("Zoë", "Imran", 8, 2, "kg", "hours", 8, "Zoë"): (False, False),
        "who bakes bread for the market. How much of the": (False, False),
    }
    docs = make_documents(
        spark, [f"{random_text(1, 30)} {text} {random_text(2, 30)}" for text in cases]
    )
    flagged_df = flag_contamination(
        docs, items(spark, [(7, QUESTION)]), broadcast_bytes=broadcast_bytes
    )
    actual = sorted(
        collect_sorted_rows(flagged_df, "doc_id", "contaminated", "reparameterised")
    )
    assert dict(zip(cases, (row[1:] for row in actual))) == cases


def test_short_and_placeholder_only_items_require_close_match(spark):
    benchmark = items(
        spark,
        enumerate(
            ["Which river flows through Vienna?", "2 3 5 7 11 13 17 19 23", "Why not?"]
        ),
    )
    texts = [
        "which river flows through Cairo",
        "1 2 3 4 5 6 7 8 9",
        "2, 3, 5, 7, 11, 13, 17, 19, 23",
        "Why not?",
    ]
    actual = column(
        flag_contamination(make_documents(spark, texts), benchmark), "item_ids"
    )
    assert actual == {0: [0], 1: [], 2: [1], 3: []}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    null_id_text = random_text(3, 20)
    benchmark = items(
        spark,
        [
            (7, QUESTION),
            (7, QUESTION),
            (8, QUESTION),
            (9, None),
            (10, ""),
            (None, null_id_text),
        ],
    )
    rows = [
        (1, None),
        (2, ""),
        (None, QUESTION),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (4, null_id_text),
    ]
    docs = make_documents(
        spark, [*rows, (5, f"{random_text(4, 100_000)} {'1.' * 50_000} {QUESTION}")]
    )
    flagged_df = flag_contamination(
        with_conflicting_columns(docs, "window item_id contaminated"),
        with_conflicting_columns(benchmark, "doc_id"),
    )
    contaminated_rows = [(doc_id, True, [7, 8]) for doc_id in (None, 3, 3, 5)] + [
        (4, True, [])
    ]
    expected = contaminated_rows + [(doc_id, False, []) for doc_id in (1, 2, 3)]
    assert collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "item_ids", "item_id"
    ) == sort_rows((*row, "mine") for row in expected)


def test_handles_empty_input(spark):
    assert (
        flag_contamination(
            make_documents(spark, []), items(spark, [(1, QUESTION)])
        ).count()
        == 0
    )
    assert column(
        flag_contamination(make_documents(spark, [QUESTION]), items(spark, [])),
        "contaminated",
    ) == {0: False}
