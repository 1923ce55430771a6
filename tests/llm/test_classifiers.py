import random
import zlib

import numpy as np
import pytest

from placewright.llm import queries
from placewright.llm.quality import fit_quality_model, score_quality
from placewright.llm.toxicity import fit_severity_model, score_toxicity
from placewright.llm.training import fit_on_sample, find_min_count_threshold
from tests.llm.support import (
    LABELS_SCHEMA,
    collect_sorted_rows,
    column,
    make_documents,
    random_text,
    make_df,
    sort_rows,
    stored,
    with_conflicting_columns,
)
from tests.support.rows import collect_records

# Synthetic placeholders for insults of severity grades 1 to 3.
INSULTS = {1: ["blorp", "snerk"], 2: ["grawk", "fustle"], 3: ["vrax", "skullion"]}


def graded_text(seed, length=40):
    return f"{random_text(seed, length, 300)} {random.Random(seed).choice(INSULTS.get(seed % 4, ['hello']))}!"


@pytest.fixture(scope="module")
def severity_model(spark):
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 4) for n in range(400)])
    return fit_severity_model(
        make_documents(spark, map(graded_text, range(400))), labels
    )


def test_predicts_quality_for_held_out_documents(run, data_dir):
    actual = run(queries.quality_scores)
    true_labels = column(stored(data_dir, "labels"), "quality")
    assert len(actual) == len(stored(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in actual
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in actual
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.95


def test_training_excludes_held_out_labels(spark, data_dir):
    training_labels = column(
        queries.read_training_labels(spark, data_dir, "quality"), "label"
    )
    assert {zlib.crc32(b"%d" % doc_id) % 3 for doc_id in training_labels} == {0, 2}


def test_quality_scoring_handles_edge_case_rows(spark):
    # The low-quality texts are synthetic and deliberately corrupted.
    texts = [
        (
            random_text(n, 50, 200)
            if n % 2
            else random_text(n, 50, 200).replace(" ", "$$$ ")
        )
        for n in range(80)
    ]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, n % 2) for n in range(80)] + [(0, None), (None, 1), (2, 7)],
    )
    model = fit_quality_model(
        with_conflicting_columns(make_documents(spark, texts), "label size"), labels
    )
    long_text = random_text(1, 100_000, 200)
    rows = [
        (1, None),
        (2, ""),
        (None, texts[0]),
        (3, texts[1]),
        (3, texts[1]),
        (4, long_text),
    ]
    actual = collect_records(
        score_quality(
            with_conflicting_columns(make_documents(spark, rows), "score label"), model
        )
    )
    assert collect_sorted_rows(actual, "doc_id", "text", "label") == sort_rows(
        (*row, "mine") for row in rows
    )
    scores = column(actual, "score")
    assert (
        scores[None] < 0.1
        and min(scores[3], scores[4]) > 0.5
        and 0 < scores[1] == scores[2] < 1
    )


def test_models_handle_empty_and_single_class_training_data(spark):
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, ["a", None])
    labels = make_df(spark, LABELS_SCHEMA, [])
    quality_model = fit_quality_model(empty_df, labels)
    toxicity_model = fit_severity_model(docs, labels)
    assert (
        collect_sorted_rows(score_quality(docs, quality_model), "score", "predicted")
        == [(0.5, 1)] * 2
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, toxicity_model), "severity", "toxic")
        == [(0.0, False)] * 2
    )
    assert (
        collect_records(
            score_toxicity(score_quality(empty_df, quality_model), toxicity_model)
        )
        == []
    )
    constant_model = fit_severity_model(
        docs, make_df(spark, LABELS_SCHEMA, [(0, 2), (1, 2)])
    )
    assert (
        collect_sorted_rows(score_toxicity(docs, constant_model), "severity", "toxic")
        == [(2.0, True)] * 2
    )


def test_training_on_blank_texts_learns_only_base_rate(spark):
    docs = make_documents(spark, [None, "", " ", ""])
    labels = make_df(spark, LABELS_SCHEMA, enumerate([0, 0, 0, 1]))
    assert column(score_toxicity(docs, fit_severity_model(docs, labels)), "severity")[
        0
    ] == pytest.approx(0.25)
    assert len(fit_quality_model(docs, labels).weights.features) == 0


def test_sample_is_bounded_untruncated_and_independent_of_partitioning(spark):
    def capture_sample(batches, labels):
        return [
            text for batch in batches for text in batch.to_pylist()
        ], labels.tolist()

    docs = make_documents(
        spark, [(n, f"text {n:05}") for n in range(50)] * 2 + [(50, "x" * 2000)]
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, label) for n in range(51) for label in (0, n)]
    )
    sampled_texts, sampled_labels = fit_on_sample(
        docs, labels, capture_sample, 20, 1000
    )
    assert len(set(sampled_texts)) == 20 and sampled_texts == [
        b"text %05d" % label for label in sampled_labels
    ]
    assert fit_on_sample(docs.repartition(7), labels, capture_sample, 20, 75) == (
        sampled_texts[:7],
        sampled_labels[:7],
    )


def test_min_count_threshold_respects_entry_limit(spark):
    counts = make_df(spark, "n bigint", [(9,), (5,), (5,), (1,)])
    assert [find_min_count_threshold(counts, limit) for limit in (0, 2, 3, 4)] == [
        10,
        6,
        2,
        1,
    ]


def test_predicts_severity_for_unseen_texts(spark, severity_model):
    unseen_docs = make_documents(spark, [(n, graded_text(n)) for n in range(400, 600)])
    actual = collect_records(score_toxicity(unseen_docs, severity_model))
    assert (
        severity_model.grades.tolist() == [0, 1, 2, 3]
        and (np.diff(severity_model.thresholds) > 0).all()
    )
    assert max(abs(row["severity"] - row["doc_id"] % 4) for row in actual) < 0.25
    assert all(row["toxic"] == (row["doc_id"] % 4 > 0) for row in actual)


def test_toxicity_scoring_handles_edge_case_rows(spark, severity_model):
    rows = [(1, None), (2, ""), (None, "VRAX"), (5, "grawk"), (5, "grawk")]
    rows += [(n, graded_text(n, 100_000)) for n in (3, 4)]
    actual = collect_records(
        score_toxicity(
            with_conflicting_columns(make_documents(spark, rows), "toxic label"),
            severity_model,
        )
    )
    expected = [(doc_id, doc_id in (None, 3, 5), "mine") for doc_id, _ in rows]
    assert collect_sorted_rows(actual, "doc_id", "toxic", "label") == sort_rows(
        expected
    )


def test_detects_toxic_documents_in_held_out_set(run, data_dir):
    true_labels = column(stored(data_dir, "labels"), "toxic")
    held_out_rows = [
        row
        for row in run(queries.toxicity_scores)
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    predictions_by_label = {
        label: [
            row["toxic"] for row in held_out_rows if true_labels[row["doc_id"]] == label
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(predictions_by_label[0]) <= 0.02
        and np.mean(predictions_by_label[1]) >= 0.4
    )
