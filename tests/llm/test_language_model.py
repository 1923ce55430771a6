import math
import random

import numpy as np
import pytest

from placewright.llm import queries
from placewright.llm.language_model import fit_language_model, score_fluency
from placewright.llm.window_network import N_SYMBOLS, ForwardPass, initialise_weights
from tests.llm.support import (
    collect_sorted_rows,
    column,
    make_documents,
    sort_rows,
    stored,
    with_conflicting_columns,
)
from tests.support.rows import collect_records


def paired_words(seed, num_pairs=200):
    """Generate synthetic text of left/right word pairs in which each word determines the other."""
    return " ".join(
        f"left{n} right{n}" for n in random.Random(seed).choices(range(20), k=num_pairs)
    )


@pytest.fixture(scope="module")
def language_model(spark):
    return fit_language_model(
        make_documents(spark, map(paired_words, range(1200))), parts=2, epochs=2
    )


@pytest.fixture(scope="module")
def weights():
    initial_weights = initialise_weights(np.arange(N_SYMBOLS), seed=0)
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.3, len(initial_weights)
    ).astype(np.float32)


def test_output_distribution_is_normalised_and_independent_of_masked_symbol(weights):
    windows = np.tile([5, 900, 0, 77, 3000], (N_SYMBOLS, 1))
    windows[:, 2] = np.arange(N_SYMBOLS)
    prediction = ForwardPass(weights, windows.ravel(), 5 * np.arange(N_SYMBOLS) + 2)
    assert np.exp(prediction.log_probabilities).sum() == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    sequence = rng.integers(0, 200, 40) * 20
    positions = np.arange(2, 38)
    gradient = ForwardPass(weights, sequence, positions).gradient()
    for step in rng.normal(0, 1e-3, (5, len(weights))).astype(np.float32):
        log_probs_plus, log_probs_minus = (
            ForwardPass(weights + delta, sequence, positions).log_probabilities
            for delta in (step, -step)
        )
        assert (log_probs_minus - log_probs_plus).sum() / 2 == pytest.approx(
            gradient @ step, abs=2e-4
        )


def test_predicts_tokens_from_bidirectional_context(spark, language_model):
    fluent_text = paired_words(5000)
    shuffled_text = " ".join(random.Random(0).sample(fluent_text.split(), 400))
    perplexities = column(
        score_fluency(
            make_documents(spark, [fluent_text, shuffled_text]), language_model
        ),
        "pseudo_perplexity",
    )
    # A unidirectional model could not achieve a perplexity below sqrt(20).
    assert perplexities[0] < 1.5 and perplexities[1] > 40


def test_handles_edge_case_rows_and_conflicting_columns(spark, language_model):
    rows = [
        (1, None),
        (2, ""),
        (None, "never seen"),
        (3, "left1 right1"),
        (3, "left1 right1"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, (4, paired_words(1, 60_000))]), "n_tokens part"
    )
    actual = collect_records(score_fluency(docs.coalesce(1), language_model))
    expected_counts = [(1, 0), (2, 0), (None, 2), (3, 2), (3, 2), (4, 120_000)]
    assert collect_sorted_rows(actual, "doc_id", "n_tokens", "part") == sort_rows(
        (*row, "mine") for row in expected_counts
    )
    log_likelihoods = column(actual, "pseudo_log_likelihood")
    assert (
        log_likelihoods[1] == log_likelihoods[2] == 0
        and column(actual, "pseudo_perplexity")[1] is None
    )
    assert -math.inf < log_likelihoods[None] < log_likelihoods[3] < 0
    single_doc_scores = column(
        score_fluency(make_documents(spark, rows[3:4]), language_model),
        "pseudo_log_likelihood",
    )
    assert single_doc_scores[3] == pytest.approx(log_likelihoods[3], abs=1e-4)


def test_scores_out_of_vocabulary_tokens(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["a a a b b c d", None, (None, "a e")]), "part"
    )
    model = fit_language_model(docs, lexicon_size=2, parts=1)
    assert len(model.lexicon.tokens) == 2
    assert (
        -math.inf < column(score_fluency(docs, model), "pseudo_log_likelihood")[0] < 0
    )


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    model = fit_language_model(empty_df, parts=1)
    assert collect_records(score_fluency(empty_df, model)) == []
    assert (
        column(
            score_fluency(make_documents(spark, ["word"]), model), "pseudo_perplexity"
        )[0]
        > 1000
    )


def test_query_scores_every_document(run, data_dir):
    log_likelihoods = column(run(queries.fluency_scores), "pseudo_log_likelihood")
    assert set(log_likelihoods) == {
        row["doc_id"] for row in stored(data_dir, "documents")
    }
    assert all(
        -math.inf < log_likelihood < 0 for log_likelihood in log_likelihoods.values()
    )
