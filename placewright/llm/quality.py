"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from placewright.llm.documents import to_utf8_bytes, with_struct_fields
from placewright.llm.training import FEATURES, SparseRows, SparseWeights, fit_on_sample
from placewright.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    chunks,
    offsets_to_segment_ids,
    tokenize_words,
)


class FtrlParams(NamedTuple):
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta``, L1 and L2 penalties, and epochs."""

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.001
    epochs: int = 3


class QualityModel(NamedTuple):
    weights: SparseWeights
    intercept: float


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Return the square roots of unigram and bigram relative frequencies, giving rows of unit L2 norm.

    A run of punctuation counts as a word. All trigrams whose first and last words match share one
    extra feature, so repetition is detected regardless of which word is repeated.
    """
    words = tokenize_words(texts, PUNCTUATION_BYTE_CLASSES)
    rows = offsets_to_segment_ids(words.bounds)
    repeat_rows = rows[2:][
        (words.hashes[2:] == words.hashes[:-2]) & (rows[2:] == rows[:-2])
    ]
    hashes = np.concatenate(
        [words.hashes, words.ngrams(2), np.zeros(len(repeat_rows), np.uint64)]
    )
    counts = SparseRows.counting(
        len(texts), np.concatenate([rows, rows, repeat_rows]), hashes
    )
    totals = np.bincount(counts.rows, counts.values)
    return counts._replace(
        values=np.sqrt(counts.values / totals[counts.rows], dtype=np.float32)
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _fit_ftrl(batches: list[pa.Array], labels: np.ndarray, ftrl: FtrlParams) -> tuple:
    """Return the active features, their weights and the intercept, which is fitted as the last feature."""
    examples = []
    for matrix in map(_extract_features, chunks(batches)):
        for start, end in pairwise(
            np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
        ):
            examples.append((matrix.features[start:end], matrix.values[start:end]))
    z = np.zeros(FEATURES + 1)
    grad_sq_sums = np.zeros(FEATURES + 1)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (z.clip(-ftrl.l1, ftrl.l1) - z) / (
            (ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2
        )

    for (features, values), label in list(zip(examples, labels)) * ftrl.epochs:
        features = np.append(features, FEATURES)
        values = np.append(values, 1.0)
        z_i, n_i = z[features], grad_sq_sums[features]
        weights = compute_weights(z_i, sqrt_n := np.sqrt(n_i))
        gradient = (_sigmoid(weights @ values) - label) * values
        grad_sq_sums[features] = n_i = n_i + gradient**2
        z[features] = z_i + gradient - (np.sqrt(n_i) - sqrt_n) / ftrl.alpha * weights

    active = np.append(np.flatnonzero(np.abs(z[:-1]) > ftrl.l1), FEATURES)
    weights = compute_weights(z[active], np.sqrt(grad_sq_sums[active]))
    return active[:-1], weights[:-1], float(weights[-1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Fit the classifier on ``labels``, which has ``doc_id`` and ``label`` (1 for good text, 0 for bad).

    The training sample is limited to ``max_examples`` whole documents and ``max_bytes`` of text.
    Features come from the text only. Null ids and other label values are ignored, rows are
    deduplicated, and an id with both labels is treated as 1. With no training examples, the model
    scores every text 0.5.
    """
    features, values, intercept = fit_on_sample(
        docs,
        labels.filter("label IN (0, 1)"),
        lambda batches, sample_labels: _fit_ftrl(batches, sample_labels, ftrl),
        max_examples,
        max_bytes,
    )
    return QualityModel(SparseWeights(features, values), intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Each text is scored independently, in full and without a shuffle, regardless of its id, duplicates
    or length. Null or empty text is scored from the intercept alone. Empty input returns an empty
    result, and the added columns overwrite input columns of the same names.
    """

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.weights.dense()
        for texts in chunks(batches):
            yield pa.array(
                _sigmoid(_extract_features(texts).dot(weights) + model.intercept)
            )

    return with_struct_fields(
        docs,
        predict_probability(to_utf8_bytes()),
        lambda p: {"score": p, "predicted": (p >= 0.5).cast("int")},
    )
