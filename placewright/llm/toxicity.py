"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980) on hashed words.

A single weight vector maps each text to a margin, and ordered thresholds map the margin to grades:
P(grade above the k-th) = logistic(margin - threshold k). An L1 penalty keeps the weights sparse, so
long non-toxic texts do not accumulate a high score. Weights are non-negative, so padding a toxic
text cannot lower its score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from placewright.llm.documents import to_utf8_bytes, with_struct_fields
from placewright.llm.training import SparseRows, SparseWeights, fit_on_sample
from placewright.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    sizes_to_offsets,
    chunks,
    offsets_to_segment_ids,
    tokenize_words,
)

_SWEEPS = 60
_NEW_WORDS_PER_SWEEP = 128


class SeverityModel(NamedTuple):
    """The ``grades`` in ascending order, the ``thresholds`` between them and the shared weights."""

    weights: SparseWeights
    grades: np.ndarray
    thresholds: np.ndarray


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Return binary bag-of-words features, so a word's contribution is independent of text length."""
    words = tokenize_words(texts, PUNCTUATION_BYTE_CLASSES)
    counts = SparseRows.counting(
        len(texts), offsets_to_segment_ids(words.bounds), words.hashes
    )
    return counts._replace(values=np.ones(len(counts.values), bool))


def _exceedance_probabilities(
    margins: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((margins - thresholds) / 2)


def _build_inverted_index(
    batches: list[pa.Array],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct features, their posting list offsets, and the postings as row indices."""
    matrices = [_extract_features(texts) for texts in chunks(batches)]
    row_offsets = sizes_to_offsets(matrix.n_rows for matrix in matrices)
    packed_keys = [
        m.features.astype(np.int64) << 32 | m.rows + offset
        for m, offset in zip(matrices, row_offsets)
    ]
    packed_keys = np.concatenate(packed_keys)
    packed_keys.sort()
    rows, features = packed_keys.view("<i4").reshape(-1, 2).T
    starts = np.flatnonzero(np.diff(features, prepend=np.int32(-1)))
    return features[starts], np.append(starts, len(rows)), rows.copy()


def _update_thresholds(
    cutpoints: np.ndarray, margins: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Apply a damped Newton step to the finite ``cutpoints``, clipped to preserve their order."""
    p_at_least = _exceedance_probabilities(margins, cutpoints[levels])
    p_above = _exceedance_probabilities(margins, cutpoints[levels + 1])
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    gradient = np.zeros(len(cutpoints))
    curvature = np.full(len(cutpoints), 1e-9)
    for indices, prob, sign in ((levels, p_at_least, 1), (levels + 1, p_above, -1)):
        slope = sign * prob * (1 - prob) / likelihood
        gradient += np.bincount(indices, slope, len(cutpoints))
        curvature += np.bincount(
            indices, np.abs(slope * (slope - 1 + 2 * prob)), len(cutpoints)
        )
    max_step = np.minimum(np.diff(cutpoints) / 3, 1)
    return cutpoints[1:-1] + (-gradient / curvature)[1:-1].clip(
        -max_step[:-1], max_step[1:]
    )


def _coordinate_descent(
    batches: list[pa.Array], labels: np.ndarray, l1: float
) -> tuple:
    """Fit by coordinate-wise Newton steps over the active set and the highest-priority inactive words."""
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return (
            np.zeros(0, int),
            np.zeros(0),
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
        )
    features, offsets, postings = _build_inverted_index(batches)
    cdf = np.bincount(levels).cumsum()[:-1] / len(levels)
    cutpoints = np.concatenate([[-np.inf], np.log(cdf / (1 - cdf)), [np.inf]])
    weights = np.zeros(len(features))
    margins = np.zeros(len(levels))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        p_at_least, p_above = (
            _exceedance_probabilities(margins[rows], cutpoints[levels[rows] + side])
            for side in (0, 1)
        )
        return p_at_least + p_above - 1, p_at_least * (1 - p_at_least) + p_above * (
            1 - p_above
        )

    for _ in range(_SWEEPS):
        gradient = np.add.reduceat(
            compute_derivatives(slice(None))[0].astype(np.float32)[postings],
            offsets[:-1],
        )
        priority = (-gradient - l1) / np.sqrt(np.diff(offsets))
        candidates = np.flatnonzero((priority > 0) & (weights == 0))
        new_words = candidates[
            np.argsort(-priority[candidates], kind="stable")[:_NEW_WORDS_PER_SWEEP]
        ]
        for word in np.concatenate([np.flatnonzero(weights), new_words]):
            rows = postings[offsets[word] : offsets[word + 1]]
            slope, curvature = (part.sum() for part in compute_derivatives(rows))
            step = min(max(-(slope + l1) / (curvature + 1e-9), -weights[word], -1), 1)
            weights[word] += step
            margins[rows] += step
        cutpoints[1:-1] = _update_thresholds(cutpoints, margins, levels)
    return features[weights != 0], weights[weights != 0], grades, cutpoints[1:-1]


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_bytes: int = 64 << 20,
    l1: float = 0.2,
) -> SeverityModel:
    """Fit the model on ``labels``, which has ``doc_id`` and ``label`` (0 is non-toxic, higher is worse).

    The training sample is limited to ``max_examples`` whole documents and ``max_bytes`` of text, and
    the model covers only the grades in that sample. Null ids and labels are ignored, rows are
    deduplicated, and an id with several grades uses the highest. If the sample has a single grade,
    the model always predicts it; if the sample is empty, the model predicts 0.
    """
    features, values, grades, thresholds = fit_on_sample(
        docs,
        labels,
        lambda batches, sample_labels: _coordinate_descent(batches, sample_labels, l1),
        max_examples,
        max_bytes,
    )
    return SeverityModel(SparseWeights(features, values), grades, thresholds)


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the expected grade ``severity``, the probability ``p_toxic`` of a grade above 0, and
    ``toxic``, which is true when ``p_toxic >= 0.5``.

    Each text is scored independently, in full and without a shuffle, regardless of its id, duplicates
    or length. Null or empty text gets the model's minimum severity. Empty input returns an empty
    result, and the added columns overwrite input columns of the same names.
    """

    @arrow_udf("struct<severity: double, p_toxic: double>")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = model.weights.dense()
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        for texts in chunks(batches):
            p_at_least = _exceedance_probabilities(
                _extract_features(texts).dot(weights)[:, None], cutpoints
            )
            grade_probs = p_at_least[:, :-1] - p_at_least[:, 1:]
            fields = [
                (grade_probs * values).sum(axis=1)
                for values in (model.grades, model.grades > 0)
            ]
            yield pa.StructArray.from_arrays(fields, ["severity", "p_toxic"])

    def to_columns(scores: Column) -> dict[str, Column]:
        return {
            "severity": scores.severity,
            "p_toxic": scores.p_toxic,
            "toxic": scores.p_toxic >= 0.5,
        }

    return with_struct_fields(docs, predict_toxicity(to_utf8_bytes()), to_columns)
