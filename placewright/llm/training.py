"""Shared training utilities: hashed sparse features, bounded sampling and frequency thresholds."""

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from placewright.frames import project, aggregate_by
from placewright.llm.documents import KEY, select_keyed_texts, to_utf8_bytes

FEATURE_BITS = 22
FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """A sparse matrix of ``n_rows`` texts by ``FEATURES``, in coordinate (COO) format sorted by row."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, rows: np.ndarray, hashes: np.ndarray
    ) -> "SparseRows":
        """Count feature occurrences per row, using the leading bits of each hash as the feature index."""
        packed_keys = rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(
            np.int64
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        entries = (packed_keys >> FEATURE_BITS, packed_keys & (FEATURES - 1), counts)
        return cls(n_rows, *(part.astype(np.int32) for part in entries))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector."""
        return np.bincount(
            self.rows, weights[self.features] * self.values, self.n_rows
        ).astype(float)


class SparseWeights(NamedTuple):
    """The non-zero weights of a linear model, in the sparse format that is serialised to tasks."""

    features: np.ndarray
    values: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(FEATURES, np.float32)
        weights[self.features] = self.values
        return weights


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[list[pa.Array], np.ndarray], tuple],
    max_examples: int,
    max_bytes: int,
) -> tuple:
    """Run ``fit`` in a single task on the texts and labels of a bounded sample, and return its result.

    ``labels`` has ``doc_id`` and an integer ``label``. Null ids and labels are ignored, and an id with
    several labels uses the maximum. Distinct labelled documents are sampled in hash order, without
    truncation, up to ``max_examples`` documents and ``max_bytes`` of text. The sample and its order
    are independent of partitioning, so a retried task fits the same model.
    """
    texts = select_keyed_texts(docs)
    sample_order = [xxhash64(*KEY), "doc_id"]
    doc_labels = aggregate_by(
        labels.filter("label IS NOT NULL"), ["doc_id"], label="max(label)"
    )
    sizes = project(texts, *KEY, size="octet_length(text)").filter(
        f"size <= {max_bytes}"
    )
    candidates = (
        sizes.distinct()
        .join(doc_labels, "doc_id")
        .orderBy(*sample_order)
        .limit(max_examples)
        .toArrow()
    )
    selected = candidates.filter(
        pa.array(candidates["size"].to_numpy().cumsum() <= max_bytes)
    )
    if not selected.num_rows:
        return fit([], np.zeros(0, int))

    def fit_in_task(batches):
        sample = pa.Table.from_batches(batches)
        model = fit(sample["text"].chunks, sample["label"].to_numpy())
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), list(KEY)
    ).distinct()
    ordered = (
        sample.repartition(1)
        .sortWithinPartitions(*sample_order)
        .select(to_utf8_bytes().alias("text"), "label")
    )
    return pickle.loads(
        ordered.mapInArrow(fit_in_task, "model binary").collect()[0].model
    )


def find_min_count_threshold(counts: DataFrame, limit: int) -> int:
    """Return the smallest threshold such that at most ``limit`` rows of ``counts`` have ``n >= threshold``.

    Used to cap a model's size before collecting it to the driver. Only the histogram of counts is read.
    """
    total_entries = 0
    for n, entries in (
        aggregate_by(counts, ["n"], entries="count(*)")
        .orderBy(desc("n"))
        .take(limit + 1)
    ):
        total_entries += entries
        if total_entries > limit:
            return n + 1
    return 1
