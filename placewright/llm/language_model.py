"""Fluency scoring with masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

The model is trained on every token in the corpus, with a vocabulary built from exact token counts.
Each partition trains a replica of the window network on its own rows, and the replicas' weights are
averaged after each of a few rounds. Frequent tokens get dedicated symbols. The rest share a symbol
per suffix bucket and split its probability according to their counts.
"""

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, expr, try_divide

from placewright.frames import with_sql_columns, aggregate_by
from placewright.llm.documents import (
    TEXT_HASH,
    staging,
    to_utf8_bytes,
    with_struct_fields,
)
from placewright.llm.training import find_min_count_threshold
from placewright.llm.window_network import (
    CONTEXT_RADIUS,
    N_SYMBOLS,
    ForwardPass,
    initialise_weights,
)
from placewright.llm.words import (
    PUNCTUATION_BYTE_CLASSES,
    chunks,
    offsets_to_segment_ids,
    pad_segments,
    tokenize_words,
)
from placewright.storage import materialise

_SUFFIX_BUCKETS = 1024
_BOUNDARY_SYMBOL = N_SYMBOLS - 1
_N_DEDICATED_SYMBOLS = _BOUNDARY_SYMBOL - _SUFFIX_BUCKETS
_BATCH_TOKENS = 4096
_CHUNKS_PER_COUNT = 48
_WEIGHT_BLOCKS = 256


class Lexicon(NamedTuple):
    """Known tokens in descending frequency order, with each token's log probability given its symbol."""

    tokens: pd.Index
    log_shares: np.ndarray
    unknown_log_shares: np.ndarray

    def symbols(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its log probability given that symbol."""
        ranks = self.tokens.get_indexer(tokens)
        suffixes = tokens & (_SUFFIX_BUCKETS - 1)
        log_shares = self.unknown_log_shares[suffixes]
        is_known = ranks >= 0
        log_shares[is_known] = self.log_shares[ranks[is_known]]
        return _to_symbols(ranks, suffixes), log_shares


class LanguageModel(NamedTuple):
    lexicon: Lexicon
    weights: np.ndarray


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word and punctuation hashes, with the suffix bucket in the low bits, and each text's offsets."""
    words = tokenize_words(texts, PUNCTUATION_BYTE_CLASSES)
    return (
        words.hashes * _SUFFIX_BUCKETS | words.endings(3) & (_SUFFIX_BUCKETS - 1)
    ).view(np.int64), words.bounds


def _to_symbols(ranks: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return np.where(
        (ranks >= 0) & (ranks < _N_DEDICATED_SYMBOLS),
        ranks,
        _N_DEDICATED_SYMBOLS + suffixes,
    )


def _interleave_batches(positions: np.ndarray) -> Iterator[np.ndarray]:
    """Split positions into interleaved mini-batches, so that every batch mixes all texts in a chunk."""
    n_batches = -(-len(positions) // _BATCH_TOKENS)
    return (positions[offset::n_batches] for offset in range(n_batches))


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_chunks = (
            _tokens(chunk)[0] for chunk in chunks(batch["text"] for batch in batches)
        )
        for chunk_group in batched(token_chunks, _CHUNKS_PER_COUNT):
            yield pa.record_batch(
                list(np.unique(np.concatenate(chunk_group), return_counts=True)),
                ["token", "n"],
            )

    return aggregate_by(
        texts.mapInArrow(count_partition, "token bigint, n bigint"),
        ["token"],
        n="sum(n)",
    )


def _build_lexicon(counts: DataFrame, max_size: int) -> tuple[Lexicon, np.ndarray]:
    """Return the lexicon and symbol counts. Tokens beyond ``max_size`` use their suffix bucket's mean count."""
    min_count = find_min_count_threshold(counts, max_size)
    head = (
        counts.where(f"n >= {min_count}")
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    tail = with_sql_columns(
        counts.where(f"n < {min_count}"), ending=f"token & {_SUFFIX_BUCKETS - 1}"
    )
    # Smooth the counts by starting each suffix bucket with one occurrence of an unseen token.
    tail_counts = np.ones(_SUFFIX_BUCKETS)
    tail_distinct = np.ones(_SUFFIX_BUCKETS)
    for suffix, n, n_distinct in aggregate_by(
        tail, ["ending"], n="sum(n)", tokens="count(*)"
    ).collect():
        tail_counts[suffix] += n
        tail_distinct[suffix] += n_distinct

    tokens = head["token"].to_numpy()
    n = head["n"].to_numpy()
    symbols = _to_symbols(np.arange(len(tokens)), tokens & (_SUFFIX_BUCKETS - 1))
    suffix_symbols = np.arange(_N_DEDICATED_SYMBOLS, _BOUNDARY_SYMBOL)
    symbol_counts = np.bincount(
        np.append(symbols, suffix_symbols), np.append(n, tail_counts), N_SYMBOLS
    )
    unknown_log_shares = np.log(
        tail_counts / tail_distinct / symbol_counts[suffix_symbols]
    )
    return (
        Lexicon(
            pd.Index(tokens), np.log(n / symbol_counts[symbols]), unknown_log_shares
        ),
        symbol_counts,
    )


def _train_and_average(
    texts: DataFrame, model: LanguageModel, learning_rate: float
) -> LanguageModel:
    """Run AdaGrad on each partition and average the resulting models, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.weights.copy()
        sum_squared_gradients = np.ones_like(model.weights)
        n_tokens = 0
        for chunk in chunks(batch["text"] for batch in batches):
            tokens, offsets = _tokens(chunk)
            sequence, positions = pad_segments(
                model.lexicon.symbols(tokens)[0],
                offsets,
                CONTEXT_RADIUS,
                _BOUNDARY_SYMBOL,
            )
            n_tokens += len(tokens)
            for batch in _interleave_batches(positions):
                gradient = ForwardPass(weights, sequence, batch).gradient()
                sum_squared_gradients += gradient * gradient
                weights -= gradient * learning_rate / np.sqrt(sum_squared_gradients)
        if n_tokens:
            blocks = pa.array(np.array_split(weights, _WEIGHT_BLOCKS))
            yield pa.record_batch(
                [np.arange(len(blocks)), np.full(len(blocks), float(n_tokens)), blocks],
                ["block", "seen", "weights"],
            )

    replicas = texts.mapInArrow(
        train_partition, "block bigint, seen double, weights array<float>"
    )
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(col("weights")), col("seen")), "float32"
    )
    blocks = (
        replicas.groupBy("block")
        .agg(weighted_mean.alias("weights"))
        .toArrow()
        .sort_by("block")["weights"]
    )
    return (
        model._replace(weights=blocks.combine_chunks().flatten().to_numpy())
        if len(blocks)
        else model
    )


def fit_language_model(
    docs: DataFrame,
    lexicon_size: int = 1 << 18,
    parts: int = 4,
    epochs: int = 1,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens in ``docs`` for the given number of ``epochs``.

    Documents are hashed into ``parts`` shards, and the weights are averaged after each shard. The
    model has a fixed size: the network, plus exact within-symbol probabilities for up to
    ``lexicon_size`` tokens. As with any parallel gradient descent, the weights depend slightly on how
    the input is partitioned. Null and empty texts are ignored, duplicate rows count each time, and
    empty input produces a uniform model.
    """
    texts = docs.select(
        to_utf8_bytes().alias("text"),
        expr(f"pmod(xxhash64(doc_id, {TEXT_HASH}), {parts}) AS part"),
    )
    with staging(docs.sparkSession):
        lexicon, symbol_counts = _build_lexicon(
            materialise(_count_tokens(texts.select("text"))), lexicon_size
        )
    model = LanguageModel(lexicon, initialise_weights(symbol_counts, seed))
    for step in range(parts * epochs):
        model = _train_and_average(
            texts.where(f"part = {step % parts}").select("text"),
            model,
            learning_rate / (1 + step),
        )
    return model


def score_fluency(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, the total ``pseudo_log_likelihood`` and the per-token ``pseudo_perplexity``.

    Each token is predicted from the two tokens on either side, and context windows never cross
    document boundaries. There is no shuffle, so ids, duplicate rows and text length need no special
    handling. Null or empty texts have no tokens, a log-likelihood of 0 and a null perplexity. Empty
    input produces empty output. The added columns overwrite input columns with the same names.
    """

    @arrow_udf("struct<n_tokens: bigint, total: double>")
    def compute_log_likelihood(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches):
            tokens, offsets = _tokens(chunk)
            symbols, log_shares = model.lexicon.symbols(tokens)
            sequence, positions = pad_segments(
                symbols, offsets, CONTEXT_RADIUS, _BOUNDARY_SYMBOL
            )
            log_probs = np.zeros(len(sequence))
            for batch in _interleave_batches(positions):
                prediction = ForwardPass(model.weights, sequence, batch)
                log_probs[prediction.positions] = prediction.log_probabilities
            totals = np.bincount(
                offsets_to_segment_ids(offsets),
                log_probs[positions] + log_shares,
                len(chunk),
            )
            yield pa.StructArray.from_arrays(
                [np.diff(offsets), totals.astype(float)], ["n_tokens", "total"]
            )

    def build_columns(score: Column) -> dict[str, Column]:
        return {
            "n_tokens": score.n_tokens,
            "pseudo_log_likelihood": score.total,
            "pseudo_perplexity": exp(-try_divide(score.total, score.n_tokens)),
        }

    return with_struct_fields(
        docs, compute_log_likelihood(to_utf8_bytes()), build_columns
    )
