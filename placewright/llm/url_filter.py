"""Rule-based URL filtering, with a character-level likelihood-ratio classifier as the fallback.

One byte-level variable-order Markov model with Witten-Bell smoothing is trained on allowed URLs and
another on blocked URLs. Context length adapts to the available counts. The per-byte log-likelihood
ratio is calibrated into a probability by Platt scaling on held-out URLs (Platt, 1999).
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, expr, when

from placewright.frames import with_sql_columns, aggregate_by
from placewright.functions.text import case_when, quote, named_struct
from placewright.llm.documents import staging, to_utf8_bytes, with_struct_fields
from placewright.llm.training import find_min_count_threshold
from placewright.llm.words import (
    sizes_to_offsets,
    chunks,
    offsets_to_segment_ids,
    pad_segments,
)
from placewright.storage import materialise

# A symbol is a byte value plus one, or the URL boundary marker. Seven symbols are packed into one
# integer, with the earliest in the highest bits.
_SYMBOL_BITS, _EDGE, _LONGEST_CONTEXT = 9, 257, 6
_CALIBRATION_FOLDS = 5
_PRIOR_STRENGTH = 1e-4
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lower-case ``host``, its subdomains and a ``path`` prefix."""

    host: str
    path: str
    blocked: bool


class MarkovModel(NamedTuple):
    """Discounted probabilities per n-gram (``shares``) and backoff weights per context (``escapes``)."""

    shares: pd.Series
    escapes: pd.Series

    @classmethod
    def from_counts(cls, counts: pd.Series) -> "MarkovModel":
        """Build a model from n-gram counts. Pruned probability mass backs off to the shorter context."""
        counts = counts[counts > 0]
        contexts = counts.index.to_numpy() >> _SYMBOL_BITS
        successors = counts.groupby(contexts).agg(["sum", "size"])
        mass = (
            np.maximum(
                successors["sum"], counts.reindex(successors.index, fill_value=0)
            )
            + successors["size"]
        )
        return cls(
            counts / mass.reindex(contexts).to_numpy(), 1 - successors["sum"] / mass
        )

    def probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return the probability of each symbol, given its n-grams from shortest to longest."""
        probability = 1 / _EDGE
        for ngram in ngrams:
            backoff = self.escapes.reindex(
                ngram >> _SYMBOL_BITS, fill_value=1.0
            ).to_numpy()
            probability = (
                self.shares.reindex(ngram, fill_value=0.0).to_numpy()
                + backoff * probability
            )
        return probability


class UrlModel(NamedTuple):
    """A classifier whose odds of blocking are exp(``slope`` * per-byte log-likelihood ratio + ``intercept``)."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float
    intercept: float


def _extract_ngrams(urls: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each byte or end marker, one array per order, and the URL offsets."""
    offsets = sizes_to_offsets(len(url) + 1 for url in urls)
    symbols = np.frombuffer(b" ".join([*urls, b""]), np.uint8).astype(np.int64) + 1
    symbols[offsets[1:] - 1] = _EDGE
    padded, positions = pad_segments(symbols, offsets, _LONGEST_CONTEXT, _EDGE)
    ngrams = [symbols]
    for lag in range(1, _LONGEST_CONTEXT + 1):
        ngrams.append(padded[positions - lag] << _SYMBOL_BITS * lag | ngrams[-1])
    return ngrams, offsets


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Count each n-gram in total (``n``) and in URLs that are blocked, held out, or both."""

    def count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (blocked, held_out), urls in batch.groupby(["blocked", "held_out"])[
                "url"
            ]:
                for chunk in chunks([pa.array(urls)]):
                    ngrams, n = np.unique(
                        np.concatenate(_extract_ngrams(chunk)[0]), return_counts=True
                    )
                    yield pd.DataFrame(
                        {
                            "gram": ngrams,
                            "n": n,
                            "blocked": blocked,
                            "held_out": held_out,
                        }
                    )

    return aggregate_by(
        examples.mapInPandas(
            count_batches, "gram bigint, n bigint, blocked boolean, held_out boolean"
        ),
        ["gram"],
        n="sum(n)",
        blocked="sum(IF(blocked, n, 0))",
        held_out="sum(IF(held_out, n, 0))",
        both="sum(IF(blocked AND held_out, n, 0))",
    )


def _log_likelihood_ratio(
    url: Column, allowed_model: MarkovModel, blocked_model: MarkovModel
) -> Column:
    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches):
            ngrams, offsets = _extract_ngrams(chunk)
            log_ratios = np.log(
                blocked_model.probabilities(ngrams)
                / allowed_model.probabilities(ngrams)
            )
            yield pa.array(
                np.bincount(offsets_to_segment_ids(offsets), log_ratios)
                / np.diff(offsets)
            )

    return score_batches(url)


def _fit_platt_scaling(histogram: pd.DataFrame) -> tuple[float, float]:
    """Fit a logistic regression to the counts per ratio, using Platt's smoothed targets.

    Weak L2 regularisation towards slope 1 and intercept 0 handles underdetermined fits.
    """
    inputs = np.column_stack([histogram["ratio"], np.ones(len(histogram))]).astype(
        float
    )
    n = histogram["n"].to_numpy()
    blocked = histogram["blocked"].to_numpy()
    prior = np.array([1.0, 0.0])
    targets = (
        blocked
        - blocked / (blocked.sum() + 2)
        + (n - blocked) / ((n - blocked).sum() + 2)
    )

    def loss(params: np.ndarray) -> float:
        logits = inputs @ params
        return (
            n @ np.logaddexp(0, logits)
            - targets @ logits
            + _PRIOR_STRENGTH * ((params - prior) ** 2).sum() / 2
        )

    params = prior
    for _ in range(50):
        p = 0.5 + 0.5 * np.tanh(inputs @ params / 2)
        hessian = inputs.T * (n * p * (1 - p)) @ inputs + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(
            hessian, inputs.T @ (n * p - targets) + _PRIOR_STRENGTH * (params - prior)
        )
        params = min(
            (params - step / 4**n_backtracks for n_backtracks in range(8)), key=loss
        )
    return float(params[0]), float(params[1])


def fit_url_model(
    examples: DataFrame, max_grams: int = 500_000, min_count: int = 2
) -> UrlModel:
    """Train a URL classifier on all of ``examples``, which has ``url`` and boolean ``blocked`` columns.

    N-gram counts are exact. N-grams seen fewer than ``min_count`` times are pruned, and that
    threshold is raised as needed to keep at most ``max_grams``. A fifth of the URLs is held out to
    calibrate a model trained on the rest, then included in the final counts. Unlabelled rows are
    ignored, and rows are not deduplicated. Unless both classes are present, the model blocks nothing.
    """
    held_out = expr(f"pmod(xxhash64(url), {_CALIBRATION_FOLDS}) = 0 AS held_out")
    with staging(examples.sparkSession):
        examples = examples.where("blocked IS NOT NULL").select(
            to_utf8_bytes("url").alias("url"), "blocked", held_out
        )
        examples = materialise(examples)
        counts = materialise(_count_ngrams(examples))
        threshold = max(min_count, find_min_count_threshold(counts, max_grams))
        frequent = (
            counts.where(f"n >= {threshold}")
            .toArrow()
            .to_pandas()
            .set_index("gram")
            .sort_index()
        )

        blocked = frequent["blocked"]
        allowed = frequent["n"] - frequent["blocked"]
        train_counts = (
            allowed - (frequent["held_out"] - frequent["both"]),
            blocked - frequent["both"],
        )
        ratio = F.round(
            _log_likelihood_ratio(
                col("url"), *map(MarkovModel.from_counts, train_counts)
            ),
            3,
        )
        scored = examples.where("held_out").select("blocked", ratio.alias("ratio"))
        histogram = aggregate_by(
            scored, ["ratio"], n="count(*)", blocked="count_if(blocked)"
        ).toArrow()
    slope, intercept = _fit_platt_scaling(histogram.sort_by("ratio").to_pandas())
    intercept = intercept if blocked.any() and allowed.any() else -np.inf
    return UrlModel(
        MarkovModel.from_counts(allowed),
        MarkovModel.from_counts(blocked),
        slope,
        intercept,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_condition(rule: Rule) -> str:
        return f"endswith('.' || host, {quote('.' + rule.host)}) AND startswith(path, {quote(rule.path)})"

    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.blocked),
        reverse=True,
    )
    branches = [
        (
            match_condition(rule),
            named_struct(rule=quote(rule.host + rule.path), blocked=str(rule.blocked)),
        )
        for rule in ordered
    ]
    return expr(
        case_when(
            *branches,
            ("true", named_struct(rule="string(NULL)", blocked="boolean(NULL)")),
        )
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule``, the model's ``p_block``, and
    the ``verdict``: ``allow`` or ``block`` from the matching rule, falling back to the model.

    The host follows the first ``://`` and has A-Z lower-cased. The longest rule takes precedence,
    with ties broken by longer host, then in favour of blocking. If ``model`` is omitted, one is
    trained on ``pages`` labelled by the rules. The model scores the full URL and blocks above a
    probability of 0.5.

    A null URL or one without ``://`` has an empty host and path, and is classified by the model. Rows
    are classified independently and without a shuffle, so duplicates get the same result. Empty input
    gives empty output, and the added columns overwrite input columns of the same names.
    """
    host, path = (
        f"regexp_extract(coalesce(url, ''), {quote(_HOST_AND_PATH_PATTERN)}, {group})"
        for group in (1, 2)
    )
    parsed = with_sql_columns(
        pages,
        host=f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
        path=path,
    )
    matched = _longest_matching_rule(rules)
    model = model or fit_url_model(
        parsed.select("url", matched.blocked.alias("blocked"))
    )

    def build_output_columns(ratio: Column) -> dict[str, Column]:
        p_block = 1 / (1 + exp(-(ratio * model.slope + model.intercept)))
        verdict = when(coalesce(matched.blocked, p_block > 0.5), "block").otherwise(
            "allow"
        )
        return {"rule": matched.rule, "verdict": verdict, "p_block": p_block}

    return with_struct_fields(
        parsed,
        _log_likelihood_ratio(to_utf8_bytes("url"), model.accepted, model.rejected),
        build_output_columns,
    )
